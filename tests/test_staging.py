import gzip
import os

import pyarrow.parquet as pq

from lakeload import fsutil
from lakeload.plans.context import load_inputs
from lakeload.sources.staging import stage_landing


def test_stage_round_trip(spark, data_root, scratch):
    inputs = load_inputs(spark, f"{data_root}/odd")
    root = fsutil.join(scratch, "root")
    report = {r.object_key: r.records for r in stage_landing(
        inputs.objects, inputs.activity, inputs.catalog, inputs.text, root).collect()}
    objects = {r.object_id: (r.object_key, r.size_bytes) for r in inputs.objects.collect()}
    content = {}
    for df in (inputs.activity, inputs.catalog, inputs.text):
        for r in df.groupBy("object_id").count().collect():
            content[objects[r.object_id][0]] = content.get(objects[r.object_id][0], 0) + r["count"]
    assert report == {key: content.get(key, 0) for key, _ in objects.values()}
    base = root[len("file:"):] if root.startswith("file:") else root
    for key, size in objects.values():
        path = os.path.join(base, key)
        assert os.path.exists(path), key
        if key not in content:
            assert os.path.getsize(path) == size
        elif key.lower().endswith(".gz"):
            with gzip.open(path, "rt") as f:
                assert len([line for line in f.read().split("\n") if line]) == content[key]
        elif key.endswith(".parquet"):
            assert pq.read_metadata(path).num_rows == content[key]
