import gzip
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeload import fsutil
from lakeload.operators import tables
from lakeload.operators.ingest import (
    Batch,
    LoadsFailedError,
    TypeConflictError,
    ingest_batches,
    ingest_table,
    run_table_job,
)
from lakeload.operators.tables import Warehouse
from lakeload.sources.readers import UnsupportedFormatError
from tests.conftest import rows_of


def local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_json(folder, name, records, gz=False):
    os.makedirs(local(folder), exist_ok=True)
    text = "".join(json.dumps(r) + "\n" for r in records)
    path = os.path.join(local(folder), name)
    if gz:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)
    return path


def write_text(folder, name, text):
    os.makedirs(local(folder), exist_ok=True)
    path = os.path.join(local(folder), name)
    with open(path, "w") as f:
        f.write(text)
    return path


@pytest.fixture()
def wh(scratch):
    import uuid

    return Warehouse(fsutil.join(scratch, "tables"), f"t_{uuid.uuid4().hex[:8]}")


def load(spark, wh, table, date, fmt, files):
    return ingest_table(spark, wh, Batch(table, date, fmt, files))


def stored(spark, wh, table):
    return tables.scan_table(spark, wh, table)


def test_create_rerun_and_shrink(spark, wh, scratch):
    a = write_json(f"{scratch}/l/d1", "a.json", [{"u": "x", "n": 1}, {"u": "y", "n": 2}])
    b = write_json(f"{scratch}/l/d2", "b.json", [{"u": "z", "n": 3}, {"u": "z", "n": 3}])
    r1 = load(spark, wh, "t", "2026-03-01", "json", [a])
    assert (r1["action"], r1["added_columns"], r1["row_count"]) == ("created", ["n", "u"], 2)
    load(spark, wh, "t", "2026-03-02", "json", [b])
    before = rows_of(stored(spark, wh, "t"))
    load(spark, wh, "t", "2026-03-02", "json", [b])
    assert rows_of(stored(spark, wh, "t")) == before
    smaller = write_json(f"{scratch}/l/d2b", "b.json", [{"u": "q", "n": 9}])
    rep = load(spark, wh, "t", "2026-03-02", "json", [smaller])
    assert rep["row_count"] == 1
    counts = {r.ingested_date: r.row_count for r in tables.partition_counts(spark, wh, ["t"]).collect()}
    assert counts == {"2026-03-01": 2, "2026-03-02": 1}
    props = tables.table_properties(spark, wh, "t")
    assert props["partitionOverwriteMode"] == "dynamic" and props["compression"] == "snappy"


def test_new_columns_land_by_name_and_old_rows_read_null(spark, wh, scratch):
    a = write_json(f"{scratch}/l/1", "a.json", [{"a": "1"}])
    b = write_json(f"{scratch}/l/2", "b.json", [{"a": "2", "zz": "z", "b b": "s", "c.d": "dot"}])
    load(spark, wh, "t", "2026-03-01", "json", [a])
    rep = load(spark, wh, "t", "2026-03-02", "json", [b])
    assert rep["added_columns"] == ["b b", "c.d", "zz"]
    df = stored(spark, wh, "t")
    assert df.columns == ["a", "b b", "c.d", "zz", "ingested_date"]
    got = {r["ingested_date"]: (r["a"], r["b b"], r["c.d"], r["zz"]) for r in df.collect()}
    assert got == {"2026-03-01": ("1", None, None, None), "2026-03-02": ("2", "s", "dot", "z")}


def test_type_rules(spark, wh, scratch):
    a = write_json(f"{scratch}/l/1", "a.json", [{"price": 1.5, "n": 1, "s": "x", "Price2": 1}])
    load(spark, wh, "t", "2026-03-01", "json", [a])
    widen = write_json(f"{scratch}/l/2", "b.json", [{"price": 2, "n": 5, "s": 7, "PRICE2": 3}])
    rep = load(spark, wh, "t", "2026-03-02", "json", [widen])
    assert rep["action"] == "overwritten" and rep["added_columns"] == []
    assert stored(spark, wh, "t").columns == ["Price2", "n", "price", "s", "ingested_date"]
    bad = write_json(f"{scratch}/l/3", "c.json", [{"n": 1.5, "new": "x"}])
    schema_before = stored(spark, wh, "t").schema
    with pytest.raises(TypeConflictError) as err:
        load(spark, wh, "t", "2026-03-03", "json", [bad])
    assert err.value.columns == ["n"]
    assert stored(spark, wh, "t").schema == schema_before
    nested = write_json(f"{scratch}/l/4", "d.json", [{"n": 1, "s": {"k": 1}}])
    with pytest.raises(TypeConflictError):
        load(spark, wh, "t", "2026-03-04", "json", [nested])


def test_empty_batches_change_nothing(spark, wh, scratch):
    header_only = write_text(f"{scratch}/l/1", "h.csv", "a,b\n")
    rep = load(spark, wh, "t", "2026-03-01", "csv", [header_only])
    assert rep["action"] == "skipped" and not wh.exists(spark, "t")
    ok = write_text(f"{scratch}/l/2", "r.csv", "a,b\n1,2\n")
    load(spark, wh, "t", "2026-03-02", "csv", [ok])
    blank = write_text(f"{scratch}/l/3", "e.json", "\n  \n")
    rep = load(spark, wh, "t", "2026-03-02", "json", [blank])
    assert rep["action"] == "skipped" and rep["row_count"] == 1


def test_csv_quotes_spaces_and_header_mismatch(spark, wh, scratch):
    # Review text made up for the test.
    f1 = write_text(f"{scratch}/l/1", "a.csv", 'id,rating,body\n1, 3,"said ""hi"", then"\n2,,x\n')
    rep = load(spark, wh, "r", "2026-03-01", "csv", [f1])
    assert rep["row_count"] == 2
    got = {r.id: (r.rating, r.body) for r in stored(spark, wh, "r").collect()}
    assert got == {"1": (" 3", 'said "hi", then'), "2": (None, "x")}
    f2 = write_text(f"{scratch}/l/2", "b.csv", "id,rating,body\n3,4,y\n")
    f3 = write_text(f"{scratch}/l/2", "c.csv", "rating,id,body\n5,4,z\n")
    before = rows_of(stored(spark, wh, "r"))
    with pytest.raises(Exception) as err:
        load(spark, wh, "r", "2026-03-02", "csv", [f2, f3])
    assert "header" in str(err.value).lower()
    assert rows_of(stored(spark, wh, "r")) == before


def test_parquet_union_and_typed_backfill(spark, wh, scratch):
    folder = local(f"{scratch}/l/p")
    os.makedirs(folder)
    pq.write_table(pa.table({"id": ["a"], "w": pa.array([5], pa.int32())}), f"{folder}/1.parquet")
    pq.write_table(pa.table({"id": ["b"], "m": pa.array([[("k", "v")]], pa.map_(pa.string(), pa.string())),
                             "d": pa.array([1], pa.decimal128(10, 2)), "arr": pa.array([["x"]]),
                             "st": pa.array([{"c": "x"}])}), f"{folder}/2.parquet")
    rep = load(spark, wh, "p", "2026-03-01", "parquet", [f"{folder}/1.parquet", f"{folder}/2.parquet"])
    assert rep["row_count"] == 2
    types = {f.name: f.dataType.simpleString() for f in stored(spark, wh, "p").schema.fields}
    assert types["w"] == "int" and types["m"] == "map<string,string>" and types["d"] == "decimal(10,2)"
    only_id = write_json(f"{scratch}/l/j", "x.json", [{"id": "c"}])
    rep = load(spark, wh, "p", "2026-03-02", "json", [only_id])
    assert rep["backfilled_columns"] == sorted(["arr", "d", "m", "st", "w"])
    row = stored(spark, wh, "p").where("ingested_date = '2026-03-02'").collect()[0]
    assert row.id == "c" and row.m is None and row.d is None and row.st is None


def test_landed_ingested_date_is_replaced_and_gzip_read(spark, wh, scratch):
    f = write_json(f"{scratch}/l/1", "a.json.gz", [{"u": "x", "Ingested_Date": "1999-12-31"}], gz=True)
    load(spark, wh, "t", "2026-03-01", "json", [f])
    df = stored(spark, wh, "t")
    assert df.columns == ["u", "ingested_date"] and df.collect()[0].ingested_date == "2026-03-01"


def test_corrupt_line_kept(spark, wh, scratch):
    # A truncated line, made up for the test.
    f = write_text(f"{scratch}/l/1", "a.json", '{"u": "x"}\n{"u": "y", "tr\n')
    load(spark, wh, "t", "2026-03-01", "json", [f])
    got = sorted(((r.u, r._corrupt_record) for r in stored(spark, wh, "t").collect()), key=repr)
    assert got == sorted([(None, '{"u": "y", "tr'), ("x", None)], key=repr)


def test_job_arguments(spark, wh, scratch):
    folder = f"{scratch}/l/2026-03-05/t"
    write_json(folder, "a.json", [{"u": "x"}])
    write_text(folder, "_SUCCESS", "")
    write_json(f"{folder}/retry", "b.json", [{"u": "nested"}])
    rep = run_table_job(spark, wh, "t", folder, "2026-03-09", "JSON")
    assert (rep["action"], rep["ingested_date"], rep["source_format"], rep["row_count"]) == (
        "created", "2026-03-09", "json", 1)
    with pytest.raises(UnsupportedFormatError):
        run_table_job(spark, wh, "t", folder, "2026-03-09", "xml")
    with pytest.raises(FileNotFoundError):
        run_table_job(spark, wh, "t", f"{scratch}/nope", "2026-03-09", "json")


def test_failures_reported_after_all_loads(spark, wh, scratch):
    good = write_json(f"{scratch}/l/g", "a.json", [{"u": "x"}])
    batches = [Batch("good", "2026-03-01", "json", [good]), Batch("bad", "2026-03-01", "mixed", [good])]
    with pytest.raises(LoadsFailedError) as err:
        ingest_batches(spark, wh, batches)
    actions = {r["table_name"]: r["action"] for r in err.value.reports}
    assert actions == {"good": "created", "bad": "failed"} and wh.exists(spark, "good")


def test_reattach_in_new_namespace(spark, wh, scratch):
    a = write_json(f"{scratch}/l/1", "a.json", [{"u": "x"}])
    b = write_json(f"{scratch}/l/2", "b.json", [{"u": "y", "late": 1}])
    load(spark, wh, "t", "2026-03-01", "json", [a])
    load(spark, wh, "t", "2026-03-02", "json", [b])
    fresh = Warehouse(wh.root, wh.namespace + "_again")
    tables.reattach_table(spark, fresh, "t", wh.path("t"))
    df = tables.scan_table(spark, fresh, "t")
    assert df.schema == stored(spark, wh, "t").schema
    assert rows_of(df) == rows_of(stored(spark, wh, "t"))
    assert tables.table_properties(spark, fresh, "t")["partitionOverwriteMode"] == "dynamic"
