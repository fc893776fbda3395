import datetime as dt
from types import SimpleNamespace

import duckdb
import pytest

from lakeload.plans import loading
from lakeload.sources import listing
from tests.conftest import rows_of

T0 = dt.datetime(2026, 3, 2, 5, 0)

# Object keys made up for the test, covering every ignore rule and format spelling.
ODD_KEYS = [
    ("landing/2026-03-01/a/x.json", 10, T0),
    ("landing/2026-03-01/a/y.JSON", 10, T0),
    ("landing/2026-03-01/a/z.json.gz", 10, dt.datetime(2026, 3, 5)),
    ("landing/2026-03-01/a/_SUCCESS", 0, T0),
    ("landing/2026-03-01/a/.x.json.crc", 12, T0),
    ("landing/2026-03-01/a/empty.json", 0, T0),
    ("landing/2026-03-01/a/retry/x.json", 10, T0),
    ("landing/2026-03-01/manifest-000.txt", 5, T0),
    ("landing/2026-03-01/b/p.snappy.parquet", 10, T0),
    ("landing/2026-03-01/b/q.csv", 10, T0),
    ("landing/2026-03-01/c/_SUCCESS", 0, T0),
    ("landing/2026-02-30/a/x.json", 10, T0),
    ("landing/_staging/a/x.json", 10, T0),
    ("elsewhere/2026-03-01/a/x.json", 10, T0),
]


@pytest.fixture()
def odd_objects(spark):
    return spark.createDataFrame(ODD_KEYS, "object_key string, size_bytes bigint, landed_at timestamp")


def test_discovery_rules(odd_objects):
    found = {r.dataset_name for r in listing.discover_tables(odd_objects, "2026-03-01").collect()}
    assert found == {"a", "b", "c"}
    fmts = {r.dataset_name: tuple(r)[2:] for r in listing.detect_format(odd_objects, "2026-03-01").collect()}
    assert fmts["a"] == ("json", 3, 4)
    assert fmts["b"] == ("mixed", 2, 0)
    assert fmts["c"] == (None, 0, 1)
    assert listing.discover_tables(odd_objects, "2026-02-30").count() == 0


def test_ignore_reasons(odd_objects):
    reasons = {r.object_key: r.reason for r in listing.ignored_objects(odd_objects).collect()}
    assert reasons == {
        "landing/2026-03-01/a/_SUCCESS": "marker",
        "landing/2026-03-01/a/.x.json.crc": "hidden",
        "landing/2026-03-01/a/empty.json": "empty",
        "landing/2026-03-01/a/retry/x.json": "nested",
        "landing/2026-03-01/manifest-000.txt": "loose_file",
        "landing/2026-03-01/c/_SUCCESS": "marker",
        "landing/2026-02-30/a/x.json": "bad_interval",
        "landing/_staging/a/x.json": "bad_interval",
        "elsewhere/2026-03-01/a/x.json": "bad_interval",
    }


def test_late_objects(odd_objects):
    late = listing.late_objects(odd_objects).collect()
    assert [(r.object_key, r.hours_late) for r in late] == [("landing/2026-03-01/a/z.json.gz", 48.0)]


def test_manifest_is_stable(odd_objects):
    a = rows_of(listing.landing_manifest(odd_objects, "2026-03-01"))
    b = rows_of(listing.landing_manifest(odd_objects, "2026-03-01"))
    assert a == b and ("a", "landing/2026-03-01/a/", "2026-03-01", "json") in a


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 6)
    return v


def test_only_wanted_file_names_reach_the_driver(spark, monkeypatch):
    keys = [f"landing/2026-03-0{day}/{name}/part-{i}.json" for day in (1, 2, 3) for name in ("a", "b") for i in (0, 1)]
    objects = spark.createDataFrame([(i, key, 9, dt.datetime(2026, 3, 1)) for i, key in enumerate(keys)],
                                    "object_id long, object_key string, size_bytes long, landed_at timestamp")
    place = SimpleNamespace(root="/root-folder", inputs=SimpleNamespace(objects=objects))
    monkeypatch.setattr(loading, "staged", lambda *_: place)
    sent, collect = [], type(objects).collect
    monkeypatch.setattr(type(objects), "collect", lambda df: sent.append(collect(df)) or sent[-1])
    found = loading._batches(spark, "", "a", last="2026-03-02")
    assert [b.files for b in found] == [[f"/root-folder/{k}" for k in keys[i:i + 2]] for i in (0, 4)]
    assert sorted(name for rows in sent for r in rows for name in r["files"]) == ["part-0.json"] * 2 + ["part-1.json"] * 2
