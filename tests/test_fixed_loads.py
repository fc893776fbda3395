import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import fsutil
from lakeload.__main__ import main
from lakeload.operators import tables
from lakeload.operators.analytics import rating_value
from lakeload.operators.ingest import Batch, Progress, ingest_batches, ingest_table
from lakeload.operators.load_reports import load_reports
from lakeload.operators.tables import Warehouse
from lakeload.sources import listing
from lakeload.sources.readers import is_corrupt_json_line
from tests.test_ingest import write_json, write_text


@pytest.fixture()
def wh(scratch):
    return Warehouse(fsutil.join(scratch, "tables"), f"t_{uuid.uuid4().hex[:8]}")


@pytest.mark.parametrize("name", ["my-table", "Orders"])
def test_any_dataset_and_file_name_loads(spark, wh, scratch, name):
    folder = f"{scratch}/names".replace("file://", "")
    first, second = write_json(folder, "p[1].json", [{"a": 1}]), write_json(folder, "q {x}*.json", [{"a": 2, "b": 3}])
    assert ingest_table(spark, wh, Batch(name, "2026-03-01", "json", [first]))["action"] == "created"
    assert ingest_table(spark, wh, Batch(name, "2026-03-02", "json", [second]))["row_count"] == 1
    assert sorted(r.a for r in tables.scan_table(spark, wh, name).collect()) == [1, 2]


def test_a_resumed_run_tries_failed_loads_again(spark, wh, scratch):
    folder = f"{scratch}/late".replace("file://", "")
    batch, progress = Batch("things", "2026-03-01", "json", [f"{folder}/a.json"]), Progress(f"{wh.root}/_progress")
    assert ingest_batches(spark, wh, [batch], progress=progress, raise_on_failure=False)[0]["action"] == "failed"
    write_json(folder, "a.json", [{"a": 1}])
    assert ingest_batches(spark, wh, [batch], progress=progress)[0]["action"] == "created"


def test_an_interrupted_interval_is_loaded_again_whole(spark, wh, scratch):
    def batch(table, date):
        return Batch(table, date, "json", [write_json(f"{scratch}/{table}{date}".replace("file://", ""), "a.json", [{"a": 1}])])

    progress, first, second = Progress(f"{wh.root}/_progress"), batch("one", "2026-03-01"), batch("one", "2026-03-02")
    ingest_batches(spark, wh, [first, second], progress=progress)
    reports = ingest_batches(spark, wh, [first, second, batch("two", "2026-03-02")], progress=progress, whole_intervals=True)
    assert [r["action"] for r in reports] == ["created", "overwritten", "created"]


def test_reports_are_kept_as_soon_as_an_interval_is_through(spark, wh, scratch):
    folder, kept = f"{scratch}/days".replace("file://", ""), []
    batches = [Batch("one", f"2026-03-0{i}", "json", [write_json(folder, f"{i}.json", [{"a": i}])]) for i in (1, 2)]
    ingest_batches(spark, wh, batches, hook=lambda step, table, date: kept.append((date, load_reports(spark, wh).count())))
    assert {n for date, n in kept if date == "2026-03-02"} == {1}


# These lines are corrupted on purpose for the test.
@pytest.mark.parametrize("line, corrupt", [
    ('{"a":1}', False), ("\t", False), ("", False), (' {"a":null} \t', False), ('{"a":1} x', True),
    ('{"a":1}{"a":2}', True), ('[{"a":5},{"a":6}]', True), ('{"a":1},{"a":2}', True), ("null", True), ('{"a":', True), ('{"a":1}]', True),
])
def test_a_corrupt_line_is_anything_but_one_object(spark, line, corrupt):
    assert spark.createDataFrame([(line,)], "line string").select(is_corrupt_json_line(F.col("line"))).first()[0] is corrupt


def test_ratings_are_numbers_between_one_and_five(spark):
    texts = ["4", "4.0", " 3", "\t", "", None, "4d", "4f", "6", "3.5", "NaN"]
    found = spark.createDataFrame([(t,) for t in texts], "r string").select(rating_value(F.col("r"))).collect()
    assert [r[0] for r in found] == ["4", "4", "3", "missing", "missing", "missing", "invalid", "invalid", "invalid", "invalid", "invalid"]


def test_late_files_are_told_in_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    due = spark.createDataFrame([("2026-03-01",)], "interval string")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert due.select(F.unix_timestamp(listing.cutoff(F.col("interval")))).first()[0] == 1_772_323_200 + 48 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_command_line_job_tells_failure_by_its_status(spark, wh, scratch):
    folder = f"{scratch}/job"
    write_json(folder.replace("file://", ""), "a.json", [{"a": 1}])
    options = ["--warehouse", wh.root, "--namespace", wh.namespace]
    assert main(["things", folder, "2026-03-01", "JSON", *options]) == 0
    assert main(["things", f"{folder}-missing", "2026-03-01", "json", *options]) == 1
