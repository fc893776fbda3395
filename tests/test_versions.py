import os
import uuid

import pytest
from pyspark.sql import functions as F

from lakeload import fsutil
from lakeload.operators import erasure, load_reports, tables, versions
from lakeload.operators.ingest import Batch, StopLoad, ingest_batches, ingest_table
from lakeload.operators.tables import NameClashError, Warehouse
from tests.conftest import rows_of
from tests.test_ingest import local, write_json, write_text


@pytest.fixture()
def wh(scratch):
    return Warehouse(fsutil.join(scratch, "tables"), f"t_{uuid.uuid4().hex[:8]}")


def load(spark, wh, scratch, table, date, records, hook=None):
    path = write_json(f"{scratch}/in/{uuid.uuid4().hex}", "a.json", records)
    return ingest_table(spark, wh, Batch(table, date, "json", [path]), hook)


def test_a_load_stopped_before_the_switch_leaves_the_old_rows(spark, wh, scratch):
    load(spark, wh, scratch, "t", "2026-03-01", [{"a": 1}])

    def stored():
        return sorted(r.a for r in tables.scan_table(spark, wh, "t").collect())

    def stop(step, *_):
        if step == "switch":
            raise StopLoad("stopped")

    with pytest.raises(StopLoad):
        load(spark, wh, scratch, "t", "2026-03-01", [{"a": 2}, {"a": 3}], stop)
    assert stored() == [1]
    load(spark, wh, scratch, "t", "2026-03-01", [{"a": 2}, {"a": 3}])
    assert stored() == [2, 3]


def test_tables_are_read_as_of_a_moment_and_restored_to_it(spark, wh, scratch):
    load(spark, wh, scratch, "t", "2026-03-01", [{"a": 1}, {"a": 1}])
    load(spark, wh, scratch, "t", "2026-03-02", [{"a": 2}])
    then = versions.now()
    load(spark, wh, scratch, "t", "2026-03-02", [{"a": 5, "late": "x"}])
    load(spark, wh, scratch, "t", "2026-03-03", [{"a": 6}])
    old = tables.scan_table_as_of(spark, wh, "t", then)
    assert old.columns == ["a", "ingested_date"]
    expected = [(1, "2026-03-01"), (1, "2026-03-01"), (2, "2026-03-02")]
    assert rows_of(old) == expected
    with pytest.raises(ValueError, match="did not exist"):
        tables.scan_table_as_of(spark, wh, "t", then.replace(year=2000))

    before = versions.now()
    tables.restore_table(spark, wh, "t", then)
    tables.restore_table(spark, wh, "t", then)
    now = tables.scan_table(spark, wh, "t")
    assert rows_of(now.select("a", "ingested_date")) == expected and now.where("late IS NOT NULL").isEmpty()
    assert tables.scan_table_as_of(spark, wh, "t", before).count() == 4

    fresh = Warehouse(wh.root, f"{wh.namespace}_again")
    tables.reattach_table(spark, fresh, "t")
    assert rows_of(tables.scan_table(spark, fresh, "t")) == rows_of(now)


def test_a_branch_and_its_source_do_not_change_each_other(spark, wh, scratch):
    load(spark, wh, scratch, "t", "2026-03-01", [{"a": 1}])
    other = Warehouse(fsutil.join(scratch, "branch"), f"{wh.namespace}_b")
    tables.branch_table(spark, wh, "t", other)
    load(spark, other, scratch, "t", "2026-03-01", [{"a": 7}])
    load(spark, wh, scratch, "t", "2026-03-02", [{"a": 2}])
    assert rows_of(tables.scan_table(spark, other, "t")) == [(7, "2026-03-01")]
    assert rows_of(tables.scan_table(spark, wh, "t")) == [(1, "2026-03-01"), (2, "2026-03-02")]


def test_datasets_that_differ_in_case_do_not_replace_each_other(spark, wh, scratch):
    load(spark, wh, scratch, "orders", "2026-03-01", [{"a": 1}])
    with pytest.raises(NameClashError):
        load(spark, wh, scratch, "Orders", "2026-03-01", [{"a": 2}])
    assert [r.a for r in tables.scan_table(spark, wh, "orders").collect()] == [1]


def test_names_with_other_characters_are_reattached(spark, wh, scratch):
    load(spark, wh, scratch, "my-table", "2026-03-01", [{"a": 1}])
    assert wh.tables(spark) == ["my-table"]
    fresh = Warehouse(wh.root, f"{wh.namespace}_again")
    for name in wh.tables(spark):
        tables.reattach_table(spark, fresh, name)
    assert rows_of(tables.partition_counts(spark, fresh)) == [("my-table", "2026-03-01", 1)]


def files_with(root, text):
    found = []
    for folder, _, names in os.walk(local(root)):
        for name in names:
            with open(os.path.join(folder, name), "rb") as f:
                if text in f.read():
                    found.append(os.path.join(folder, name))
    return found


def test_an_erased_user_leaves_all_files_and_stays_out(spark, wh, scratch):
    # Users and a cut-off line made up for the test.
    gone = "u_gone"
    day = [{"user_id": gone, "n": 1}, {"user_id": "u_stays", "n": 2}, {"user_id": None, "n": 3}]
    load(spark, wh, scratch, "acts", "2026-03-01", day)
    load(spark, wh, scratch, "acts", "2026-03-02", [{"user_id": "u_stays", "n": 4}])
    then = versions.now()
    load(spark, wh, scratch, "acts", "2026-03-01", day + day)
    cut = write_text(f"{scratch}/cut", "c.json", '{"user_id": "u_gone", "n"\n{"user_id": "u_2gone", "n": 5}\n')
    ingest_table(spark, wh, Batch("acts", "2026-03-03", "json", [cut]))
    load(spark, wh, scratch, "other", "2026-03-01", [{"sku": gone}])
    untouched = tables.scan_partition(spark, wh, "acts", "2026-03-02").inputFiles()

    report, left = erasure.erase_user(spark, wh, gone)
    assert left == []
    assert rows_of(report) == [("acts", "2026-03-01", 2, 4), ("acts", "2026-03-02", 0, 1), ("acts", "2026-03-03", 1, 1),
                               ("other", "2026-03-01", 0, 1)]
    assert rows_of(tables.scan_table(spark, wh, "acts").select("n")) == [(2,), (2,), (3,), (3,), (4,), (5,)]
    assert tables.scan_partition(spark, wh, "acts", "2026-03-02").inputFiles() == untouched
    assert rows_of(tables.scan_table_as_of(spark, wh, "acts", then).select("n")) == [(2,), (3,), (4,)]
    assert files_with(f"{wh.root}/acts", b"u_2gone") and not files_with(f"{wh.root}/acts", b"u_gone")
    assert [r.erased for r in erasure.erase_user(spark, wh, gone)[0].collect()] == [0] * 4
    load(spark, wh, scratch, "acts", "2026-03-01", day)
    assert rows_of(tables.scan_partition(spark, wh, "acts", "2026-03-01").select("user_id", "n")) == [("u_stays", 2), (None, 3)]


def test_reports_of_all_runs_are_kept(spark, wh, scratch):
    good = Batch("t", "2026-03-01", "json", [write_json(f"{scratch}/1", "a.json", [{"a": 1}])])
    bad = Batch("u", "2026-03-01", "pdf", ["x.pdf"])
    for _ in range(2):
        ingest_batches(spark, wh, [good, bad], raise_on_failure=False)
    ingest_batches(spark, wh, [good])
    found = load_reports.load_reports(spark, wh)
    assert rows_of(found.select("run_no", "table_name", "action", "row_count", "reason")) == sorted([
        (1, "t", "created", 1, None), (1, "u", "failed", None, "unsupported_format"),
        (2, "t", "overwritten", 1, None), (2, "u", "failed", None, "unsupported_format"), (3, "t", "overwritten", 1, None)], key=repr)
    times = [r.t for r in found.groupBy("run_no").agg(F.max("finished_at").alias("t")).orderBy("run_no").collect()]
    assert times == sorted(times)
