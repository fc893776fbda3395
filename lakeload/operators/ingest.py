"""The loads: one batch into its raw table, one interval, a range of intervals.

``ingest_table`` loads one dataset's batch for one load date:

1. read the batch with its format's reader (explicit candidate files);
2. an empty batch is skipped: no table is created and no partition is touched;
3. stamp ``ingested_date`` (a text column, replacing any landed field of that name);
4. a new table is created from the batch, partitioned by ``ingested_date`` and stored
   as Snappy Parquet;
5. otherwise the batch's types are checked against the table first. Names compare
   ignoring case and the table's spelling wins. A conflict fails the load before any
   change. New columns are then added in one schema change, the batch is conformed
   to the table's columns read after that change (absent columns as typed nulls) and
   the date's partition is replaced whole, in one step;
6. the partition's rows are counted from the stored table.

``ingest_interval`` runs it for every dataset of an interval, several tables at once,
and lets every load finish before reporting failures. ``load_range`` keeps one
writer per table and applies each table's batches in label order while different
tables load concurrently; it records every finished (table, date) so that a stopped
run resumes where it stopped, reloading the interrupted batch whole.
"""

from __future__ import annotations

import json
import threading
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import fsutil
from lakeload.functions.columns import (
    PARTITION_COLUMN,
    backfill_and_align,
    schema_changes,
    stamp_ingested_date,
)
from lakeload.operators import tables, versions
from lakeload.operators.erasure import without_erased_users
from lakeload.operators.load_reports import record_runs
from lakeload.operators.tables import NameClashError, Warehouse
from lakeload.sources import listing
from lakeload.sources.readers import (
    SUPPORTED_FORMATS,
    UnsupportedFormatError,
    is_header_mismatch,
    read_batch,
)

REPORT_SCHEMA = (
    "table_name string, ingested_date string, source_format string, action string, "
    "added_columns array<string>, backfilled_columns array<string>, row_count bigint"
)

Hook = Callable[[str, str, str], None]


class TypeConflictError(ValueError):
    """A batch column's type cannot be stored in the table's column."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"type conflict loading {table}: column(s) {', '.join(columns)}")
        self.columns = columns


class LoadsFailedError(RuntimeError):
    """Raised after all loads of a run finished when any of them failed."""

    def __init__(self, reports: list[dict]):
        failed = [f"{r['table_name']}@{r['ingested_date']}: {r.get('error')}" for r in reports if r["action"] == "failed"]
        super().__init__("failed loads: " + "; ".join(failed))
        self.reports = reports


@dataclass
class Batch:
    """One dataset's landed files for one interval."""

    table: str
    ingested_date: str
    source_format: str | None
    files: list[str] = field(default_factory=list)
    schema_json: str | None = None
    #: The batch's rows while they are read ahead (see ``reading_ahead``).
    rows: Future | None = field(default=None, repr=False, compare=False)


def report_of(batch: Batch, action: str, added=(), backfilled=(), row_count=None, error=None) -> dict:
    fmt = batch.source_format.lower() if batch.source_format else batch.source_format
    return {
        "batch_schema": batch.schema_json,
        "table_name": batch.table,
        "ingested_date": batch.ingested_date,
        "source_format": fmt,
        "action": action,
        "added_columns": list(added),
        "backfilled_columns": list(backfilled),
        "row_count": row_count,
        "error": error,
        "finished_at": versions.now().isoformat(),
    }


def _stored_count(spark: SparkSession, wh: Warehouse, batch: Batch) -> int:
    if not wh.exists(spark, batch.table):
        return 0
    return tables.partition_count(spark, wh, batch.table, batch.ingested_date)


def _is_empty(df: DataFrame, source_format: str) -> bool:
    # A CSV batch is counted in full: that pass also checks every file's header
    # before anything is changed. Other formats stop at the first row.
    if source_format.lower() == "csv":
        return df.count() == 0
    return df.isEmpty()


def ingest_table(spark: SparkSession, wh: Warehouse, batch: Batch, hook: Hook | None = None) -> dict:
    """Load one batch; returns its report. Raises on a failed load, changing nothing."""
    step = hook or (lambda *_: None)
    fmt = batch.source_format
    wh.check_name(spark, batch.table)
    if fmt is not None and fmt.lower() not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"dataset {batch.table}: unsupported source format {fmt!r}")
    ahead, batch.rows = batch.rows, None
    df = ahead.result() if ahead else read_batch(spark, batch.files, fmt)
    if df is not None:
        batch.schema_json = df.schema.json()
    step("read", batch.table, batch.ingested_date)
    if df is None or _is_empty(df, fmt):
        return report_of(batch, "skipped", row_count=_stored_count(spark, wh, batch))
    stamped = without_erased_users(stamp_ingested_date(df, batch.ingested_date), wh)
    if not wh.exists(spark, batch.table):
        step("create", batch.table, batch.ingested_date)
        tables.create_table(spark, wh, batch.table, stamped, batch.ingested_date)
        added = sorted(c for c in stamped.columns if c != PARTITION_COLUMN)
        step("count", batch.table, batch.ingested_date)
        count = tables.partition_count(spark, wh, batch.table, batch.ingested_date)
        return report_of(batch, "created", added, [], count)
    target = tables.scan_table(spark, wh, batch.table).schema
    new, missing, conflicts, _ = schema_changes(stamped.schema, target)
    if conflicts:
        raise TypeConflictError(batch.table, conflicts)
    step("schema", batch.table, batch.ingested_date)
    tables.add_columns(spark, wh, batch.table, new)
    step("widened", batch.table, batch.ingested_date)
    evolved = tables.scan_table(spark, wh, batch.table).schema
    step("write", batch.table, batch.ingested_date)
    tables.overwrite_partition(spark, wh, batch.table, backfill_and_align(stamped, evolved), batch.ingested_date,
                               lambda: step("switch", batch.table, batch.ingested_date))
    step("count", batch.table, batch.ingested_date)
    count = tables.partition_count(spark, wh, batch.table, batch.ingested_date)
    return report_of(batch, "overwritten", sorted(f.name for f in new), missing, count)


def failure_reason(error: BaseException) -> str:
    if isinstance(error, TypeConflictError):
        return "type_conflict"
    if isinstance(error, NameClashError):
        return "name_clash"
    if isinstance(error, UnsupportedFormatError):
        return "mixed_format" if str(error).endswith(" 'mixed'") else "unsupported_format"
    if is_header_mismatch(error):
        return "header_mismatch"
    return "error"


def try_ingest(spark: SparkSession, wh: Warehouse, batch: Batch, hook: Hook | None = None) -> dict:
    """``ingest_table`` that reports a failure instead of raising it.

    Only the stop signal of a hook (``StopLoad``) passes through.
    """
    try:
        return ingest_table(spark, wh, batch, hook)
    except StopLoad:
        raise
    except Exception as error:  # reported per table; the run raises after all loads
        return report_of(batch, "failed", error=f"{failure_reason(error)}: {error}")


class StopLoad(Exception):
    """Raised by a hook to stop a run part way, as a killed job would."""


def plan_batches(
    objects: DataFrame, landing_root: str, intervals: list[str] | None = None
) -> list[Batch]:
    """The batches of the given intervals (all valid ones when None), in label order."""
    return [
        Batch(b["dataset_name"], b["interval"], b["source_format"], b["files"])
        for b in listing.batch_plan(objects, landing_root, intervals)
    ]


@contextmanager
def reading_ahead(spark: SparkSession, batches: list[Batch], max_parallel: int = 4):
    """Begin to read batches, in label order, before it is their turn to be loaded.

    Reading a batch and inferring its schema do not depend on its table, so they need not
    wait for the loads before it. A batch that cannot be read fails when it is loaded.
    """
    pool = ThreadPoolExecutor(max_workers=max(1, max_parallel))
    started = [b for b in sorted(batches, key=lambda b: b.ingested_date)
               if b.rows is None and (b.source_format or "").lower() in SUPPORTED_FORMATS]
    for b in started:
        b.rows = pool.submit(read_batch, spark, b.files, b.source_format)
    try:
        yield
    finally:
        pool.shutdown(cancel_futures=True)
        for b in started:
            b.rows = None


def reports_frame(spark: SparkSession, reports: list[dict]) -> DataFrame:
    rows = [
        (r["table_name"], r["ingested_date"], r["source_format"], r["action"],
         r["added_columns"], r["backfilled_columns"], r["row_count"])
        for r in reports
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def ingest_batches(
    spark: SparkSession,
    wh: Warehouse,
    batches: list[Batch],
    max_parallel: int = 4,
    hook: Hook | None = None,
    progress: "Progress | None" = None,
    raise_on_failure: bool = True,
    whole_intervals: bool = False,
) -> list[dict]:
    """Load batches with one writer per table, each table's batches in label order.

    Different tables load concurrently (at most ``max_parallel`` at a time) from
    driver threads of the same session; each load's read and write are Spark jobs.
    Batches already recorded in ``progress`` are skipped; with ``whole_intervals``, only
    those of intervals that are recorded in full. All loads finish before a
    failure is raised. Every load's report is added to the warehouse's load reports, as soon
    as its interval is through.
    """
    wh.ensure_namespace(spark)
    by_table: dict[str, list[Batch]] = {}
    for b in sorted(batches, key=lambda b: (b.ingested_date, b.table)):
        by_table.setdefault(wh.table(b.table), []).append(b)  # names that differ in case share a table
    done = progress.completed() if progress else {}
    if whole_intervals:
        open_ = {b.ingested_date for b in batches if (b.table, b.ingested_date) not in done}
        done = {key: report for key, report in done.items() if key[1] not in open_}
    todo = [b for b in batches if (b.table, b.ingested_date) not in done]
    waiting = Counter(b.ingested_date for b in todo)
    reports: list[dict] = []
    loaded: dict[str, list[dict]] = {}
    lock = threading.Lock()
    stop: list[BaseException] = []

    def run_table(items: list[Batch]) -> None:
        for b in items:
            if stop:
                return
            key = (b.table, b.ingested_date)
            if key in done:
                with lock:
                    reports.append(done[key])
                continue
            try:
                rep = try_ingest(spark, wh, b, hook)
            except StopLoad as signal:
                stop.append(signal)
                return
            if progress and rep["action"] != "failed":  # a resumed run tries failed loads again
                progress.record(rep)
            with lock:
                reports.append(rep)
                loaded.setdefault(b.ingested_date, []).append(rep)
                waiting[b.ingested_date] -= 1
                if not waiting[b.ingested_date]:
                    record_runs(wh, loaded.pop(b.ingested_date))

    with reading_ahead(spark, todo, max_parallel), ThreadPoolExecutor(max_workers=max(1, max_parallel)) as pool:
        list(pool.map(run_table, by_table.values()))
    for rest in loaded.values():
        record_runs(wh, rest)
    if stop:
        raise stop[0]
    reports.sort(key=lambda r: (r["ingested_date"], r["table_name"]))
    if raise_on_failure and any(r["action"] == "failed" for r in reports):
        raise LoadsFailedError(reports)
    return reports


def ingest_interval(
    spark: SparkSession,
    wh: Warehouse,
    objects: DataFrame,
    landing_root: str,
    interval: str,
    max_parallel: int = 4,
    raise_on_failure: bool = True,
) -> list[dict]:
    """Discover every dataset of one interval and load each; one report per dataset."""
    return ingest_batches(
        spark, wh, plan_batches(objects, landing_root, [interval]), max_parallel,
        raise_on_failure=raise_on_failure,
    )


def load_range(
    spark: SparkSession,
    wh: Warehouse,
    objects: DataFrame,
    landing_root: str,
    first: str | None = None,
    last: str | None = None,
    max_parallel: int = 4,
    progress: "Progress | None" = None,
    hook: Hook | None = None,
    raise_on_failure: bool = True,
) -> list[dict]:
    """Load every interval from ``first`` to ``last`` (inclusive) with equal results to
    loading them one by one in label order."""
    batches = [
        b for b in plan_batches(objects, landing_root)
        if (first is None or b.ingested_date >= first) and (last is None or b.ingested_date <= last)
    ]
    return ingest_batches(spark, wh, batches, max_parallel, hook, progress, raise_on_failure)


class Progress:
    """Loads of a run that ended well, kept as one small JSON file per (table, date).

    A run that stops part way restarts from here: finished batches are not loaded
    again and the interrupted one is reloaded whole (a partition overwrite, so its
    half-done attempt cannot leave extra rows).
    """

    def __init__(self, folder: str):
        self.folder = folder

    def _path(self, table: str, date: str) -> str:
        return fsutil.join(self.folder, f"{date}__{table.encode('utf-8').hex()}.json")

    def record(self, report: dict) -> None:
        fsutil.write_text(self._path(report["table_name"], report["ingested_date"]), json.dumps(report))

    def completed(self) -> dict[tuple[str, str], dict]:
        if not fsutil.exists(self.folder):
            return {}
        out = {}
        for name, _, is_dir in fsutil.list_dir(self.folder):
            if is_dir or not name.endswith(".json"):
                continue
            rep = json.loads(fsutil.read_text(fsutil.join(self.folder, name)))
            out[(rep["table_name"], rep["ingested_date"])] = rep
        return out


def run_table_job(
    spark: SparkSession,
    wh: Warehouse,
    table: str,
    landing_path: str,
    ingested_date: str,
    source_format: str,
) -> dict:
    """Load one table from job arguments; raises on failure (the caller exits non-zero).

    The format comes from the argument in any case and is checked before reading. The
    files are the candidates directly in ``landing_path``: names not starting with
    ``_`` or ``.``, not empty; sub-folders are not read. A missing path is an error, a
    folder without rows a skip. ``ingested_date`` is used as given.
    """
    if not table or not ingested_date:
        raise ValueError("table and ingested_date are required")
    if source_format is None or source_format.lower() not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(f"unsupported source format: {source_format}")
    entries = fsutil.list_dir(landing_path)
    files = sorted(
        fsutil.join(landing_path, name)
        for name, size, is_dir in entries
        if not is_dir and size > 0 and not name.startswith(("_", "."))
    )
    batch = Batch(table, ingested_date, source_format.lower(), files)
    wh.ensure_namespace(spark)
    return ingest_table(spark, wh, batch)


def stored_partitions(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """(table_name, ingested_date, row_count, column_names) for every stored partition."""
    parts = []
    for name in wh.tables(spark):
        df = tables.scan_table(spark, wh, name)
        cols = sorted(c for c in df.columns)
        parts.append(
            df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.col(PARTITION_COLUMN).alias("ingested_date"),
                "row_count",
                F.array(*[F.lit(c) for c in cols]).alias("column_names"),
            )
        )
    return tables.union_all(
        spark, parts, "table_name string, ingested_date string, row_count bigint, column_names array<string>"
    )
