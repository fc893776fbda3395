"""Shared inputs of the jobs: the landing tables, the staged root, the history load."""

from __future__ import annotations

import threading
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload import fsutil
from lakeload.operators import tables, versions
from lakeload.operators.ingest import Batch, Progress, ingest_batches, plan_batches
from lakeload.operators.tables import Warehouse
from lakeload.session import new_run_dir
from lakeload.sources import listing
from lakeload.sources.staging import stage_landing

INPUT_TABLES = ("landing_objects", "activity_records", "catalog_records", "landing_text")

_LOCK = threading.RLock()
_STAGED: dict[tuple[int, str], "Staged"] = {}
_HISTORY: dict[tuple[int, str], "History"] = {}
_RERUNS: dict[tuple[int, str], "Reruns"] = {}


@dataclass
class Inputs:
    objects: DataFrame
    activity: DataFrame
    catalog: DataFrame
    text: DataFrame


def load_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    base = data_dir.rstrip("/")
    return Inputs(*(spark.read.parquet(f"{base}/{name}.parquet") for name in INPUT_TABLES))


@dataclass
class Staged:
    """A landing root written from the tables of one data folder."""

    run_dir: str
    root: str
    report: DataFrame
    inputs: Inputs


def staged(spark: SparkSession, data_dir: str) -> Staged:
    """Stage the landing root of ``data_dir`` once per session and reuse it."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir)
    with _LOCK:
        if key not in _STAGED:
            inputs = load_inputs(spark, data_dir)
            run_dir = new_run_dir(spark, "stage")
            root = fsutil.join(run_dir, "root")
            report = stage_landing(inputs.objects, inputs.activity, inputs.catalog, inputs.text, root,
                                   report_path=fsutil.join(run_dir, "stage_report"))
            _STAGED[key] = Staged(run_dir, root, report, inputs)
        return _STAGED[key]


def scratch_warehouse(spark: SparkSession, label: str) -> Warehouse:
    """A fresh warehouse folder and namespace for one job's own tables."""
    run_dir = new_run_dir(spark, label)
    return Warehouse(fsutil.join(run_dir, "tables"), f"raw_{uuid.uuid4().hex[:10]}")


@dataclass
class History:
    """Raw tables after loading every interval of a staged root in label order."""

    staged: Staged
    wh: Warehouse
    reports: list[dict] = field(default_factory=list)


def history(spark: SparkSession, data_dir: str) -> History:
    """Run the whole history load of ``data_dir`` once per session and reuse it."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir)
    with _LOCK:
        if key not in _HISTORY:
            st = staged(spark, data_dir)
            wh = scratch_warehouse(spark, "history")
            progress = Progress(fsutil.join(wh.root, "_progress"))
            _HISTORY[key] = History(st, wh, load_history(spark, wh, st, progress))
        return _HISTORY[key]


def load_history(spark: SparkSession, wh: Warehouse, st: Staged, progress: Progress | None = None,
                 hook=None) -> list[dict]:
    """Load every interval of a staged root, each table's batches in label order.

    Tables do not wait for each other. Failed loads are reported, not raised, so the history
    goes on as a scheduler running each interval would.
    """
    return ingest_batches(spark, wh, plan_batches(st.inputs.objects, st.root), hook=hook, progress=progress,
                          raise_on_failure=False, whole_intervals=True)


@dataclass
class Reruns:
    """Tables after an on-time load of every interval and a second load of the late ones."""

    wh: Warehouse
    between: datetime
    first: list[Batch]
    second: list[Batch]


def load_twice(spark: SparkSession, data_dir: str) -> Reruns:
    """Load each interval from its on-time objects, then those with late objects again, from all."""
    st = staged(spark, data_dir)
    objects = st.inputs.objects
    wh = scratch_warehouse(spark, "rerun")
    parsed = listing.parse_keys(objects)
    on_time = parsed.where(F.col("interval").isNull() | ~listing.is_late()).select(*objects.columns)
    first = plan_batches(on_time, st.root)
    ingest_batches(spark, wh, first, raise_on_failure=False)
    between = versions.now()
    late = {r[0] for r in listing.late_objects(objects).select("interval").distinct().collect()}
    second = [b for b in plan_batches(objects, st.root) if b.ingested_date in late]
    ingest_batches(spark, wh, second, raise_on_failure=False)
    return Reruns(wh, between, first, second)


def reruns(spark: SparkSession, data_dir: str) -> Reruns:
    """``load_twice`` once per session and data folder."""
    key = (spark.sparkContext.applicationId, id(spark), data_dir)
    with _LOCK:
        if key not in _RERUNS:
            _RERUNS[key] = load_twice(spark, data_dir)
        return _RERUNS[key]


def branch(spark: SparkSession, source: Warehouse, label: str) -> Warehouse:
    """A warehouse of its own with all tables of another, without copying their rows."""
    wh = scratch_warehouse(spark, label)
    for name in source.tables(spark):
        tables.branch_table(spark, source, name, wh)
    return wh
