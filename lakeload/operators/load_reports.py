"""The reports of every load ever run, kept beside the tables.

Each run of an interval adds one file of JSON lines, ``<warehouse>/_load_reports/<interval>/<run>.json``.
Runs of an interval are numbered from 1. Files are never changed, so the reports of failed
loads and of runs that changed nothing stay, and they outlast the session.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload import fsutil
from lakeload.operators.tables import Warehouse

FOLDER = "_load_reports"

REPORT_COLUMNS = (
    "run_no bigint, table_name string, ingested_date string, source_format string, action string, "
    "added_columns array<string>, backfilled_columns array<string>, row_count bigint, "
    "finished_at timestamp, reason string"
)


def record_runs(wh: Warehouse, reports: list[dict]) -> None:
    """Add the reports of one run, as the next run of each interval that it loaded."""
    intervals: dict[str, list[dict]] = {}
    for report in reports:
        intervals.setdefault(report["ingested_date"], []).append(report)
    for interval, some in intervals.items():
        folder = fsutil.join(wh.root, FOLDER, interval.replace("/", "%2F"))
        run = 1 + (len(fsutil.list_dir(folder)) if fsutil.exists(folder) else 0)
        lines = []
        for report in sorted(some, key=lambda r: r["table_name"]):
            kept = {k: report[k] for k in ("table_name", "ingested_date", "source_format", "action", "added_columns",
                                           "backfilled_columns", "row_count", "finished_at")}
            reason = report["error"].split(":", 1)[0] if report["error"] else None
            lines.append(json.dumps({"run_no": run, **kept, "reason": reason}) + "\n")
        fsutil.write_text(fsutil.join(folder, f"{run:06d}.json"), "".join(lines))


def load_reports(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """All reports of all runs; ``reason`` says why a load failed."""
    folder = fsutil.join(wh.root, FOLDER)
    if not fsutil.exists(folder):
        return spark.createDataFrame([], REPORT_COLUMNS)
    return spark.read.schema(REPORT_COLUMNS).option("recursiveFileLookup", True).json(folder)


def failed_loads(spark: SparkSession, wh: Warehouse) -> list[tuple[str, str, str]]:
    """(interval, dataset, reason) of each load whose last run failed, in label order."""
    last = Window.partitionBy("ingested_date", "table_name").orderBy(F.desc("run_no"))
    latest = load_reports(spark, wh).withColumn("_n", F.row_number().over(last)).where("_n = 1 AND action = 'failed'")
    return sorted(tuple(r) for r in latest.select("ingested_date", "table_name", "reason").collect())


def copy_reports(source: Warehouse, wh: Warehouse) -> None:
    """Start a warehouse's reports with those of another."""
    top = fsutil.join(source.root, FOLDER)
    for interval, _, _ in fsutil.list_dir(top) if fsutil.exists(top) else []:
        for name, _, _ in fsutil.list_dir(fsutil.join(top, interval)):
            text = fsutil.read_text(fsutil.join(top, interval, name))
            fsutil.write_text(fsutil.join(wh.root, FOLDER, interval, name), text)
