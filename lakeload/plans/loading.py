"""Jobs that load the landing history into raw tables and inspect or change them."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import (
    PARTITION_COLUMN,
    backfill_and_align,
    col,
    schema_changes,
    stamp_ingested_date,
)
from lakeload.operators import tables
from lakeload.operators.analytics import comparable
from lakeload.operators.export import export_csv as export_csv_files
from lakeload.operators.export import export_json as export_json_files
from lakeload.operators.ingest import (
    Progress,
    StopLoad,
    ingest_batches,
    ingest_table as ingest_one,
    load_range,
    plan_batches,
    reports_frame,
    run_table_job as run_job,
    stored_partitions,
)
from lakeload.operators.tables import Warehouse
from lakeload.plans.context import history, load_history, reruns, scratch_warehouse, staged
from lakeload.session import new_run_dir
from lakeload.sources import listing
from lakeload.sources.readers import read_batch, read_csv, read_json

USER_ACTIVITY_COLUMNS = {
    "user_id": "string", "action": "string", "event_time": "string", "session_id": "string",
    "device": "string", "page_url": "string", "duration_ms": "bigint", "user_agent": "string",
    "cart_value": "double", "geo": "struct<city:string,country:string>", "tags": "array<string>",
    "ingested_date": "string",
}
PRODUCT_CATALOG_COLUMNS = {
    "product_id": "string", "name": "string", "price": "double", "category": "string",
    "in_stock": "boolean", "weight_grams": "int", "attributes": "map<string,string>",
    "ingested_date": "string",
}
PRODUCT_REVIEWS_COLUMNS = {
    n: "string" for n in ["review_id", "product_id", "user_id", "rating", "reviewed_at", "title", "body",
                          "ingested_date"]
}
PARTNER_FEED_COLUMNS = {
    "sku": "string", "qty": "bigint", "unit_price": "double", "sent_at": "string", "note": "string",
    "ingested_date": "string",
}

# Table and date used by the single-partition jobs.
SCAN_PARTITION = ("user_activity", "2026-03-22")
TABLE_JOB = ("product_catalog", "2026-03-15", "PARQUET")


def project(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Named columns in order, typed nulls for any the table does not have."""
    present = {c for c in df.columns}
    return df.select(*[
        (col(n) if n in present else F.lit(None).cast(t)).alias(n) for n, t in columns.items()
    ])


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    h = history(spark, data_dir)
    if not h.wh.exists(spark, name):
        raise ValueError(f"table {name} was not created by the history load")
    return tables.scan_table(spark, h.wh, name)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "user_activity")


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_catalog")


def product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "product_reviews")


def load_history_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.user_activity after loading every interval in label order."""
    return project(user_activity(spark, data_dir), USER_ACTIVITY_COLUMNS)


def load_history_product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.product_catalog after loading every snapshot, JSON and Parquet alike."""
    return project(product_catalog(spark, data_dir), PRODUCT_CATALOG_COLUMNS)


def load_history_product_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.product_reviews after loading every CSV batch."""
    return project(product_reviews(spark, data_dir), PRODUCT_REVIEWS_COLUMNS)


def load_history_partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.partner_feed after loading every batch; the text-qty batch fails and stays absent."""
    return project(_table(spark, data_dir, "partner_feed"), PARTNER_FEED_COLUMNS)


def ingest_interval_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report of loading all intervals in label order with ``ingest_interval``."""
    return reports_frame(spark, history(spark, data_dir).reports)


def backfill_interval_range(spark: SparkSession, data_dir: str, first: str = "2026-03-01",
                            last: str = "2026-03-28") -> DataFrame:
    """Load a whole range in one job (one writer per table, tables concurrently)."""
    st = staged(spark, data_dir)
    wh = scratch_warehouse(spark, "range")
    reports = load_range(spark, wh, st.inputs.objects, st.root, first, last, raise_on_failure=False)
    return reports_frame(spark, reports)


def partition_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per stored partition of every raw table, read back from the tables."""
    h = history(spark, data_dir)
    return tables.partition_counts(spark, h.wh)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.product_catalog read whole: rows and late-column fill per date."""
    df = product_catalog(spark, data_dir)
    filled = [
        F.count(col(c)).alias(f"{c}_filled") for c in ["category", "in_stock", "weight_grams", "attributes"]
    ]
    return df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"), *filled)


def scan_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of raw.user_activity's 2026-03-22 partition (a pruned scan)."""
    h = history(spark, data_dir)
    df = tables.scan_partition(spark, h.wh, *SCAN_PARTITION)
    return project(df, {k: USER_ACTIVITY_COLUMNS[k] for k in
                        ["user_id", "action", "event_time", "session_id", "cart_value", "ingested_date"]})


def preview_table(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Up to ``n`` rows of raw.product_catalog, no order."""
    h = history(spark, data_dir)
    return project(tables.preview_table(spark, h.wh, "product_catalog", n), PRODUCT_CATALOG_COLUMNS)


def table_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final columns, order and types of every raw table."""
    h = history(spark, data_dir)
    rows = []
    for name in h.wh.tables(spark):
        for pos, cname, ctype in tables.column_type_rows(tables.scan_table(spark, h.wh, name).schema):
            rows.append((name, pos, cname, ctype))
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each column entered each table, and with which type, from the load reports."""
    h = history(spark, data_dir)
    rows = []
    for r in sorted(h.reports, key=lambda r: r["ingested_date"]):
        if r["action"] not in ("created", "overwritten") or not r["added_columns"]:
            continue
        schema = T.StructType.fromJson(json.loads(r["batch_schema"]))
        types = {f.name: f.dataType.simpleString() for f in schema.fields}
        for c in r["added_columns"]:
            rows.append((r["table_name"], c, r["ingested_date"], types.get(c), r["action"] == "created"))
    return spark.createDataFrame(
        rows, "table_name string, column_name string, first_date string, data_type string, by_creation boolean"
    )


def _batches(spark: SparkSession, data_dir: str, table: str | None = None, first: str | None = None,
             last: str | None = None):
    """The wanted batches; the file names of others never reach Spark's driver."""
    st = staged(spark, data_dir)
    objects = listing.datasets(st.inputs.objects)
    if table is not None:
        objects = objects.where(F.col("dataset_name") == table)
    if first is not None:
        objects = objects.where(F.col("interval") >= first)
    if last is not None:
        objects = objects.where(F.col("interval") <= last)
    return plan_batches(objects.select(*st.inputs.objects.columns), st.root)


def ingest_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """product_catalog's 2026-03-15 batch (its first Parquet one) loaded after the earlier ones."""
    table, date, _ = TABLE_JOB
    wh = scratch_warehouse(spark, "ingest-table")
    before = [b for b in _batches(spark, data_dir, table) if b.ingested_date < date]
    ingest_batches(spark, wh, before, raise_on_failure=False)
    batch = [b for b in _batches(spark, data_dir, table) if b.ingested_date == date]
    return reports_frame(spark, [ingest_one(spark, wh, batch[0])])


def run_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table job run with text arguments (format 'PARQUET') after the earlier intervals."""
    table, date, fmt = TABLE_JOB
    st = staged(spark, data_dir)
    wh = scratch_warehouse(spark, "table-job")
    before = [b for b in _batches(spark, data_dir, table) if b.ingested_date < date]
    ingest_batches(spark, wh, before, raise_on_failure=False)
    report = run_job(spark, wh, table, fsutil.join(st.root, f"landing/{date}/{table}/"), date, fmt)
    return reports_frame(spark, [report])


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.product_reviews created from its first batch (2026-03-08): storage facts."""
    wh = scratch_warehouse(spark, "create")
    batch = [b for b in _batches(spark, data_dir, "product_reviews") if b.ingested_date == "2026-03-08"][0]
    report = ingest_one(spark, wh, batch)
    props = tables.table_properties(spark, wh, "product_reviews")
    cols = tables.scan_table(spark, wh, "product_reviews").columns
    parts = spark.sql(f"SHOW PARTITIONS {wh.table('product_reviews')}").count()
    rows = [
        ("format", props.get("format", "").lower()),
        ("compression", props.get("compression", "")),
        ("partition_columns", PARTITION_COLUMN),
        ("partition_overwrite", props.get("partitionOverwriteMode", "")),
        ("partitions", str(parts)),
        ("row_count", str(report["row_count"])),
        ("columns", ",".join(cols)),
    ]
    return spark.createDataFrame(rows, "property string, value string")


def add_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.user_activity after 2026-03-01..07, widened for the 2026-03-08 batch without a write."""
    wh = scratch_warehouse(spark, "add-columns")
    ingest_batches(spark, wh, _batches(spark, data_dir, "user_activity", last="2026-03-07"),
                   raise_on_failure=False)
    nxt = _batches(spark, data_dir, "user_activity", first="2026-03-08", last="2026-03-08")[0]
    batch = stamp_ingested_date(read_batch(spark, nxt.files, nxt.source_format), nxt.ingested_date)
    table = tables.scan_table(spark, wh, "user_activity")
    new, _, conflicts, _ = schema_changes(batch.schema, table.schema)
    if conflicts:
        raise ValueError(f"type conflict: {conflicts}")
    tables.add_columns(spark, wh, "user_activity", new)
    spark.catalog.refreshTable(f"{wh.namespace}.user_activity")
    widened = tables.scan_table(spark, wh, "user_activity")
    counts = widened.agg(*[F.count(col(f.name)).alias(f"_c{i}") for i, f in enumerate(widened.schema.fields)])
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_c{i}").alias("non_null_values"))
        for i, f in enumerate(widened.schema.fields)
    ])
    return counts.select(F.explode(pairs).alias("_p")).select("_p.*")


def _conformed_first_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    h = history(spark, data_dir)
    first = _batches(spark, data_dir, "product_catalog", first="2026-03-01", last="2026-03-01")[0]
    batch = stamp_ingested_date(read_batch(spark, first.files, first.source_format), first.ingested_date)
    return backfill_and_align(batch, tables.scan_table(spark, h.wh, "product_catalog").schema)


def backfill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2026-03-01 catalog batch given every later table column as typed nulls."""
    return project(_conformed_first_catalog(spark, data_dir), PRODUCT_CATALOG_COLUMNS)


def align_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conformed batch's column positions, in the evolved table's order."""
    cols = _conformed_first_catalog(spark, data_dir).columns
    return spark.createDataFrame([(i + 1, c) for i, c in enumerate(cols)], "position int, column_name string")


def _date_summary(df: DataFrame) -> DataFrame:
    keys = [comparable(f.name, f.dataType).alias(f"_c{i}") for i, f in enumerate(df.schema.fields)]
    distinct = df.select(*keys).distinct().groupBy(F.col(f"_c{len(keys) - 1}").alias(PARTITION_COLUMN)).agg(
        F.count(F.lit(1)).alias("distinct_rows"))
    counts = df.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.join(distinct, PARTITION_COLUMN).select(PARTITION_COLUMN, "row_count", "distinct_rows")


def overwrite_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.user_activity after 2026-03-01..03 and then the 2026-03-02 batch written twice more."""
    wh = scratch_warehouse(spark, "overwrite")
    batches = _batches(spark, data_dir, "user_activity", last="2026-03-03")
    ingest_batches(spark, wh, batches, raise_on_failure=False)
    again = [b for b in batches if b.ingested_date == "2026-03-02"]
    ingest_batches(spark, wh, again, raise_on_failure=False)
    ingest_batches(spark, wh, again, raise_on_failure=False)
    return _date_summary(tables.scan_table(spark, wh, "user_activity"))


def compact_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw.user_activity's 2026-03-22 partition after rewriting it into one file."""
    h = history(spark, data_dir)
    table, date = SCAN_PARTITION
    df = tables.compact_partition(spark, h.wh, table, date)
    return project(df, {k: USER_ACTIVITY_COLUMNS[k] for k in
                        ["user_id", "action", "event_time", "session_id", "ingested_date"]})


def export_json(spark: SparkSession, data_dir: str, rows_per_file: int = 500) -> DataFrame:
    """raw.user_activity's 2026-03-22 partition exported as JSON lines and read back."""
    export = export_json_files
    h = history(spark, data_dir)
    table, date = SCAN_PARTITION
    root = fsutil.join(new_run_dir(spark, "export-json"), "landing")
    part = tables.scan_partition(spark, h.wh, table, date).drop(PARTITION_COLUMN)
    files = export(part, root, date, table, rows_per_file)
    if not files:
        return spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in EXPORT_JSON_COLUMNS.items()))
    return project(read_json(spark, files), EXPORT_JSON_COLUMNS)


EXPORT_JSON_COLUMNS = {
    "user_id": "string", "action": "string", "event_time": "string", "duration_ms": "bigint",
    "cart_value": "double", "geo": "struct<city:string,country:string>", "tags": "array<string>",
}


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partition of raw.product_reviews exported as CSV and each read back."""
    export = export_csv_files
    h = history(spark, data_dir)
    root = fsutil.join(new_run_dir(spark, "export-csv"), "landing")
    table = tables.scan_table(spark, h.wh, "product_reviews")
    parts = []
    for date, files in export(table, root, "product_reviews").items():
        parts.append(read_csv(spark, files).withColumn(PARTITION_COLUMN, F.lit(date)))
    cols = PRODUCT_REVIEWS_COLUMNS
    if not parts:
        return spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in cols.items()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return project(out, cols)


def reattach_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history's table folders registered again in an empty namespace, then read."""
    h = history(spark, data_dir)
    fresh = Warehouse(h.wh.root, scratch_warehouse(spark, "reattach").namespace)
    for name in h.wh.tables(spark):
        tables.reattach_table(spark, fresh, name, h.wh.path(name))
    return stored_partitions(spark, fresh)


def rerun_late_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each interval on time, then rerun those that later received files."""
    done = reruns(spark, data_dir)
    counts = {}
    for label, moment in (("first", done.between), ("final", None)):
        parts = []
        for name in done.wh.tables(spark):
            if moment is None:
                rows = tables.scan_table(spark, done.wh, name)
            elif (rows := tables.scan_table_as_of(spark, done.wh, name, moment, missing_ok=True)) is None:
                continue
            parts.append(rows.groupBy(PARTITION_COLUMN).count().select(F.lit(name).alias("name"), PARTITION_COLUMN, "count"))
        counts[label] = {(r[0], r[1]): r[2] for r in tables.union_all(spark, parts, "name string, date string, n bigint").collect()}
    late = {(r["dataset_name"], r["interval"]): r["late_files"]
            for r in listing.landing_inventory(staged(spark, data_dir).inputs.objects).collect()}
    again = {(b.table, b.ingested_date) for b in done.second}
    rows = [
        (*key, late.get(key, 0), key in again, counts["first"].get(key), counts["final"].get(key))
        for key in sorted({(b.table, b.ingested_date) for b in done.first} | again)
    ]
    return spark.createDataFrame(
        rows, "dataset_name string, interval string, late_files bigint, rerun boolean, "
              "rows_first bigint, rows_final bigint")


def resume_after_stop(spark: SparkSession, data_dir: str, stop_at: tuple[str, str, str] = (
        "widened", "user_activity", "2026-03-15")) -> DataFrame:
    """A history load stopped part way (after a schema change, before the write) and restarted."""
    st = staged(spark, data_dir)
    wh = scratch_warehouse(spark, "resume")
    progress = Progress(fsutil.join(wh.root, "_progress"))
    fired = []

    def stop(step: str, table: str, date: str) -> None:
        if (step, table, date) == stop_at and not fired:
            fired.append(True)
            raise StopLoad(f"stopped at {step} of {table} {date}")

    try:
        load_history(spark, wh, st, progress, hook=stop)
    except StopLoad:
        pass
    load_history(spark, wh, st, progress)
    return stored_partitions(spark, wh)
