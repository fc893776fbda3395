"""Jobs that land files from the tables and read them back with the batch readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import col, stamp_ingested_date
from lakeload.plans.context import load_inputs, staged
from lakeload.session import new_run_dir
from lakeload.sources import listing
from lakeload.sources.readers import (
    CORRUPT_COLUMN,
    is_corrupt_json_line,
    parse_with_declared_schema,
    read_batch,
    read_csv,
    read_json,
    read_parquet,
)

# An interval with JSON, CSV and Parquet batches that can all be read.
LANDING_INTERVAL = "2026-03-22"
# Batches the single-batch reader jobs read.
JSON_BATCH = ("user_activity", "2026-03-15")
CSV_BATCH = ("product_reviews", "2026-03-15")
PARQUET_BATCH = ("product_catalog", "2026-03-22")

# The partner feed's declared schema: what the third party promises to send.
PARTNER_FEED_SCHEMA = T.StructType(
    [
        T.StructField("sku", T.StringType()),
        T.StructField("qty", T.LongType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("sent_at", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)


def _select(df: DataFrame, names: list[str], types: dict[str, str]) -> DataFrame:
    """Named columns of a batch, typed nulls where the batch lacks one."""
    present = set(df.columns)
    return df.select(*[
        (col(n) if n in present else F.lit(None).cast(types[n])).alias(n) for n in names
    ])


def batch_files(spark: SparkSession, data_dir: str, dataset: str, interval: str) -> tuple[list[str], str | None]:
    st = staged(spark, data_dir)
    for b in listing.batch_plan(st.inputs.objects, st.root, [interval]):
        if b["dataset_name"] == dataset:
            return b["files"], b["source_format"]
    return [], None


def stage_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landing root from the tables; (object_key, records) per object."""
    return staged(spark, data_dir).report


def read_json_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-activity JSON batch of 2026-03-15, one schema inferred over its files."""
    files, _ = batch_files(spark, data_dir, *JSON_BATCH)
    df = read_json(spark, files)
    types = {"duration_ms": "bigint"}
    names = ["user_id", "action", "event_time", "session_id", "device", "page_url", "duration_ms", "user_agent"]
    return _select(df, names, {n: types.get(n, "string") for n in names})


def read_csv_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-reviews CSV batch of 2026-03-15, every column text."""
    files, _ = batch_files(spark, data_dir, *CSV_BATCH)
    df = read_csv(spark, files)
    names = ["review_id", "product_id", "user_id", "rating", "reviewed_at", "title", "body"]
    return _select(df, names, {n: "string" for n in names})


def read_parquet_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product-catalog Parquet batch of 2026-03-22, file schemas merged by name."""
    files, _ = batch_files(spark, data_dir, *PARQUET_BATCH)
    df = read_parquet(spark, files)
    types = {
        "product_id": "string", "name": "string", "price": "double", "category": "string",
        "in_stock": "boolean", "weight_grams": "int", "attributes": "map<string,string>",
    }
    return _select(df, list(types), types)


def read_landing(spark: SparkSession, data_dir: str, interval: str = LANDING_INTERVAL) -> DataFrame:
    """Every dataset of one interval read with its format's reader, summarised.

    Raises for 'mixed' or unsupported formats, naming the format and the dataset.
    """
    st = staged(spark, data_dir)
    rows = []
    for b in listing.batch_plan(st.inputs.objects, st.root, [interval]):
        try:
            df = read_batch(spark, b["files"], b["source_format"])
        except ValueError as error:
            raise ValueError(f"dataset {b['dataset_name']}: {error}") from error
        if df is None:
            rows.append((b["dataset_name"], b["source_format"], 0, []))
            continue
        names = sorted((c for c in df.columns if c != "ingested_date"), key=lambda n: n.encode("utf-8"))
        rows.append((b["dataset_name"], b["source_format"], df.count(), names))
    return spark.createDataFrame(
        rows, "dataset_name string, source_format string, row_count bigint, column_names array<string>"
    )


def stamp_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2026-03-15 user-activity batch stamped with its load date."""
    files, _ = batch_files(spark, data_dir, *JSON_BATCH)
    stamped = stamp_ingested_date(read_json(spark, files), JSON_BATCH[1])
    return _select(stamped, ["user_id", "action", "event_time", "ingested_date"],
                   {n: "string" for n in ["user_id", "action", "event_time", "ingested_date"]})


def read_with_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partner-feed batch read with the declared schema, no inference pass.

    All batches are read in one scan; each line's interval comes from its file's key.
    """
    st = staged(spark, data_dir)
    paths = [
        r["_path"]
        for r in listing.candidates(st.inputs.objects)
        .where(F.col("dataset_name") == "partner_feed")
        .select(F.concat(F.lit(st.root.rstrip("/") + "/"), F.col("object_key")).alias("_path"))
        .collect()
    ]
    out_schema = T.StructType([T.StructField("interval", T.StringType())] + PARTNER_FEED_SCHEMA.fields)
    if not paths:
        return spark.createDataFrame([], out_schema)
    lines = spark.read.text(paths).select(
        F.regexp_extract(F.col("_metadata.file_path"), r"/landing/([^/]+)/partner_feed/[^/]+$", 1).alias("interval"),
        "value",
    )
    return parse_with_declared_schema(lines, PARTNER_FEED_SCHEMA)


def corrupt_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed JSON lines that are not one JSON object, with where they came from."""
    inputs = load_inputs(spark, data_dir)
    json_objects = listing.candidates(inputs.objects).where(F.col("source_format") == "json").select(
        "object_id", "object_key", "dataset_name", "interval", "landed_at"
    )
    return (
        inputs.text.join(json_objects, "object_id")
        .where(is_corrupt_json_line(F.col("line")))
        .select("object_key", F.col("line_no").cast("int").alias("line_no"), "dataset_name", "interval", "line",
                "landed_at")
    )


def corrupt_records_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine corrupt JSON lines into their own table and return that table."""
    out = fsutil.join(new_run_dir(spark, "quarantine"), "corrupt_records")
    corrupt_lines(spark, data_dir).drop("landed_at").write.parquet(out)
    return spark.read.parquet(out)


# Expected-result SQL (DuckDB): corrupt lines are non-blank lines of candidate JSON objects
# that do not parse as one JSON object.
CORRUPT_LINES_SQL = r"""
WITH s AS (
  SELECT object_id, object_key, size_bytes, string_split(object_key, '/') AS seg FROM landing_objects
), cand AS (
  SELECT object_id, object_key, seg[2] AS interval, seg[3] AS dataset_name FROM s
  WHERE seg[1] = 'landing' AND len(seg) = 4
    AND regexp_full_match(seg[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND strftime(try_strptime(seg[2], '%Y-%m-%d'), '%Y-%m-%d') = seg[2]
    AND NOT starts_with(seg[4], '_') AND NOT starts_with(seg[4], '.') AND size_bytes > 0
    AND regexp_extract(regexp_replace(lower(seg[4]), '\.(gz|bz2|zst|lz4|snappy|deflate)$', ''),
                       '\.([^.]*)$', 1) = 'json'
)
SELECT c.object_key, CAST(t.line_no AS INTEGER) AS line_no, c.dataset_name, c.interval, t.line
FROM landing_text t JOIN cand c USING (object_id)
WHERE trim(t.line) <> '' AND NOT coalesce(json_type(TRY_CAST(t.line AS JSON)) = 'OBJECT', false)
"""
