"""Jobs over the raw tables after the history load: volumes, skew, quality, history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.columns import PARTITION_COLUMN
from lakeload.operators import analytics, tables
from lakeload.plans.context import history, load_inputs
from lakeload.plans.loading import product_catalog, product_reviews, user_activity
from lakeload.sources import listing


def activity_by_action(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and distinct users per load date and action."""
    return analytics.activity_by_action(user_activity(spark, data_dir))


def top_users_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten heaviest senders per load date."""
    return analytics.top_users_per_date(user_activity(spark, data_dir), 10)


def approx_daily_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct users per load date."""
    return analytics.approx_daily_users(user_activity(spark, data_dir))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users sending at least 1% of a date's activity."""
    return analytics.approx_heavy_senders(user_activity(spark, data_dir), 0.01)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, p90 and p99 catalog price per snapshot."""
    return analytics.approx_price_quantiles(product_catalog(spark, data_dir))


def sample_rows(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A 1% Bernoulli sample of raw.user_activity."""
    df = analytics.sample_rows(user_activity(spark, data_dir), fraction, seed)
    return df.select("user_id", "action", "event_time", PARTITION_COLUMN)


def _each_table(spark: SparkSession, data_dir: str, fn) -> DataFrame:
    h = history(spark, data_dir)
    parts = [fn(tables.scan_table(spark, h.wh, name), name) for name in h.wh.tables(spark)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_records_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeated rows per table and load date."""
    return _each_table(spark, data_dir, analytics.duplicate_records)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and load date of every table."""
    return _each_table(spark, data_dir, analytics.column_null_profile)


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls and approximate distinct values per column of every table."""
    return _each_table(spark, data_dir, analytics.approx_column_profile)


def product_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last listing, snapshot count and withdrawal per product."""
    return analytics.product_lifecycle(product_catalog(spark, data_dir))


def catalog_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products added, removed and changed between consecutive snapshots."""
    return analytics.catalog_snapshot_changes(product_catalog(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews of products not listed by the review's load date."""
    return analytics.orphan_reviews(product_reviews(spark, data_dir), product_catalog(spark, data_dir))


def review_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per product and leniently read rating."""
    return analytics.review_rating_counts(product_reviews(spark, data_dir))


def landed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content rows landed per (dataset, interval) in candidate objects.

    Records of the record tables count one each; text lines count unless blank or a
    CSV header line.
    """
    inputs = load_inputs(spark, data_dir)
    cand = listing.candidates(inputs.objects).select("object_id", "dataset_name", "interval", "source_format")
    records = (
        inputs.activity.select("object_id").unionByName(inputs.catalog.select("object_id"))
        .join(cand, "object_id").groupBy("dataset_name", "interval").agg(F.count(F.lit(1)).alias("_n"))
    )
    text = (
        inputs.text.join(cand, "object_id")
        .where((F.trim("line") != "") & ~((F.col("source_format") == "csv") & (F.col("line_no") == 1)))
        .groupBy("dataset_name", "interval").agg(F.count(F.lit(1)).alias("_n"))
    )
    every = listing.datasets(inputs.objects).select("dataset_name", "interval").distinct()
    landed = records.unionByName(text).groupBy("dataset_name", "interval").agg(F.sum("_n").alias("_n"))
    return every.join(landed, ["dataset_name", "interval"], "left").select(
        "dataset_name", "interval", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("landed")
    )


def landed_vs_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records against stored rows per dataset and interval, with a status."""
    h = history(spark, data_dir)
    stored = tables.partition_counts(spark, h.wh).select(
        F.col("table_name").alias("dataset_name"), F.col("ingested_date").alias("interval"),
        F.col("row_count").alias("stored"),
    )
    joined = landed_counts(spark, data_dir).join(stored, ["dataset_name", "interval"], "left")
    status = (
        F.when(F.col("landed") == 0, "skipped")
        .when(F.col("stored").isNull(), "failed")
        .when(F.col("landed") == F.col("stored"), "match")
        .otherwise("mismatch")
    )
    return joined.select("dataset_name", "interval", "landed", "stored", status.alias("status"))


def dataset_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest stored load date against newest landed file, and dates that failed to load."""
    h = history(spark, data_dir)
    inputs = load_inputs(spark, data_dir)
    cand = listing.candidates(inputs.objects)
    landed = cand.groupBy("dataset_name").agg(
        F.max("interval").alias("last_landed_interval"), F.max("landed_at").alias("last_landed_at"))
    every = listing.datasets(inputs.objects).select("dataset_name").distinct()
    stored = tables.partition_counts(spark, h.wh).select(
        F.col("table_name").alias("dataset_name"), F.col("ingested_date").alias("interval"))
    last_loaded = stored.groupBy("dataset_name").agg(F.max("interval").alias("last_loaded"))
    with_rows = landed_counts(spark, data_dir).where(F.col("landed") > 0)
    failed = (
        with_rows.join(cand.select("dataset_name", "interval").distinct(), ["dataset_name", "interval"])
        .join(stored, ["dataset_name", "interval"], "left_anti")
        .groupBy("dataset_name").agg(F.count(F.lit(1)).alias("failed_dates"))
    )
    return (
        every.join(last_loaded, "dataset_name", "left")
        .join(landed, "dataset_name", "left")
        .join(failed, "dataset_name", "left")
        .select("dataset_name", "last_loaded", "last_landed_interval", "last_landed_at",
                F.coalesce(F.col("failed_dates"), F.lit(0)).cast("bigint").alias("failed_dates"))
    )


def load_volume_anomalies(spark: SparkSession, data_dir: str, threshold: float = 3.5) -> DataFrame:
    """Landed volume per dataset and interval against the dataset's robust norm.

    The norm is the median over the dataset's intervals and the spread its median
    absolute deviation (scaled to a standard deviation). A load is flagged when its
    robust z-score exceeds ``threshold`` in records or bytes, or when it landed
    nothing while the dataset normally lands rows.
    """
    inputs = load_inputs(spark, data_dir)
    cand = listing.candidates(inputs.objects)
    volume = landed_counts(spark, data_dir).join(
        cand.groupBy("dataset_name", "interval").agg(F.sum("size_bytes").alias("landed_bytes")),
        ["dataset_name", "interval"], "left",
    ).withColumn("landed_bytes", F.coalesce(F.col("landed_bytes"), F.lit(0)).cast("bigint"))
    med = volume.groupBy("dataset_name").agg(
        F.percentile_approx("landed", 0.5, 10000).alias("median_records"),
        F.percentile_approx("landed_bytes", 0.5, 10000).alias("median_bytes"),
    )
    dev = volume.join(med, "dataset_name").withColumn(
        "_dr", F.abs(F.col("landed") - F.col("median_records"))).withColumn(
        "_db", F.abs(F.col("landed_bytes") - F.col("median_bytes")))
    mad = dev.groupBy("dataset_name").agg(
        F.percentile_approx("_dr", 0.5, 10000).alias("_mad_r"),
        F.percentile_approx("_db", 0.5, 10000).alias("_mad_b"),
    )
    scale = F.lit(1.4826)

    def z(diff, spread):
        return F.when(spread > 0, diff / (scale * spread)).otherwise(F.when(diff > 0, F.lit(float("inf"))).otherwise(0.0))

    out = dev.join(mad, "dataset_name").select(
        "dataset_name", "interval", "landed", "landed_bytes",
        F.col("median_records").cast("double").alias("median_records"),
        F.col("median_bytes").cast("double").alias("median_bytes"),
        z(F.col("_dr"), F.col("_mad_r")).cast("double").alias("records_z"),
        z(F.col("_db"), F.col("_mad_b")).cast("double").alias("bytes_z"),
    )
    flagged = (F.col("records_z") > threshold) | (F.col("bytes_z") > threshold) | (
        (F.col("landed") == 0) & (F.col("median_records") > 0))
    return out.withColumn("is_anomaly", flagged).withColumnRenamed("landed", "landed_records")
