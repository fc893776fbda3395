"""Analytics over the raw tables: volumes, skew, profiles, catalog history.

Every function takes DataFrames (usually a raw table read through the catalog) and
returns a DataFrame; all work is grouped aggregation, joins and windows in Spark.
Aggregations combine map-side before the shuffle, so a hot key (such as a
load-test client sending a tenth of all events, or one load date) is reduced per
task before it is moved. Top-k per group ranks within hash buckets first, so no
single task has to sort every user of a date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.columns import PARTITION_COLUMN, col

# Buckets used to pre-rank a group's members before the final per-group ranking.
TOPK_BUCKETS = 64


def comparable(name: str, dt: T.DataType) -> Column:
    """A value that compares and hashes like the column, maps included.

    Maps have no equality in Spark; they become their entries sorted by key, so two
    maps with the same entries compare equal.
    """
    c = col(name)
    if isinstance(dt, T.MapType):
        return F.array_sort(F.map_entries(c))
    return c


def activity_by_action(activity: DataFrame) -> DataFrame:
    """Events and distinct non-null users per (load date, action), action as stored."""
    return activity.groupBy(PARTITION_COLUMN, "action").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("user_id").alias("users"),
    )


def date_totals(activity: DataFrame) -> DataFrame:
    return activity.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("_date_rows"))


def top_users_per_date(activity: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` heaviest non-null senders per date; ties by user id in byte order."""
    per_user = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy(PARTITION_COLUMN, "user_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    order = [F.col("events").desc(), F.col("user_id").asc()]
    bucketed = per_user.withColumn("_bucket", F.pmod(F.xxhash64("user_id"), F.lit(TOPK_BUCKETS)))
    local = bucketed.withColumn(
        "_r", F.row_number().over(Window.partitionBy(PARTITION_COLUMN, "_bucket").orderBy(*order))
    ).where(F.col("_r") <= k)
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy(PARTITION_COLUMN).orderBy(*order)))
    return (
        ranked.where(F.col("rank") <= k)
        .join(date_totals(activity), PARTITION_COLUMN)
        .select(
            PARTITION_COLUMN,
            F.col("rank").cast("int").alias("rank"),
            "user_id",
            "events",
            (F.col("events") / F.col("_date_rows")).cast("double").alias("share"),
        )
    )


def approx_daily_users(activity: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null users per date (relative sd ``rsd``)."""
    return activity.groupBy(PARTITION_COLUMN).agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate")
    )


def approx_heavy_senders(activity: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Users sending at least ``threshold`` of a date's rows (nulls count in the total).

    Per-user counts are combined map-side before the shuffle, so a hot sender costs
    one partial count per task; the counts reported are exact, which is within any
    approximation bound.
    """
    per_user = (
        activity.where(F.col("user_id").isNotNull())
        .groupBy(PARTITION_COLUMN, "user_id")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_user.join(date_totals(activity), PARTITION_COLUMN)
        .where(F.col("_n") >= F.lit(threshold) * F.col("_date_rows"))
        .select(
            PARTITION_COLUMN,
            "user_id",
            F.col("_n").cast("double").alias("events_estimate"),
            (F.col("_n") / F.col("_date_rows")).cast("double").alias("share_estimate"),
        )
    )


def approx_price_quantiles(catalog: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of non-null prices per snapshot date."""
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (
        catalog.where(F.col("price").isNotNull())
        .groupBy(PARTITION_COLUMN)
        .agg(q.alias("_q"))
        .select(
            PARTITION_COLUMN,
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def sample_rows(table: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``; repeatable by seed."""
    return table.sample(withReplacement=False, fraction=fraction, seed=seed)


def _data_columns(table: DataFrame) -> list[T.StructField]:
    return [f for f in table.schema.fields if f.name != PARTITION_COLUMN]


def duplicate_records(table: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct whole rows and repeats per load date (nulls equal nulls)."""
    fields = _data_columns(table)
    keys = [comparable(f.name, f.dataType).alias(f"_c{i}") for i, f in enumerate(fields)]
    grouped = table.select(F.col(PARTITION_COLUMN), *keys).groupBy(
        PARTITION_COLUMN, *[f"_c{i}" for i in range(len(fields))]
    ).agg(F.count(F.lit(1)).alias("_n"))
    return grouped.groupBy(PARTITION_COLUMN).agg(
        F.sum("_n").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        PARTITION_COLUMN,
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def column_null_profile(table: DataFrame, table_name: str) -> DataFrame:
    """Rows and nulls per (load date, column); one pass over the table."""
    fields = _data_columns(table)
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.count(F.when(col(f.name).isNull(), True)).alias(f"_n{i}") for i, f in enumerate(fields)
    ]
    per_date = table.groupBy(PARTITION_COLUMN).agg(*aggs)
    pairs = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
        for i, f in enumerate(fields)
    ])
    return per_date.select(
        F.lit(table_name).alias("table_name"), PARTITION_COLUMN, "rows", F.explode(pairs).alias("_p")
    ).select("table_name", PARTITION_COLUMN, "_p.column_name", "rows", "_p.nulls")


def approx_column_profile(table: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and nulls, approximate distinct non-null values, per column."""
    fields = _data_columns(table)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count(F.when(col(f.name).isNull(), True)).alias(f"_n{i}"))
        aggs.append(F.approx_count_distinct(comparable(f.name, f.dataType), rsd).alias(f"_d{i}"))
    totals = table.agg(*aggs)
    pairs = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f"_n{i}").alias("nulls"),
            F.col(f"_d{i}").cast("double").alias("distinct_estimate"),
        )
        for i, f in enumerate(fields)
    ])
    return totals.select(F.lit(table_name).alias("table_name"), "rows", F.explode(pairs).alias("_p")).select(
        "table_name", "_p.column_name", "rows", "_p.nulls", "_p.distinct_estimate"
    )


def product_lifecycle(catalog: DataFrame) -> DataFrame:
    """First and last listing, snapshots, listings and withdrawal per product id."""
    latest = catalog.agg(F.max(PARTITION_COLUMN).alias("_latest"))
    per_product = (
        catalog.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.min(PARTITION_COLUMN).alias("first_date"),
            F.max(PARTITION_COLUMN).alias("last_date"),
            F.countDistinct(PARTITION_COLUMN).alias("snapshots"),
            F.count(F.lit(1)).alias("listings"),
        )
    )
    # The table-wide latest date is one row; joining it on a constant keeps the plan a
    # broadcast of a single row rather than a cross product.
    return (
        per_product.withColumn("_k", F.lit(1))
        .join(F.broadcast(latest.withColumn("_k", F.lit(1))), "_k")
        .select(
            "product_id", "first_date", "last_date", "snapshots", "listings",
            (F.col("last_date") < F.col("_latest")).alias("withdrawn"),
        )
    )


def previous_dates(table: DataFrame) -> DataFrame:
    """(ingested_date, previous_date) for every stored date after the first."""
    dates = table.select(PARTITION_COLUMN).distinct()
    w = Window.orderBy(PARTITION_COLUMN)
    return dates.withColumn("previous_date", F.lag(PARTITION_COLUMN).over(w)).where(
        F.col("previous_date").isNotNull()
    )


def catalog_snapshot_changes(catalog: DataFrame) -> DataFrame:
    """Products added, removed or changed between consecutive stored snapshots.

    A product changed when its set of distinct (name, price, category, in_stock)
    tuples differs between the two dates (nulls equal nulls).
    """
    tuples = catalog.select(
        PARTITION_COLUMN, "product_id",
        F.struct("name", "price", "category", "in_stock").alias("_t"),
    ).distinct()
    sets = tuples.groupBy(PARTITION_COLUMN, "product_id").agg(F.sort_array(F.collect_list("_t")).alias("_set"))
    pairs = previous_dates(catalog)
    current = sets.join(pairs, PARTITION_COLUMN)
    earlier = sets.join(
        pairs.withColumnRenamed(PARTITION_COLUMN, "_next").withColumnRenamed("previous_date", PARTITION_COLUMN),
        PARTITION_COLUMN,
    ).select(
        F.col("_next").alias("_d"), F.col(PARTITION_COLUMN).alias("_p"),
        F.col("product_id").alias("_pid"), F.col("_set").alias("_prev_set"),
    )
    joined = current.join(
        earlier,
        (current[PARTITION_COLUMN] == earlier["_d"]) & current["product_id"].eqNullSafe(earlier["_pid"]),
        "full_outer",
    )
    change = (
        F.when(F.col("_prev_set").isNull(), "added")
        .when(F.col("_set").isNull(), "removed")
        .when(F.col("_set") != F.col("_prev_set"), "changed")
    )
    return joined.select(
        F.coalesce(F.col(PARTITION_COLUMN), F.col("_d")).alias("ingested_date"),
        F.coalesce(F.col("previous_date"), F.col("_p")).alias("previous_date"),
        F.coalesce(F.col("product_id"), F.col("_pid")).alias("product_id"),
        change.alias("change"),
    ).where(F.col("change").isNotNull())


def orphan_reviews(reviews: DataFrame, catalog: DataFrame) -> DataFrame:
    """Reviews whose product id is null or was not listed on or before the review's date."""
    first_listed = (
        catalog.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.min(PARTITION_COLUMN).alias("_first"))
    )
    reviews = reviews.select("review_id", "product_id", PARTITION_COLUMN)
    # rows without an id stay out of the join, which would send them all to one task
    unnamed = reviews.where(F.col("product_id").isNull())
    joined = reviews.where(F.col("product_id").isNotNull()).join(first_listed, "product_id", "left")
    unlisted = joined.where(F.col("_first").isNull() | (F.col("_first") > F.col(PARTITION_COLUMN)))
    return unlisted.select(*reviews.columns).unionByName(unnamed)


def rating_value(rating: Column) -> Column:
    """'1'..'5' for ratings that read as an integer 1 to 5, else 'missing' or 'invalid'."""
    text = F.regexp_replace(rating, r"^\s+|\s+$", "")
    as_double = F.when(text.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), text.try_cast("double"))
    whole = as_double.isNotNull() & (as_double == F.floor(as_double)) & (as_double >= 1) & (as_double <= 5)
    return (
        F.when(rating.isNull() | (text == ""), "missing")
        .when(whole, as_double.cast("int").cast("string"))
        .otherwise("invalid")
    )


def review_rating_counts(reviews: DataFrame) -> DataFrame:
    """Reviews per (product id, lenient rating value); null product id is its own group."""
    return reviews.groupBy("product_id", rating_value(F.col("rating")).alias("rating_value")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
