"""Discovery over a listing of landed objects.

A listing is a DataFrame with one row per stored object: ``object_key`` (the full
key, ``landing/<interval>/<dataset>/<file>``), ``size_bytes`` and ``landed_at``.
Everything here is a plain DataFrame transformation of that listing, so it runs
distributed however many millions of objects the landing root holds; only the
per-batch results of ``batch_plan`` come back to the driver.

Rules:

* an *interval* is the second key segment when it is a valid ``YYYY-MM-DD`` date;
  keys outside ``landing/`` or under folders such as ``_staging`` are not intervals;
* a *dataset* is the third segment of a key with something after it;
* a *candidate* object sits directly in ``landing/<interval>/<dataset>/``, has a
  name starting with neither ``_`` nor ``.`` and is not empty;
* a candidate's *format* is its last name extension, lower-cased, after dropping one
  trailing compression suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# File name suffixes that name a compression codec rather than a format.
COMPRESSION_SUFFIXES = ["gz", "bz2", "zst", "lz4", "snappy", "deflate"]

# Hours after the start of an interval by which its files are expected to land.
LATE_AFTER_HOURS = 48

SUPPORTED_FORMATS = ("json", "csv", "parquet")


def valid_interval(label: Column) -> Column:
    """True when ``label`` is a real calendar date written as ``YYYY-MM-DD``."""
    parsed = F.try_to_timestamp(label, F.lit("yyyy-MM-dd"))
    return (
        label.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == label)
    )


def parse_keys(objects: DataFrame) -> DataFrame:
    """Add the parsed parts of each object key.

    Adds ``interval`` (second segment, null when not a valid date or the key is not
    under ``landing/``), ``dataset_name`` (third segment when something follows it),
    ``file_name``, ``depth`` (number of segments), ``is_candidate``, ``source_format``
    (format of a candidate) and ``reason`` (why a non-candidate is ignored).
    """
    seg = F.split(F.col("object_key"), "/", -1)
    depth = F.size(seg)
    second = F.when(depth >= 2, F.element_at(seg, 2))
    interval = F.when((F.element_at(seg, 1) == "landing") & valid_interval(second), second)
    third = F.when(depth >= 3, F.element_at(seg, 3))
    prefix_len = F.length(F.lit("landing/")) + F.length(second) + F.lit(1) + F.length(third) + F.lit(1)
    rest = F.when(depth >= 4, F.substring(F.col("object_key"), prefix_len + 1, 1 << 30))
    dataset = F.when(interval.isNotNull() & (F.length(rest) > 0), third)
    name = F.element_at(seg, -1)
    reason = (
        F.when(interval.isNull(), "bad_interval")
        .when(depth <= 3, "loose_file")
        .when(depth > 4, "nested")
        .when(name.startswith("_"), "marker")
        .when(name.startswith("."), "hidden")
        .when(F.col("size_bytes") <= 0, "empty")
    )
    return (
        objects.withColumn("interval", interval)
        .withColumn("dataset_name", dataset)
        .withColumn("file_name", name)
        .withColumn("depth", depth)
        .withColumn("reason", reason)
        .withColumn("is_candidate", F.col("reason").isNull())
        .withColumn("source_format", F.when(F.col("is_candidate"), file_format(F.col("file_name"))))
    )


def file_format(name: Column) -> Column:
    """Lower-cased last extension after dropping one compression suffix."""
    lowered = F.lower(name)
    codec = "|".join(COMPRESSION_SUFFIXES)
    stripped = F.regexp_replace(lowered, rf"\.({codec})$", "")
    return F.regexp_extract(stripped, r"\.([^.]*)$", 1)


def datasets(objects: DataFrame, interval: str | None = None) -> DataFrame:
    """Parsed objects that belong to a dataset of a valid interval."""
    parsed = parse_keys(objects).where(F.col("dataset_name").isNotNull())
    if interval is not None:
        parsed = parsed.where(F.col("interval") == F.lit(interval))
    return parsed


def discover_tables(objects: DataFrame, interval: str) -> DataFrame:
    """Distinct dataset names landed under one interval."""
    return (
        datasets(objects, interval)
        .select(F.lit(interval).alias("interval"), "dataset_name")
        .distinct()
    )


def _format_summary(parsed: DataFrame) -> DataFrame:
    """Per (interval, dataset): the agreed format and candidate counts."""
    cand = F.col("is_candidate")
    return parsed.groupBy("interval", "dataset_name").agg(
        F.min(F.when(cand, F.col("source_format"))).alias("_fmt_min"),
        F.max(F.when(cand, F.col("source_format"))).alias("_fmt_max"),
        F.count(F.when(cand, True)).alias("candidate_files"),
        F.count(F.when(~cand, True)).alias("ignored_files"),
        F.coalesce(F.sum(F.when(cand, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("candidate_bytes"),
        F.count(F.when(cand & is_late(), True)).alias("late_files"),
        F.min(F.when(cand, F.col("landed_at"))).alias("first_landed"),
        F.max(F.when(cand, F.col("landed_at"))).alias("last_landed"),
    ).withColumn(
        "source_format",
        F.when(F.col("_fmt_min") == F.col("_fmt_max"), F.col("_fmt_min"))
        .when(F.col("_fmt_min").isNotNull(), F.lit("mixed")),
    ).drop("_fmt_min", "_fmt_max")


def detect_format(objects: DataFrame, interval: str) -> DataFrame:
    """Format of each dataset of one interval: its one candidate format, 'mixed' or null."""
    return _format_summary(datasets(objects, interval)).select(
        "interval", "dataset_name", "source_format", "candidate_files", "ignored_files"
    )


def landing_manifest(objects: DataFrame, interval: str) -> DataFrame:
    """One load description per dataset of one interval. Never fails."""
    return detect_format(objects, interval).select(
        F.col("dataset_name").alias("table_name"),
        F.concat(F.lit("landing/"), F.col("interval"), F.lit("/"), F.col("dataset_name"), F.lit("/")).alias(
            "landing_path"
        ),
        F.col("interval").alias("ingested_date"),
        "source_format",
    )


def ignored_objects(objects: DataFrame) -> DataFrame:
    """Every object that no load reads, with the first reason that applies."""
    return parse_keys(objects).where(~F.col("is_candidate")).select("object_key", "size_bytes", "reason")


def cutoff(interval: Column) -> Column:
    """The moment an interval's files are due: its midnight UTC plus LATE_AFTER_HOURS."""
    start = F.timestamp_seconds(F.unix_date(F.to_date(interval, "yyyy-MM-dd")).cast("long") * 86_400)
    return start + F.make_dt_interval(F.lit(0), F.lit(LATE_AFTER_HOURS))


def is_late(landed_at: Column | None = None, interval: Column | None = None) -> Column:
    landed = F.col("landed_at") if landed_at is None else landed_at
    label = F.col("interval") if interval is None else interval
    return landed >= cutoff(label)


def late_objects(objects: DataFrame) -> DataFrame:
    """Candidate objects that landed at or after their interval's cut-off."""
    parsed = parse_keys(objects).where(F.col("is_candidate") & is_late())
    hours = (F.unix_micros(F.col("landed_at")) - F.unix_micros(cutoff(F.col("interval")))) / F.lit(3.6e9)
    return parsed.select(
        "object_key", "dataset_name", "interval", "landed_at", hours.cast("double").alias("hours_late")
    )


def landing_inventory(objects: DataFrame) -> DataFrame:
    """Per (interval, dataset): files, bytes, format, late files and landing times."""
    return _format_summary(datasets(objects)).select(
        "interval",
        "dataset_name",
        "source_format",
        "candidate_files",
        "candidate_bytes",
        "ignored_files",
        "late_files",
        "first_landed",
        "last_landed",
    )


def format_changes(objects: DataFrame) -> DataFrame:
    """Intervals where a dataset's format differs from its previous non-null format."""
    summary = _format_summary(datasets(objects)).where(F.col("source_format").isNotNull())
    w = Window.partitionBy("dataset_name").orderBy("interval")
    return (
        summary.withColumn("previous_format", F.lag("source_format").over(w))
        .where(F.col("previous_format").isNotNull() & (F.col("previous_format") != F.col("source_format")))
        .select("dataset_name", "interval", "previous_format", "source_format")
    )


def candidates(objects: DataFrame, interval: str | None = None) -> DataFrame:
    """Candidate objects (optionally of one interval) with their parsed parts."""
    return datasets(objects, interval).where(F.col("is_candidate"))


def batch_plan(objects: DataFrame, landing_root: str, intervals: list[str] | None = None) -> list[dict]:
    """Collect one load description per (interval, dataset), with its candidate files.

    Returns dicts with ``interval``, ``dataset_name``, ``source_format`` and ``files``
    (full paths under ``landing_root``, sorted). Only one row per batch reaches the
    driver, which is what a loader needs to hand file lists to Spark's readers.
    """
    parsed = datasets(objects)
    if intervals is not None:
        parsed = parsed.where(F.col("interval").isin(list(intervals)))
    summary = _format_summary(parsed)
    files = (
        parsed.where(F.col("is_candidate"))
        .groupBy("interval", "dataset_name")
        .agg(F.sort_array(F.collect_list("file_name")).alias("files"))
    )
    rows = (
        summary.join(files, ["interval", "dataset_name"], "left")
        .select("interval", "dataset_name", "source_format", "files")
        .collect()
    )
    # candidates lie directly in their dataset's folder, so only their names had to be sent
    root = landing_root.rstrip("/")
    plan = [
        {
            "interval": r["interval"],
            "dataset_name": r["dataset_name"],
            "source_format": r["source_format"],
            "files": [f"{root}/landing/{r['interval']}/{r['dataset_name']}/{name}" for name in r["files"] or []],
        }
        for r in rows
    ]
    plan.sort(key=lambda b: (b["interval"], b["dataset_name"].encode("utf-8")))
    return plan
