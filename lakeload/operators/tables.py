"""Raw tables: Spark catalog tables stored as Snappy Parquet, partitioned by load date.

A ``Warehouse`` names where table folders live and the namespace they are
registered in. A partition is replaced by writing a new version of it and then setting
its location in the catalog (see ``lakeload.operators.versions``), so readers and
stopped writes never meet a half-replaced partition, and replaced rows stay readable by
moment. Tables also keep the option ``partitionOverwriteMode=dynamic``, so that a user's
own ``INSERT OVERWRITE`` replaces only the dates it writes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import PARTITION_COLUMN, backfill_and_align, col
from lakeload.functions.types import ddl_type, quote
from lakeload.operators import versions
from lakeload.session import reader_session

SCHEMA_FILE = "_lakeload_schema.json"

#: Table property that keeps the dataset's name as its folder spells it.
DATASET_PROPERTY = "lakeload.dataset"


class NameClashError(ValueError):
    """Two datasets whose names differ only in case would share one table."""


@dataclass(frozen=True)
class Warehouse:
    """Where raw tables live: a root folder and a catalog namespace."""

    root: str
    namespace: str = "raw"

    def table(self, name: str) -> str:
        """The table's name in the catalog.

        Spark's catalog takes lower-case letters, digits and ``_`` only; any other
        character of a dataset's name is written as its code.
        """
        known = re.sub(r"[^a-z0-9_]", lambda m: f"_x{ord(m[0]):x}_", name.lower())
        return f"{quote(self.namespace)}.{quote(known)}"

    def path(self, name: str) -> str:
        return fsutil.join(self.root, name)

    def ensure_namespace(self, spark: SparkSession) -> None:
        location = fsutil.join(self.root, "_namespace")
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote(self.namespace)} LOCATION '{location}'")

    def exists(self, spark: SparkSession, name: str) -> bool:
        return spark.catalog.tableExists(self.table(name))

    def tables(self, spark: SparkSession) -> list[str]:
        """Names of all datasets with a table, as their folders spell them."""
        if not spark.catalog.databaseExists(self.namespace):
            return []
        return sorted(self.dataset(spark, t.name) for t in spark.catalog.listTables(self.namespace))

    def dataset(self, spark: SparkSession, name: str) -> str:
        """The dataset that the table of ``name`` holds."""
        # a filter would start a Spark job, for every load
        kept = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {self.table(name)}").collect()}
        return kept.get(DATASET_PROPERTY, name)

    def check_name(self, spark: SparkSession, name: str) -> None:
        """Refuse a dataset whose table belongs to another one, such as ``Orders`` beside ``orders``."""
        if self.exists(spark, name) and (owner := self.dataset(spark, name)) != name:
            raise NameClashError(f"dataset {name!r} has the table name of dataset {owner!r}, which is stored already")


def refresh(spark: SparkSession, wh: Warehouse, name: str) -> None:
    """Drop cached file listings of a changed table in this session and its reader session.

    Batches are read in a child session (see ``lakeload.session.reader_session``), and a
    write refreshes only the session it ran in.
    """
    for session in (spark, reader_session(spark)):
        session.catalog.refreshTable(wh.table(name))


def _save_schema(wh: Warehouse, spark: SparkSession, name: str) -> None:
    """Keep the table's column list beside its files, so the folder can be re-registered."""
    schema = spark.table(wh.table(name)).schema
    fsutil.write_text(fsutil.join(wh.path(name), SCHEMA_FILE), schema.json())


def define_table(spark: SparkSession, wh: Warehouse, name: str, schema: T.StructType,
                 folders: dict[str, str], catalog_name: str | None = None) -> None:
    """Register a table with its columns, options and the folder of each partition."""
    wh.ensure_namespace(spark)
    table = catalog_name or wh.table(name)
    columns = ", ".join(f"{quote(f.name)} {ddl_type(f.dataType)}" for f in schema.fields)
    owner = name.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {table} ({columns}) USING parquet "
        f"PARTITIONED BY ({quote(PARTITION_COLUMN)}) LOCATION '{wh.path(name)}' "
        "OPTIONS ('compression' 'snappy', 'partitionOverwriteMode' 'dynamic') "
        f"TBLPROPERTIES ('{DATASET_PROPERTY}' '{owner}')"
    )
    if folders:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
            f"{_partition(date)} LOCATION '{folder}'" for date, folder in sorted(folders.items())))


def _partition(date: str) -> str:
    text = date.replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION ({quote(PARTITION_COLUMN)} = '{text}')"


def create_table(spark: SparkSession, wh: Warehouse, name: str, df: DataFrame, ingested_date: str) -> None:
    """Create ``name`` from its first stamped batch; refuse when it already exists."""
    wh.ensure_namespace(spark)
    if wh.exists(spark, name):
        raise ValueError(f"table {wh.namespace}.{name} already exists")
    columns = [f for f in df.schema.fields if f.name != PARTITION_COLUMN]
    schema = T.StructType(columns + [T.StructField(PARTITION_COLUMN, T.StringType())])
    folder = versions.write_version(df, wh.path(name), ingested_date)
    define_table(spark, wh, name, schema, {ingested_date: folder})
    versions.note_switch(wh.path(name), schema, {ingested_date: folder})
    refresh(spark, wh, name)
    _save_schema(wh, spark, name)


def table_properties(spark: SparkSession, wh: Warehouse, name: str) -> dict[str, str]:
    """Storage facts of a table: format, options and partitioning."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {wh.table(name)}").collect()
    info = {r["col_name"]: r["data_type"] for r in rows}
    storage = info.get("Storage Properties", "") or ""
    options = {}
    for part in storage.strip("[]").split(", "):
        if "=" in part:
            k, v = part.split("=", 1)
            options[k] = v
    return {"format": info.get("Provider", ""), **options}


def add_columns(spark: SparkSession, wh: Warehouse, name: str, fields: list[T.StructField]) -> None:
    """Add columns in one schema change; stored files are not rewritten."""
    if not fields:
        return
    spec = ", ".join(f"{quote(f.name)} {ddl_type(f.dataType)}" for f in fields)
    spark.sql(f"ALTER TABLE {wh.table(name)} ADD COLUMNS ({spec})")
    refresh(spark, wh, name)
    _save_schema(wh, spark, name)


def overwrite_partition(spark: SparkSession, wh: Warehouse, name: str, df: DataFrame, ingested_date: str,
                        before_switch: Callable[[], None] = lambda: None) -> None:
    """Replace one date's rows by ``df`` (already in table order); all other dates stay as they are.

    The new files are complete before the partition's location is switched to them, so a
    write that fails or stops leaves the old rows in place. ``before_switch`` is called
    between the two.
    """
    folder = versions.write_version(df, wh.path(name), ingested_date)
    before_switch()
    switch_partitions(spark, wh, name, {ingested_date: folder})


def switch_partitions(spark: SparkSession, wh: Warehouse, name: str, folders: dict[str, str | None],
                      moved: dict[str, str] | None = None) -> datetime:
    """Point partitions to other folders, each in one step; a null folder drops the partition."""
    table = wh.table(name)
    for date, folder in sorted(folders.items()):
        if folder is None:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {_partition(date)}")
        else:
            spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {_partition(date)} LOCATION '{folder}'")
            spark.sql(f"ALTER TABLE {table} {_partition(date)} SET LOCATION '{folder}'")
    moment = versions.note_switch(wh.path(name), spark.table(table).schema, folders, moved)
    refresh(spark, wh, name)
    return moment


def scan_table_as_of(spark: SparkSession, wh: Warehouse, name: str, moment: datetime,
                     missing_ok: bool = False) -> DataFrame | None:
    """The rows and columns that the table had at ``moment``; later loads leave no trace.

    Raises ``ValueError`` when the table did not exist yet (None with ``missing_ok``), or
    when rows of that moment have left storage.
    """
    then = versions.snapshot(wh.path(name), moment)
    if then is None and missing_ok:
        return None
    if then is None:
        raise ValueError(f"table {wh.namespace}.{name} did not exist at {moment}")
    return versions.read_folders(spark, then.schema, list(then.folders.values())).drop(versions.VERSION_COLUMN)


def scan_table(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """All partitions under the current schema; older rows read null in later columns."""
    return spark.table(wh.table(name))


def scan_partition(spark: SparkSession, wh: Warehouse, name: str, ingested_date: str) -> DataFrame:
    """Rows of one load date; the filter prunes to that partition's folder."""
    return scan_table(spark, wh, name).where(F.col(PARTITION_COLUMN) == F.lit(ingested_date))


def partition_count(spark: SparkSession, wh: Warehouse, name: str, ingested_date: str) -> int:
    """Rows stored in one partition, read back from the table."""
    return scan_partition(spark, wh, name, ingested_date).count()


def partition_counts(spark: SparkSession, wh: Warehouse, names: list[str] | None = None) -> DataFrame:
    """(table_name, ingested_date, row_count) over every stored partition."""
    names = wh.tables(spark) if names is None else names
    parts = [
        scan_table(spark, wh, n).groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(n).alias("table_name"), F.col(PARTITION_COLUMN).alias("ingested_date"), "row_count")
        for n in names
    ]
    return _union(spark, parts, "table_name string, ingested_date string, row_count bigint")


def preview_table(spark: SparkSession, wh: Warehouse, name: str, n: int = 10) -> DataFrame:
    """A few rows with no order; the scan stops early."""
    return scan_table(spark, wh, name).limit(n)


def compact_partition(
    spark: SparkSession, wh: Warehouse, name: str, ingested_date: str
) -> DataFrame:
    """Rewrite one date's files into few large ones without changing its rows.

    Spark balances the files by size (``spark.sql.adaptive.advisoryPartitionSizeInBytes``),
    so a date of any size is rewritten by as many tasks as it needs. Readers see the old or
    the new files, never both, and other dates are untouched.
    """
    rows = scan_partition(spark, wh, name, ingested_date)
    overwrite_partition(spark, wh, name, rows.hint("rebalance"), ingested_date)
    return scan_partition(spark, wh, name, ingested_date)


def partition_files(spark: SparkSession, wh: Warehouse, name: str, ingested_date: str) -> int:
    """Number of data files in one partition."""
    return len(scan_partition(spark, wh, name, ingested_date).inputFiles())


def reattach_table(spark: SparkSession, wh: Warehouse, name: str, folder: str | None = None) -> None:
    """Register an existing table folder in ``wh``'s namespace with its options and partitions.

    The table's log names its columns and the current folder of each partition. A folder
    without a log gets its columns from the schema file kept beside the data (or, failing
    that, from the merged Parquet footers) and its partitions from the folder names.
    ``ingested_date`` is declared as text so it never turns into a date.
    """
    location = folder or wh.path(name)
    here = Warehouse(location.rstrip("/").rsplit("/", 1)[0], wh.namespace)
    current = versions.snapshot(location)
    saved = fsutil.read_text(fsutil.join(location, SCHEMA_FILE))
    if saved is not None:
        schema = T.StructType.fromJson(json.loads(saved))
    elif current is not None:
        schema = current.schema
    else:
        data = spark.read.option("mergeSchema", True).parquet(location).schema
        schema = T.StructType(
            [f for f in data.fields if f.name != PARTITION_COLUMN]
            + [T.StructField(PARTITION_COLUMN, T.StringType())]
        )
    wh.ensure_namespace(spark)
    define_table(spark, here, name, schema, current.folders if current else {})
    if current is None:
        spark.catalog.recoverPartitions(wh.table(name))
    refresh(spark, wh, name)


def branch_table(spark: SparkSession, source: Warehouse, name: str, wh: Warehouse) -> None:
    """Register in ``wh`` a table with the present and past rows of another, without copying them.

    Later writes to either table leave the other as it is. Rows that are deleted from the
    source's storage are gone from the branch too.
    """
    current = versions.snapshot(source.path(name))
    define_table(spark, wh, name, scan_table(spark, source, name).schema, current.folders)
    versions.copy_log(source.path(name), wh.path(name))
    refresh(spark, wh, name)
    _save_schema(wh, spark, name)


def restore_table(spark: SparkSession, wh: Warehouse, name: str, moment: datetime) -> None:
    """Give a table the rows it held at ``moment``; what this replaces stays readable by moment.

    Partitions are pointed back to their former files. Only a column whose type has changed
    since makes them be written again. Columns added since stay and read null; a table that
    did not exist yet keeps none of its partitions.
    """
    path = wh.path(name)
    now, then = versions.snapshot(path), versions.snapshot(path, moment)
    folders: dict[str, str | None] = {date: None for date in now.folders}
    if then is not None:
        schema = scan_table(spark, wh, name).schema
        types = {f.name: f.dataType for f in schema.fields}
        changed = {d: f for d, f in then.folders.items() if now.folders.get(d) != f}
        if changed and any(types[f.name] != f.dataType for f in then.schema.fields):
            rows = versions.read_folders(spark, then.schema, list(changed.values()))
            changed = versions.write_versions(backfill_and_align(rows, schema), path, sorted(changed))
        folders |= then.folders | changed
    folders = {date: folder for date, folder in folders.items() if now.folders.get(date) != folder}
    if folders:
        switch_partitions(spark, wh, name, folders)


def retype_table(spark: SparkSession, wh: Warehouse, name: str, schema: T.StructType,
                 replaced: dict[str, str]) -> None:
    """Give a table the columns and types of ``schema`` and carry all stored values over.

    ``replaced`` names dates whose new versions are written already. All other partitions
    are rewritten before anything changes for readers; then a table with the new types
    takes the old one's name. Earlier moments stay readable with their own types.
    """
    old = scan_table(spark, wh, name)
    dates = sorted({r[0] for r in old.select(PARTITION_COLUMN).distinct().collect()} - set(replaced))
    rest = old.where(F.col(PARTITION_COLUMN).isin(dates))
    folders = replaced | (versions.write_versions(backfill_and_align(rest, schema), wh.path(name), dates) if dates else {})
    table = wh.table(name)
    fresh, spare = (f"{table[:-1]}__{word}`" for word in ("retyped", "replaced"))
    for unfinished in (fresh, spare):
        spark.sql(f"DROP TABLE IF EXISTS {unfinished}")
    define_table(spark, wh, name, schema, folders, fresh)
    spark.sql(f"ALTER TABLE {table} RENAME TO {spare}")
    spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    spark.sql(f"DROP TABLE {spare}")
    versions.note_switch(wh.path(name), schema, folders)
    refresh(spark, wh, name)
    _save_schema(wh, spark, name)


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


union_all = _union


def column_type_rows(schema: T.StructType) -> list[tuple[int, str, str]]:
    """(position, name, type string) for each column, 1-based."""
    return [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(schema.fields)]
