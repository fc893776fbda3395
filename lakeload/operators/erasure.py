"""Erase a user's rows from all raw tables, and keep them out of later loads.

A row belongs to a user when its ``user_id`` equals the id exactly, or when its corrupt
line (``_corrupt_record``) contains the id. The request is stored in the warehouse first;
every later load leaves such rows out, though the landed files still hold them. Then each
version of a partition that holds such rows is written again without them, and the old
files are deleted. Partitions without the user's rows keep their files.
"""

from __future__ import annotations

import hashlib
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import PARTITION_COLUMN, col, find
from lakeload.operators import tables, versions
from lakeload.operators.tables import Warehouse
from lakeload.sources.readers import CORRUPT_COLUMN

USER_COLUMN = "user_id"
REQUESTS_FOLDER = "_erased_users"

ERASURE_SCHEMA = "table_name string, ingested_date string, erased bigint, row_count bigint"


def erased_users(wh: Warehouse) -> list[str]:
    """Users whose erasure was asked for; one small file each."""
    folder = fsutil.join(wh.root, REQUESTS_FOLDER)
    if not fsutil.exists(folder):
        return []
    return sorted(json.loads(fsutil.read_text(fsutil.join(folder, name)))["user_id"]
                  for name, _, is_dir in fsutil.list_dir(folder) if not is_dir and name.endswith(".json"))


def belongs_to(schema: T.StructType, users: list[str]) -> Column:
    """Whether a row is one of the users'; never null."""
    found = [F.lit(False)]
    user = find(schema, USER_COLUMN)
    if user is not None:
        found.append(F.coalesce(col(user.name).cast("string").isin(users), F.lit(False)))
    if find(schema, CORRUPT_COLUMN) is not None:
        line = col(CORRUPT_COLUMN)
        ids = F.array(*map(F.lit, users)).cast("array<string>")
        found.append(line.isNotNull() & F.coalesce(F.exists(ids, lambda u: F.contains(line, u)), F.lit(False)))
    return reduce(lambda a, b: a | b, found)


def without_erased_users(df: DataFrame, wh: Warehouse) -> DataFrame:
    """A batch without the rows of users that must stay out."""
    users = erased_users(wh)
    return df.where(~belongs_to(df.schema, users)) if users else df


def erase_user(spark: SparkSession, wh: Warehouse, user_id: str) -> tuple[DataFrame, list[str]]:
    """Remove the user's rows from every table, replaced versions included.

    Returns (table_name, ingested_date, erased, row_count) for each partition stored
    before, and the folders that still hold such rows because an earlier run wrote them:
    no reader sees them any more, and the storage's own tools must delete them.
    Running it again removes what a stopped run has left.
    """
    name = f"{hashlib.sha256(user_id.encode()).hexdigest()}.json"
    fsutil.write_text(fsutil.join(wh.root, REQUESTS_FOLDER, name), json.dumps({"user_id": user_id}))
    rows, left = [], []
    for table in wh.tables(spark):
        counts, folders = _erase_from_table(spark, wh, table, user_id)
        rows += counts
        left += folders
    return spark.createDataFrame(rows, ERASURE_SCHEMA), left


def _erase_from_table(spark: SparkSession, wh: Warehouse, name: str, user_id: str) -> tuple[list, list[str]]:
    current = tables.scan_table(spark, wh, name)
    mine = belongs_to(current.schema, [user_id])
    counts = current.groupBy(PARTITION_COLUMN).agg(
        F.count(F.when(mine, True)).alias("erased"), F.count(F.when(~mine, True)).alias("row_count")).collect()
    path = wh.path(name)
    log = versions.read_log(path)
    gone = {folder for entry in log for folder in (*entry["moved"], *entry["expired"])}
    # versions written under different columns or types are read apart from each other
    by_schema: dict[str, set[str]] = {}
    dates: dict[str, str] = {}
    for entry in log:
        for date, folder in entry["partitions"].items():
            if folder is not None and folder not in gone and folder not in dates:
                dates[folder] = date
                by_schema.setdefault(json.dumps(entry["schema"]), set()).add(folder)
    moved: dict[str, str] = {}
    for text, folders in by_schema.items():
        schema = T.StructType.fromJson(json.loads(text))
        held = versions.read_folders(spark, schema, sorted(folders))
        hits = held.where(belongs_to(schema, [user_id])).select(PARTITION_COLUMN, versions.VERSION_COLUMN).distinct().collect()
        keys = {(r[0], r[1]) for r in hits}
        holding = {f: dates[f] for f in sorted(folders) if (dates[f], f.rsplit("=", 1)[1]) in keys}
        if holding:
            rest = versions.read_folders(spark, schema, list(holding)).where(~belongs_to(schema, [user_id]))
            moved |= versions.rewrite_versions(rest, path, holding)
    if moved:
        now = versions.snapshot(path).folders
        tables.switch_partitions(spark, wh, name, {d: moved[f] for d, f in now.items() if f in moved}, moved)
    spare = [folder for entry in versions.read_log(path) for folder in entry["moved"] if fsutil.exists(folder)]
    return [(name, *r) for r in counts], versions.drop_folders(spare)
