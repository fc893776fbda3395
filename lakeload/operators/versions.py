"""Versions of partitions: replaced rows stay readable by the moment they were current.

Every write of a partition goes to a new folder,
``<table>/ingested_date=<date>/_lakeload_version=<id>/``. When all its files are there, the
catalog's location of the partition is set to that folder, in one step: a reader sees
all of the old rows or all of the new ones, and a write that stops half way changes
nothing. Each such switch is then noted in a file of the table's log, ``<table>/_log/``:

``moment``      when the switch was made (UTC, always increasing)
``schema``      the table's columns at that moment
``partitions``  the folder that each changed partition has from then on; null if dropped
``moved``       folders of earlier switches whose rows are now in another folder
``expired``     folders of earlier switches whose rows have left storage

A table has one writer at a time. The log holds one small file for each load and is read
by Spark's driver; rows never pass through it.
"""

from __future__ import annotations

import json
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import PARTITION_COLUMN, col

VERSION_COLUMN = "_lakeload_version"
LOG_FOLDER = "_log"

#: Version folders that this process has written. Only these are ever deleted.
_WRITTEN: set[str] = set()


class RowsGoneError(ValueError):
    """The rows of the asked moment have left storage."""


@dataclass
class Snapshot:
    """The columns of a table and the folder of each partition at one moment."""

    schema: T.StructType
    folders: dict[str, str]


def now() -> datetime:
    return datetime.now(UTC)


def version_folder(table_path: str, date: str, version: str) -> str:
    """Where a version of a partition lies; labels are written as Spark writes partition values."""
    label = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", date)
    return fsutil.join(table_path, f"{PARTITION_COLUMN}={label}", f"{VERSION_COLUMN}={version}")


def write_version(df: DataFrame, table_path: str, date: str) -> str:
    """Write one partition's rows to a new folder that no reader sees yet; returns the folder."""
    folder = version_folder(table_path, date, uuid.uuid4().hex)
    df.drop(PARTITION_COLUMN).write.option("compression", "snappy").parquet(folder)
    _WRITTEN.add(folder)
    return folder


def write_versions(df: DataFrame, table_path: str, dates: list[str]) -> dict[str, str]:
    """Write new versions of many partitions in one job; returns the folder of each date."""
    version = uuid.uuid4().hex
    folders = {date: version_folder(table_path, date, version) for date in dates}
    _write_folders(df.withColumn(VERSION_COLUMN, F.lit(version)), table_path, list(folders.values()))
    return folders


def rewrite_versions(df: DataFrame, table_path: str, folders: dict[str, str]) -> dict[str, str]:
    """Write rows of ``read_folders`` again, in one job, each version to a new folder of its own.

    ``folders`` gives the date of each old folder; returns the new folder of each.
    """
    mark = uuid.uuid4().hex[:8]
    new = {old: version_folder(table_path, date, old.rsplit("=", 1)[1] + mark) for old, date in folders.items()}
    _write_folders(df.withColumn(VERSION_COLUMN, F.concat(VERSION_COLUMN, F.lit(mark))), table_path, list(new.values()))
    return new


def _write_folders(rows: DataFrame, table_path: str, folders: list[str]) -> None:
    """Write rows by date and version; an expected folder without rows gets an empty file."""
    rows.write.mode("append").option("compression", "snappy").partitionBy(PARTITION_COLUMN, VERSION_COLUMN).parquet(table_path)
    for folder in folders:
        if not fsutil.exists(folder):
            rows.drop(PARTITION_COLUMN, VERSION_COLUMN).limit(0).write.parquet(folder)
    _WRITTEN.update(folders)


def read_log(table_path: str) -> list[dict]:
    """All switches of a table, oldest first."""
    folder = fsutil.join(table_path, LOG_FOLDER)
    if not fsutil.exists(folder):
        return []
    names = sorted(name for name, _, is_dir in fsutil.list_dir(folder) if not is_dir and name.endswith(".json"))
    with ThreadPoolExecutor(16) as pool:
        return [json.loads(text) for text in pool.map(lambda n: fsutil.read_text(fsutil.join(folder, n)), names)]


def copy_log(source_path: str, table_path: str) -> None:
    """Start a table's log with all entries of another table."""
    for number, entry in enumerate(read_log(source_path)):
        fsutil.write_text(fsutil.join(table_path, LOG_FOLDER, f"{number:010d}.json"), json.dumps(entry))


def note_switch(table_path: str, schema: T.StructType, partitions: dict[str, str | None],
                moved: dict[str, str] | None = None, expired: list[str] | None = None) -> datetime:
    """Add one entry to the table's log and return its moment."""
    folder = fsutil.join(table_path, LOG_FOLDER)
    names = [n for n, _, _ in fsutil.list_dir(folder) if n.endswith(".json")] if fsutil.exists(folder) else []
    moment = now()
    if names:
        last = json.loads(fsutil.read_text(fsutil.join(folder, max(names))))
        moment = max(moment, datetime.fromisoformat(last["moment"]) + timedelta(microseconds=1))
    entry = {
        "moment": moment.isoformat(), "schema": schema.jsonValue(), "partitions": partitions,
        "moved": moved or {}, "expired": expired or [],
    }
    fsutil.write_text(fsutil.join(folder, f"{len(names):010d}.json"), json.dumps(entry))
    return moment


def snapshot(table_path: str, moment: datetime | None = None) -> Snapshot | None:
    """The table as it stood at ``moment`` (now when None); None when it did not exist yet.

    Raises ``RowsGoneError`` when rows of that moment have left storage.
    """
    log = read_log(table_path)
    past = [e for e in log if moment is None or datetime.fromisoformat(e["moment"]) <= moment]
    if not past:
        return None
    folders: dict[str, str | None] = {}
    for entry in past:
        folders |= entry["partitions"]
    for entry in log:
        folders = {date: entry["moved"].get(folder, folder) for date, folder in folders.items()}
    gone = {folder for entry in log for folder in entry["expired"]}
    lost = sorted(date for date, folder in folders.items() if folder in gone)
    if lost:
        raise RowsGoneError(f"rows of {table_path} at {moment} have left storage: {', '.join(lost)}")
    return Snapshot(T.StructType.fromJson(past[-1]["schema"]), {d: f for d, f in folders.items() if f is not None})


def read_folders(spark: SparkSession, schema: T.StructType, folders: list[str]) -> DataFrame:
    """Rows of version folders under one schema, with ``_lakeload_version`` as an extra column.

    Dates and versions are partition columns of the folders, so filters on them skip files.
    """
    data = [f for f in schema.fields if f.name != PARTITION_COLUMN]
    keys = [T.StructField(PARTITION_COLUMN, T.StringType()), T.StructField(VERSION_COLUMN, T.StringType())]
    full = T.StructType(data + keys)
    by_table: dict[str, list[str]] = {}
    for folder in folders:
        by_table.setdefault(folder.rsplit("/", 2)[0], []).append(folder)
    rows = spark.createDataFrame([], full)
    for number, (table_path, some) in enumerate(sorted(by_table.items())):
        part = spark.read.schema(full).option("basePath", table_path).parquet(*some)
        rows = rows.unionByName(part) if number else part
    return rows.select(*[col(f.name) for f in schema.fields], VERSION_COLUMN)


def drop_folders(folders: list[str]) -> list[str]:
    """Delete version folders that this process has written; returns those left to their owner.

    Files of earlier runs are never deleted here. Their folders are returned, so that the
    storage's own tools can remove them.
    """
    left = []
    for folder in folders:
        if folder not in _WRITTEN:
            left.append(folder)
            continue
        filesystem, path = fsutil.resolve(folder)
        filesystem.delete_dir(path)
        _WRITTEN.discard(folder)
    return left
