"""Write a landing root as files from an object listing and its content tables.

Inputs, all DataFrames:

* ``objects``  listing: object_id, object_key, size_bytes, landed_at
* ``activity`` one row per JSON record of user-activity objects (object_id + fields)
* ``catalog``  one row per product record (object_id + fields); objects named
  ``*.parquet`` become Parquet files, the others JSON lines
* ``text``     verbatim lines (object_id, line_no, line) of CSV and irregular objects

Every object is written at ``<root>/<object_key>`` with its exact name, markers and
hidden files included. Records become JSON lines with null fields omitted (Spark's
``to_json``, so doubles always carry a decimal point); ``.gz`` names are gzip
compressed; text objects are their lines in ``line_no`` order, each ending in a
newline; objects without content are ``size_bytes`` newline bytes.

The work is distributed: rows are hash-partitioned by object and sorted within each
partition, and each task streams its objects to the file system through Arrow, one
open file at a time. Memory per task stays flat however large one object is, and a
retried task rewrites its files from the start.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil

_LINE_SCHEMA = T.StructType(
    [
        T.StructField("object_key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("filler", T.LongType()),
    ]
)

_RESULT_SCHEMA = T.StructType(
    [T.StructField("object_key", T.StringType()), T.StructField("records", T.LongType())]
)


def _record_lines(records: DataFrame, objects: DataFrame) -> DataFrame:
    fields = [c for c in records.columns if c != "object_id"]
    return records.join(objects.select("object_id", "object_key"), "object_id").select(
        "object_key",
        F.lit(0).cast("bigint").alias("seq"),
        F.to_json(F.struct(*[F.col(f"`{c}`") for c in fields])).alias("line"),
        F.lit(None).cast("bigint").alias("filler"),
    )


def _is_parquet(key):
    return F.lower(key).endswith(".parquet")


def _write_line_objects(root: str):
    """Task body: stream sorted (object_key, seq, line, filler) rows into files.

    Task bodies reference only the standard library and pyarrow, so executors need
    no copy of this package to run them.
    """
    uri = "file://" + root[5:] if root.startswith("file:") and not root.startswith("file://") else root

    def run(batches):
        filesystem, base = pafs.FileSystem.from_uri(uri)
        current_key = None
        stream = raw = None
        count = 0
        done_keys, done_counts = [], []
        folders = set()

        def close():
            nonlocal stream, raw
            if stream is not None:
                stream.close()
                if raw is not stream:
                    raw.close()
            stream = raw = None

        for batch in batches:
            # rows are joined by Arrow: making a Python string of each takes most of a task's time
            runs = pc.run_end_encode(batch.column("object_key"), run_end_type=pa.int32())
            keys, ends = runs.values.to_pylist(), runs.run_ends.to_pylist()
            texts = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), batch.column("line")), "\n")
            fillers = batch.column("filler")
            start = 0
            for key, end, text in zip(keys, ends, texts):
                if key != current_key:
                    if current_key is not None:
                        close()
                        done_keys.append(current_key)
                        done_counts.append(count)
                    current_key, count = key, 0
                    path = posixpath.join(base, key)
                    folder = posixpath.dirname(path)
                    if folder not in folders:
                        filesystem.create_dir(folder, recursive=True)
                        folders.add(folder)
                    raw = filesystem.open_output_stream(path, compression=None)
                    stream = pa.CompressedOutputStream(raw, "gzip") if key.lower().endswith(".gz") else raw
                if fillers[start].is_valid:
                    for filler in fillers[start:end].to_pylist():
                        stream.write(b"\n" * filler)
                else:
                    stream.write(text.as_buffer().to_pybytes() + b"\n")
                    count += end - start
                start = end
            if len(done_keys) >= 1024:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(done_keys, pa.string()), pa.array(done_counts, pa.int64())],
                    names=["object_key", "records"],
                )
                done_keys, done_counts = [], []
        if current_key is not None:
            close()
            done_keys.append(current_key)
            done_counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(done_keys, pa.string()), pa.array(done_counts, pa.int64())],
            names=["object_key", "records"],
        )

    return run


def _write_parquet_objects(root: str, columns: list[str]):
    """Task body: write each object's rows as one Parquet file with its non-null columns."""
    uri = "file://" + root[5:] if root.startswith("file:") and not root.startswith("file://") else root

    def run(batches):
        filesystem, base = pafs.FileSystem.from_uri(uri)
        writer = None
        current_key = None
        keep: list[str] = []
        count = 0
        done_keys, done_counts = [], []
        for batch in batches:
            table = pa.Table.from_batches([batch])
            keys = table.column("object_key").to_pylist()
            start = 0
            while start < len(keys):
                key = keys[start]
                end = start
                while end < len(keys) and keys[end] == key:
                    end += 1
                chunk = table.slice(start, end - start)
                if key != current_key:
                    if writer is not None:
                        writer.close()
                        done_keys.append(current_key)
                        done_counts.append(count)
                    current_key, count = key, 0
                    present = chunk.column("keep")[0].as_py()
                    keep = [c for c in columns if c in present]
                    path = posixpath.join(base, key)
                    filesystem.create_dir(posixpath.dirname(path), recursive=True)
                    schema = pa.schema([table.schema.field(c) for c in keep])
                    writer = pq.ParquetWriter(path, schema, filesystem=filesystem, compression="snappy")
                writer.write_table(chunk.select(keep))
                count += end - start
                start = end
        if writer is not None:
            writer.close()
            done_keys.append(current_key)
            done_counts.append(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(done_keys, pa.string()), pa.array(done_counts, pa.int64())],
            names=["object_key", "records"],
        )

    return run


def stage_landing(
    objects: DataFrame,
    activity: DataFrame,
    catalog: DataFrame,
    text: DataFrame,
    root: str,
    partitions: int | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Write every listed object under ``root`` and return (object_key, records).

    One row comes back per object, with 0 records where it has no content rows. The files are written when
    this function runs; the writers' reports are stored as a Parquet table at
    ``report_path`` (default ``<root>/_stage_report``, outside ``landing/``) and the
    returned DataFrame reads that table, so no per-object list passes the driver.
    """
    spark = objects.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = objects.select("object_id", "object_key", "size_bytes")

    catalog_json = catalog.join(keys.where(~_is_parquet(F.col("object_key"))).select("object_id"), "object_id")
    lines = (
        _record_lines(activity, keys)
        .unionByName(_record_lines(catalog_json, keys))
        .unionByName(
            text.join(keys, "object_id").select(
                "object_key", F.col("line_no").cast("bigint").alias("seq"), "line",
                F.lit(None).cast("bigint").alias("filler"),
            )
        )
    )
    with_content = (
        activity.select("object_id")
        .unionByName(catalog.select("object_id"))
        .unionByName(text.select("object_id"))
        .distinct()
    )
    fillers = keys.join(with_content, "object_id", "left_anti").select(
        "object_key", F.lit(-1).cast("bigint").alias("seq"), F.lit(None).cast("string").alias("line"),
        F.col("size_bytes").alias("filler"),
    )
    written_lines = (
        lines.unionByName(fillers)
        .repartition(parts, "object_key")
        .sortWithinPartitions("object_key", "seq")
        .mapInArrow(_write_line_objects(root), _RESULT_SCHEMA)
    )

    content_cols = [c for c in catalog.columns if c != "object_id"]
    parquet_rows = catalog.join(
        keys.where(_is_parquet(F.col("object_key"))).select("object_id", "object_key"), "object_id"
    )
    present = parquet_rows.groupBy("object_key").agg(
        F.filter(
            F.array(*[F.when(F.count(F.col(f"`{c}`")) > 0, F.lit(c)) for c in content_cols]),
            lambda x: x.isNotNull(),
        ).alias("keep")
    )
    result_schema_cols = content_cols
    written_parquet = (
        parquet_rows.join(present, "object_key")
        .select("object_key", *[F.col(f"`{c}`") for c in result_schema_cols], "keep")
        .repartition(parts, "object_key")
        .sortWithinPartitions("object_key")
        .mapInArrow(_write_parquet_objects(root, content_cols), _RESULT_SCHEMA)
    )
    report = report_path or fsutil.join(root, "_stage_report")
    written_lines.unionByName(written_parquet).write.mode("errorifexists").parquet(report)
    return spark.read.parquet(report)
