"""Batch readers for landed JSON lines, CSV and Parquet.

All readers take explicit file lists (a batch's candidate objects), so markers,
hidden files, nested ``retry/`` folders and loose files never leak into a batch.
JSON and CSV are read in a case-sensitive child session (see
``lakeload.session.reader_session``) and JSON field spellings that differ only in
case are merged afterwards.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload import fsutil
from lakeload.functions.columns import merge_case_variants
from lakeload.session import new_run_dir, reader_session

SUPPORTED_FORMATS = ("json", "csv", "parquet")

CORRUPT_COLUMN = "_corrupt_record"

#: Batches of more files than this are read by folder, and their lines are put together first.
FEW_FILES = 32

#: Bytes of a file that a task may hold at once.
SMALL_FILE = 1 << 20

#: Names of files that Spark's text reader decompresses.
_COMPRESSED = r"\.(gz|bz2|deflate|lz4|snappy|zst|zstd)$"


class UnsupportedFormatError(ValueError):
    """The batch's format is not one this loader reads (or its files disagree)."""


class HeaderMismatchError(ValueError):
    """CSV files of one batch have different header lists."""


def _literal(files: list[str]) -> list[str]:
    """File names for Spark's readers, which would take some characters as patterns."""
    return [re.sub(r"([\\\[\]{}*?])", r"\\\1", name) for name in files]


def _read_in_folder(name: str) -> bool:
    """Whether Spark reads a file of this name when it is given the file's folder."""
    return not (name.startswith(".") or (name.startswith("_") and "=" not in name) or name.endswith("._COPYING_"))


def _sources(files: list[str]) -> list[str]:
    """What to give Spark's readers to read exactly these files.

    That is their folder where it has no other files for Spark to read: a folder is listed
    at once, named files one by one.
    """
    folder = files[0].rpartition("/")[0] if len(files) > FEW_FILES else ""
    names = {name.rpartition("/")[2] for name in files}
    if not folder or len(names) < len(files) or any(name.rpartition("/")[0] != folder for name in files):
        return _literal(files)
    try:
        found = fsutil.list_dir(folder)
    except (OSError, ValueError):  # a store that only Spark can open
        return _literal(files)
    read = {name for name, _, is_dir in found if not is_dir and _read_in_folder(name)}
    # Spark would take a folder such as "a=b" as a column
    whole = names == read and not any(is_dir and "=" in name for name, _, is_dir in found)
    return _literal([folder] if whole else files)


def _copy_lines(session: SparkSession, sources: list[str], folder: str) -> str:
    """Copy the lines of many files to a few files in ``folder``; blank lines may be added.

    Small files are copied whole, which takes half the time of reading their lines.
    """
    small = (F.col("_metadata.file_size") <= SMALL_FILE) & ~F.lower("_metadata.file_name").rlike(_COMPRESSED)
    marked = F.col("content").startswith(F.lit(b"\xef\xbb\xbf"))  # Spark's text reader drops this mark, too
    content = F.when(marked, F.substring("content", 4, SMALL_FILE)).otherwise(F.col("content")).cast("string")
    whole = session.read.format("binaryFile").load(sources).where(small).select(content.alias("value"))
    lines = session.read.text(sources).where(~small).select("value")
    whole.union(lines).write.option("compression", "lz4").text(folder)
    return folder


def read_json(spark: SparkSession, files: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Newline-delimited JSON with one schema inferred across all files of the batch.

    ``.gz`` files are decompressed by name. A line that is not exactly one JSON object
    becomes a row with every field null and its text in ``_corrupt_record``. Blank lines
    give no row. With ``schema`` given, no inference pass runs.

    Spark's reader takes the first value of a line and ignores what follows, and makes an
    array's objects rows of their own. Where a batch has such lines, all its whole
    records are first copied to files of their own and read from there.

    A batch is read several times: for its schema, for spellings and for its rows. The lines
    of many small files are therefore copied to a few large ones first.
    """
    session = reader_session(spark)
    reader = session.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    sources = _sources(files)
    if len(files) > FEW_FILES:
        sources = _literal([_copy_lines(session, sources, new_run_dir(spark, "json-batch"))])
    lines = session.read.text(sources)
    # one job over all files; isEmpty() would start several, over more and more of them
    if not lines.where(_holds_other_values(F.col("value"))).limit(1).count():
        return merge_case_variants(reader.json(sources))
    folder = new_run_dir(spark, "json-lines")
    corrupt = is_corrupt_json_line(F.col("value"))
    lines.where(F.col("value").rlike(r"\S") & ~corrupt).write.text(folder)
    bad = lines.where(corrupt).select(F.col("value").alias(CORRUPT_COLUMN))
    return merge_case_variants(reader.json(folder).unionByName(bad, allowMissingColumns=True))


def read_csv(spark: SparkSession, files: list[str]) -> DataFrame:
    """CSV with a header line per file; every column is text, empty fields are null.

    Fields are split on commas outside double quotes and a doubled quote stands for
    one quote. Every file's header is checked against the batch's column list, so
    rows are never matched by position; a mismatch raises ``HeaderMismatchError``
    when the rows are read.
    """
    return (
        reader_session(spark)
        .read.option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("multiLine", False)
        # without this a count reads no column and skips the header check
        .option("columnPruning", False)
        .csv(_sources(files))
    )


def csv_headers(spark: SparkSession, files: list[str]) -> dict[str, list[str]]:
    """CSV files by their header line; files without a line are left out.

    Only the first row of each file's first block is kept, before the shuffle.
    """
    lines = spark.read.text(_sources(files)).where(F.col("_metadata.file_block_start") == 0)
    lines = lines.select(F.col("_metadata.file_path").alias("path"), "value", F.monotonically_increasing_id().alias("n"))
    first = lines.groupBy("path").agg(F.min_by("value", "n").alias("header"))
    names = {local_path(name): name for name in files}
    groups: dict[str, list[str]] = {}
    for row in first.collect():
        groups.setdefault(row["header"], []).append(names[local_path(unquote(row["path"]))])
    return groups


def csv_names(header: Column) -> Column:
    """The names of a CSV header line; commas and doubled quotes inside quotes belong to a name."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), header), F.lit(r',("(?:[^"]|"")*"|[^,]*)'), 1)
    inner = lambda f: F.regexp_replace(F.regexp_replace(f, '^"|"$', ""), '""', '"')
    return F.transform(fields, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def local_path(uri: str) -> str:
    """A file's path in one spelling, since Spark writes ``file:/x`` for ``file:///x`` and ``/x``."""
    return re.sub(r"^file:(//)?", "", uri)


def read_parquet(spark: SparkSession, files: list[str]) -> DataFrame:
    """Parquet files whose column sets may differ; the batch holds their union by name."""
    return reader_session(spark).read.option("mergeSchema", True).parquet(*_sources(files))


def read_batch(spark: SparkSession, files: list[str], source_format: str | None) -> DataFrame | None:
    """Read a batch with the reader its format calls for.

    Returns ``None`` for a batch without candidate files (null format). Raises
    ``UnsupportedFormatError`` naming the format for anything but json, csv and
    parquet in any case, 'mixed' included.
    """
    if source_format is None or not files:
        return None
    fmt = source_format.lower()
    if fmt == "json":
        return read_json(spark, files)
    if fmt == "csv":
        return read_csv(spark, files)
    if fmt == "parquet":
        return read_parquet(spark, files)
    raise UnsupportedFormatError(f"unsupported source format: {source_format}")


def count_rows(spark: SparkSession, files: list[str], source_format: str) -> int:
    """How many rows ``read_batch`` gives for a readable batch, without inferring a schema for JSON."""
    if source_format.lower() == "json":
        return spark.read.text(_sources(files)).where(F.col("value").rlike(r"\S")).count()
    return read_batch(spark, files, source_format).count()


def is_header_mismatch(error: BaseException) -> bool:
    text = str(error)
    return "CSV header does not conform to the schema" in text or "header does not conform" in text


def json_object_map(line: Column) -> Column:
    """The line parsed as one JSON object into name -> value text; null when it is not one.

    Spark's parser stops after the first value. Inside an array it also has to accept what
    follows, so text or a second object after the first makes the line corrupt.
    """
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(T.MapType(T.StringType(), T.StringType())))
    return F.when(line.rlike(r"\}\s*$") & (F.size(objects) == 1), F.get(objects, 0))


def is_corrupt_json_line(line: Column) -> Column:
    """True for a non-blank line that is not exactly one JSON object."""
    return line.rlike(r"\S") & json_object_map(line).isNull()


def _holds_other_values(line: Column) -> Column:
    """True for a corrupt line that Spark's JSON reader would take for one or more records."""
    # counting an array's elements takes far less time than reading their values
    one_object = line.startswith("{") & line.endswith("}") & (F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1)
    readable = line.rlike(r"^\s*\[") | F.from_json(line, T.MapType(T.StringType(), T.StringType())).isNotNull()
    # in a plain conjunction Spark would read the values of every line, as they are used more than once
    return F.when(F.coalesce(one_object, F.lit(False)), False).otherwise(readable & is_corrupt_json_line(line))


def _field_text(parsed: Column, name: str) -> Column:
    low = name.lower()
    matches = F.map_values(F.map_filter(parsed, lambda k, v: F.lower(k) == F.lit(low)))
    return F.when(F.size(matches) > 0, F.element_at(matches, 1))


def _present(parsed: Column, name: str) -> Column:
    low = name.lower()
    return F.size(F.map_filter(parsed, lambda k, v: F.lower(k) == F.lit(low))) > 0


def parse_with_declared_schema(lines: DataFrame, schema: T.StructType, line_col: str = "value") -> DataFrame:
    """Parse JSON lines against a declared schema without any inference pass.

    Field names match ignoring case; undeclared fields are dropped. A value that does
    not fit its type reads null in that field only; a line that is not a JSON object
    reads null everywhere. Both keep their text in ``_corrupt_record``. Blank lines
    give no row. Other columns of ``lines`` are kept in front.
    """
    line = F.col(line_col)
    parsed = json_object_map(line)
    fields = [f for f in schema.fields if f.name != CORRUPT_COLUMN]
    values = []
    misfit = F.lit(False)
    for f in fields:
        text = _field_text(F.col("_parsed"), f.name)
        ref = F.col(f"_t_{len(values)}")
        if isinstance(f.dataType, T.StringType):
            value = ref
        elif isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            value = F.from_json(ref, f.dataType, {"mode": "PERMISSIVE"})
        else:
            value = ref.try_cast(f.dataType)
        values.append((f, text, value))
    staged = lines.where(line.rlike(r"\S")).withColumn("_parsed", parsed)
    for i, (f, text, _) in enumerate(values):
        staged = staged.withColumn(f"_t_{i}", text)
    for i, (f, _, value) in enumerate(values):
        present = F.col(f"_t_{i}").isNotNull()
        misfit = misfit | (present & value.isNull())
    keep = [c for c in lines.columns if c != line_col]
    out = staged.select(
        *[F.col(c) for c in keep],
        *[value.alias(f.name) for f, _, value in values],
        F.when(F.col("_parsed").isNull() | misfit, line).alias(CORRUPT_COLUMN),
    )
    return out


def read_json_declared(spark: SparkSession, files: list[str], schema: T.StructType) -> DataFrame:
    """Read landed JSON lines with a declared schema (see ``parse_with_declared_schema``)."""
    lines = spark.read.text(_sources(files))
    return parse_with_declared_schema(lines, schema)


def read_lines_numbered(spark: SparkSession, files: list[str]) -> DataFrame:
    """Text lines of files with their exact 1-based line numbers: (file_path, line_no, value).

    Spark's text reader splits large files; lines are numbered within each split in
    read order and offset by the line counts of the file's earlier splits, so the
    numbering is exact without reading any file in one piece.
    """
    lines = spark.read.text(_sources(files)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
    )
    in_block = lines.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("file_path", "_block").orderBy("_seq"))
    )
    blocks = lines.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = blocks.withColumn(
        "_before",
        F.coalesce(
            F.sum("_n").over(
                Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).select("file_path", "_block", "_before")
    return in_block.join(offsets, ["file_path", "_block"]).select(
        "file_path", (F.col("_before") + F.col("_pos")).cast("int").alias("line_no"), "value"
    )
