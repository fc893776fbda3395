"""Column operations on a batch: case merging, the load-date stamp, conforming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeload.functions.types import can_store, quote, same_type, widest

PARTITION_COLUMN = "ingested_date"


def col(name: str) -> Column:
    """A column reference that survives spaces, dots and back-ticks in the name."""
    return F.col(quote(name))


def case_groups(names: list[str]) -> dict[str, list[str]]:
    """Names grouped by their lower-cased form, in first-seen order."""
    groups: dict[str, list[str]] = {}
    for n in names:
        groups.setdefault(n.lower(), []).append(n)
    return groups


def pick_spelling(counts: dict[str, int]) -> str:
    """Most frequent spelling; ties go to the smaller byte string."""
    return sorted(counts, key=lambda n: (-counts[n], n.encode("utf-8")))[0]


def merge_case_variants(df: DataFrame) -> DataFrame:
    """Fold columns whose names differ only in case into one column.

    The column takes the spelling used by most rows (ties: smaller byte string), the
    widest type of the variants and, per row, the first non-null value, trying the
    chosen spelling first. Frequencies need one aggregation pass, run only when
    variants exist.
    """
    groups = {k: v for k, v in case_groups(df.columns).items() if len(v) > 1}
    if not groups:
        return df
    variants = [n for names in groups.values() for n in names]
    counts_row = df.agg(*[F.count(col(n)).alias(f"c{i}") for i, n in enumerate(variants)]).first()
    counts = {n: counts_row[f"c{i}"] for i, n in enumerate(variants)}
    types = {f.name: f.dataType for f in df.schema.fields}
    chosen = {}
    for key, names in groups.items():
        winner = pick_spelling({n: counts[n] for n in names})
        merged_type = None
        for n in names:
            merged_type = types[n] if merged_type is None else widest(merged_type, types[n])
        if merged_type is None:
            merged_type = T.StringType()
        order = [winner] + [n for n in names if n != winner]
        parts = []
        for n in order:
            c = col(n)
            if not same_type(types[n], merged_type):
                c = F.to_json(c) if not isinstance(types[n], T.AtomicType) and isinstance(
                    merged_type, T.StringType) else c.cast(merged_type)
            parts.append(c)
        chosen[key] = (winner, F.coalesce(*parts).alias(winner))
    out = []
    for n in df.columns:
        key = n.lower()
        if key in chosen:
            winner, expr = chosen[key]
            if n == winner:
                out.append(expr)
        else:
            out.append(col(n))
    return df.select(*out)


def stamp_ingested_date(df: DataFrame, ingested_date: str) -> DataFrame:
    """Add the load date as a text column, dropping any landed column of that name in any case."""
    keep = [col(c) for c in df.columns if c.lower() != PARTITION_COLUMN]
    return df.select(*keep, F.lit(ingested_date).cast("string").alias(PARTITION_COLUMN))


def find(schema: T.StructType, name: str) -> T.StructField | None:
    low = name.lower()
    for f in schema.fields:
        if f.name.lower() == low:
            return f
    return None


def conform(value: Column, src: T.DataType, dst: T.DataType) -> Column:
    """Convert a batch value to the table's type under the allowed conversions."""
    if same_type(src, dst):
        return value
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        fields = []
        for f in dst.fields:
            match = find(src, f.name)
            if match is None:
                fields.append(F.lit(None).cast(f.dataType).alias(f.name))
            else:
                fields.append(conform(value.getField(match.name), match.dataType, f.dataType).alias(f.name))
        return F.when(value.isNull(), F.lit(None).cast(dst)).otherwise(F.struct(*fields))
    if isinstance(src, T.ArrayType) and isinstance(dst, T.ArrayType):
        return F.transform(value, lambda x: conform(x, src.elementType, dst.elementType))
    if isinstance(src, T.MapType) and isinstance(dst, T.MapType) and same_type(src.keyType, dst.keyType):
        return F.transform_values(value, lambda _, x: conform(x, src.valueType, dst.valueType))
    return value.cast(dst)


def schema_changes(batch: T.StructType, table: T.StructType | None):
    """Compare a batch with a table, names ignoring case, the table's spelling winning.

    Returns (new, missing, conflicts, common): new batch fields sorted by name,
    missing table column names sorted, conflicting table column names sorted, and
    (table name, batch field, table field) for columns in both.
    """
    batch_fields = [f for f in batch.fields if f.name.lower() != PARTITION_COLUMN]
    if table is None:
        return sorted(batch_fields, key=lambda f: f.name), [], [], []
    table_fields = [f for f in table.fields if f.name.lower() != PARTITION_COLUMN]
    new, common, conflicts = [], [], []
    for f in batch_fields:
        t = find(T.StructType(table_fields), f.name)
        if t is None:
            new.append(f)
        else:
            common.append((t.name, f, t))
            if not can_store(f.dataType, t.dataType):
                conflicts.append(t.name)
    missing = [t.name for t in table_fields if find(T.StructType(batch_fields), t.name) is None]
    return sorted(new, key=lambda f: f.name), sorted(missing), sorted(conflicts), common


def backfill_and_align(df: DataFrame, table_schema: T.StructType) -> DataFrame:
    """Project a batch onto the table's columns, in the table's order.

    Present columns are converted to the table's type, absent ones become nulls of
    the table's exact type. One ``select``, so wide tables keep small plans.
    """
    out = []
    for f in table_schema.fields:
        match = find(df.schema, f.name)
        if match is None:
            out.append(F.lit(None).cast(f.dataType).alias(f.name))
        else:
            out.append(conform(col(match.name), match.dataType, f.dataType).alias(f.name))
    return df.select(*out)
