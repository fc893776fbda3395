"""Type rules: what a table column accepts, the widest common type, DDL spelling.

Two different relations are used:

* ``can_store(src, dst)``: may a batch column of type ``src`` be written into a table
  column of type ``dst``? Allowed are equal types, a narrower integer into a wider
  one, an integer or float into double, any scalar into string, and a struct that
  lacks some of the table's fields when every field it has is itself allowed.
* ``widest(a, b)``: the narrowest type holding both, along int < bigint < double <
  string and boolean < string; structs widen field by field (union by name), arrays
  and maps by element; complex and scalar types never meet (``None``).
"""

from __future__ import annotations

from pyspark.sql import types as T

_INTEGRAL_RANK = {T.ByteType: 1, T.ShortType: 2, T.IntegerType: 3, T.LongType: 4}

# Widening chain for numbers, then text on top.
_NUMERIC_CHAIN = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def is_atomic(dt: T.DataType) -> bool:
    return not isinstance(dt, (T.StructType, T.ArrayType, T.MapType))


def type_string(dt: T.DataType | None) -> str | None:
    """Spark's simple type string, e.g. ``bigint`` or ``struct<city:string>``."""
    return None if dt is None else dt.simpleString()


def same_type(a: T.DataType, b: T.DataType) -> bool:
    return a.simpleString() == b.simpleString()


def _field(struct: T.StructType, name: str) -> T.StructField | None:
    low = name.lower()
    for f in struct.fields:
        if f.name.lower() == low:
            return f
    return None


def can_store(src: T.DataType, dst: T.DataType) -> bool:
    """May values of ``src`` be written into a column of ``dst`` under the load rules?"""
    if same_type(src, dst):
        return True
    if isinstance(src, T.NullType):
        return True
    if isinstance(dst, T.StringType) and is_atomic(src):
        return True
    if type(src) in _INTEGRAL_RANK and type(dst) in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[type(src)] <= _INTEGRAL_RANK[type(dst)]
    if isinstance(dst, T.DoubleType) and (type(src) in _INTEGRAL_RANK or isinstance(src, T.FloatType)):
        return True
    if isinstance(src, T.StructType) and isinstance(dst, T.StructType):
        for f in src.fields:
            target = _field(dst, f.name)
            if target is None or not can_store(f.dataType, target.dataType):
                return False
        return True
    return False


def _chain_pos(dt: T.DataType) -> int | None:
    for i, cls in enumerate(_NUMERIC_CHAIN):
        if isinstance(dt, cls):
            return i
    return None


def widest(a: T.DataType | None, b: T.DataType | None) -> T.DataType | None:
    """Least type holding both ``a`` and ``b``; ``None`` when none exists."""
    if a is None or b is None:
        return None
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if same_type(a, b):
        return a
    if is_atomic(a) and is_atomic(b):
        if isinstance(a, T.StringType) or isinstance(b, T.StringType):
            return T.StringType()
        pa_, pb = _chain_pos(a), _chain_pos(b)
        if pa_ is not None and pb is not None:
            return _NUMERIC_CHAIN[max(pa_, pb)]()
        return T.StringType()
    if isinstance(a, T.StructType) and isinstance(b, T.StructType):
        fields: list[T.StructField] = []
        for f in a.fields:
            other = _field(b, f.name)
            if other is None:
                fields.append(T.StructField(f.name, f.dataType, True))
            else:
                w = widest(f.dataType, other.dataType)
                if w is None:
                    return None
                fields.append(T.StructField(f.name, w, True))
        for f in b.fields:
            if _field(a, f.name) is None:
                fields.append(T.StructField(f.name, f.dataType, True))
        fields.sort(key=lambda f: f.name)
        return T.StructType(fields)
    if isinstance(a, T.ArrayType) and isinstance(b, T.ArrayType):
        w = widest(a.elementType, b.elementType)
        return None if w is None else T.ArrayType(w, True)
    if isinstance(a, T.MapType) and isinstance(b, T.MapType):
        k = widest(a.keyType, b.keyType)
        v = widest(a.valueType, b.valueType)
        return None if k is None or v is None else T.MapType(k, v, True)
    return None


def quote(name: str) -> str:
    """Back-tick quote one identifier, doubling inner back-ticks."""
    return "`" + name.replace("`", "``") + "`"


def ddl_type(dt: T.DataType) -> str:
    """Type text for DDL, quoting nested field names."""
    if isinstance(dt, T.StructType):
        inner = ", ".join(f"{quote(f.name)}: {ddl_type(f.dataType)}" for f in dt.fields)
        return f"STRUCT<{inner}>"
    if isinstance(dt, T.ArrayType):
        return f"ARRAY<{ddl_type(dt.elementType)}>"
    if isinstance(dt, T.MapType):
        return f"MAP<{ddl_type(dt.keyType)}, {ddl_type(dt.valueType)}>"
    return dt.simpleString().upper()
