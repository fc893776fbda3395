from pyspark.sql import types as T

from lakeload.functions.columns import merge_case_variants, pick_spelling, stamp_ingested_date
from lakeload.functions.types import can_store, ddl_type, widest

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()


def test_can_store():
    assert can_store(I, L) and can_store(L, D) and can_store(I, D) and can_store(B, S) and can_store(D, S)
    assert not can_store(D, L) and not can_store(S, D) and not can_store(L, I)
    table = T.StructType([T.StructField("city", S), T.StructField("country", S)])
    assert can_store(T.StructType([T.StructField("city", S)]), table)
    assert not can_store(T.StructType([T.StructField("zip", S)]), table)
    assert not can_store(T.ArrayType(S), S)


def test_widest():
    assert widest(I, L) == L and widest(L, D) == D and widest(B, L) == S and widest(D, S) == S
    a = T.StructType([T.StructField("a", L)])
    b = T.StructType([T.StructField("a", D), T.StructField("b", S)])
    assert widest(a, b).simpleString() == "struct<a:double,b:string>"
    assert widest(T.ArrayType(L), T.ArrayType(D)).simpleString() == "array<double>"
    assert widest(a, S) is None and widest(T.ArrayType(S), S) is None


def test_ddl_type_quotes_nested_names():
    st = T.StructType([T.StructField("a b", T.MapType(S, L))])
    assert ddl_type(st) == "STRUCT<`a b`: MAP<STRING, BIGINT>>"


def test_pick_spelling():
    assert pick_spelling({"action": 5, "Action": 2}) == "action"
    assert pick_spelling({"b": 2, "B": 2}) == "B"


def test_merge_case_variants_and_stamp(spark):
    spark_cs = spark.newSession()
    spark_cs.conf.set("spark.sql.caseSensitive", "true")
    df = spark_cs.createDataFrame(
        [("click", None, "x"), (None, "view", "y"), ("scroll", None, None)],
        "action string, Action string, INGESTED_DATE string")
    merged = merge_case_variants(df)
    assert merged.columns == ["action", "INGESTED_DATE"]
    assert [r.action for r in merged.collect()] == ["click", "view", "scroll"]
    stamped = stamp_ingested_date(merged, "2026-03-01")
    assert stamped.columns == ["action", "ingested_date"]
    assert {r.ingested_date for r in stamped.collect()} == {"2026-03-01"}
