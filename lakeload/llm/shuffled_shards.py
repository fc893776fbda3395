"""Random order for a whole corpus, written as shards of equal row counts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_shuffled_shards(docs: DataFrame, folder: str, shards: int = 8, seed: int = 17, bucket_bytes: int = 48 << 20) -> DataFrame:
    """Shuffle all rows of ``docs`` and write them as ``folder/shard=<n>``.

    Two passes: a seeded hash scatters the rows evenly over buckets of about
    ``bucket_bytes``, then each bucket is put in order by a Fisher-Yates shuffle in the
    memory of one task. The buckets one after another are the random order; shard ``s``
    takes the ``s``-th of ``shards`` equal runs of it, so row counts differ by one at most.

    Returns the stored rows: ``shard``, ``slot`` (from 0 without gaps) and ``record``, a
    struct with all columns of ``docs``, so no name can clash. Nulls, empty texts and
    repeated rows are kept as they are; an empty table gives no rows. The same rows,
    seed and sizes always give the same order.
    """
    spark = docs.sparkSession
    text_bytes = sum((F.coalesce(F.octet_length(f"`{c}`"), F.lit(0)) for c, kind in docs.dtypes if kind in ("string", "binary")), F.lit(64))
    total = docs.agg(F.sum(text_bytes)).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    hashed = [f"`{f.name}`" for f in docs.schema if isinstance(f.dataType, T.AtomicType)]
    spread = F.xxhash64(F.lit(seed), *hashed)
    rows = docs.select(F.pmod(spread, F.lit(buckets)).alias("bucket"), spread.alias("tie"), F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"))

    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
    order = Window.orderBy("bucket")  # one row for each bucket
    places = counts.select("bucket", (F.sum("n").over(order) - F.col("n")).alias("before"), F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))

    def arrange(table: pa.Table) -> pa.Table:
        order = np.argsort(table["tie"].to_numpy(), kind="stable")
        np.random.default_rng([seed, table["bucket"][0].as_py()]).shuffle(order)
        position = table["before"][0].as_py() + np.arange(len(order))
        least, longer = divmod(table["total"][0].as_py(), shards)
        edge = longer * (least + 1)
        shard = np.where(position < edge, position // (least + 1), longer + (position - edge) // max(1, least))
        slot = position - shard * least - np.minimum(shard, longer)
        return pa.table({"shard": shard.astype(np.int32), "slot": slot, "record": table["record"].take(pa.array(order))})

    schema = T.StructType([T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType()), T.StructField("record", rows.schema["record"].dataType)])
    rows.join(places, "bucket").groupBy("bucket").applyInArrow(arrange, schema).write.partitionBy("shard").parquet(folder)
    return spark.read.schema(schema).parquet(folder)
