"""Near copies of documents by MinHash with tensored tables and exact verification."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.alike import links_across
from lakeload.llm.components import connected_components
from lakeload.llm.scratch import Scratch
from lakeload.llm.shingles import mix, shingle_set

#: Each of two collections has this many keys, made of two minhashes each. Every pair of
#: a key of the one and a key of the other is a table: 144 tables from 48 minhashes. A
#: pair with similarity s meets in some table with probability (1 - (1 - s^2)^12)^2,
#: which is 0.9999 at 0.75.
KEYS = 12
#: The first search uses this many of the tables, enough to join most of a large group.
_FIRST_TABLES = 3
#: Bits of the filter that keeps texts without a candidate out of the shuffle: 8 MB at most.
_FILTER_BITS = 1 << 25
#: Buckets up to this size are compared by pairs, larger ones in blocks.
_SMALL = 24
_SEEDS = mix(np.arange(1, 4 * KEYS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def hash_keys(shingles: np.ndarray) -> np.ndarray:
    """The ``2 * KEYS`` keys of a shingle set, as signed 64-bit integers."""
    lowest = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1 << 14):
        some = shingles[start : start + (1 << 14)]
        np.minimum(lowest, (some * _SEEDS[:, None]).min(axis=1), out=lowest)
    return mix(lowest[::2] ^ mix(lowest[1::2])).view(np.int64)


def _signatures(size: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def sign(batches):
        for batch in batches:
            sets = [shingle_set(text, size) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([hash_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], schema=schema)

    return sign


def _similar(a: Column, b: Column, percent: int) -> Column:
    """Whether two sorted sets of 64-bit hashes overlap enough."""

    @F.pandas_udf("boolean")
    def similar(left, right):
        out = []
        for x, y in zip(left, right):
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    return similar(a, b)


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """``id, shingles`` (sorted 64-bit hashes) of the documents in ``wanted``.

    A bit for each wanted doc_id goes to all tasks, so that few other texts are shuffled.
    Its table has a row for each 64 bits in use, at most ``_FILTER_BITS / 64`` of them.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_FILTER_BITS))
    slot, bit = F.shiftright(place, 6).alias("slot"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {_FILTER_BITS}) % 64 as int))").alias("bit")
    bits = wanted.select(slot, bit).groupBy("slot").agg(F.bit_or("bit").alias("bits"))
    docs = docs.select("*", slot, bit).join(F.broadcast(bits), "slot").where(F.col("bits").bitwiseAND(F.col("bit")) != 0).select("doc_id", "text")

    def sets(batches):
        for batch in batches:
            found = [shingle_set(text, size).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.binary())], names=["id", "shingles"])

    # not a semi join: Spark would put that before the filter and shuffle every text
    return docs.join(wanted, "doc_id").mapInArrow(sets, "id long, shingles binary")


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int, scratch: Scratch, name: str) -> DataFrame:
    """Pairs ``a, b`` whose full sets are similar enough."""
    pairs = scratch.keep(pairs, f"{name}-pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = scratch.keep(_shingle_sets(docs, wanted, size), f"{name}-sets")
    left = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    both = left.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    return scratch.keep(both.where(_similar(F.col("x"), F.col("y"), percent)).select("a", "b"), f"{name}-links")


def near_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles are ``percent`` % alike.

    Reads ``doc_id`` (an integer) and ``text``; other columns are ignored. A-Z are
    lower-cased, words end at ASCII white space. Returns a row for each input row:
    ``doc_id, n_shingles, component_id, kept``. ``component_id`` is the smallest doc_id
    that links lead to; ``kept`` is true for that document. A null text, or one without
    words, has no shingles and no links. Rows that share a doc_id count as one document.
    Rows without a doc_id have no component and are kept.

    Equal sets are merged first, so copies never meet in a bucket. A few tables then link
    their buckets' members to the smallest one, which joins most of each large group. All
    tables follow, and each bucket compares two members from different components. Where
    a bucket still holds several components, its members are all compared across them, in
    large buckets by blocks that separate tasks take.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-copies")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = scratch.keep(docs.mapInArrow(_signatures(size), "doc_id long, n_shingles long, set_key binary, keys array<long>"), "signatures")
    known = signed.where("set_key is not null and doc_id is not null")
    classes = scratch.keep(known.groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("keys").alias("keys")), "classes")

    links = _confirmed(docs, _first_pairs(classes), size, percent, scratch, "first")
    groups = connected_components(links, scratch, "first")
    keys = _shared_keys(classes, scratch)
    ends = _tables(keys, groups).groupBy("bucket").agg(
        F.min("component").alias("x"), F.max("component").alias("y"), F.min_by("id", "component").alias("a"), F.max_by("id", "component").alias("b"))
    links = links.unionByName(_confirmed(docs, ends.where("x < y").select("a", "b").distinct(), size, percent, scratch, "ends"))
    groups = connected_components(links, scratch, "ends")
    small, large = _rest_of_buckets(_tables(keys, groups), scratch)
    late = _confirmed(docs, small, size, percent, scratch, "rest")
    if not large.isEmpty():
        # who meets in a table shares its first key, so these few buckets hold every pair
        placed = keys.where(F.col("i") < KEYS).join(large, "id").select(F.xxhash64("i", "x").alias("bucket"), "id", "component")
        sets = _shingle_sets(docs, large.select(F.col("id").alias("doc_id")), size).withColumnRenamed("shingles", "content")
        stored = lambda contents: [np.frombuffer(x, np.uint64) for x in contents]
        late = late.unionByName(scratch.keep(links_across(placed, scratch.keep(sets, "large-sets"), stored, percent), "large-links"))
    if not late.isEmpty():
        groups = connected_components(links.unionByName(late), scratch, "all")

    of_class = classes.select("set_key", "id").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return signed.join(of_class, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _first_pairs(classes: DataFrame) -> DataFrame:
    """Pairs of the smallest member and each other one in the buckets of a few tables."""
    buckets = F.array(*(F.xxhash64(F.lit(i), F.get("keys", F.lit(i)), F.get("keys", F.lit(KEYS + i))) for i in range(_FIRST_TABLES)))
    members = classes.select("id", F.explode(buckets).alias("bucket"))
    lowest = members.groupBy("bucket").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    return members.join(lowest, "bucket").where("id > low").select(F.col("low").alias("a"), F.col("id").alias("b")).distinct()


def _shared_keys(classes: DataFrame, scratch: Scratch) -> DataFrame:
    """``id, i, x``: the keys that more than one document has.

    Two documents meet in a table only if they share both of its keys, so the others are
    left out before the tables are made.
    """
    keys = classes.select("id", F.posexplode("keys").alias("i", "x"))
    common = keys.groupBy("i", "x").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("i", "x")
    return scratch.keep(keys.join(common, ["i", "x"], "left_semi"), "keys")


def _tables(keys: DataFrame, groups: DataFrame) -> DataFrame:
    """``id, component, bucket`` for every pair of keys that may bring documents together."""
    left = keys.where(F.col("i") < KEYS).join(groups.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    right = keys.where(F.col("i") >= KEYS).select("id", F.col("i").alias("j"), F.col("x").alias("y"))
    return left.join(right, "id").select("id", "component", F.xxhash64("i", "x", "j", "y").alias("bucket"))


def _rest_of_buckets(tables: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
    """Of buckets that hold several components: pairs in small ones, ``id, component`` in large ones."""
    sizes = tables.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("x"), F.max("component").alias("y"))
    mixed = scratch.keep(tables.join(sizes.where("x < y"), "bucket").select("bucket", "id", "component", "n"), "mixed")
    # similar documents fill many buckets with the same members, of which one is enough
    small = mixed.where(F.col("n") <= _SMALL).groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("id", "component"))).alias("members"))
    small = small.select("members").distinct().select("members", F.explode("members").alias("a")).select("a", F.explode("members").alias("b"))
    pairs = small.where("a.id < b.id and a.component <> b.component").select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    return pairs, scratch.keep(mixed.where(F.col("n") > _SMALL).select("id", "component").distinct(), "large")
