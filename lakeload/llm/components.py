"""Connected components of a graph that is held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns of one type, ``a`` and ``b``; rows with a null or with
    equal ends are ignored. Returns ``node, component`` for every node with a link.

    Distributed union-find by alternating stars: each round hangs the neighbours of a
    node on the smallest of them, first the larger neighbours, then the smaller ones.
    A component becomes one star after a number of rounds that grows with the
    logarithm of its size. Only grouped minima and joins are used, so no component is
    ever gathered in one place, and each round is stored in the shared folder.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = scratch.keep(edges, f"{name}-0")
    before, turn = _fingerprint(edges), 0
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = (
            larger.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct()
        )
        turn += 1
        edges = scratch.keep(smaller, f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
        now = _fingerprint(edges)
        if now == before:
            break
        before = now
    roots = edges.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a round has changed anything."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
