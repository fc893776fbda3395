"""Exact best matches by inner product, from sorted lists that are read in order."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def whole_components(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and each component ``x`` as ``floor(scale * x)``.

    Rows without an id, and vectors that are null or hold a null or a value that is not
    finite, are left out. Other columns are ignored.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("parts"),
    )


class SortedLists:
    """One sorted list of rows for each component of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.rising = np.ascontiguousarray(np.argsort(vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(vectors.T, self.rising, axis=1).astype(float)
        self._shown = np.zeros(self.rising.shape)

    def best(self, query: np.ndarray, own_id: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` rows with the highest scores, ties to the smaller id.

        Each list is read from the end that helps the query, some rows at a time. A row's
        lower bound takes the list's last value where the row has not shown up yet, its
        upper bound the value where reading stands. Reading stops once few rows can still
        reach the ``k``-th lower bound; only those get their final scores.
        """
        n = len(self.ids)
        used = np.flatnonzero(query)
        other = self.ids != own_id
        open_rows = np.flatnonzero(other)
        if len(used) and len(open_rows) > 4 * k:
            ends = [(self.rising[i][::-1], self.values[i][::-1]) if query[i] > 0 else (self.rising[i], self.values[i]) for i in used]
            last = np.array([values[-1] for _, values in ends]) * query[used]
            shown, above, depth = self._shown[: len(used)], np.zeros(n), 0
            shown.fill(0)
            while depth < n and len(open_rows) > 4 * k:
                to = min(n, max(2 * depth, n // 4, 4 * k))
                for i, (rows, values) in enumerate(ends):
                    # ``above``: what the lists have shown of a row, over their last values
                    above[rows[depth:to]] += values[depth:to] * query[used[i]] - last[i]
                    shown[i, rows[depth:to]] = 1
                depth, left = to, np.array([values[to - 1] for _, values in ends]) * query[used] - last
                bar = np.partition(above[other], -k)[-k]
                open_rows = np.flatnonzero(other & (above + left.sum() - left @ shown >= bar - 0.5))
        scores = self.vectors[open_rows] @ query
        best = np.lexsort((self.ids[open_rows], -scores))[:k]
        return [(int(self.ids[open_rows[i]]), int(scores[i])) for i in best]


def _matrix(parts: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(parts), width), np.int64)
    for row, values in zip(out, parts):
        row[: len(values)] = values
    return out


def top_matches(candidates: DataFrame, queries: DataFrame, k: int = 10, block: int = 4096, queries_at_once: int = 4096) -> DataFrame:
    """The ``k`` highest integer inner products of each query among the candidates.

    Both tables have ``vec_id`` and an array of integers ``parts``; a shorter array counts
    as filled up with zeros. Returns ``query_id, rank, vec_id, score``; a query has fewer
    rows if there are fewer candidates. Rows with the query's own id are no candidates;
    queries with one id count once.

    The queries go out in groups of about ``queries_at_once``, so what a task holds does
    not grow with the input; every group is compared with all candidates, in blocks of
    ``block`` rows. Each block keeps its ``k`` best, from which the overall best are taken.
    """
    spark = candidates.sparkSession
    queries = queries.dropDuplicates(["vec_id"])
    groups = max(1, -(-queries.count() // queries_at_once))
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
    found = spark.createDataFrame([], "query_id long, vec_id long, score long")
    for group in range(groups):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).select("vec_id", "parts").toArrow()
        sent = spark.sparkContext.broadcast((asked["vec_id"].to_pylist(), asked["parts"].to_pylist()))

        def search(batches, sent=sent):
            query_ids, query_parts = sent.value

            def of_block(table: pa.Table) -> pa.RecordBatch:
                parts = table["parts"].to_pylist()
                width = max(map(len, parts + query_parts), default=0)
                lists = SortedLists(table["vec_id"].to_numpy(), _matrix(parts, width))
                rows = [(q, *x) for q, query in zip(query_ids, _matrix(query_parts, width)) for x in lists.best(query, q, k)]
                return pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], pa.int64()) for i in range(3)], schema=schema)

            waiting, rows = [], 0
            for batch in batches:
                for start in range(0, batch.num_rows, block):
                    waiting.append(batch.slice(start, block))
                    rows += waiting[-1].num_rows
                    if rows >= block:
                        yield of_block(pa.Table.from_batches(waiting))
                        waiting, rows = [], 0
            if rows:
                yield of_block(pa.Table.from_batches(waiting))

        found = found.unionByName(candidates.select("vec_id", "parts").mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
