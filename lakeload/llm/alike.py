"""Exact comparison of shingle sets, in pairs or among all members of a group."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Turns stored contents, such as texts, into sorted distinct 64-bit hashes.
Sets = Callable[[list], list[np.ndarray]]
#: Members of a block. Two blocks are compared at once.
_BLOCK = 256
#: Distinct hashes that are counted at once.
_COLUMNS = 2048


def similar(a: Column, b: Column, sets: Sets, percent: int) -> Column:
    """Whether the shingle sets of two contents are ``percent`` % alike."""

    @F.pandas_udf("boolean")
    def alike(left, right):
        out = []
        for x, y in zip(sets(left.tolist()), sets(right.tolist())):
            both = np.sort(np.concatenate((x, y)))
            common = np.count_nonzero(both[1:] == both[:-1])
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)

    return alike(a, b)


def links_of_group(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Compare all sets of different components; give enough links to join all that are alike."""
    sizes = np.array([len(s) for s in sets])
    hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(hashes, kind="stable")
    hashes, owner = hashes[order], owner[order]
    column = np.cumsum(np.r_[0, hashes[1:] != hashes[:-1]])[: len(hashes)]
    shared = np.bincount(column)[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, column.max(initial=-1) + 1, _COLUMNS):
        low, high = np.searchsorted(column, (start, start + _COLUMNS))
        holds = np.zeros((len(sets), _COLUMNS), np.float32)
        holds[owner[low:high], column[low:high] - start] = 1
        common += holds @ holds.T
    fits = 100 * common >= percent * (sizes[:, None] + sizes - common)
    fits &= components[:, None] != components
    parent, links = {}, []

    def root(x):
        while x in parent:
            x = parent[x]
        return x

    for i, j in np.argwhere(np.triu(fits)).tolist():
        x, y = root(components[i]), root(components[j])
        if x != y:
            parent[x] = y
            links.append((i, j))
    return links


def links_across(placed: DataFrame, contents: DataFrame, sets: Sets, percent: int) -> DataFrame:
    """Links ``a, b`` between members of a bucket that are in different components.

    ``placed`` has ``bucket, id, component``, and ``contents`` has ``id, content``. Every
    such pair is compared, in any size of bucket. Large buckets are cut into blocks, and
    each two blocks meet in a cell of their own, so no task holds a whole bucket. Members
    of a bucket's largest component only meet the blocks of the others.
    """
    counts = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("top")).where("n > top.n")
    sizes = sizes.select(
        "bucket", F.col("top.component").alias("top"), (F.col("n") <= _BLOCK).alias("whole"),
        F.ceil(F.col("top.n") / _BLOCK).alias("m"), F.ceil((F.col("n") - F.col("top.n")) / _BLOCK).alias("o"))
    first, none = F.col("component") == F.col("top"), F.lit(0).cast("long")
    own = F.when(F.col("whole"), none).when(first, F.pmod(F.xxhash64("id"), "m")).otherwise(F.col("m") + F.pmod(F.xxhash64("id"), "o"))
    others = F.when(F.col("whole"), F.array(none)).otherwise(F.sequence(F.when(first, F.col("m")).otherwise(none), F.col("m") + F.col("o") - 1))
    cells = placed.join(sizes, "bucket").select("bucket", "id", F.xxhash64("component").alias("component"), own.alias("own"), F.explode(others).alias("other"))
    cells = cells.select(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("cell"), "id", "component")
    rows = cells.join(contents, "id").repartition("cell").sortWithinPartitions("cell")
    kind = placed.schema["id"].dataType
    schema = T.StructType([T.StructField("a", kind), T.StructField("b", kind)])

    def compare(batches):
        ids, held, components, cell = [], [], [], None

        def links():
            found = links_of_group(held, np.array(components), percent) if len(set(components)) > 1 else []
            return [ids[i] for i, _ in found], [ids[j] for _, j in found]

        for batch in batches:
            a, b = [], []
            for start in range(0, batch.num_rows, _BLOCK):
                some = batch.slice(start, _BLOCK).to_pydict()
                for key, node, component, one in zip(some["cell"], some["id"], some["component"], sets(some["content"])):
                    if key != cell:
                        more = links() if ids else ([], [])
                        a, b = a + more[0], b + more[1]
                        ids, held, components, cell = [], [], [], key
                    ids.append(node)
                    held.append(one)
                    components.append(component)
            yield pa.RecordBatch.from_arrays([pa.array(a, batch["id"].type), pa.array(b, batch["id"].type)], names=["a", "b"])
        if ids:
            a, b = links()
            yield pa.RecordBatch.from_arrays([pa.array(a, batch["id"].type), pa.array(b, batch["id"].type)], names=["a", "b"])

    return rows.select("cell", "id", "component", "content").mapInArrow(compare, schema)
