"""A filter of bounded size that tells which keys may be in a table of any size."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.shingles import mix

_PROBES = 3


@dataclass
class KeyFilter:
    """Answers for 64-bit keys: never wrong for a key of the table, seldom wrong for others.

    The filter takes 16 bits for each key, and never more than 32 MB. A table that is too
    large for that lets more foreign keys through, so callers must still check what passes.
    """

    cells: np.ndarray

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for cell, bit in _places(keys, len(self.cells)):
            found &= (self.cells[cell] & bit) != 0
        return found


def _places(keys: np.ndarray, cells: int):
    for probe in range(1, _PROBES + 1):
        place = mix(keys + np.uint64(probe))
        yield (place >> np.uint64(6)) & np.uint64(cells - 1), np.uint64(1) << (place & np.uint64(63))


def key_filter(keys: DataFrame, rows: int, most: int = 1 << 22) -> KeyFilter:
    """Build the filter of a table with one long column; only the filter's cells reach the driver."""
    cells = 1 << max(10, min(most.bit_length() - 1, (rows // 4).bit_length()))
    name = keys.columns[0]

    def mark(batches):
        for batch in batches:
            values = batch[name].to_numpy(zero_copy_only=False).view(np.uint64)
            bits = np.zeros(cells, np.uint64)
            for cell, bit in _places(values, cells):
                np.bitwise_or.at(bits, cell, bit)
            used = np.flatnonzero(bits)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(bits[used].view(np.int64))], names=["cell", "bits"])

    found = keys.mapInArrow(mark, "cell long, bits long").groupBy("cell").agg(F.expr("bit_or(bits)").alias("bits")).toArrow()
    bits = np.zeros(cells, np.uint64)
    bits[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return KeyFilter(bits)
