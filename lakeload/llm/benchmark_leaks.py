"""Passages of benchmark items inside documents, exact or edited.

The search maps edit distance to Hamming distance by a random walk over the words of a
window (CGK embedding), samples positions of the walk as hash keys, and confirms what
the keys find by the exact edit distance.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.shingles import Words, mix

#: Walks over each window, keys from each walk, and sampled positions in a key.
WALKS, KEYS, SAMPLES = 6, 8, 4
#: Windows of so many words have one sampled position less, as edits add up along a walk.
_LONG = 40
_FILTER_BITS = 22
_GAP = np.zeros(1, np.uint64)
#: Everything but letters, digits and bytes beyond ASCII separates words.
_SEPARATORS = bytes(i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def words_of(text: str | None) -> Words:
    return Words((text or "").lower().encode("utf-8", "surrogatepass").translate(_SEPARATORS).split())


def edits_within(item: list[int], window: list[int], most: int) -> bool:
    """Whether some stretch of ``window`` is at most ``most`` word edits from ``item``.

    Columns of the edit table are bit vectors of the differences between neighbouring
    cells, so each word of the window costs a few operations on integers.
    """
    masks: dict[int, int] = defaultdict(int)
    for i, word in enumerate(item):
        masks[word] |= 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    if score <= most:
        return True
    for word in window:
        match = masks.get(word, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | ~(diagonal | up), up & diagonal
        score += bool(rise & top) - bool(fall & top)
        if score <= most:
            return True
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(diagonal | rise)) & full, rise & diagonal & full
    return False


class LeakSearch:
    """Finds which of a set of benchmark items a text contains."""

    def __init__(self, items: list[tuple[int, str]], edits: float = 0.2):
        self.edits = edits
        self.items, self._classes = {}, defaultdict(list)
        for item_id, text in items:
            words = words_of(text).hashes(1)
            if len(words):
                self.items[item_id] = words.tolist()
                # items whose lengths differ by less than a quarter share their windows
                self._classes[int(np.log(len(words)) / np.log(1.25))].append((item_id, words))
        self._pairs = np.zeros(1 << _FILTER_BITS, bool)
        self._tables = {}
        for size, members in self._classes.items():
            least = min(len(words) for _, words in members)
            keys = defaultdict(list)
            for item_id, words in members:
                self._pairs[self._slots(words)] = True
                for key in self._keys(words, np.zeros(1, np.int64), least).ravel().tolist():
                    keys[key].append(item_id)
            self._tables[size] = (least, np.array(sorted(keys), np.uint64), dict(keys))

    @staticmethod
    def _slots(words: np.ndarray) -> np.ndarray:
        """Places of neighbouring words in the table of all items' word pairs."""
        return (mix(words[:-1] * np.uint64(3) + words[1:]) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)

    @staticmethod
    def _keys(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Keys of the windows of ``size`` words at ``starts``.

        A walk repeats or advances at each step, by a random bit for the step and the
        word it stands on. Equal stretches make two walks run together again after an
        edit, so most steps of similar windows show the same word.
        """
        steps, keys = 2 * size, []
        samples = min(SAMPLES - (size >= _LONG), steps)
        ends = np.minimum(starts + size, len(words))
        padded = np.append(words, np.uint64(0))
        for walk in range(WALKS):
            rng = np.random.default_rng([walk, size])
            at, seen = starts.copy(), np.empty((steps, len(starts)), np.uint64)
            for step, salt in enumerate(rng.integers(1, 1 << 63, steps, dtype=np.uint64)):
                word = np.where(at < ends, padded[np.minimum(at, len(words))], np.uint64(0))
                seen[step] = word
                at += (mix(word ^ salt) & np.uint64(1)).astype(np.int64)
            for key in range(KEYS):
                total = np.full(len(starts), walk * KEYS + key, np.uint64)
                for step in rng.choice(steps, samples, replace=False):
                    total = mix(total ^ seen[step])
                keys.append(total)
        return np.stack(keys)

    def find(self, texts: list[str | None]) -> list[list[int]]:
        """For each text, the ids of the items that it contains, in ascending order.

        The texts are searched as one row of words with a gap between neighbours, since
        the walks cost the same for one window as for thousands.
        """
        each = [words_of(text).hashes(1) for text in texts]
        begins = np.cumsum([0] + [len(words) + 1 for words in each])
        words = np.concatenate([part for words in each for part in (words, _GAP)] or [_GAP])
        known = np.zeros(len(words) + 1, np.int64)
        np.cumsum(self._pairs[self._slots(words)], out=known[1:-1])
        known[-1] = known[-2]
        found: list[set[int]] = [set() for _ in texts]
        for least, keys, owners in self._tables.values():
            # an edit breaks at most two pairs of neighbours, so a leak keeps the others
            need = max(0, least - 1 - 2 * int(self.edits * least * 1.25))
            last = np.minimum(np.arange(len(words)) + least - 1, len(words))
            starts = np.flatnonzero((known[last] - known[:-1] >= need) & (words != 0))
            for some in (starts[i : i + 16_384] for i in range(0, len(starts), 16_384)):
                made = self._keys(words, some, least)
                at = np.minimum(np.searchsorted(keys, made), len(keys) - 1)
                rows, columns = np.nonzero(keys[at] == made)
                docs = np.searchsorted(begins, some[columns], "right") - 1
                checked = set()
                for start, key, doc in zip(some[columns].tolist(), made[rows, columns].tolist(), docs.tolist()):
                    for item in owners[key]:
                        size = len(self.items[item])
                        # one check serves all candidates of an item that start close together
                        place = (item, doc, start // size)
                        if item in found[doc] or place in checked:
                            continue
                        checked.add(place)
                        most, start = int(self.edits * size), start // size * size
                        stretch = words[max(begins[doc], start - most) : min(begins[doc + 1] - 1, start + 2 * size + 2 * most)]
                        if edits_within(self.items[item], stretch.tolist(), most):
                            found[doc].add(item)
        return [sorted(items) for items in found]


def _column_search(sent: Broadcast):
    @F.pandas_udf("array<long>")
    def search(texts: pd.Series) -> pd.Series:
        rows = texts.tolist()
        return pd.Series([found for i in range(0, len(rows), 500) for found in sent.value.find(rows[i : i + 500])], dtype=object)

    return search


def leaked_items(text: Column, benchmark: DataFrame, edits: float = 0.2, items_at_once: int = 20_000) -> Column:
    """Ids of the benchmark items (``item_id, text``) that a text contains.

    An item counts if some stretch of the text is within ``edits`` of its length in word
    edits; case and punctuation do not matter. Null texts contain nothing, items without
    an id or words are in no text, and the same text always has the same result.

    The items go out in groups of at most about ``items_at_once``, each with a search of
    its own, so what a task holds does not grow with the benchmark.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text")
    groups = max(1, -(-items.count() // items_at_once))
    spark, found = benchmark.sparkSession, []
    for group in range(groups):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        search = LeakSearch(sorted((row["item_id"], row["text"]) for row in rows), edits)
        found.append(_column_search(spark.sparkContext.broadcast(search))(text))
    return F.array_sort(F.array_distinct(F.concat(*found)))
