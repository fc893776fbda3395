"""Groups of spelling variants: rare words one edit away from a much more common one.

Reduced-alphabet generation: every letter is hashed to one of four symbols, so a word
becomes a reduced word. All strings within one edit of a reduced word are generated, about
nine for each letter, and joined with the reduced words of the vocabulary. Words one edit
apart always meet, since an edit of a word changes at most one symbol of its reduced word;
those that meet are then compared by their own letters.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.membership import KeyFilter, key_filter
from lakeload.llm.scratch import Scratch
from lakeload.llm.shingles import mix

_SYMBOLS = 4
_BASE = 0x9E3779B97F4A7C15
_UNBASE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Distinct words that a task counts before it hands them on.
_HELD = 50_000


def word_counts(docs: DataFrame, least_length: int = 6) -> DataFrame:
    """``word, n``: runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) and how often they occur.

    Only A-Z are lower-cased; runs of fewer than ``least_length`` letters are left out, as
    are null texts. Repeated rows count again.
    """
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % least_length)

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(run.findall(text.as_py().lower().decode("utf-8", "replace")))
                if len(found) >= _HELD:
                    yield rows(found)
                    found.clear()
        yield rows(found)

    texts = docs.where("text IS NOT NULL").select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _symbols(words: list[str]):
    """Places and symbols (1 to 4) of the words of each length."""
    lengths = np.array([len(w) for w in words])
    for length in np.unique(lengths[lengths > 0]).tolist():
        places = np.flatnonzero(lengths == length)
        codes = np.frombuffer("".join(words[i] for i in places).encode("utf-32-le", "surrogatepass"), np.uint32)
        yield places, (mix(codes.astype(np.uint64)) % np.uint64(_SYMBOLS) + np.uint64(1)).reshape(-1, length)


def _powers(count: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(count, _BASE, np.uint64)])


def reduced_key(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit key of each row of symbols."""
    return (symbols * _powers(symbols.shape[1] - 1)).sum(axis=1, dtype=np.uint64)


def neighbour_keys(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all different strings within one edit of each row, and the row of each key."""
    rows, length = symbols.shape
    powers = _powers(length)
    sums = np.concatenate([np.zeros((rows, 1), np.uint64), np.cumsum(symbols * powers[:-1], axis=1, dtype=np.uint64)], axis=1)
    whole = sums[:, -1:]
    # of equal neighbours only the first is dropped, and a symbol is put before its like, not after
    before = np.concatenate([np.zeros((rows, 1), np.uint64), symbols], axis=1)
    dropped = sums[:, :-1] + (whole - sums[:, 1:]) * _UNBASE
    keys, kept = [whole, dropped], [np.ones((rows, 1), bool), before[:, :-1] != symbols]
    for symbol in np.arange(1, _SYMBOLS + 1, dtype=np.uint64):
        keys += [whole + (symbol - symbols) * powers[:-1], sums + symbol * powers + (whole - sums) * np.uint64(_BASE)]
        kept += [symbols != symbol, before != symbol]
    kept = np.concatenate(kept, axis=1)
    return np.concatenate(keys, axis=1)[kept], np.nonzero(kept)[0]


def _reduce(batches):
    for batch in batches:
        keys = np.zeros(batch.num_rows, np.uint64)
        for places, symbols in _symbols(batch["word"].to_pylist()):
            keys[places] = reduced_key(symbols)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch["word"], batch["n"]], names=["key", "near", "near_n"])


def _neighbourhoods(known: KeyFilter):
    """The neighbourhood of every word, without keys that no reduced word has."""
    def generate(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                some = batch["word"].slice(start, 1000)
                for places, symbols in _symbols(some.to_pylist()):
                    keys, rows = neighbour_keys(symbols)
                    found = known.may_hold(keys)
                    words = some.take(pa.array(places[rows[found]]))
                    yield pa.RecordBatch.from_arrays([pa.array(keys[found].view(np.int64)), words], names=["key", "word"])
    return generate


def near_words(vocabulary: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, near, near_n``: all words one edit from each word, with their counts."""
    reduced = scratch.keep(vocabulary.mapInArrow(_reduce, "key long, near string, near_n long"), "reduced")
    known = key_filter(reduced.select("key"), vocabulary.count())
    keys = vocabulary.select("word").mapInArrow(_neighbourhoods(known), "key long, word string")
    # Spark expects no more keys than words, and would gather all of them on its driver to broadcast them
    return keys.join(reduced.hint("merge"), "key").where(F.levenshtein("word", "near", 1) == 1).drop("key")


def _last_forms(forms: DataFrame, scratch: Scratch) -> DataFrame:
    """``word, root``: where following the forms of each word ends.

    Each round doubles the steps taken. Every form is several times as common as its
    word, so chains are short and never closed.
    """
    roots, turn = scratch.keep(forms.select("word", F.col("form").alias("root")), "roots-0"), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        turn += 1
        roots = scratch.keep(moved, f"roots-{turn}")
        if roots.where("moved").isEmpty():
            return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """The common form of every word, and how many words are one edit away.

    ``words`` has ``word, n``. Words with ``least_length`` letters and ``least_count``
    occurrences take part; null words and counts do not, and the counts of repeated words
    are added up. Two words are near if they differ by one letter inserted, deleted or
    replaced. A word's ``form`` is the most common near word (of equal ones the first in
    code-point order) if that occurs ``ratio`` times as often, else null.

    Returns ``word, form, root, n, n_near, form_n``; ``root`` is the last form of the chain.
    """
    scratch = Scratch(words.sparkSession, "spelling")
    counted = words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
    vocabulary = scratch.keep(counted.where(F.col("n") >= least_count), "vocabulary")
    near = near_words(vocabulary, scratch)
    best = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = vocabulary.join(best, "word", "left").withColumn("form_n", -F.col("best.less"))
    common = F.col("form_n").cast("decimal(20,0)") >= F.col("n").cast("decimal(20,0)") * ratio
    found = found.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("best.near")).alias("form"), F.when(common, F.col("form_n")).alias("form_n"))
    found = scratch.keep(found, "forms")
    roots = _last_forms(found.where("form IS NOT NULL"), scratch)
    return found.join(roots.hint("merge"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
