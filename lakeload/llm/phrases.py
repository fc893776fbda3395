"""Phrases that stand together more often than their parts do, for each language.

Set-oriented mining (SETM): the occurrences of frequent phrases are a stored relation,
sorted by piece of text and position. Occurrences of length k at neighbouring positions of
one piece are merge-joined to occurrences of length k + 1; these are grouped and counted;
and a semi-join with the frequent groups leaves what the next length starts from.

A row of the relation holds the words of many pieces in their order, as 64-bit hashes of
language and word, with a zero where a run of frequent occurrences ends. So neighbours
are joined without moving any row, and only counts of distinct phrases are shuffled. The
semi-join asks a filter of bounded size (``membership``); what it lets through wrongly is
counted in full at the next length and fails there, so all counts are exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.llm.membership import KeyFilter, key_filter
from lakeload.llm.scratch import Scratch
from lakeload.llm.shingles import mix

#: Bytes of text, or words of the relation, that are worked on at once.
_BLOCK = 1 << 18
#: Words in a row of the relation; Spark hands 10,000 rows at once to a task.
_ROW = 128
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
_WORD, _SPACE, _END = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _END
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _blocks(texts: Iterable[bytes]):
    """Texts in lower case, joined or cut at ends of pieces, some at a time."""
    held, size = [], 0
    for text in texts:
        start = 0
        while len(text) - start > 2 * _BLOCK and (cut := _PIECE_END.search(text, start + _BLOCK)):
            yield text[start : cut.end()].lower()
            start = cut.end()
        held.append(text[start:])
        size += len(held[-1])
        if size >= _BLOCK:
            yield b"\n".join(held).lower()
            held, size = [], 0
    if held:
        yield b"\n".join(held).lower()


def _words(block: bytes, lang: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end, hash and piece of each word of a block."""
    data = np.frombuffer(block, np.uint8)
    kinds = _KINDS[data]
    inside = kinds == _WORD
    edges = np.flatnonzero(np.diff(np.r_[False, inside, False]))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros(0, np.uint64), starts
    lengths = ends - starts
    powers = np.cumprod(np.r_[np.uint64(1), np.full(lengths.max(), _BASE, np.uint64)])
    begin = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(begin, lengths)
    sums = np.add.reduceat((data[inside].astype(np.uint64) + np.uint64(1)) * powers[place], begin)
    salt = np.uint64(int.from_bytes(blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest()))
    return starts, ends, mix(mix(sums) ^ salt) | np.uint64(1), np.cumsum(kinds == _END)[starts]


def _texts_by_lang(batch: pa.RecordBatch) -> dict[str, Iterator[bytes]]:
    """The texts of each language, taken out of the batch one by one."""
    places: dict[str, list[int]] = {}
    for place, lang in enumerate(batch["lang"].to_pylist()):
        places.setdefault(lang, []).append(place)
    return {lang: (batch["text"][i].as_py() for i in some) for lang, some in places.items()}


def _count_words(batches):
    """Occurrences of each distinct word of a block; the empty word counts all words."""
    for batch in batches:
        for lang, texts in _texts_by_lang(batch).items():
            for block in _blocks(texts):
                starts, ends, hashes, _ = _words(block, lang)
                keys, first, counts = np.unique(hashes, return_index=True, return_counts=True)
                found = [block[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.r_[np.uint64(0), keys].view(np.int64)), pa.array([lang] * (len(keys) + 1), pa.string()),
                    pa.array([b"", *found], pa.binary()), pa.array(np.r_[len(hashes), counts].astype(np.int64)),
                ], names=["w1", "lang", "word", "f"])


def _windows(words: np.ndarray, length: int) -> np.ndarray:
    """Where ``length`` words follow each other without a zero."""
    if len(words) < length:
        return np.zeros(0, np.int64)
    whole = np.cumsum(np.r_[0, words != 0])
    return np.flatnonzero(whole[length:] - whole[:-length] == length)


def _keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    keys = words[starts]
    for i in range(1, length):
        keys = mix(keys * _BASE + words[starts + i])
    return keys


def _frequent_runs(words: np.ndarray, length: int, frequent: KeyFilter) -> np.ndarray:
    """The words of frequent occurrences; neighbours share a run, and a zero ends each run."""
    starts = _windows(words, length)
    starts = starts[frequent.may_hold(_keys(words, starts, length))]
    if not len(starts):
        return np.zeros(0, np.uint64)
    last = np.r_[np.diff(starts) != 1, True]
    counts = np.where(last, length + 1, 1)
    begin = np.cumsum(counts) - counts
    place = np.arange(counts.sum()) - np.repeat(begin, counts)
    return np.where(place == length, np.uint64(0), words[np.minimum(np.repeat(starts, counts) + place, len(words) - 1)])


def _rows(runs: np.ndarray) -> pa.RecordBatch:
    """Rows of about ``_ROW`` words, cut at ends of runs; readers hold thousands of rows at once."""
    ends = np.flatnonzero(runs == 0) + 1
    cuts = ends[np.r_[np.diff(ends // _ROW) > 0, True]] if len(ends) else ends
    words = pa.ListArray.from_arrays(pa.array(np.r_[0, cuts].astype(np.int32)), pa.array(runs.view(np.int64)))
    return pa.RecordBatch.from_arrays([words], names=["words"])


def _frequent_words(frequent: KeyFilter):
    def keep(batches):
        for batch in batches:
            for lang, texts in _texts_by_lang(batch).items():
                for block in _blocks(texts):
                    _, _, hashes, piece = _words(block, lang)
                    ends = np.flatnonzero(np.diff(piece)) + 1
                    yield _rows(_frequent_runs(np.insert(hashes, ends, 0), 1, frequent))
    return keep


def _longer_runs(length: int, frequent: KeyFilter):
    def keep(batches):
        for words in _relation(batches):
            yield _rows(_frequent_runs(words, length, frequent))
    return keep


def _relation(batches) -> Iterator[np.ndarray]:
    """The words of stored rows, some at a time."""
    for batch in batches:
        offsets = batch["words"].offsets.to_numpy()
        start = 0
        while start < len(offsets) - 1:
            end = max(start + 1, np.searchsorted(offsets, offsets[start] + _BLOCK))
            part = batch["words"].slice(start, end - start)
            yield part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            start = end


def _count_phrases(length: int):
    def count(batches):
        for words in _relation(batches):
            starts = _windows(words, length)
            _, first, counts = np.unique(_keys(words, starts, length), return_index=True, return_counts=True)
            columns = [pa.array(words[starts[first] + i].view(np.int64)) for i in range(length)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts)], names=[*_names(length), "f"])
    return count


def _names(length: int) -> list[str]:
    return [f"w{i}" for i in range(1, length + 1)]


def _filter(groups: DataFrame, length: int) -> KeyFilter:
    names = _names(length)

    def keys(batches):
        for batch in batches:
            words = np.stack([batch[n].to_numpy(zero_copy_only=False).view(np.uint64) for n in names])
            found = words[0]
            for row in words[1:]:
                found = mix(found * _BASE + row)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["key"])

    return key_filter(groups.select(*names).mapInArrow(keys, "key long"), groups.count())


def frequent_phrases(docs: DataFrame, scratch: Scratch, least: int, longest: int) -> tuple[DataFrame, list[DataFrame]]:
    """Words with their counts, and for each length the phrases found ``least`` times or more."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    counted = texts.mapInArrow(_count_words, "w1 long, lang string, word binary, f long").groupBy("w1", "lang", "word").agg(F.sum("f").alias("f"))
    words = scratch.keep(counted.where((F.col("f") >= least) | (F.col("w1") == 0)), "words")
    groups = [words.where("w1 <> 0").select("w1", "f")]
    relation = scratch.keep(texts.mapInArrow(_frequent_words(_filter(groups[0], 1)), "words array<long>"), "occurrences-1")
    for length in range(2, longest + 1):
        schema = ", ".join(f"{n} long" for n in [*_names(length), "f"])
        found = relation.mapInArrow(_count_phrases(length), schema).groupBy(*_names(length)).agg(F.sum("f").alias("f"))
        groups.append(scratch.keep(found.where(F.col("f") >= least), f"groups-{length}"))
        if length < longest:
            longer = relation.mapInArrow(_longer_runs(length, _filter(groups[-1], length)), "words array<long>")
            relation = scratch.keep(longer, f"occurrences-{length}")
        scratch.drop(f"occurrences-{length - 1}")
    return words, groups


def collocations(docs: DataFrame, least: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """The phrases of each language whose words belong together most.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into words at
    blanks and tabs; A-Z count as a-z. A phrase has 2 to ``longest`` words of one piece and
    occurs ``a >= least`` times. Cutting it in two parts that occur ``l`` and ``r`` times
    gives ``2000000 * a / (l + r)``, rounded down; its score is that of the worst cut (the
    first of equal ones). A phrase goes if a longer one that holds it occurs at least
    ``covered`` % as often.

    Returns ``lang, rank, phrase, a, l, r, n, score`` for the ``top`` best phrases of each
    language, ties by ``a`` and then by the phrase's bytes; ``n`` counts all words of the
    language. A null language counts as ``und``, a null text has no words, repeated rows
    count again, and no documents give no rows.
    """
    scratch = Scratch(docs.sparkSession, "phrases")
    words, groups = frequent_phrases(docs, scratch, least, longest)
    keyed = [g.select(F.array(*_names(i)).alias("key"), "f") for i, g in enumerate(groups, 1)]
    known = reduce(DataFrame.unionAll, keyed)
    phrases = reduce(DataFrame.unionAll, keyed[1:]).withColumn("size", F.size("key"))

    exact = lambda c: F.col(c).cast("decimal(20,0)")
    cuts = phrases.select("key", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": F.slice("key", 1, F.col("cut")), "right": F.slice("key", F.col("cut") + 1, F.size("key"))})
    cuts = cuts.join(known.select(F.col("key").alias("left"), F.col("f").alias("l")), "left")
    cuts = cuts.join(known.select(F.col("key").alias("right"), F.col("f").alias("r")), "right").withColumns({"a_": exact("a"), "lr": exact("l") + exact("r")})
    score = F.expr("CAST(2000000 AS DECIMAL(10,0)) * a_ div lr").alias("score")
    scored = cuts.groupBy("key", "a").agg(F.min(F.struct(score, "cut", "l", "r")).alias("worst"))

    spans = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> slice(key, i, n))))")
    longer = phrases.where("size > 2").select(F.explode(spans).alias("key"), "f").groupBy("key").agg(F.max("f").alias("longer"))
    kept = scored.join(longer, "key", "left").withColumn("longer", F.coalesce("longer", F.lit(0)))
    kept = kept.where(exact("longer") * 100 < exact("a") * covered)

    parts = kept.select("key", "a", "worst", F.posexplode("key").alias("place", "w1")).join(words.select("w1", "lang", "word"), "w1")
    whole = parts.groupBy("key", "a", "worst", "lang").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("parts"))
    phrase = F.array_join(F.transform("parts", lambda p: p["word"].cast("string")), " ").alias("phrase")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = whole.select("lang", phrase, "a", "worst.l", "worst.r", "worst.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    totals = words.where("w1 = 0").select("lang", F.col("f").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
