"""Remove text that occurs more than once, byte for byte, anywhere in a corpus.

Suffixes are sorted in groups that can't hold a repeat in common. Of each string of
``LENGTH`` bytes, one place is chosen by its content alone: the lowest hash among its runs
of ``_GRAM`` bytes, its *anchor*. Equal strings have equal anchors, so a repeat is found
among the suffixes that share one. The strings that choose the same place are neighbours
and form a *stretch* of text:

* a stretch that occurs twice is repeated as a whole;
* different stretches of one anchor are sorted as an enhanced suffix array. A scan with a
  stack gives its tree of common-prefix intervals, and those whose occurrences follow
  different bytes are the maximal repeats, each with all of its occurrences;
* where very many different stretches share an anchor, as around a common line, their
  strings are counted one by one instead, so no task has to hold them all.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.membership import KeyFilter, key_filter
from lakeload.llm.scratch import Scratch
from lakeload.llm.shingles import mix

#: Bytes of the shortest string that counts as repeated.
LENGTH = 200
_GRAM = 60
#: Bytes of text that are hashed at once.
_BLOCK = 1 << 18
#: Different stretches of one anchor that are sorted in one task.
_LARGE = 1000
_BASE = 0x9E3779B97F4A7C15
_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_PLACES = np.uint64((1 << 24) - 1)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    count = 4 * _BLOCK
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(count, base, np.uint64)]) for base in (_BASE, pow(_BASE, -1, 1 << 64)))


def _hashes(data: np.ndarray):
    """A function that gives the hash of each string between two arrays of places."""
    powers, unpowers = _powers()
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[data] * powers[: len(data)])])
    return lambda start, end: mix((sums[end] - sums[start]) * unpowers[start])


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def stretches(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, number of strings, repetitions, anchor and content of each stretch.

    ``first`` tells where a string of ``LENGTH`` bytes starts in one text. Equal stretches
    that follow each other, as in ``xxxx``, are given once, with their number.
    """
    hashes = _hashes(data)
    places = np.arange(len(data) - _GRAM + 1)
    grams = hashes(places, places + _GRAM)
    # of equal grams the last is chosen
    lowest = _lowest((grams & ~_PLACES) | (_PLACES - places.astype(np.uint64)), LENGTH - _GRAM + 1)
    begins = first & np.r_[True, (lowest[1:] != lowest[:-1]) | ~first[:-1]]
    start = np.flatnonzero(begins)
    count = np.add.reduceat(first, start, dtype=np.int64) if len(start) else start
    anchor = grams[(_PLACES - (lowest[start] & _PLACES)).astype(np.int64)]
    content = mix(hashes(start, start + count + LENGTH - 1) ^ count.astype(np.uint64))
    new = np.r_[True, (content[1:] != content[:-1]) | (start[1:] != start[:-1] + count[:-1])][: len(start)]
    times = np.diff(np.r_[np.flatnonzero(new), len(new)])
    return start[new], count[new], times, anchor[new], content[new]


def _blocks(column: pa.Array):
    """Texts laid end to end, some at a time: their bytes, rows, places, and starts in the text.

    Long texts are cut into parts that share all but one byte of a string.
    """
    held, size = [], 0
    for row, text in enumerate(column):
        text = text.as_py()
        for start in range(0, len(text) - LENGTH + 1, _BLOCK):
            held.append((row, start, text[start : start + _BLOCK + LENGTH - 1]))
            size += len(held[-1][2])
            if size >= _BLOCK:
                yield _laid_out(held)
                held, size = [], 0
    if held:
        yield _laid_out(held)


def _laid_out(held: list):
    lengths = np.array([len(part) for _, _, part in held])
    data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
    ends = np.cumsum(lengths)
    first = np.ones(len(data), bool)
    for end in ends.tolist():
        first[end - LENGTH + 1 : end] = False
    rows, starts = (np.array([part[i] for part in held]) for i in (0, 1))
    return data, first[: len(data) - LENGTH + 1], rows, starts, ends - lengths


def _count_stretches(batches):
    for batch in batches:
        for data, first, *_ in _blocks(batch["text"]):
            _, _, times, anchor, content = stretches(data, first)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(times)], names=["anchor", "content", "times"])


def _find_stretches(shared: KeyFilter, mixed: KeyFilter):
    """All occurrences of stretches with a shared anchor; one of each block brings its bytes along."""
    def find(batches):
        for batch in batches:
            for data, first, rows, starts, begins in _blocks(batch["text"]):
                start, count, times, anchor, content = stretches(data, first)
                some = shared.may_hold(anchor)
                start, count, times, anchor, content = (a[some] for a in (start, count, times, anchor, content))
                part = np.searchsorted(begins, start, side="right") - 1
                told = np.zeros(len(start), bool)
                told[np.unique(content, return_index=True)[1]] = True
                told &= mixed.may_hold(anchor)
                texts = [data[a : a + n + LENGTH - 1].tobytes() if t else None for a, n, t in zip(start.tolist(), count.tolist(), told.tolist())]
                yield pa.RecordBatch.from_arrays([
                    batch["doc"].take(pa.array(rows[part])), pa.array(starts[part] + start - begins[part]), pa.array(count), pa.array(times),
                    pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(texts, pa.binary()),
                ], names=["doc", "at", "count", "times", "anchor", "content", "bytes"])
    return find


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix; 0 if it is shorter than ``LENGTH``."""
    if a[:LENGTH] != b[:LENGTH]:
        return 0
    size = min(len(a), len(b))
    rest = int.from_bytes(a[LENGTH:size]) ^ int.from_bytes(b[LENGTH:size])
    return size - (rest.bit_length() + 7) // 8


def maximal_repeats(texts: list[bytes]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int]]]:
    """The maximal repeats among suffixes of at least ``LENGTH`` bytes.

    Returns the sorted suffixes as (text, start), and each repeat as (length, first, last):
    it occurs at the start of all suffixes from ``first`` to ``last`` and nowhere else.
    """
    suffixes = sorted((text[i:], number, i) for number, text in enumerate(texts) for i in range(len(text) - LENGTH + 1))
    # how many suffixes so far follow another byte than the one before; a text's start is unlike all
    changes, before = [0], None
    found, open_ = [], []
    for k in range(1, len(suffixes) + 1):
        text, number, i = suffixes[k - 1]
        left = texts[number][i - 1] if i else None
        changes.append(changes[-1] + (left is None or left != before))
        before = left
        common = _common(text, suffixes[k][0]) if k < len(suffixes) else 0
        first = k - 1
        while open_ and open_[-1][0] > common:
            length, first = open_.pop()
            if changes[k] > changes[first + 1] or suffixes[first][2] == 0:
                found.append((length, first, k - 1))
        if common and (not open_ or open_[-1][0] < common):
            open_.append((common, first))
    return [(number, i) for _, number, i in suffixes], found


def _repeated_parts(texts: list[bytes]) -> list[list[tuple[int, int]]]:
    """The parts of each text that its maximal repeats cover, joined."""
    suffixes, repeats = maximal_repeats(texts)
    spans: list[list[tuple[int, int]]] = [[] for _ in texts]
    # inner intervals come first and are longer, so each suffix is taken once
    onward = list(range(len(suffixes) + 1))

    def free(k):
        while onward[k] != k:
            onward[k] = onward[onward[k]]
            k = onward[k]
        return k

    for length, first, last in repeats:
        k = free(first)
        while k <= last:
            number, i = suffixes[k]
            spans[number].append((i, i + length))
            onward[k] = k + 1
            k = free(k)
    joined = []
    for some in spans:
        parts: list[tuple[int, int]] = []
        for start, end in sorted(some):
            if parts and start <= parts[-1][1]:
                parts[-1] = (parts[-1][0], max(end, parts[-1][1]))
            else:
                parts.append((start, end))
        joined.append(parts)
    return joined


_PART = "anchor long, content long, start long, end long"


def _sort_groups(batches):
    """Repeated parts of the stretches of each anchor; rows come sorted by anchor and content."""
    def rows():
        found = [(anchor, content, a, b) for content, parts in zip(contents, _repeated_parts(texts)) for a, b in parts] if len(texts) > 1 else []
        columns = list(zip(*found)) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["anchor", "content", "start", "end"])

    anchor, contents, texts = None, [], []
    for batch in batches:
        for key, content, text in zip(batch["anchor"].to_pylist(), batch["content"].to_pylist(), batch["bytes"]):
            if key != anchor:
                yield rows()
                anchor, contents, texts = key, [], []
            if not contents or contents[-1] != content:
                contents.append(content)
                texts.append(text.as_py())
    yield rows()


def _strings(batches):
    """Every string of ``LENGTH`` bytes of some stretches, by its hash."""
    for batch in batches:
        for anchor, content, text in zip(batch["anchor"].to_pylist(), batch["content"].to_pylist(), batch["bytes"]):
            data = np.frombuffer(text.as_py(), np.uint8)
            start = np.arange(len(data) - LENGTH + 1)
            keys = pa.array(_hashes(data)(start, start + LENGTH).view(np.int64))
            same = lambda value: pa.array(np.full(len(start), value, np.int64))
            yield pa.RecordBatch.from_arrays([same(anchor), same(content), pa.array(start), keys], names=["anchor", "content", "start", "string"])


def _cut(batches):
    """Texts without their repeated parts."""
    for batch in batches:
        sizes, removed, runs, kept = [], [], [], []
        for text, spans in zip(batch["text"], batch["spans"]):
            data = text.as_py() or b""
            parts, at, gone, count = [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or []):
                if span[0] > at or not count:
                    parts.append(data[at : span[0]])
                    count += 1
                    gone += span[1] - span[0]
                    at = span[1]
                elif span[1] > at:
                    gone += span[1] - at
                    at = span[1]
            parts.append(data[at:])
            sizes.append(len(data))
            removed.append(gone)
            runs.append(count)
            kept.append(b"".join(parts))
        long = lambda values: pa.array(values, pa.int64())
        yield pa.RecordBatch.from_arrays([batch["record"], long(sizes), long(removed), long(runs), pa.array(kept, pa.binary())], names=["record", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_spans(docs: DataFrame, scratch: Scratch) -> DataFrame:
    """``doc, start, end`` of text that occurs elsewhere; spans of a text may overlap.

    ``docs`` has ``doc``, a key, and ``text``, which is binary and not null.
    """
    docs = docs.where(F.octet_length("text") >= LENGTH)
    counted = docs.mapInArrow(_count_stretches, "anchor long, content long, times long").groupBy("anchor", "content").agg(F.sum("times").alias("n"))
    counted = counted.groupBy("anchor").agg(F.count(F.lit(1)).alias("contents"), F.sum("n").alias("n"))
    shared = scratch.keep(counted.where("n > 1").select("anchor", "contents"), "anchors")
    mixed = shared.where("contents > 1")
    filters = [key_filter(some.select("anchor"), some.count()) for some in (shared, mixed)]
    key = docs.schema["doc"].dataType.simpleString()
    schema = f"doc {key}, at long, count long, times long, anchor long, content long, bytes binary"
    found = scratch.keep(docs.mapInArrow(_find_stretches(*filters), schema), "stretches")

    groups = found.where("bytes IS NOT NULL").select("anchor", "content", "bytes").join(mixed, "anchor")
    small = groups.where(F.col("contents") <= _LARGE).repartition("anchor").sortWithinPartitions("anchor", "content")
    parts = small.select("anchor", "content", "bytes").mapInArrow(_sort_groups, _PART)
    strings = scratch.keep(groups.where(F.col("contents") > _LARGE).select("anchor", "content", "bytes").mapInArrow(_strings, "anchor long, content long, start long, string long"), "strings")
    twice = strings.groupBy("anchor", "string").agg(F.min("content").alias("a"), F.max("content").alias("b")).where("a < b")
    single = strings.join(twice, ["anchor", "string"], "left_semi").select("anchor", "content", "start", (F.col("start") + LENGTH).alias("end")).distinct()
    parts = scratch.keep(parts.unionByName(single), "parts")

    places = found.select("doc", "at", "count", "times", "anchor", "content")
    whole = places.groupBy("anchor", "content").agg(F.sum("times").alias("n")).where("n > 1").select("anchor", "content")
    whole = places.join(whole, ["anchor", "content"], "left_semi").select("doc", F.col("at").alias("start"), (F.col("at") + F.col("count") * F.col("times") + LENGTH - 1).alias("end"))
    pieces = places.join(parts, ["anchor", "content"]).select("doc", (F.col("at") + F.col("start")).alias("start"), (F.col("at") + F.col("end")).alias("end"))
    return whole.unionByName(pieces)


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere.

    Texts are taken as UTF-8 bytes, and strings never cross them. All copies go, not all but
    one, and what is left is not searched again. Returns the columns of ``docs`` as a struct
    ``record``, so that no name can clash, with ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    of removed bytes) and ``kept``, the other bytes. A null text counts as empty. Repeated
    rows are copies of each other, so both lose what is long enough.
    """
    scratch = Scratch(docs.sparkSession, "repeats")
    doc = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    texts = docs.where("text IS NOT NULL").select(doc, F.col("text").cast("binary").alias("text"))
    spans = repeated_spans(texts, scratch).groupBy("doc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record"), doc).join(scratch.keep(spans, "spans"), "doc", "left")
    rows = rows.select("record", F.col("record.text").cast("binary").alias("text"), "spans")
    kind = rows.schema["record"].dataType.simpleString()
    return rows.mapInArrow(_cut, f"record {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
