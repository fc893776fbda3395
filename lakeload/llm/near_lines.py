"""Near copies of lines: one line of each group stays in the corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.alike import links_across, similar
from lakeload.llm.components import connected_components
from lakeload.llm.membership import KeyFilter, key_filter
from lakeload.llm.scratch import Scratch
from lakeload.llm.shingles import mix

#: Twelve bands of four minhashes: lines with a similarity of 0.85 meet in a band with
#: probability 1 - (1 - 0.85^4)^12 = 0.9999.
_BANDS, _ROWS = 12, 4
_SEEDS = (mix(np.arange(1, _BANDS * _ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
#: Characters of a shingle. One starts at every character that has enough after it.
_SIZE = 7
#: About so many characters are hashed at once, to stay in the processor's cache.
_CHUNK = 1 << 17


def _hashed(lines: list[str]):
    """Shingle hashes of some lines at a time, with the place where each line's begin."""
    start = 0
    while start < len(lines):
        end, room = start, _CHUNK
        while end < len(lines) and (room > 0 or end == start):
            room -= len(lines[end])
            end += 1
        # a shorter line is one shingle; no line holds the character that fills it up
        some = [line.ljust(_SIZE, "\n") for line in lines[start:end]]
        codes = np.frombuffer("".join(some).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        hashes = np.zeros(len(codes) - _SIZE + 1, np.uint64)
        for i in range(_SIZE):
            hashes *= np.uint64(0x9E3779B97F4A7C15)
            hashes += codes[i : i + len(hashes)]
        lengths = np.array([len(line) for line in some])
        inside = np.ones(len(codes), bool)
        for i in range(1, _SIZE):
            inside[np.cumsum(lengths) - i] = False
        counts = lengths - _SIZE + 1
        yield mix(hashes[inside[: len(hashes)]]), np.cumsum(counts) - counts
        start = end


def line_sets(lines: list[str]) -> list[np.ndarray]:
    """Sorted distinct hashes of each line's character shingles."""
    return [np.unique(one) for hashes, starts in _hashed(lines) for one in np.split(hashes, starts[1:])]


def _sign(batches):
    """The band keys of every line."""
    for batch in batches:
        keys = []
        for hashes, starts in _hashed(batch["line"].to_pylist()):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            lowest = np.stack([np.minimum.reduceat(short * seed, starts) for seed in _SEEDS]).astype(np.uint64)
            key = np.repeat(np.arange(_BANDS, dtype=np.uint64)[:, None], len(starts), axis=1)
            for row in range(_ROWS):
                key = mix(key * np.uint64(0x9E3779B97F4A7C15) + lowest[row::_ROWS] + np.uint64(1))
            keys.append(np.ascontiguousarray(key.T).view(np.int64))
        keys = np.concatenate(keys) if keys else np.zeros((0, _BANDS), np.int64)
        bands = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * _BANDS, pa.int32()), pa.array(keys.ravel()))
        yield pa.RecordBatch.from_arrays([batch["node"], bands], names=["node", "bands"])


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, pos, line, node``: each line with visible characters, in lower case, and its digest."""
    doc = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("doc")
    # the digest of a text is taken before its lines are split, so once for each document
    rows = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(doc, "text")
    rows = rows.select("doc", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    rows = rows.select("doc", "pos", F.lower(F.trim("line")).alias("line")).where(F.col("line").rlike(r"\S"))
    return rows.select("doc", "pos", "line", F.unhex(F.md5("line")).alias("node"))


def _in_common_bands(common: KeyFilter):
    """One row for each band of a line that other lines seem to share."""
    def find(batches):
        for batch in batches:
            bands = batch["bands"].flatten().to_numpy(zero_copy_only=False)
            places = np.flatnonzero(common.may_hold(bands.view(np.uint64)))
            yield pa.RecordBatch.from_arrays([batch["node"].take(pa.array(places // _BANDS)), pa.array(bands[places])], names=["node", "band"])
    return find


def _links(lines: DataFrame, scratch: Scratch, percent: int) -> DataFrame:
    """Pairs of different lines whose shingle sets are alike."""
    signed = lines.select("node", "line").mapInArrow(_sign, "node binary, bands array<long>").groupBy("node").agg(F.first("bands").alias("bands"))
    signed = scratch.keep(signed, "bands")
    # most bands belong to one line; they are counted first, so that lines only move for the others
    common = signed.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 1").select("band")
    common = scratch.keep(common, "common")
    keys = scratch.keep(signed.mapInArrow(_in_common_bands(key_filter(common, common.count())), "node binary, band long"), "keys")
    for name in ("bands", "common"):
        scratch.drop(name)

    shared = keys.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high")
    shared = scratch.keep(shared, "shared")
    pairs = shared.select(F.col("low").alias("a"), F.col("high").alias("b"))
    many = keys.join(shared.where("n > 2").select("band", "low", "high"), "band")
    pairs = pairs.unionByName(many.where("node > low").select(F.col("low").alias("a"), F.col("node").alias("b")))
    pairs = pairs.unionByName(many.where("node < high").select(F.col("node").alias("a"), F.col("high").alias("b")))
    pairs = scratch.keep(pairs.distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = lines.select("node", "line").join(wanted, "node", "left_semi").groupBy("node").agg(F.min("line").alias("line"))
    texts = scratch.keep(texts, "texts")
    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("line").alias("x")), "a").join(texts.select(F.col("node").alias("b"), F.col("line").alias("y")), "b")
    links = scratch.keep(both.where(similar(F.col("x"), F.col("y"), line_sets, percent)).select("a", "b"), "links")

    # of four lines or more, two may not have met; those that links join need not
    more = keys.join(shared.where("n > 3").select("band"), "band").join(connected_components(links, scratch, "first"), "node", "left")
    more = more.select(F.col("band").alias("bucket"), F.col("node").alias("id"), F.coalesce("component", "node").alias("component"))
    contents = texts.select(F.col("node").alias("id"), F.col("line").alias("content"))
    links = links.unionByName(scratch.keep(links_across(more, contents, line_sets, percent), "more-links"))
    for name in ("keys", "shared", "pairs", "texts"):
        scratch.drop(name)
    return links


def drop_near_lines(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Keep one line of each group of equal or nearly equal lines.

    Lines are compared without outer spaces and upper case. A line's shingles are
    all its strings of seven characters, or the line itself if it is shorter; two lines are
    linked if their sets are ``percent`` % alike (Jaccard). Of each connected group the first line
    stays, by doc_id and position. Lines without visible characters always stay.

    Returns all rows and columns of ``docs`` with the shortened ``text``, as a struct
    ``record`` so that no name can clash, and ``lines_removed``. A text that loses every
    line becomes empty. Rows whose doc_id or text is null do not change; rows that are
    equal in both count as one document.
    """
    scratch = Scratch(docs.sparkSession, "near-lines")
    lines = _lines(docs)
    groups = connected_components(_links(lines, scratch, percent), scratch)
    places = scratch.keep(lines.select("doc", "pos", "node"), "places")
    repeated = places.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("node")
    labels = groups.unionByName(repeated.join(groups, "node", "left_anti").select("node", F.col("node").alias("component")))
    copies = scratch.keep(places.join(labels, "node").select("doc", "pos", "component"), "copies")
    scratch.drop("places")
    first = copies.groupBy("component").agg(F.min(F.struct("doc", "pos")).alias("first"))
    spare = copies.join(first, "component").where(F.struct("doc", "pos") != F.col("first"))
    spare = spare.groupBy("doc").agg(F.collect_set("pos").alias("positions")).select("doc.*", "positions").alias("spare")

    record = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("record")
    rows = docs.select(record).join(spare, (F.col("record.doc_id") == F.col("spare.doc_id")) & (F.xxhash64("record.text") == F.col("spare.version")), "left")
    # a column of its own, so that a text is split once and not for each of its lines
    rows = rows.select("record", "positions", F.when(F.col("positions").isNotNull(), F.split("record.text", "\n")).alias("parts"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("parts") - 1), "positions")
    text = F.when(F.col("positions").isNull(), F.col("record.text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("parts", i)), "\n"))
    return rows.select(F.col("record").withField("text", text).alias("record"), F.coalesce(F.size("positions"), F.lit(0)).alias("lines_removed"))
