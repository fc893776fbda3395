"""Text quality from overlapping heuristics, without hand-made labels."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.llm.scratch import Scratch

GOOD, BAD, SILENT = 1, 0, 2
HEURISTICS = 6
_BINS = 1 << 11
#: Frequent function words of English, German, French and Spanish.
_FUNCTION_WORDS = frozenset(
    "the of and to in is that it for was on are as with be by this at from or an "
    "der die und das von zu mit den ist nicht ein eine auf sich des im für auch "
    "le la les de des et du que qui dans est pour sur un une au par pas avec "
    "el los las en y del se por con una su al como más".split()
)
_MARKS = np.isin(np.arange(256), np.frombuffer(b"#$%&*<>=@[\\]^_`{|}~", np.uint8))
_UPPER = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_LOWER = (np.arange(256) >= 97) & (np.arange(256) <= 122)


def _vote(value: float, good: float, bad: float) -> int:
    """Votes from a value that is good when low; silent between the two limits."""
    return GOOD if value <= good else BAD if value >= bad else SILENT


def votes(text: str | None) -> list[int]:
    """What each heuristic says of a text; all are silent on a text without words."""
    words = (text or "").lower().split()
    if not words:
        return [SILENT] * HEURISTICS
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8), minlength=256)
    letters = max(1, counts[_UPPER].sum() + counts[_LOWER].sum())
    repeats = sum(map(str.__eq__, words, words[1:])) / len(words)
    echoes = sum(map(str.__eq__, words, words[2:])) / len(words)
    functional = sum(map(_FUNCTION_WORDS.__contains__, words)) / len(words)
    short = len(words) < 25  # too few words to tell a habit from chance
    return [
        _vote(counts[_MARKS].sum() / len(words), 0.05, 0.25),  # markup, menus and junk signs
        SILENT if short else _vote(counts[_UPPER].sum() / letters, 0.1, 0.3),  # shouting
        _vote(repeats, 0.02, 0.1),  # one word again and again
        _vote(echoes, 0.05, 0.12),  # the same two words in turn
        SILENT if short else _vote(-functional, -0.1, -0.03),  # lists of words instead of sentences
        _vote(counts[ord("!")] / len(words), 0.02, 0.2),
    ]


def label_accuracies(patterns: dict[tuple[int, ...], int], false_alarms: float = 1.0, rounds: int = 60) -> tuple[np.ndarray, dict[tuple[int, ...], float]]:
    """Expectation-maximisation over vote patterns and how many texts have them.

    Returns each heuristic's chance of each vote (by class and vote) and the probability
    that a text with a pattern is good. Heuristics are taken to err independently; a
    silent one says nothing. ``false_alarms`` is the largest share of good texts that a
    heuristic may vote against: texts beyond it are then taken to be bad.
    """
    rows, sizes = np.array(list(patterns)), np.array(list(patterns.values()), float)
    votes = np.stack([rows == BAD, rows == GOOD], axis=2).astype(float)
    good = (votes[:, :, GOOD].sum(axis=1) + 1) / (votes.sum(axis=(1, 2)) + 2)
    for _ in range(rounds):
        weight = np.stack([sizes * (1 - good), sizes * good])
        chance = np.einsum("cp,pjv->cjv", weight, votes) + 0.1
        chance /= chance.sum(axis=2, keepdims=True)
        chance[GOOD, :, BAD] = np.minimum(chance[GOOD, :, BAD], false_alarms)
        prior = (weight.sum(axis=1) + 1) / (sizes.sum() + 2)
        joint = np.log(prior) + np.einsum("pjv,cjv->pc", votes, np.log(chance))
        good = 1 / (1 + np.exp(np.clip(joint[:, BAD] - joint[:, GOOD], -500, 500)))
    return chance, dict(zip(patterns, good.tolist()))


def hashed_features(text: str) -> np.ndarray:
    """Byte pairs of a text in hashed bins, damped and of length one, then its votes."""
    data, counts = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32), np.zeros(_BINS)
    for start in range(0, max(1, len(data) - 1), 1 << 20):
        a = data[start : start + (1 << 20) + 1]
        counts += np.bincount(((a[:-1] * np.uint32(256) + a[1:]) * np.uint32(0x9E3779B1)) >> np.uint32(32 - 11), minlength=_BINS)
    counts = np.sqrt(counts)
    said = np.eye(3)[votes(text)].ravel() / 2
    return np.concatenate([counts / (np.linalg.norm(counts) or 1.0), said])


def quality_score(docs: DataFrame, sample: int = 8000) -> Column:
    """A column with the probability that ``text`` is good prose, learned from ``docs``.

    All texts vote through the heuristics; their patterns (at most 3 to the power of 6)
    give the accuracies of the heuristics and a probability for each pattern. About
    ``sample`` rows, picked by a hash of the row, then train a linear scorer on hashed
    features. Texts that are null or have no words score 0. Equal texts score the same.
    """
    scratch = Scratch(docs.sparkSession, "quality")

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return texts.map(votes)

    @F.pandas_udf("array<float>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: hashed_features(text).astype(np.float32))

    patterns = {tuple(row["votes"]): row["n"] for row in docs.select(vote("text").alias("votes")).groupBy("votes").agg(F.count(F.lit(1)).alias("n")).collect()}
    silent = (SILENT,) * HEURISTICS
    total = sum(n for pattern, n in patterns.items() if pattern != silent)
    if not total:
        return F.lit(0.0)
    _, good = label_accuracies({pattern: n for pattern, n in patterns.items() if pattern != silent}, false_alarms=0.001)

    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 40)) / float(1 << 40)
    chosen = docs.where(F.col("text").rlike(r"\S")).where(draw < sample / total).limit(2 * sample)
    lookup = F.create_map(*(F.lit(x) for pattern, p in good.items() for x in ("".join(map(str, pattern)), p)))
    weak = chosen.select(features("text").alias("x"), lookup[F.array_join(vote("text"), "")].alias("good")).where("good is not null")
    both = scratch.keep(weak, "sample").select(array_to_vector("x").alias("features"), F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("good").alias("weight")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("good")).alias("weight")))).alias("t"))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=40, standardization=False).fit(both.select("features", "t.*").where("weight > 0.001"))
    weights, bias = model.coefficients.toArray(), model.intercept

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: float(1 / (1 + np.exp(-(hashed_features(text) @ weights + bias)))) if text and not text.isspace() else 0.0).astype(float)

    return score(F.coalesce("text", F.lit("")))
