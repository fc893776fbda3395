"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_BINS = 1 << 13
_CHUNK = 1 << 20
#: A-Z in lower case, other ASCII characters that are not letters as a space.
_FOLD = np.array([i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256)], np.uint8)


def ngram_counts(text: str) -> np.ndarray:
    """Hashed counts of the byte bigrams and trigrams inside the words of a text."""
    data = text.encode("utf-8", "surrogatepass")
    counts = np.zeros(_BINS)
    for start in range(0, max(1, len(data)), _CHUNK):
        a = _FOLD[np.frombuffer(data[max(0, start - 2) : start + _CHUNK], np.uint8)].astype(np.uint32)
        if len(a) < 3:
            continue
        pair = a[:-1] * np.uint32(256) + a[1:]
        pair = pair[(a[:-1] != 32) | (a[1:] != 32)]
        triple = (a[:-2] * np.uint32(65536) + a[1:-1] * np.uint32(256) + a[2:])[a[1:-1] != 32]
        for grams, seed in ((pair, 0x9E3779B1), (triple, 0x85EBCA6B)):
            counts += np.bincount((grams * np.uint32(seed)) >> np.uint32(32 - 13), minlength=_BINS)
    return counts


def _weights(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF vector of length one; damped counts keep a repeated word from ruling it."""
    vector = np.log1p(counts) * idf
    return vector / (np.linalg.norm(vector) or 1.0)


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray
    idf: np.ndarray
    least: np.ndarray  # of each centroid: the similarity below which a text is rejected

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is rejected.

        A model that has learned no language rejects every text.
        """
        if not self.languages or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        similar = self.centroids @ _weights(ngram_counts(text), self.idf)
        best = int(similar.argmax())
        score = float(min(1.0, max(0.0, similar[best])))
        return self.languages[best], score, score < self.least[best]


def _cluster(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means; returns the centroids and each vector's cluster."""
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        own = (vectors @ centroids.T).argmax(axis=1)
        centroids = np.stack([vectors[own == i].sum(axis=0) if (own == i).any() else c for i, c in enumerate(centroids)])
        centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids, (vectors @ centroids.T).argmax(axis=1)


def fit_centroids(examples: list[tuple[str, str]], clusters: int = 4, seed: int = 5) -> LanguageModel:
    """Learn from pairs of language and text.

    A text is rejected later if its similarity to the nearest centroid is below half of
    what the least similar example of that centroid has.
    """
    counts = np.stack([ngram_counts(text).astype(np.float32) for _, text in examples])
    idf = (1 + np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0)))).astype(np.float32)
    vectors = np.stack([_weights(row, idf) for row in counts])
    rng, labels = np.random.default_rng(seed), np.array([lang for lang, _ in examples])
    languages, centroids, least = [], [], []
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        found, cluster = _cluster(own, clusters, rng)
        similar = (own * found[cluster]).sum(axis=1)
        languages += [str(lang)] * len(found)
        centroids.append(found)
        least += [0.5 * similar[cluster == i].min(initial=1.0) for i in range(len(found))]
    return LanguageModel(languages, np.concatenate(centroids).astype(np.float32), idf, np.array(least))


def train_language_model(examples: DataFrame, per_language: int = 500, clusters: int = 4, seed: int = 5) -> LanguageModel:
    """Learn centroids from ``text, lang`` of ``examples``.

    Each language gives about ``per_language`` rows, picked by a seeded hash of the row,
    so the sample stays bounded at every size of the input. Rows whose text or language
    is null, or whose text has no letter, teach nothing; without any other row the model
    knows no language.
    """
    usable = examples.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, _BINS), np.float32), np.zeros(_BINS, np.float32), np.zeros(0))
    # no two rows share all of their columns' hash, so copies of a text are thinned out too
    draw = F.pmod(F.xxhash64(F.lit(seed), *(f"`{c}`" for c, kind in examples.dtypes if kind != "void")), F.lit(1 << 40)) / float(1 << 40)
    share = F.coalesce(*(F.when(F.col("lang") == lang, per_language / n) for lang, n in sizes.items()))
    rows = usable.where(draw < share).select("lang", "text").limit(2 * per_language * len(sizes)).collect()
    if not rows:
        rows = usable.select("lang", "text").limit(per_language).collect()
    return fit_centroids(sorted((row["lang"], row["text"]) for row in rows), clusters, seed)


def language_of(model: LanguageModel, text: Column) -> Column:
    """Language of a text as a struct of ``lang``, ``score`` (0 to 1) and ``rejected``.

    A null text, or one without letters, has the language ``und``, score 0 and is
    rejected. A text that is too far from every centroid is rejected as well but keeps
    the nearest language. Equal texts always get equal results.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(text) for text in texts], columns=["lang", "score", "rejected"])

    return predict(text)
