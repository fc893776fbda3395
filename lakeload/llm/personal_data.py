"""Personal data in texts: strict patterns, and look-alikes that boosted trees select."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.llm.scratch import Scratch

#: Kinds of spans in the order in which they are listed. The first four have strict rules.
KINDS = ("email", "ip", "card", "phone", "secret", "number", "handle")
_ANY = re.compile(r"[0-9@]")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_SECRET = re.compile(r"(?<![A-Za-z0-9_+/-])[A-Za-z0-9_+/-]{16,}")
_NUMBER = re.compile(r"(?<![0-9])[0-9][0-9 ().-]{5,22}[0-9](?![0-9])")
_HANDLE = re.compile(r"(?<![^\s(\[])[A-Za-z0-9._-]{2,40}(?: ?[(\[]at[)\]] ?| at |@)[A-Za-z0-9-]{2,40}")
_NAMED = re.compile(r"(?i)(?:key|token|secret|passw\w*|pwd|auth)\W{1,5}$")
_CONTEXT = re.compile(r"(?i)phone|tel|call|mobile|card|visa|account|iban|mail|contact|address")
#: Steps of the trees' score between 0 and 1 at which the threshold may lie.
_STEPS = 10_000
_SPAN = "array<struct<kind:int,start:int,end:int,strict:boolean,x:array<double>>>"


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of e-mail addresses, IPs, card and phone numbers.

    Per kind, matches are taken from the left and do not overlap; one that fails its
    check is dropped. Every pattern reads the text once, however long its runs are.
    """
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((0, start, free))
        at = text.find("@", max(free, at + 1))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append((1, *match.span()))
    for match in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", match[0])
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                found.append((3, *match.span()))
    return found


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span, before, after = text[start:end], text[max(0, start - 32) : start], text[end : end + 12]
    _, counts = np.unique(list(span[:256]), return_counts=True)
    share = counts / counts.sum()
    digits = sum("0" <= c <= "9" for c in span)
    letters = sum(map(str.isalpha, span))
    return [float(x) for x in (
        kind, end - start, digits, letters, end - start - digits - letters, -(share * np.log2(share)).sum(),
        bool(_NAMED.search(before)), bool(_CONTEXT.search(before)), before[-1:] in "\"'=:(", after[:1] in "\"')", before[-1:].isalnum(), span.count("."),
    )]


def proposals(text: str | None) -> list[tuple[int, int, int, bool, list[float]]]:
    """All spans that may be personal data, with their features; they may overlap."""
    if not text:
        return []
    strict = strict_spans(text) if _ANY.search(text) else []
    # a long word without a digit is a likely secret only after a name such as "password ="
    secrets = [m for m in _SECRET.finditer(text) if _ANY.search(m[0]) or _NAMED.search(text[max(0, m.start() - 32) : m.start()])]
    loose = [(kind, *m.span()) for kind, found in ((4, secrets), (5, _NUMBER.finditer(text)), (6, _HANDLE.finditer(text))) for m in found]
    return [(*span, span[0] < 4, _features(text, *span)) for span in strict + loose]


def personal_data(docs: DataFrame, precision: float = 0.9) -> DataFrame:
    """Find personal data in ``text``: ``doc_id`` and ``spans`` for each row.

    ``spans`` is ordered by kind and start; each has ``kind`` (a position in ``KINDS``),
    ``start``, ``end`` (code points, end exclusive) and ``strict``. Spans of the strict
    rules always stay. Loose patterns propose more; boosted trees score them by format and
    context. The trees learn from the proposals of three quarters of the rows, where a proposal
    counts as personal if it covers a strict span or follows a name such as ``token =``. On
    those of the other rows the threshold is set to reach ``precision``.

    A null text counts as empty. Rows without any span have an empty list; repeated rows
    and rows without a doc_id each give a row of their own. Other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")

    @F.pandas_udf(_SPAN)
    def propose(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [dict(zip(("kind", "start", "end", "strict", "x"), span)) for span in proposals(text)])

    rows = scratch.keep(docs.select("doc_id", propose("text").alias("spans")).withColumn("row", F.monotonically_increasing_id()), "proposals")
    loose = rows.select("row", "spans", F.explode(F.filter("spans", lambda s: ~s["strict"])).alias("s"))
    covers = F.exists("spans", lambda s: s["strict"] & (s["start"] < F.col("s.end")) & (s["end"] > F.col("s.start")))
    loose = loose.select("row", "s", (covers | (F.col("s.x")[6] > 0)).cast("double").alias("label"), array_to_vector("s.x").alias("features"))
    chosen = _selected(loose, precision)
    base = F.transform(F.filter("spans", lambda s: s["strict"]), lambda s: s.dropFields("x"))
    if chosen is None:
        return rows.select("doc_id", F.array_sort(base).alias("spans"))
    added = chosen.groupBy("row").agg(F.collect_list(F.col("s").dropFields("x")).alias("added"))
    return rows.join(added, "row", "left").select("doc_id", F.array_sort(F.when(F.col("added").isNull(), base).otherwise(F.concat(base, "added"))).alias("spans"))


def _selected(loose: DataFrame, precision: float) -> DataFrame | None:
    """The proposals that the trees accept; None if there is nothing to learn from."""
    held = F.pmod(F.xxhash64("row"), F.lit(4)) == 0
    learn = loose.where(~held).select("label", "features")
    if learn.select("label").distinct().count() < 2:
        return None
    model = GBTClassifier(maxIter=12, maxDepth=4, seed=3).fit(learn)
    # whole steps of score, so that however many proposals there are, few counts reach the driver
    step = F.floor(vector_to_array("probability")[1] * _STEPS)
    counts = model.transform(loose.where(held)).groupBy(step.alias("step")).agg(F.count("label").alias("n"), F.sum("label").alias("right"))
    counts = counts.toPandas().sort_values("step", ascending=False)
    fine = counts["step"][counts["right"].cumsum() / counts["n"].cumsum() >= precision]
    return model.transform(loose).where(step >= (int(fine.min()) if len(fine) else _STEPS + 1)).select("row", "s")
