import random
from collections import Counter

import pytest

from lakeload.llm import repeats


def by_hand(texts, length=200):
    """Count every string, and take out the bytes of those that occur twice."""
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if counts[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up_texts():
    rng = random.Random(8)
    prose = lambda n: "".join(rng.choices("abcdé \n", k=n))
    passages = [prose(n) for n in (150, 199, 200, 201, 330, 900)]
    texts = [None, "", "x" * 199, "x" * 200, "x" * 201, "word " * 120, prose(5000)]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randint(0, 400)), rng.choice(passages)]) for _ in range(5)))
    for _ in range(40):
        copy = list(rng.choice(texts[10:]))
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "!"
        texts.append("".join(copy))
    return texts


@pytest.mark.parametrize("large", [1000, 3])
def test_what_is_left_equals_a_count_of_all_strings(spark, monkeypatch, large):
    monkeypatch.setattr(repeats, "_LARGE", large)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string").repartition(7)
    found = {r.record.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs).collect()}
    assert [found[i] for i in range(len(texts))] == by_hand(texts)


def test_long_texts_are_searched_in_parts(spark):
    rng = random.Random(5)
    long = "".join(rng.choices("abcdefgh", k=700_000))
    texts = [long, "y" * 100 + long[262_000:262_400] + "z" * 100]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.record.doc_id: (r.n_removed, r.n_spans) for r in repeats.drop_repeats(docs).collect()}
    assert found == {0: (400, 1), 1: (400, 1)}


def test_maximal_repeats_name_all_occurrences():
    rng = random.Random(6)
    a, b = (bytes(rng.choices(range(97, 123), k=260)) for _ in range(2))
    texts = [b"1" + a + b"2", b"3" + a + b"4", b"5" + a[:220] + b"6", b"7" + b]
    suffixes, found = repeats.maximal_repeats(texts)
    groups = sorted((length, sorted(suffixes[first : last + 1])) for length, first, last in found)
    assert groups == [(220, [(0, 1), (1, 1), (2, 1)]), (260, [(0, 1), (1, 1)])]


def test_repeats_of_odd_and_missing_documents(spark, odd_docs, no_docs):
    assert repeats.drop_repeats(no_docs).count() == 0
    found = repeats.drop_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count() and all(r.record.text is None or r.n_bytes == len(r.record.text.encode()) for r in found)
