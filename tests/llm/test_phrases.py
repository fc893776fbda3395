import random
import re
from collections import Counter

import numpy as np

from lakeload.llm import phrases


def by_hand(rows, least, longest, covered, top):
    """The same phrases, counted one by one."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        found = {p for p in f if len(p) > 1 and f[p] >= least}
        scored = []
        for p in found:
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * f[q] >= covered * f[p] and inside(q) for q in found):
                continue
            score, k = min((2000000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


def test_phrases_equal_those_counted_by_hand(spark):
    # Sentences made up for the test.
    rng = random.Random(4)
    words = ["New", "York", "city", "été", "of", "the", "a", "x" * 300, "日本", "b-c"]
    weights = [9, 9, 5, 3, 8, 8, 6, 1, 2, 2]
    rows = [(rng.choice(["en", "fr", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ". ", "\n"]) for w in rng.choices(words, weights, k=60)))
            for _ in range(120)]
    rows += [("en", "New York City of the"), ("en", "new york city of the")] * 40 + [("en", None), ("en", ""), (None, " . ")]
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(5)
    for least, top in [(3, 50), (30, 2000)]:
        found = phrases.collocations(docs, least=least, top=top)
        assert sorted(map(tuple, found.collect())) == by_hand(rows, least, 4, 80, top)


def test_long_texts_are_cut_at_ends_of_pieces(spark):
    rows = [("en", "one two three. " * 300_000)]
    found = phrases.collocations(spark.createDataFrame(rows, "lang string, text string"))
    assert sorted(map(tuple, found.collect())) == [("en", 1, "one two three", 300_000, 300_000, 300_000, 900_000, 1_000_000)]


def test_a_batch_of_occurrences_stays_small():
    runs = np.tile(np.array([5, 6, 7, 0], np.uint64), 50_000)
    words = phrases._rows(runs)["words"]
    assert (words.flatten().to_numpy().view(np.uint64) == runs).all()
    assert 10_000 * words.nbytes / len(words) < 16 << 20


def test_phrases_of_odd_and_missing_documents(spark, odd_docs, no_docs):
    assert phrases.collocations(no_docs).count() == 0
    found = phrases.collocations(odd_docs, least=2, longest=2)
    assert [(r.phrase, r.a, r.n) for r in found.where("phrase = 'the end'").collect()] == [("the end", 6, found.first().n)]
