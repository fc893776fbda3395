import random
from collections import Counter

import numpy as np

from lakeload.llm import spelling
from lakeload.llm.scratch import Scratch


def near(a, b):
    """Whether two words differ by exactly one edit."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(counts, length=6, least=5, ratio=5):
    words = {w: n for w, n in counts.items() if len(w) >= length and n >= least}
    forms, out = {}, []
    for w, n in words.items():
        close = sorted((-m, v) for v, m in words.items() if near(w, v))
        forms[w] = (close[0][1], -close[0][0]) if close and -close[0][0] >= ratio * n else (None, None)
        out.append([w, forms[w][0], w, n, len(close), forms[w][1]])
    for row in out:
        while forms[row[2]][0]:
            row[2] = forms[row[2]][0]
    return sorted(map(tuple, out))


def test_neighbourhoods_hold_every_different_string_once():
    for word in ([1, 1, 2, 2, 2], [3], [1, 2, 3, 4]):
        strings = {tuple(word)} | {tuple(word[:i] + word[i + 1 :]) for i in range(len(word))}
        strings |= {tuple(word[:i] + [c] + word[i + d :]) for d in (0, 1) for i in range(len(word) + 1 - d) for c in range(1, 5)}
        strings.discard(())
        expected = sorted(int(spelling.reduced_key(np.array([s], np.uint64))[0]) for s in strings)
        keys, rows = spelling.neighbour_keys(np.array([word, word], np.uint64))
        assert sorted(k for k in keys[rows == 1].tolist() if k) == expected


def test_variants_equal_those_found_by_comparing_all_words(spark):
    # Words made up for the test: short ones, accents, chains of ever rarer forms, ties.
    rng = random.Random(3)
    counts = Counter()
    for _ in range(40):
        word, n = "".join(rng.choices("abcdeéß", k=rng.randint(5, 12))), 3000
        while n > 2:
            counts[word] += n
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", "a", "bé", "c" + word[i]]) + word[i + 1 :]
            n //= rng.choice([2, 5, 6])
    rows = [(w, n) for w, n in counts.items()] + [(w, 1) for w in list(counts)[:50]] + [(None, 9), ("missing", None)]
    counts.update(list(counts)[:50])
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long"))
    assert sorted(map(tuple, found.collect())) == by_hand(counts)


def test_keys_of_neighbourhoods_are_not_broadcast(spark, capsys):
    vocabulary = spark.createDataFrame([("yellow", 9), ("yelow", 5)], "word string, n long")
    found = spelling.near_words(vocabulary, Scratch(spark, "test-spelling"))
    assert sorted(map(tuple, found.collect())) == [("yellow", "yelow", 5), ("yelow", "yellow", 9)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_words_of_texts(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([("Straße STRAßE Étoile, étoile x1yellow_yellow",), (None,)], "text string")
    assert sorted(map(tuple, spelling.word_counts(docs).collect())) == [("straße", 2), ("yellow", 2), ("Étoile", 1), ("étoile", 1)]
    assert spelling.spelling_variants(spelling.word_counts(no_docs)).count() == 0
    assert spelling.spelling_variants(spelling.word_counts(odd_docs)).count() == 0
