import random

import numpy as np

from lakeload.llm import benchmark_leaks, top_matches


def test_best_matches_equal_scoring_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [float(x) for x in rng.normal(size=16)]) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 940)]
    rows += [(2000, None), (2001, [1.0, None]), (2002, [float("nan")]), (2003, [float("inf")]), (2004, []), (2005, [0.0] * 16)]
    vectors = top_matches.whole_components(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = top_matches.top_matches(vectors, vectors.where("vec_id % 50 = 0 or vec_id > 2000"), k=10, block=200, queries_at_once=7).collect()
    whole = {i: np.floor(1024 * np.array(x, np.float32).astype(float)).astype(int) for i, x in rows if i < 2000 or i == 2005}
    whole[2004] = np.zeros(16, int)
    expected = set()
    for query in [i for i in whole if i % 50 == 0 or i > 2000]:
        scores = sorted((-int(whole[query] @ x), i) for i, x in whole.items() if i != query)[:10]
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores)}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def edit_distance(item, window):
    """Fewest edits that turn the item into some stretch of the window."""
    before = [0] * (len(window) + 1)
    for i, a in enumerate(item):
        row = [i + 1]
        for j, b in enumerate(window):
            row.append(min(before[j] + (a != b), before[j + 1] + 1, row[j] + 1))
        before = row
    return min(before)


def test_edit_check_equals_the_full_table():
    rng = random.Random(5)
    for _ in range(2000):
        item, window = [[rng.randrange(4) for _ in range(rng.randint(low, 14))] for low in (1, 0)]
        most = rng.randint(0, 5)
        assert benchmark_leaks.edits_within(item, window, most) == (edit_distance(item, window) <= most)


def test_leaks_are_found_with_edits_and_clean_texts_stay_clean(spark, odd_docs):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(5))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 60)))) for i in range(40)]
    docs, planted = [], {}
    for i in range(300):
        words = [word() for _ in range(200)]
        if i % 2:
            item, text = rng.choice(items)
            part = text.split()
            for _ in range(len(part) // 10):
                part[rng.randrange(len(part))] = word()
            words[100:100] = part
            planted[i] = item
        docs.append((i, " ".join(words).upper() if i % 3 else ", ".join(words)))
    benchmark = spark.createDataFrame([*items, (99, None), (None, "x"), (98, "")], "item_id long, text string")
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: r.items for r in table.select("doc_id", benchmark_leaks.leaked_items(table.text, benchmark, items_at_once=15).alias("items")).collect()}
    assert all(not items for i, items in found.items() if i not in planted)
    assert sum(found[i] == [item] for i, item in planted.items()) >= 0.98 * len(planted)
    assert all(r.items == [] for r in odd_docs.select(benchmark_leaks.leaked_items(odd_docs.text, benchmark).alias("items")).collect())
