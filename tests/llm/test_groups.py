import random
from collections import Counter

from lakeload.llm import near_copies, near_lines, shuffled_shards
from lakeload.llm.components import connected_components
from lakeload.llm.scratch import Scratch
from lakeload.session import new_run_dir


def components(nodes, links):
    parent = {x: x for x in nodes}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        parent[max(root(a), root(b))] = min(root(a), root(b))
    return {x: root(x) for x in nodes}


def made_up_copies(n=260):
    """Documents with edited copies, a passage that most share, and chains of edits."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    passage, texts = [word() for _ in range(30)], []
    for i in range(n):
        if i % 3 and texts:
            words = rng.choice(texts).split()
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.randint(20, 60))] + passage * (i % 2)
        texts.append(" ".join(words))
    return texts


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)]
    links += [(5, 5), (7, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Scratch(spark, "test"))
    whole = [(a, b) for a, b in links if b is not None and a != b]
    assert {r.node: r.component for r in found.collect()} == components({x for link in whole for x in link}, whole)


def test_near_copies_equal_comparing_all_pairs(spark):
    texts = made_up_copies()
    sets = []
    for text in texts:
        words = text.split()
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))})
    links = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    expected = components(range(len(texts)), links)
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), expected[i], expected[i] == i) for i in expected}


def test_near_copies_of_odd_rows(odd_docs, no_docs):
    found = near_copies.near_copies(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {(r.n_shingles, r.component_id == r.doc_id) for r in found if r.doc_id < 4} == {(0, True)}
    assert {r.component_id for r in found if r.doc_id in (6, 12)} == {6}
    assert near_copies.near_copies(no_docs).count() == 0


def test_one_of_each_group_of_near_lines_stays(spark, odd_docs, no_docs):
    long = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon phi chi psi omega"
    rows = [(1, f"{long}\nown line\n\n"), (2, f"second\n{long.upper()}!\nown line"), (3, "third\n" + long.replace("beta ", "")), (4, "something else entirely"), (None, long)]
    found = near_lines.drop_near_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.record.doc_id: (r.record.text, r.lines_removed) for r in found} == {
        1: (rows[0][1], 0), 2: ("second", 2), 3: ("third", 1), 4: (rows[3][1], 0), None: (long, 0),
    }
    odd = near_lines.drop_near_lines(odd_docs).collect()
    assert len(odd) == odd_docs.count() and set(odd[0].record.asDict()) == set(odd_docs.columns)
    assert {r.record.doc_id: r.record.text for r in odd}[12] == ""
    assert near_lines.drop_near_lines(no_docs).count() == 0


def test_lines_without_spaces_are_compared_whole(spark):
    # addresses, ids and a sentence made up for the test
    lines = ["https://example.org/atlas/rivers-of-the-north", "https://example.org/shop/cart?item=99812", "andththwhes.", "andththwhwh.", "今日は朝から雨が降っていたので家で本を読みました", "今日は朝から雨が降っていたが昼には晴れて散歩に出かけた"]
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    assert {r.record.doc_id: r.record.text for r in near_lines.drop_near_lines(docs).collect()} == dict(enumerate(lines))


def family(rng, n, own, edits):
    """Made-up word lists that share a template; the last is a copy of one in the middle with a few edits."""
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(6))
    template = [word() for _ in range(100)]
    made = [template[: 100 - own] + [word() for _ in range(own)] for _ in range(n)]
    return made + [made[n // 2][: 100 - edits] + [word() for _ in range(edits)]]


def test_near_lines_are_found_in_a_large_family(spark):
    rng = random.Random(5)
    lines = [line for _ in range(12) for line in family(rng, 300, 12, 7)]
    docs = spark.createDataFrame([(i, " ".join(line)) for i, line in enumerate(lines)], "doc_id long, text string")
    found = {r.record.doc_id for r in near_lines.drop_near_lines(docs).where("lines_removed = 1").collect()}
    assert found == set(range(300, len(lines), 301))


def test_near_copies_are_found_in_a_large_family(spark):
    rng = random.Random(6)
    texts = [" ".join(words) for _ in range(12) for words in family(rng, 300, 15, 13)]
    found = near_copies.near_copies(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("not kept").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - 150 for i in range(300, len(texts), 301)}


def test_shards_hold_every_row_once_in_random_order(spark, odd_docs, no_docs):
    docs = odd_docs.unionByName(spark.range(500).selectExpr("id + 100 doc_id", "repeat('t', int(id % 90)) text", "'en' lang", "'' component_id", "1 bucket"))
    make = lambda: shuffled_shards.write_shuffled_shards(docs, new_run_dir(spark, "test-shards"), shards=7, bucket_bytes=4096).collect()
    found = make()
    assert Counter(r.record for r in found) == Counter(docs.collect())
    sizes = Counter(r.shard for r in found)
    assert len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    assert all(sorted(r.slot for r in found if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {(r.record, r.shard, r.slot) for r in make()} == {(r.record, r.shard, r.slot) for r in found}
    ids = [r.record.doc_id for r in sorted(found, key=lambda r: (r.shard, r.slot))]
    assert 0.4 < sum(a < b for a, b in zip(ids, ids[1:])) / len(ids) < 0.6
    assert shuffled_shards.write_shuffled_shards(no_docs, new_run_dir(spark, "test-shards")).count() == 0
