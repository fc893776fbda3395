import random
import re

from pyspark.sql import functions as F

from lakeload.llm import language, personal_data, text_quality


def documents(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")


def test_language_on_held_out_documents(spark, data_root, odd_docs):
    docs = documents(spark, data_root).where("lang is not null")
    model = language.train_language_model(docs.where("doc_id % 4 > 0"))
    found = docs.where("doc_id % 4 = 0").select("lang", language.language_of(model, F.col("text")).alias("found")).collect()
    assert sum(r.lang == r.found.lang for r in found) >= 0.97 * len(found)
    assert sum(r.found.rejected for r in found) <= 0.005 * len(found)
    odd = odd_docs.select("doc_id", language.language_of(model, F.col("text")).alias("found")).collect()
    assert {r.found.lang for r in odd if r.doc_id < 4} == {"und"} and all(0 <= r.found.score <= 1 for r in odd)


def test_quality_agrees_with_labels_it_has_not_seen(spark, data_root, odd_docs, no_docs):
    docs = documents(spark, data_root)
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    scored = docs.select("doc_id", text_quality.quality_score(docs).alias("score")).join(labels, "doc_id").collect()
    right = {q: [(r.score >= 0.5) == bool(q) for r in scored if r.quality == q] for q in (0, 1)}
    assert all(sum(x) >= 0.9 * len(x) for x in right.values()), {q: sum(x) / len(x) for q, x in right.items()}
    assert odd_docs.select(text_quality.quality_score(odd_docs).alias("s")).where("s is null").count() == 0
    assert no_docs.select(text_quality.quality_score(no_docs)).count() == 0


def test_label_accuracies_find_the_unreliable_labeller():
    rng, patterns = random.Random(1), {}
    for _ in range(4000):
        truth = rng.random() < 0.7
        votes = tuple(int(truth == (rng.random() < accuracy)) for accuracy in (0.95, 0.9, 0.9, 0.6))
        patterns[votes] = patterns.get(votes, 0) + 1
    chance, good = text_quality.label_accuracies(patterns)
    assert [round(chance[1][j][1], 1) for j in range(4)] == [0.9, 0.9, 0.9, 0.6] or abs(chance[1][3][1] - 0.6) < 0.05
    assert good[1, 1, 1, 0] > 0.95 and good[0, 0, 0, 1] < 0.05


# The addresses, numbers and keys below are made up for the tests.
def plain_spans(text):
    """The strict rules as direct searches."""
    digits = lambda m: re.sub("[^0-9]", "", m[0])

    def luhn(number):
        total = 0
        for i, d in enumerate(reversed(number)):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    found = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    found += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m)) <= 15]
    return found


def test_strict_spans_equal_direct_searches():
    rng = random.Random(3)
    parts = ["a.b", "@", "x-1.org", ".", "+", "1", "22", "255", "0300", " ", "-", "(", ")", "é", "4111 1111 1111 1111", "+1 (702) 555-0742", "1.2.3.4", "me@mail.example.com"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 12)))
        assert personal_data.strict_spans(text) == plain_spans(text), text
    personal_data.proposals("1" * 100_000 + "a" * 100_000 + "@" * 10_000)


def test_spans_without_digits_are_proposed():
    # a handle and a password made up for the test
    for kind, text, span in ((6, "Write to jane.doe [at] example", "jane.doe [at] example"), (4, "password = correcthorsebatterystaple", "correcthorsebatterystaple")):
        assert (kind, span) in [(k, text[start:end]) for k, start, end, *_ in personal_data.proposals(text)]
    assert personal_data.proposals("An incomprehensibilities of words") == []


def test_personal_data_of_documents(spark, data_root, odd_docs, no_docs):
    docs = documents(spark, data_root)
    found = {r.doc_id: r.spans for r in personal_data.personal_data(docs).collect()}
    rows = docs.collect()
    assert len(found) == len(rows)
    for row in rows:
        assert [(s.kind, s.start, s.end) for s in found[row.doc_id] if s.strict] == sorted(plain_spans(row.text or ""))
    secrets = [(r.doc_id, m) for r in rows for m in re.finditer(r'token = "(\w+)"', r.text or "")]
    assert sum(any(s.kind == 4 and s.start <= m.start(1) and s.end >= m.end(1) for s in found[i]) for i, m in secrets) >= 0.95 * len(secrets)
    assert personal_data.personal_data(odd_docs).count() == odd_docs.count()
    assert personal_data.personal_data(no_docs).count() == 0


def test_trees_learn_from_all_proposals(spark, monkeypatch):
    # numbers made up for the test
    docs = spark.range(600).selectExpr("id AS doc_id", "repeat('token = \"a1b2c3d4e5f6g7h8i9\" or 12 345 678, ', 60) AS text")
    learned = []

    class Trees(personal_data.GBTClassifier):
        def fit(self, rows):
            learned.append(rows.count())
            return super().fit(rows.limit(2000))

    monkeypatch.setattr(personal_data, "GBTClassifier", Trees)
    assert personal_data.personal_data(docs).count() == 600
    assert learned[0] >= 600 * 60 * 2 * 0.6
