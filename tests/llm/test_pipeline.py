import random

import corpus_pipeline
from lakeload.llm import language
from lakeload.llm.benchmark_leaks import LeakSearch


def prose(rng, words):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(words))


def write(spark, folder, docs, items):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_removes_what_it_should(spark, tmp_path):
    # Documents made up for the test.
    rng = random.Random(9)
    row = lambda i, text, lang="en": (i, text, lang, "s", len(text or ""))
    item = prose(rng, 30)
    docs = [row(i, prose(rng, 80)) for i in range(40)]
    docs += [row(50, docs[3][1]), row(51, docs[4][1] + " end"), row(52, prose(rng, 40) + " " + item), row(53, None), row(54, ""),
             row(55, "12 34 !"), row(56, docs[5][1] + "\n" + prose(rng, 60)), row(57, prose(rng, 60), None), row(7, docs[7][1])]
    write(spark, tmp_path, docs, [(1, item), (2, None), (None, "x")])
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert sorted(found) == [*range(40), 56, 57]
    assert all(r.ids_sha256 and r.n_tokens > 0 for r in found.values())


def test_no_documents_give_no_rows(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_without_labels_no_language_is_known(spark, no_docs):
    model = language.train_language_model(no_docs.select("text", "lang"))
    assert model.predict("some text") == ("und", 0.0, True)


def test_long_items_are_found_with_a_fifth_of_their_words_replaced():
    rng = random.Random(1)
    items = [(i, prose(rng, rng.randint(60, 150))) for i in range(100)]
    docs = []
    for _, text in items:
        words = text.split()
        for place in rng.sample(range(len(words)), len(words) // 5):
            words[place] = prose(rng, 1)
        docs.append(" ".join([prose(rng, 100), *words, prose(rng, 100)]))
    found = LeakSearch(items).find(docs)
    assert sum(i in some for i, some in enumerate(found)) >= 95
    assert all(set(some) <= {i} for i, some in enumerate(found))
