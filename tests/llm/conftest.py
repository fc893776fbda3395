import pytest

#: Rows made up for the tests: nulls, empty and blank texts, ties, repeated rows, odd characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "a", "A b", "The end.\nThe end.", "  two  spaces\tand\r\nmore ", "  é 日本 😀 \x00",
    "word " * 3000, "x" * 50_000, "<|endoftext|> 's 'll 123 4567!!", "The end.\nThe end.", "one two three four five six",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Small documents table with extra columns whose names operators use themselves."""
    rows = [(i, text, "en", f"s{i % 2}", i) for i, text in enumerate(ODD_TEXTS)] + [(6, ODD_TEXTS[6], "en", "s0", 6)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, component_id string, bucket int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
