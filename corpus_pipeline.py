"""Prepare a text corpus: from raw documents to token ids, in stored stages.

Every stage takes ``(spark, docs, data_dir)`` and returns documents for the next one;
``run`` writes each result as Parquet and goes on from the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import byte_bpe, jobs, language, near_copies, near_lines
from lakeload.llm.benchmark_leaks import leaked_items
from lakeload.llm.scratch import Scratch


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or far from every language that the corpus names."""
    model = language.train_language_model(docs.select("text", "lang"))
    return docs.where(~language.language_of(model, F.col("text"))["rejected"])


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one line of each group of near copies; documents left without text go."""
    found = near_lines.drop_near_lines(docs).where("lines_removed = 0 or record.text rlike '\\\\S'")
    return found.select("record.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near copies."""
    spare = near_copies.near_copies(docs).where("not kept").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(*(f"`{c}`" for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exact or edited."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return docs.where(F.size(leaked_items(F.col("text"), benchmark)) == 0)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text they decode to."""
    ranks = jobs.tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.id_digests(byte_bpe.encode_texts(docs, ranks, jobs.SPLIT_PATTERN, decoded=True), "ids")


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
