"""Ready-made jobs over a folder with ``documents``, ``benchmark`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import byte_bpe, language, near_copies, near_lines, personal_data, phrases, repeats, shuffled_shards, text_quality, token_files, top_matches
from lakeload.llm.benchmark_leaks import leaked_items
from lakeload.session import new_run_dir

#: How the vocabulary of the byte-level rank files splits a text before it merges.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token-id files and describe each document from them."""
    folder = new_run_dir(spark, "token-files")
    manifest = token_files.write_token_files(_table(spark, data_dir, "documents"), folder, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(manifest, folder)


def random_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    stored = shuffled_shards.write_shuffled_shards(_table(spark, data_dir, "documents"), new_run_dir(spark, "shards"))
    text = F.coalesce("record.text", F.lit(""))
    return stored.select(
        "record.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token ids, decode them and give digests of both."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    return byte_bpe.id_digests(byte_bpe.encode_texts(_table(spark, data_dir, "documents"), ranks, SPLIT_PATTERN, decoded=True))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document as prose; ``kept`` tells those that are more likely good."""
    docs = _table(spark, data_dir, "documents")
    return docs.select("doc_id", text_quality.quality_score(docs).alias("quality")).withColumn("kept", F.col("quality") >= 0.5)


def documents_with_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the benchmark items that each document contains, for documents with any."""
    docs, benchmark = _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    return docs.select("doc_id", leaked_items(F.col("text"), benchmark).alias("item_ids")).where(F.size("item_ids") > 0)


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents").withColumn("held_out", _held_out(F.col("doc_id")))
    model = language.train_language_model(docs.where("not held_out").select("text", "lang"))
    found = docs.select("doc_id", "held_out", language.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose sets of five-word shingles are at least 75 % alike."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data of every document."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    told = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    number = lambda i: F.size(F.filter("spans", lambda s: s["kind"] == i)).cast("long")
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS[:4])]
    return found.select("doc_id", *counts, F.sha2(told(F.filter("spans", lambda s: s["strict"])).cast("binary"), 256).alias("base_sha256"), told(F.col("spans")).alias("spans"))


def closest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    vectors = top_matches.whole_components(_table(spark, data_dir, "embeddings"))
    return top_matches.top_matches(vectors, vectors.where("vec_id % 100 = 0"))


def documents_without_near_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with one line left of each group of nearly equal lines."""
    found = near_lines.drop_near_lines(_table(spark, data_dir, "documents"))
    return found.select("record.doc_id", "record.text", "lines_removed")


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    found = repeats.drop_repeats(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("record.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
