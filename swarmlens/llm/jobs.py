"""Corpus jobs: each reads the tables of a data folder and returns one result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.llm import license_scan, line_dedup, packing, quality_classifier, simhash, token_counts, token_store
from swarmlens.llm import quality_rules as rules
from swarmlens.llm import source_mix as mix
from swarmlens.sources.tables import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def default_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def good_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id of the documents that people marked as good."""
    return spark.read.parquet(table_path(data_dir, "labels")).where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return rules.quality_rules(docs, good_documents(spark, data_dir)).select(
        "doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", F.round("likeness", 6).alias("likeness")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document, and its source's target."""
    docs = documents(spark, data_dir).select("doc_id", "source", "text")
    light = docs.select("doc_id", "source", "text")
    return mix.mix_sources(light).select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 2048 tokens."""
    return packing.pack_documents(documents(spark, data_dir), default_tokenizer(), with_ids=False)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id that near copies link it to."""
    found = simhash.near_duplicates(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without the lines that an earlier line repeats."""
    found = line_dedup.without_repeated_lines(documents(spark, data_dir).select("doc_id", "text"))
    return found.select("doc.doc_id", "doc.text", "n_lines", "n_removed")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to a new token folder, and read back where each one lies."""
    folder = token_store.new_token_folder(spark)
    token_store.write_tokens(documents(spark, data_dir), default_tokenizer(), folder)
    return token_store.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's chance of being marked good, from a model that saw three quarters of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out).select("doc_id", F.col("quality").alias("label"))
    score = quality_classifier.scores(docs, quality_classifier.fit(docs, labels), F.col("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices of every document; score is the best-covered one's share, 1 for a name."""
    found = license_scan.scan_licenses(documents(spark, data_dir))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = F.size("names") > 0
    return found.select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start").alias("first_word"),
        F.array_max("names.start").alias("last_word"),
        joined(F.col("names.label")).alias("base_labels"),
        joined(F.concat("names.label", "notices.label")).alias("labels"),
        F.when(named, 1.0).otherwise(F.least(F.coalesce(F.array_max("notices.share"), F.lit(0.0)), F.lit(1.0))).alias("score"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens by the 32k piece vocabulary, and whether they exceed a context of 4096."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts.token_counts(spark, F.col("text"), model).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 4096)
