"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept, and is stored before the
next one reads it, so that a lost executor costs only the stage at hand.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.llm import jobs, line_dedup, packing, quality_rules, simhash, source_mix
from swarmlens.plans.storage import storage_root

#: Words whose ids a Python worker keeps after packing: other stages need the memory too.
REMEMBERED_WORDS = 250_000


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, against those that people marked as good."""
    return quality_rules.kept_documents(docs, jobs.good_documents(spark, data_dir))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that an earlier document or line has; those left without words go."""
    left = line_dedup.deduplicated_documents(docs)
    return left.withColumn("n_chars", F.length("text").cast(left.schema["n_chars"].dataType)) if "n_chars" in left.columns else left


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.without_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as many times as its source's target asks for."""
    return source_mix.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of a fixed length."""
    return packing.pack_documents(docs, jobs.default_tokenizer(), remembered=REMEMBERED_WORDS)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("source mixing", mix_to_targets),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder; each result goes to a new folder in shared storage."""
    folder = posixpath.join(storage_root(spark), "swarmlens", f"corpus-{uuid.uuid4().hex}")
    docs = jobs.documents(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        out = posixpath.join(folder, f"stage-{number}")
        made = stage(spark, docs, data_dir)
        made.write.parquet(out)
        docs = spark.read.schema(made.schema).parquet(out)
    return docs
