"""The transducer's counts against the library that owns the vocabulary."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from swarmlens.llm import token_counts

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
PARTS = [" ", "  ", "a", "b", "e", "th", "ing", "▁", "中", "é", "\n", "😀", "1", "the", " of", "<s>"]


@pytest.fixture(scope="module")
def counter():
    return token_counts.TokenCounter(token_counts.read_scores(MODEL))


def library_counts(texts):
    model = SentencePieceProcessor(model_file=MODEL)
    return [len(model.encode(t or "")) for t in texts]


def test_random_texts_of_any_length(counter):
    chosen = random.Random(5)
    texts = ["".join(chosen.choice(PARTS) for _ in range(chosen.choice([0, 1, 3, 10, 50, 700, 3000]))) for _ in range(300)]
    assert counter.count_array(pa.array(texts)).to_pylist() == library_counts(texts)


def test_texts_without_a_place_to_cut(counter):
    texts = ["a" * 5000, " " * 3000, "ab" * 4000, "中文" * 2000, "x", None, ""]
    assert counter.count_array(pa.array(texts)).to_pylist() == library_counts(texts)


def test_slices_and_forgotten_states_change_nothing(monkeypatch):
    texts = ["one two three", None, "four " * 500, "", "five"] * 3
    monkeypatch.setattr(token_counts, "SLICE", 100)
    monkeypatch.setattr(token_counts, "KEPT_STATES", 10)
    counter = token_counts.TokenCounter(token_counts.read_scores(MODEL))
    assert counter.count_array(pa.array(texts).slice(1)).to_pylist() == library_counts(texts[1:])


def test_on_dataframes_with_odd_rows(spark):
    texts = ["a b", None, "", "a b", "naïve\x00 </s>"]
    docs = spark.createDataFrame([(k, t, t) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    found = docs.select("doc_id", token_counts.token_counts(spark, F.col("text"), MODEL).alias("count")).orderBy("doc_id").collect()
    assert [r["count"] for r in found] == library_counts(texts)
    assert docs.limit(0).select(token_counts.token_counts(spark, F.col("text"), MODEL)).collect() == []


def test_refuses_other_kinds_of_models(monkeypatch):
    monkeypatch.setattr(token_counts.TokenCounter, "count_array", lambda self, texts: pa.array([0]))
    with pytest.raises(ValueError, match="byte-pair"):
        token_counts.read_scores(MODEL)
