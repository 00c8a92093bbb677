"""Spelling groups against a search through all edits in plain Python."""

import random

import numpy as np
from pyspark.sql import functions as F

from swarmlens.llm import spelling_variants


def expected_forms(counts):
    """word: (form, root, n_near), by trying every edit."""
    letters = {c for w in counts for c in w}
    near = {}
    for word in counts:
        cuts = {word[:k] + word[k + 1 :] for k in range(len(word))}
        swaps = {word[:k] + c + word[k + 1 :] for k in range(len(word)) for c in letters}
        adds = {word[:k] + c + word[k:] for k in range(len(word) + 1) for c in letters}
        near[word] = [w for w in cuts | swaps | adds if w in counts and w != word]
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}
    root = {}
    for word in counts:
        root[word] = word
        while form[root[word]]:
            root[word] = form[root[word]]
    return {w: (form[w], root[w], len(near[w])) for w in counts}


def found_forms(spark, counts):
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r["word"]: (r["form"], r["root"], r["n_near"]) for r in spelling_variants.spelling_forms(words).collect()}


def test_short_words_over_few_letters(spark):
    chosen = random.Random(3)
    counts = {"".join(chosen.choices("abé", k=chosen.randint(1, 6))): 5 ** chosen.randint(1, 6) for _ in range(250)}
    assert found_forms(spark, counts) == expected_forms(counts)


def test_chains_ties_and_very_long_words(spark):
    long = "x" * 3000
    counts = {"aaaaaa": 1, "aaaaab": 5, "aaaabb": 25, "aaabbb": 125, "aabbbb": 625, "mmmmmm": 9, "mmmmmn": 45, "mmmmmo": 45, long: 5, long + "y": 30}
    found = found_forms(spark, counts)
    assert found == expected_forms(counts)
    assert found["aaaaaa"][1] == "aabbbb"
    assert found["mmmmmm"][0] == "mmmmmn"


def test_full_filters_change_nothing(spark, monkeypatch):
    counts = {f"word{k:03}": 5 + 40 * (k % 7 == 0) for k in range(300)}
    monkeypatch.setattr(spelling_variants.Filters, "knows", lambda self, length, hashes: np.ones(hashes.shape, bool))
    assert found_forms(spark, counts) == expected_forms(counts)


def test_runs_and_vocabulary_of_odd_texts(spark):
    texts = [None, "", "12 -- !", "Größer größer GRÖßer x×y", "Kleiner"]
    docs = spark.createDataFrame([(t, "text") for t in texts], "text string, word string")
    runs = docs.select(F.explode(spelling_variants.letter_runs(F.col("text"))).alias("word"))
    assert sorted(r["word"] for r in runs.collect()) == sorted(["größer", "größer", "grÖßer", "x×y", "kleiner"])
    kept = spelling_variants.vocabulary(runs, min_count=2).collect()
    assert [tuple(r) for r in kept] == [("größer", 2)]


def test_empty_vocabulary(spark):
    assert found_forms(spark, {"only": 5}) == {"only": (None, "only", 0)}
    assert spelling_variants.spelling_forms(spark.createDataFrame([], "word string, n long")).collect() == []
