"""Quality rules: plain text statistics, and likeness to text that is trusted.

Each document's words and word pairs are hashed into buckets. Bucket counts over the
whole corpus and over its trusted documents give two multinomial distributions; a
document's score is the mean, over its words and pairs, of log(trusted / corpus). Text of
a kind that the trusted documents lack scores below zero. Documents pass by fixed
thresholds, so a verdict depends on nothing but the document and the two distributions.

Texts are read where they lie, once to count and once to score: only counts and, in one
array, the buckets' weights move. Buckets grow with the cube root of the corpus, so the
array stays small: 1 MB for 1 GB of text, some 60 MB for 100 TB.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.plans.storage import checkpointed
from swarmlens.llm.text import as_one, let, words

#: Buckets come in blocks of this size. One block is enough for so many words and word
#: pairs of the corpus, and the blocks' number grows with the cube root of the pairs' number.
BLOCK = 1 << 16
BLOCK_HOLDS = 1 << 23
#: Most trusted ids that are copied to all executors (8 bytes each); beyond, texts and ids are shuffled to meet.
COPIED_IDS = 4_000_000
#: Words that each bucket is taken to hold beforehand, as trusted as the whole corpus is.
PRIOR = 100.0
#: Least mean log-likelihood ratio of a document that is kept.
MIN_LIKENESS = -0.1
#: Fewest words, and largest percentage of words in repeated passages, of a document that is kept.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Weights are whole multiples of 1 / _UNIT, so that their sums don't depend on the order.
_UNIT = 1 << 20
_WINDOW = 5
_FEW = 32
_SYMBOLS = "#*$%&|<>"


def block_count(docs: DataFrame) -> int:
    """Blocks of buckets for the words and word pairs of `docs`."""
    n_words = docs.agg(F.sum(F.size(words(F.col("text"))))).first()[0] or 0
    return max(1, math.ceil(math.cbrt(2 * n_words / BLOCK_HOLDS)))


def buckets(found: Column, blocks: int) -> Column:
    """Bucket numbers of an array of words: one for each word and each pair of neighbours."""
    number = lambda *of: F.pmod(F.xxhash64(*of), F.lit(blocks * BLOCK).cast("long"))
    two = F.zip_with(found, F.slice(found, 2, F.greatest(F.size(found), F.lit(1))), lambda a, b: number(a, b))
    return F.concat(F.transform(found, lambda w: number(w)), two)


def repeated_words(found: Column) -> Column:
    """How many of the words lie in a five-word window that occurs twice or more among them."""

    def covered(starts: Column) -> Column:
        steps = F.zip_with(F.slice(starts, 2, F.size(starts)), F.slice(starts, 1, F.size(starts) - 1), lambda b, a: F.least(b - a, F.lit(_WINDOW)))
        return F.aggregate(steps, F.lit(_WINDOW), lambda total, step: total + step)

    def starts_of(windows: Column, twice: Column) -> Column:
        # Few repeated windows are looked up one by one; many are found as neighbours after a sort.
        few = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(twice, h), i)), lambda i: i.isNotNull())
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(placed, lambda p: F.filter(p, lambda x, i: (F.get(p, i - 1)["h"] == x["h"]) | (F.get(p, i + 1)["h"] == x["h"])))
        return F.when(F.size(twice) <= _FEW, few).otherwise(F.array_sort(F.transform(same, lambda x: x["i"])))

    def repeats(windows: Column) -> Column:
        twice = let(F.sort_array(windows), lambda s: F.array_distinct(F.filter(s, lambda h, i: F.get(s, i - 1) == h)))
        starts = let(twice, lambda t: starts_of(windows, t))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(let(starts, covered))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - _WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(_WINDOW)]))

    counted = let(found, lambda w: let(windows(w), repeats))
    return F.when(F.size(found) < _WINDOW + 1, F.lit(0)).otherwise(counted).cast("long")


def repeated_lines(text: Column) -> Column:
    """How many lines with a word in them equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def likeness_weights(docs: DataFrame, trusted: DataFrame, blocks: int) -> DataFrame:
    """One row with `weights`: for each block, each bucket's log(its share in trusted text / its share in all text).

    `docs` has doc_id and text, `trusted` the doc_id of trusted documents. Rare
    buckets have weights near 0 (see PRIOR); without trusted documents all are 0.
    Weights are counted in units of 1 / _UNIT.
    """
    ids = trusted.select(F.col("doc_id").alias("trusted_id")).where("trusted_id is not null").distinct()
    few = ids.count() <= COPIED_IDS
    marked = docs.select("doc_id", "text").join(F.broadcast(ids) if few else ids, F.col("doc_id") == F.col("trusted_id"), "left")
    found = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), F.explode(let(words(F.col("text")), lambda w: buckets(w, blocks))).alias("bucket"))
    counts = checkpointed(found.groupBy("bucket").agg(F.count("*").alias("n"), F.sum("trusted").alias("t")))
    all_n, all_t = counts.agg(F.sum("n"), F.sum("t")).first()
    expected = (all_t or 0) / (all_n or 1)
    weight = F.log((F.col("t") + PRIOR * expected) / ((F.col("n") + PRIOR) * expected)) if expected else F.lit(0.0)
    every = docs.sparkSession.range(blocks * BLOCK).withColumnRenamed("id", "bucket")
    filled = every.join(counts, "bucket", "left").select("bucket", F.coalesce(F.round(weight * _UNIT).cast("int"), F.lit(0)).alias("weight"))
    in_order = lambda key, value: F.transform(F.array_sort(F.collect_list(F.struct(key, value))), lambda x: x[value])
    by_block = filled.groupBy(F.floor(F.col("bucket") / BLOCK).alias("block")).agg(in_order("bucket", "weight").alias("weights"))
    return by_block.agg(in_order("block", "weights").alias("weights"))


def likeness(found: Column, weights: Column, blocks: int) -> Column:
    """The mean weight of an array of words and their pairs; 0 without words."""

    def mean(own: Column, by_block: Column) -> Column:
        weight = lambda b: F.get(F.get(by_block, F.floor(b / BLOCK).cast("int")), (b % BLOCK).cast("int"))
        return F.aggregate(own, F.lit(0).cast("long"), lambda total, b: total + weight(b)) / F.size(own) / _UNIT

    value = let(weights, lambda by_block: let(buckets(found, blocks), lambda own: mean(own, by_block)))
    return F.when(F.size(found) == 0, 0.0).otherwise(value)


def quality_rules(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Every document with its statistics and verdict.

    Columns: doc (the row of `docs`), n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, likeness, base_failed, kept. Null and blank texts have no
    words and fail. Equal texts get equal verdicts; repeated rows each get a row.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    blocks = block_count(docs)
    weights = checkpointed(likeness_weights(docs, trusted, blocks)).scalar()

    def statistics(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"),
            likeness(w, F.col("weights"), blocks).alias("likeness"),
        )

    def judged(found: Column) -> Column:
        failed = (found["n_words"] < MIN_WORDS) | (100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"])
        return F.struct(failed.alias("base_failed"), (~failed & (found["likeness"] >= MIN_LIKENESS)).alias("kept"))

    symbols = F.when(text.rlike(f"[{_SYMBOLS}]"), F.length(text) - F.length(F.translate(text, _SYMBOLS, ""))).otherwise(0)
    # The column `weights` is named once, so it is read from the subquery's result and never copied into a row.
    rows = docs.select(as_one(docs), weights.alias("weights")).select("doc", let(words(text), statistics).alias("found"), symbols.cast("long").alias("n_symbols"), repeated_lines(text).alias("n_dup_lines"))
    verdict = rows.withColumn("verdict", let(F.col("found"), judged))
    return verdict.select("doc", "found.n_words", "found.word_chars", "n_symbols", "n_dup_lines", "found.n_repeat_words", "found.likeness", "verdict.base_failed", "verdict.kept")


def kept_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that pass, with the columns of `docs`."""
    return quality_rules(docs, trusted).where("kept").select("doc.*")
