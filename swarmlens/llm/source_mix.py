"""Mix sources to target weights by systematic sampling.

Each source gets a target number of words. A document of a source is expected
target / source words times; documents stand in line by size, their expected
copies are summed up, one random offset is added, and a document is taken once
for each whole number that its stretch of the sum crosses. Copies therefore
differ by at most one between documents of a source, and as neighbours have
about the same size, the words taken come within about one document of the target.

No source is sorted in one task: places in line come from counts per size and
bucket, and only the rows of one size and bucket are numbered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.llm.text import as_one, words
from swarmlens.plans.storage import checkpointed

#: Weights of the sources in code-point order, over and over; a null source comes last.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words, and the most copies of a source.
MIX_SHARE = 1.5
MAX_COPIES = 2.0

_BUCKETS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MAX_COPIES) -> DataFrame:
    """Per source of `sizes` (source, source_size): weight and target, in words.

    Sources share `share` of all words by weight. One whose part is above `most`
    times its size stops there, and the others share what is left by weight:
    taken by size per weight, smallest first, sources stop until the rest fit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    after = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(1))
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))).cast("double")
    rows = sizes.withColumn("weight", weight).withColumn("most", most * F.col("source_size")).withColumn("ratio", F.col("most") / F.col("weight"))
    # What one unit of weight gets if all sources before this one stop at their most.
    left = share * F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    # Past the first source that does not stop, levels only fall.
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(all_rows)
    return rows.withColumn("target", F.least("most", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))).select("source", "source_size", "weight", "target")


def mix_sources(docs: DataFrame, seed: int = 0, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: float = MAX_COPIES) -> DataFrame:
    """Every document with how often the mix takes it.

    Columns: doc (the row of `docs`), size, source_size, target, copies. Null texts
    have size 0; null sources are one source. Rows with the same doc_id and text
    are told apart only by their place in line, so reruns give the same table.
    """
    tie = F.xxhash64("text")
    rows = docs.select(as_one(docs), "source", "doc_id", tie.alias("tie"), F.size(words(F.col("text"))).cast("long").alias("size"))
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "tie"), F.lit(_BUCKETS)))
    keys = [F.col("source"), F.col("size"), F.col("bucket")]
    counts = checkpointed(
        docs.select("source", F.size(words(F.col("text"))).cast("long").alias("size"), F.pmod(F.xxhash64("doc_id", tie), F.lit(_BUCKETS)).alias("bucket"))
        .groupBy(*keys)
        .agg(F.count("*").alias("n"))
    )
    by_size = counts.groupBy("source", "size").agg(F.sum("n").alias("n"))
    targets = source_targets(by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, share, most)

    def earlier(*order: str) -> Column:
        return F.coalesce(F.sum("n").over(Window.partitionBy("source", *order[:-1]).orderBy(order[-1]).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    smaller = by_size.select(F.col("source").alias("s"), F.col("size").alias("z"), earlier("size").alias("smaller"))
    starts = counts.select("source", "size", "bucket", earlier("size", "bucket").alias("earlier"))
    starts = starts.join(smaller, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")))
    starts = starts.select("source", "size", "bucket", (F.col("smaller") + F.col("earlier")).alias("start"))
    targets = targets.withColumnRenamed("source", "s")
    starts = starts.join(targets, F.col("source").eqNullSafe(F.col("s"))).select(F.col("source").alias("s"), F.col("size").alias("z"), F.col("bucket").alias("b"), "start", "source_size", "target")

    place = F.row_number().over(Window.partitionBy(*keys).orderBy("doc_id", "tie"))
    placed = rows.withColumn("place", place).join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("bucket") == F.col("b")))
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 30)) / F.lit(1 << 30)
    last = F.col("start") + F.col("place")
    copies = F.floor(each * last + offset) - F.floor(each * (last - 1) + offset)
    return placed.select("doc", "size", "source_size", "target", copies.cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself, with the columns of `docs`: each document as many times as it is taken."""
    taken = mix_sources(docs, seed).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("doc.*")
