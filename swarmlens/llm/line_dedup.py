"""Remove lines that an earlier line repeats, word for word or but for one word.

Exact repeats are found by a hash of the line's words. For near repeats, each
distinct line of MIN_WORDS words or more that shares its first or last half with
another line lists its deletion neighbourhood: hashed keys of the line without each
of its words. Two lines that differ in one replaced word share the key of that place;
a line that has one word more than another shares the other's whole. Per key only the
earliest line is looked up, so no pairs of a group are made, and its edit distance is
then checked.

A line's hash is the exclusive or of its words' hashes, each with the word's place.
So the keys of a long line come from running totals, not from a copy for each word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.text import as_one, let, words
from swarmlens.plans.storage import checkpointed

#: Fewest words of the lines that are also compared with one word edited.
MIN_WORDS = 5


#: Session option by which a query removes its shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _settled(step: DataFrame) -> DataFrame:
    """`step` checkpointed, its shuffle files removed at once and not when Spark's driver next collects garbage.

    They hold whole texts, and nothing reads them again: later steps read the checkpoint.
    """
    conf = step.sparkSession.conf
    before = conf.get(FREE_SHUFFLES)
    conf.set(FREE_SHUFFLES, "true")
    try:
        return checkpointed(step.select("*"))
    finally:
        conf.set(FREE_SHUFFLES, before)


def _total(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: total.bitwiseXOR(h))


def _running_totals(hashes: Column) -> Column:
    """For each place, the exclusive or of all hashes up to it; the reach doubles with each step."""

    def reach_further(totals: Column, step: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(totals, lambda t, i: t.bitwiseXOR(F.coalesce(F.get(totals, i - back), F.lit(0).cast("long"))))

    return F.aggregate(F.sequence(F.lit(0), F.length(F.bin(F.size(hashes))) - 1), hashes, reach_further)


def _neighbourhood(w: Column) -> Column:
    """Keys of a line's words: each word replaced (0), the whole line (1), each word left out (2)."""
    key = lambda kind, *of: F.struct(F.lit(kind).alias("kind"), F.xxhash64(*of).alias("key"))
    placed = F.transform(w, lambda x, i: F.xxhash64(i, x))
    # Words after the one left out move up by one place.
    moved = F.transform(w, lambda x, i: F.when(i > 0, F.xxhash64(i - 1, x)).otherwise(F.lit(0).cast("long")))

    def keys(own: Column, up: Column) -> Column:
        changes = F.transform(up, lambda h, i: h.bitwiseXOR(F.coalesce(F.get(own, i - 1), _total(up))))
        cut = F.transform(_running_totals(changes), lambda h: key(2, F.lit(-1), F.size(own) - 1, h))
        swapped = let(_total(own), lambda all_words: F.transform(own, lambda h, i: key(0, i, F.size(own), all_words.bitwiseXOR(h))))
        return F.concat(swapped, F.array(key(1, F.lit(-1), F.size(own), _total(own))), cut)

    return let(placed, lambda own: let(moved, lambda up: keys(own, up)))


def _halves(w: Column) -> Column:
    """Keys of the first and the last half of a line's words.

    Two lines within one word agree in half the words of the shorter one, before or
    after the edit. The longer one may have a word more: it lists that length too.
    """
    sizes = F.array_distinct(F.array(F.floor(F.size(w) / 2).cast("int"), F.floor((F.size(w) - 1) / 2).cast("int")))
    first = F.transform(sizes, lambda n: F.xxhash64(F.lit(0), n, F.slice(w, F.lit(1), n)))
    return F.concat(first, F.transform(sizes, lambda n: F.xxhash64(F.lit(1), n, F.slice(w, F.size(w) - n + 1, n))))


def within_one_word(a: Column, b: Column) -> Column:
    """Whether word arrays differ by at most one word replaced, added or left out."""

    def same_start(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda p, q: ~p.eqNullSafe(q)), True)
        return F.when(differs == 0, F.least(F.size(x), F.size(y))).otherwise(differs - 1)

    longer, shorter = F.greatest(F.size(a), F.size(b)), F.least(F.size(a), F.size(b))
    return (longer - shorter <= 1) & (same_start(a, b) + same_start(F.reverse(a), F.reverse(b)) >= longer - 1)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines to remove: doc_id, text_hash and line (from 0), each once.

    Earlier means a smaller doc_id (null first), then text_hash, then line. Rows with
    equal doc_id and text count as one document. Lines without words are never removed.
    """
    place = F.struct("doc_id", "text_hash", "line")
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n")).alias("line", "content"))
    found = split.select(place.alias("place"), words(F.col("content")).alias("words")).where(F.size("words") > 0)
    # Two hashes: one of 64 bits would mix up a few lines among hundreds of billions.
    halves = F.when(F.size("words") >= min_words, let(F.col("words"), _halves))
    lines = checkpointed(found.select("place", F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"), halves.alias("halves")))
    first = lines.groupBy("h1", "h2").agg(F.min("place").alias("first"))
    marked = lines.select("place", "h1", "h2").join(first, ["h1", "h2"])
    exact = marked.where("place > first").select("place")

    # Most lines share neither half with another line, and need no neighbourhood.
    distinct = lines.where("halves is not null").groupBy("h1", "h2").agg(F.min(F.struct("place", "halves")).alias("least"))
    halves = distinct.select("least.place", F.explode("least.halves").alias("half"))
    ids = halves.select("half", F.xxhash64("place").alias("id"))
    shared = ids.groupBy("half").agg(F.min("id").alias("a"), F.max("id").alias("b")).where("a <> b").select("half")
    likely = halves.join(shared, "half").select("place.*").distinct()
    # Only now are these lines' words read again; until here hashes stand for them.
    wanted = _settled(likely.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.collect_list("line").alias("wanted")))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash")))
    picked = let(F.split("text", "\n"), lambda x: F.transform("wanted", lambda i: F.struct(i.alias("line"), F.get(x, i).alias("content"))))
    again = texts.select("doc_id", F.col("hash").alias("text_hash"), F.explode(picked).alias("x")).select("doc_id", "text_hash", "x.*")
    # Numbered in the order of their places, as the keys below are many and a number is short.
    # Dealing them out by range leaves equal places in one task, so repeated rows go without another shuffle.
    sorted_lines = again.select(place.alias("place"), words(F.col("content")).alias("words")).repartitionByRange("place").dropDuplicates(["place"])
    candidates = _settled(sorted_lines.sortWithinPartitions("place").withColumn("id", F.monotonically_increasing_id()))
    keys = candidates.select("id", F.explode(let(F.col("words"), _neighbourhood)).alias("k")).select("id", "k.*")
    of_kind = lambda kind: F.min(F.when(F.col("kind") == kind, F.col("id")))
    earliest = keys.groupBy("key").agg(of_kind(0).alias("swapped"), of_kind(1).alias("whole"), of_kind(2).alias("cut"))
    match = F.when(F.col("kind") == 0, F.col("swapped")).when(F.col("kind") == 1, F.col("cut")).otherwise(F.col("whole"))
    near = keys.join(earliest, "key").select("id", match.alias("match")).where("match < id").distinct()
    other = candidates.select(F.col("id").alias("match"), F.col("words").alias("other"))
    near = near.join(candidates, "id").join(other, "match").where(within_one_word(F.col("words"), F.col("other"))).select("place")
    # A near repeat's own exact repeats are later lines, so `exact` has them.
    return exact.union(near).distinct().select("place.*")


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Every document: doc (the row of `docs`, its text without the repeated lines), n_lines, n_removed.

    Null and empty texts stay as they are. A text may lose all its lines and is then empty.
    """
    gone = _settled(repeated_lines(docs, min_words).groupBy("doc_id", "text_hash").agg(F.collect_list("line").alias("gone")))
    gone = gone.select(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash"), "gone")
    rows = docs.select(as_one(docs)).join(gone, F.col("doc.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("doc.text") == F.col("hash")), "left")
    lines = F.split("doc.text", "\n")

    def rest(all_lines: Column) -> Column:
        kept = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), F.col("gone"))
        return F.array_join(F.transform(kept, lambda i: F.get(all_lines, i)), "\n")

    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(let(lines, rest))
    n_lines = F.coalesce(F.size(lines), F.lit(0))
    return rows.select(F.col("doc").withField("text", text).alias("doc"), F.greatest(n_lines, F.lit(0)).alias("n_lines"), F.greatest(F.coalesce(F.size("gone"), F.lit(0)), F.lit(0)).alias("n_removed"))


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """Documents without repeated lines, with the columns of `docs`; those left without a word are dropped."""
    left = without_repeated_lines(docs)
    return left.where((F.col("n_removed") == 0) | F.col("doc.text").rlike("[^\\x20\\x09-\\x0D]")).select("doc.*")
