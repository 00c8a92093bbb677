"""Document fingerprints from which the paragraphs that two versions differ in can be recovered.

A fingerprint is an invertible Bloom lookup sketch: each paragraph's digest goes
into three of its cells, and a cell keeps the exclusive or of its digests and of
their checks. Combining two sketches cancels the paragraphs that both have. A
cell with one digest left gives it away; taking that digest out of its other
cells frees more, until all are recovered. That works for some twenty differences. A
small bit map estimates how many there are, and digests of texts that differ more are
divided among as many sketches as that takes. A sketch that still gets stuck is tried again
as eight, until all differences are known.

A paragraph is a sentence or a line without a sentence end, if it has a word in it; a
document has each once. Long ones are cut further, after words that their own hashes
pick. So an edit changes the paragraphs around it only, however long the line is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.llm.text import let
from swarmlens.plans.storage import checkpointed

CELLS = 48
_PART = CELLS // 3
_TURNS = 10
#: Digests are divided by their bits from here on, so many at a time; a sketch is meant for so many differences.
_FIRST_BIT = 24
_SPLIT_BITS = 3
_EACH = 20
#: Bits of the map that differences are estimated with, in words of 64.
_MAP_WORDS = 4
#: Characters of a sentence that is cut further, and words between two cuts on average.
_LONG = 400
_CUT_WORDS = 16
_ENDS = "\n|(?<=[.!?])(?=[ \t])|(?<=[\u3002\uff01\uff1f])"


def _cut(sentence: Column) -> Column:
    """The sentence in parts; a part ends after each word whose hash is a multiple of _CUT_WORDS."""

    def parts(w: Column, starts: Column) -> Column:
        return F.transform(starts, lambda at, k: F.array_join(F.slice(w, at + 1, F.coalesce(F.get(starts, k + 1), F.size(w)) - at), " "))

    def starts(w: Column) -> Column:
        new = lambda x, i: F.when((i == 0) | (F.xxhash64(F.get(w, i - 1)) % _CUT_WORDS == 0), i)
        return F.filter(F.transform(w, new), lambda i: i.isNotNull())

    return let(F.split(sentence, " "), lambda w: let(starts(w), lambda s: parts(w, s)))


def digests(text: Column) -> Column:
    """Distinct 64-bit digests of the text's paragraphs; none for a null text."""
    sentences = F.split(F.coalesce(text, F.lit("")), _ENDS)
    parts = F.flatten(F.transform(sentences, lambda x: F.when(F.length(x) > _LONG, _cut(x)).otherwise(F.array(x))))
    found = F.filter(parts, lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    return F.array_distinct(F.transform(found, lambda x: F.xxhash64(x)))


def _toggled(cells: Column, keys: Column) -> Column:
    """The cells after each key went into (or out of) its three."""

    def in_cells(key: Column) -> Column:
        # One bit for each of the key's cells; its low bits pick one in each third.
        bit = lambda third: F.call_function("shiftleft", F.lit(1 << third * _PART).cast("long"), (F.shiftright(key, 8 * third).bitwiseAND(F.lit(255).cast("long")) % _PART).cast("int"))
        return F.struct(key.alias("k"), F.xxhash64(key).alias("c"), bit(0).bitwiseOR(bit(1)).bitwiseOR(bit(2)).alias("cells"))

    def with_keys(placed: Column, old: Column, cell: Column) -> Column:
        own = F.filter(placed, lambda k: F.getbit(k["cells"], cell) == 1)
        return let(own, lambda found: F.when(F.size(found) == 0, old).otherwise(F.aggregate(found, old, lambda a, k: F.struct(a["k"].bitwiseXOR(k["k"]).alias("k"), a["c"].bitwiseXOR(k["c"]).alias("c")))))

    return let(F.transform(keys, in_cells), lambda placed: F.transform(cells, lambda old, cell: with_keys(placed, old, cell)))


def sketch(keys: Column) -> Column:
    """The sketch of an array of digests: CELLS cells of k (digests) and c (checks)."""
    zero = F.lit(0).cast("long")
    return _toggled(F.array_repeat(F.struct(zero.alias("k"), zero.alias("c")), CELLS), keys)


def as_text(cells: Column) -> Column:
    """A sketch as a string of hexadecimal digits."""
    digits = lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")
    return F.array_join(F.transform(cells, lambda c: F.concat(digits(c["k"]), digits(c["c"]))), "")


def recovered(a: Column, b: Column) -> Column:
    """The digests that only one of two sketches has, or null if they can't all be recovered."""
    both = F.zip_with(a, b, lambda x, y: F.struct(x["k"].bitwiseXOR(y["k"]).alias("k"), x["c"].bitwiseXOR(y["c"]).alias("c")))

    def single(cells: Column) -> Column:
        return F.array_distinct(F.transform(F.filter(cells, lambda c: (c["k"] != 0) & (F.xxhash64(c["k"]) == c["c"])), lambda c: c["k"]))

    def turn(state: Column, _: Column) -> Column:
        return let(
            single(state["cells"]),
            lambda found: F.when(F.size(found) == 0, state).otherwise(F.struct(_toggled(state["cells"], found).alias("cells"), F.concat(state["keys"], found).alias("keys"))),
        )

    start = F.struct(both.alias("cells"), F.array().cast("array<bigint>").alias("keys"))
    left = F.aggregate(F.sequence(F.lit(1), F.lit(_TURNS)), start, turn)
    return let(left, lambda s: F.when(~F.exists(s["cells"], lambda c: (c["k"] != 0) | (c["c"] != 0)), s["keys"]))


def _shift_left(bit: int, by: Column) -> Column:
    return F.call_function("shiftleft", F.lit(bit).cast("long"), by)


def _parity_map(keys: Column) -> Column:
    """A map of 64 * _MAP_WORDS bits; a bit is set if an odd number of digests chose it."""
    place = lambda k: F.shiftright(k, 48).bitwiseAND(F.lit(64 * _MAP_WORDS - 1).cast("long")).cast("int")
    bit = lambda k, w: F.when(F.floor(place(k) / 64) == w, _shift_left(1, place(k) % 64)).otherwise(F.lit(0).cast("long"))
    word = lambda w: F.aggregate(keys, F.lit(0).cast("long"), lambda total, k: total.bitwiseXOR(bit(k, w)))
    return F.array(*[word(w) for w in range(_MAP_WORDS)])


def estimated_differences(a: Column, b: Column) -> Column:
    """About how many digests only one of two arrays has, from their parity maps; at most both sizes."""
    bits = 64 * _MAP_WORDS
    odd = F.aggregate(F.zip_with(_parity_map(a), _parity_map(b), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    guess = let(odd, lambda n: F.when(2 * n < bits, -bits / 2 * F.log(1 - 2 * n / bits)).otherwise(float("inf")))
    return F.least(guess, (F.size(a) + F.size(b)).cast("double"))


def _divided(pairs: DataFrame) -> DataFrame:
    """Each pair in parts by the next of the `bits` that it is still to be divided by."""
    step = F.least("bits", F.lit(_SPLIT_BITS))

    def part(name: str, group: Column) -> Column:
        own = lambda k: F.call_function("shiftright", k, F.col("shift")).bitwiseAND(_shift_left(1, step) - 1) == group
        return F.when(step == 0, F.col(name)).otherwise(F.filter(name, own)).alias(name)

    parts = F.transform(F.sequence(F.lit(0).cast("long"), _shift_left(1, step) - 1), lambda g: F.struct(part("a", g), part("b", g)))
    made = pairs.select("id", (F.col("shift") + step).alias("next"), (F.col("bits") - step).alias("left"), parts.alias("parts"))
    return made.select("id", F.col("next").alias("shift"), F.col("left").alias("bits"), F.explode("parts").alias("part")).select("id", "shift", "bits", "part.*")


def differing_paragraphs(pairs: DataFrame) -> DataFrame:
    """For each id of `pairs` (id, a, b: digest arrays), n_differing: digests that one side alone has.

    Only sketches are compared. Each turn keeps the sketches that came out whole and
    divides the others by the next bits of the digests.
    """
    bits = F.greatest(F.ceil(F.log2(estimated_differences(F.col("a"), F.col("b")) / _EACH)), F.lit(0)).cast("int")
    pairs = checkpointed(pairs.select("id", F.lit(_FIRST_BIT).alias("shift"), F.coalesce(bits, F.lit(0)).alias("bits"), "a", "b"))
    done = None
    while True:
        for _ in range(-(-(pairs.agg(F.max("bits")).first()[0] or 0) // _SPLIT_BITS)):
            pairs = _divided(pairs)
        tried = checkpointed(pairs.select("id", "shift", "a", "b", recovered(sketch(F.col("a")), sketch(F.col("b"))).alias("found")))
        whole = tried.where("found is not null").select("id", F.size("found").cast("long").alias("n"))
        done = whole if done is None else done.union(whole)
        stuck = tried.where(F.col("found").isNull() & (F.col("shift") < 64))
        if not stuck.take(1):
            return done.groupBy("id").agg(F.sum("n").alias("n_differing"))
        pairs = stuck.select("id", "shift", F.least(F.lit(_SPLIT_BITS), 64 - F.col("shift")).alias("bits"), "a", "b")


def compare_versions(docs: DataFrame, others: list[str], keep: list[Column]) -> DataFrame:
    """Fingerprint the text of every row and compare it with those in the columns `others`.

    Returns the columns `keep`, fingerprint, and for each other text its fingerprint and
    near_...: the paragraphs both have as a share of all that either has, 1 if neither has any.
    Null texts count as empty. Equal texts have equal fingerprints.
    """
    names = ["text", *others]
    # As one struct, the kept columns never clash with those made here.
    rows = docs.select(F.struct(*keep).alias("kept"), *[digests(F.col(n)).alias(f"{n}_digests") for n in names])
    # The id is drawn once and stored with the row.
    rows = checkpointed(rows.withColumn("id", F.monotonically_increasing_id()))
    pairs = rows.select("id", F.col("text_digests").alias("a"), F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"{n}_digests").alias("b")) for k, n in enumerate(others)])).alias("o"))
    counts = differing_paragraphs(pairs.select((F.col("id") * len(others) + F.col("o.k")).alias("id"), "a", "o.b"))
    by_row = counts.groupBy(F.floor(F.col("id") / len(others)).alias("row")).agg(*[F.max(F.when(F.col("id") % len(others) == k, F.col("n_differing"))).alias(f"d{k}") for k in range(len(others))])

    def near(k: int, name: str) -> Column:
        total = F.size("text_digests") + F.size(f"{name}_digests")
        return F.when(total == 0, 1.0).otherwise((total - F.col(f"d{k}")) / (total + F.col(f"d{k}"))).alias(f"near_{name}")

    prints = [as_text(sketch(F.col(f"{n}_digests"))).alias("fingerprint" if n == "text" else f"{n}_fingerprint") for n in names]
    return rows.join(by_row, F.col("id") == F.col("row")).select("kept.*", *prints, *[near(k, n) for k, n in enumerate(others)])
