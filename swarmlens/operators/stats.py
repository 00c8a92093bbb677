"""Distribution summaries: exact quantiles and box-plot statistics.

Quantiles are exact, by linear interpolation between sorted values at position
p * (n - 1). Values are first reduced to (group, value, count) rows with
map-side combining. The values at the wanted positions are then found by radix
selection, without a sort: counts per `STEPS` even steps of a range of values tell
in which step a position falls, that step becomes the next range, and so on until
each range holds one value. A group of any size is so read a few times, and
no task holds more of it than its counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.plans.storage import checkpointed

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")

# Steps that a range of values is divided into at a time.
STEPS = 4096


def value_counts(values: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """keys, value, _c: each distinct non-NULL value of a group with its number of rows."""
    return (
        values.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count("*").alias("_c"))
    )


def values_at_ranks(counts: DataFrame, keys: Sequence[str], value: str, ranks: DataFrame) -> DataFrame:
    """keys, _rank and _v: the value at each wanted rank of a group, from `value_counts` rows.

    `ranks` has per group _ranks (an array, counted from 0 in ascending order of the values), _lo and _hi
    (its least and largest value).
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    # Halves keep the largest range from overflowing; next to an infinite end all finite values share a step.
    share = (v / 2 - F.col("_lo") / 2) / (F.col("_hi") / 2 - F.col("_lo") / 2)
    step = F.when(v == F.col("_lo"), 0).when(v == F.col("_hi"), STEPS - 1).otherwise(F.least(F.floor(F.nanvl(share * STEPS, F.lit(1.0))), F.lit(STEPS - 1)))
    up_to = Window.partitionBy(*keys, "_lo").orderBy("_step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = F.filter("_ranks", lambda r: (r >= F.col("_end") - F.col("_n")) & (r < F.col("_end")))
    ranges, done = ranks.withColumn("_before", F.lit(0).cast("long")), None
    while True:
        ranges = checkpointed(ranges)
        single = ranges.where("_lo = _hi").select(*keys, F.explode("_ranks").alias("_rank"), F.col("_lo").alias("_v"))
        done = single if done is None else done.union(single)
        ranges = ranges.where("_lo < _hi")
        if not ranges.take(1):
            return done
        found = counts.join(ranges, keys).where((v >= F.col("_lo")) & (v <= F.col("_hi")))
        steps = found.groupBy(*keys, "_lo", step.alias("_step")).agg(F.sum("_c").alias("_n"), F.min(v).alias("_min"), F.max(v).alias("_max"), F.first("_ranks").alias("_ranks"), F.first("_before").alias("_before"))
        placed = steps.withColumn("_end", F.col("_before") + F.sum("_n").over(up_to)).withColumn("_ranks", inside).where(F.size("_ranks") > 0)
        ranges = placed.select(*keys, "_ranks", F.col("_min").alias("_lo"), F.col("_max").alias("_hi"), (F.col("_end") - F.col("_n")).alias("_before"))


def exact_quantiles(counts: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], names: Sequence[str]) -> DataFrame:
    """keys plus one column per name: exact quantiles of `value` from `value_counts` rows."""
    groups = [*keys, "_all"]
    counts = counts.withColumn("_all", F.lit(0))
    position = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    sizes = counts.groupBy(*groups).agg(F.sum("_c").alias("_n"), F.min(F.col(value).cast("double")).alias("_lo"), F.max(F.col(value).cast("double")).alias("_hi"))
    sizes = checkpointed(sizes)
    wanted = F.array_distinct(F.array(*[f(at).cast("long") for at in position for f in (F.floor, F.ceil)]))
    found = values_at_ranks(counts, groups, value, sizes.select(*groups, wanted.alias("_ranks"), "_lo", "_hi"))
    by_rank = found.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct("_rank", "_v"))).alias("_at"))

    def between(at: Column) -> Column:
        low, high = (F.element_at("_at", f(at).cast("long")) for f in (F.floor, F.ceil))
        return F.when(low == high, low).otherwise(low + (at - F.floor(at)) * (high - low))

    quantiles = sizes.join(by_rank, groups).select(*keys, *[between(at).alias(name) for at, name in zip(position, names, strict=True)])
    # Without groups there is one row, also for no values.
    return quantiles if keys else quantiles.agg(*[F.max(name).alias(name) for name in names])


def box_stats(values: DataFrame, by: str | Sequence[str], value: str) -> DataFrame:
    """Box-plot statistics of `value` per group of `by`.

    n, min, q1, median, q3, max, the 1.5 IQR whiskers (most extreme values
    inside the fences) and the number of values outside the fences. NULL
    values are ignored; groups without values are absent.
    """
    keys = [by] if isinstance(by, str) else list(by)
    v = F.col(value)
    # Every statistic below reads these distinct values, so they are computed once.
    counts = checkpointed(value_counts(values, keys, value))
    basic = counts.groupBy(*keys).agg(
        F.sum("_c").alias("n"), F.min(v).alias("min"), F.max(v).alias("max")
    )
    quart = exact_quantiles(counts, keys, value, QUARTILES, QUARTILE_NAMES)
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select(
        *keys, (F.col("q1") - 1.5 * iqr).alias("_lo"), (F.col("q3") + 1.5 * iqr).alias("_hi")
    )
    # One fence row per group: the join is against a table as small as the number of groups.
    whiskers = (
        counts.join(fences, keys)
        .groupBy(*keys)
        .agg(
            F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
            F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
            F.sum(F.when((v < F.col("_lo")) | (v > F.col("_hi")), F.col("_c")).otherwise(0)).alias("outliers"),
        )
    )
    return (
        basic.join(quart, keys)
        .join(whiskers, keys)
        .select(
            *keys,
            F.col("n").cast("long").alias("n"),
            "min",
            "q1",
            "median",
            "q3",
            "max",
            "lower_whisker",
            "upper_whisker",
            F.col("outliers").cast("long").alias("outliers"),
        )
    )


def quantile_summary(values: DataFrame, value: str, count_name: str = "n") -> DataFrame:
    """One row: count, mean, min, exact quartiles and max of `value` (NULLs ignored).

    All but the count are NULL when there are no values.
    """
    v = F.col(value)
    # Every statistic below reads these distinct values, so they are computed once.
    counts = checkpointed(value_counts(values, [], value))
    n = F.coalesce(F.sum("_c"), F.lit(0)).cast("long")
    basic = counts.agg(
        n.alias(count_name),
        F.try_divide(F.sum(v * F.col("_c")), F.sum("_c")).alias("mean"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    quart = exact_quantiles(counts, [], value, QUARTILES, QUARTILE_NAMES)
    # The quartiles are a one-row table; each is read as a scalar subquery.
    return basic.select(
        count_name,
        "mean",
        "min",
        *[quart.select(n).scalar().alias(n) for n in QUARTILE_NAMES],
        "max",
    )


def box_stats_sql(values_sql: str, group: str, value: str) -> str:
    """DuckDB SQL computing `box_stats` over the rows of `values_sql`."""
    return f"""
WITH v AS ({values_sql}),
q AS (
  SELECT {group}, count({value}) AS n, min({value}) AS min,
         quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
         quantile_cont({value}, 0.75) AS q3, max({value}) AS max
  FROM v WHERE {value} IS NOT NULL GROUP BY {group}
)
SELECT q.{group}, n, min, q1, median, q3, max,
       min({value}) FILTER (WHERE {value} >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max({value}) FILTER (WHERE {value} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE {value} < q1 - 1.5 * (q3 - q1) OR {value} > q3 + 1.5 * (q3 - q1))
         AS outliers
FROM q JOIN v ON q.{group} = v.{group}
WHERE {value} IS NOT NULL
GROUP BY q.{group}, n, min, q1, median, q3, max
"""
