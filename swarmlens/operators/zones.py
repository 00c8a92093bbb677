"""Zone lifecycle: claim-to-completion pairs, their timing, the funnel and per-zone stages.

Pairs come from one equi-join of claim rows with processing rows on `zone_id`.
Both sides are filtered by exact event type before the join, which also keeps
the no-zone failures (`zone_id` -1) out of it; the join is many-to-many by
definition (double claims and repeated rows multiply pairs), and adaptive
execution splits a skewed zone's partition.

Means and extremes over pairs need no pairs: for each claim, running sums over the
zone's completions, latest first, tell how many came later and their total time.
A zone's rows are cut into slices of time, so that a busy zone is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.columns import nan_to_null
from swarmlens.operators.enrich import complete_rows
from swarmlens.operators.stats import quantile_summary
from swarmlens.schema import CLAIMED, DISCOVERED, PROCESSED

# Length of the slices of time in which a zone's completions are summed up.
SLICE_SECONDS = 16.0

PAIR_COLUMNS = ("zone_id", "claimed_at", "drone_id", "processed_at", "processing_duration_sec")


def claim_completion_pairs(events: DataFrame) -> DataFrame:
    """Every claim/completion pair of a zone among complete rows, with duration > 0.

    Carries the claim's mode and battery and the completion's battery besides the
    pair columns, for per-mode comparisons.
    """
    clean = complete_rows(events)
    t = F.col("event_type")
    claims = clean.where(t == CLAIMED).select(
        "zone_id",
        F.col("timestamp").alias("claimed_at"),
        "drone_id",
        "mode",
        F.col("battery").alias("claim_battery"),
    )
    completions = clean.where(t == PROCESSED).select(
        "zone_id",
        F.col("timestamp").alias("processed_at"),
        F.col("battery").alias("processed_battery"),
    )
    pairs = claims.join(completions, "zone_id").withColumn(
        "processing_duration_sec", F.col("processed_at") - F.col("claimed_at")
    )
    return pairs.where(F.col("processing_duration_sec") > 0)


def zone_processing_times(events: DataFrame) -> DataFrame:
    """Claim-to-completion pairs: zone, claim time, claiming drone, completion time, duration."""
    return claim_completion_pairs(events).select(*PAIR_COLUMNS)


def claims_with_later_completions(events: DataFrame) -> DataFrame:
    """Every claim that has pairs, with sums over the completions it is paired with instead of the pairs.

    drone_id, mode, pairs (their number), seconds and drain (total time and battery
    used), shortest and longest (seconds). The pairs are those of `claim_completion_pairs`.
    """
    done = F.col("event_type") == PROCESSED
    t, battery = F.col("timestamp"), F.col("battery")
    rows = complete_rows(events).where(F.col("event_type").isin(CLAIMED, PROCESSED))
    rows = rows.select("zone_id", F.floor(t / SLICE_SECONDS).alias("slice"), "timestamp", "battery", "drone_id", "mode", done.alias("done"))
    finished = lambda value: F.when(F.col("done"), value)
    sums = {"n": F.count_if("done"), "at": F.sum(finished(t)), "battery": F.sum(finished(battery)), "next": F.min(finished(t)), "last": F.max(finished(t))}
    # At equal times claims go first, as only later completions count.
    later = Window.partitionBy("zone_id", "slice").orderBy(F.desc("timestamp"), "done").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = rows.withColumns({f"own_{name}": value.over(later) for name, value in sums.items()}).where("not done")
    slices = rows.groupBy("zone_id", "slice").agg(*[value.alias(name) for name, value in sums.items()])
    after = Window.partitionBy("zone_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    merged = {"n": F.sum, "at": F.sum, "battery": F.sum, "next": F.min, "last": F.max}
    rest = slices.select("zone_id", "slice", *[merge(name).over(after).alias(f"rest_{name}") for name, merge in merged.items()])
    total = lambda name: F.coalesce(f"own_{name}", F.lit(0)) + F.coalesce(f"rest_{name}", F.lit(0))
    return own.join(rest, ["zone_id", "slice"]).where(total("n") > 0).select(
        "drone_id",
        "mode",
        total("n").alias("pairs"),
        (total("at") - total("n") * t).alias("seconds"),
        (total("n") * battery - total("battery")).alias("drain"),
        (F.least("own_next", "rest_next") - t).alias("shortest"),
        (F.greatest("own_last", "rest_last") - t).alias("longest"),
    )


def _mean(total: str) -> Column:
    """The mean over all pairs; null without pairs."""
    return F.try_divide(F.sum(total), F.sum("pairs"))


def mean_zone_processing_time(events: DataFrame) -> DataFrame:
    """One row: mean duration over all pairs, NULL when there are none."""
    return claims_with_later_completions(events).agg(_mean("seconds").alias("avg_duration_sec"))


def zone_duration_stats(events: DataFrame) -> DataFrame:
    """One row: number of pairs and exact mean, min, quartiles and max of their durations."""
    return quantile_summary(
        zone_processing_times(events), "processing_duration_sec", count_name="pairs"
    ).select("pairs", "mean", "min", "q1", "median", "q3", "max")


def drone_zone_durations(events: DataFrame) -> DataFrame:
    """Per claiming drone: number of pairs and their mean, shortest and longest duration."""
    return claims_with_later_completions(events).groupBy("drone_id").agg(
        F.sum("pairs").alias("pairs"),
        _mean("seconds").alias("avg_duration_sec"),
        F.min("shortest").alias("min_duration_sec"),
        F.max("longest").alias("max_duration_sec"),
    )


def zone_time_and_drain_by_mode(events: DataFrame) -> DataFrame:
    """Per claim mode: pairs, mean duration and mean battery used between claim and completion."""
    return claims_with_later_completions(events).groupBy("mode").agg(
        F.sum("pairs").alias("pairs"),
        _mean("seconds").alias("avg_duration_sec"),
        _mean("drain").alias("avg_battery_drain"),
    )


def _zone_rows(events: DataFrame) -> DataFrame:
    return events.where(F.col("zone_id") >= 0)


def zone_stage_flags(events: DataFrame) -> DataFrame:
    """One row per zone (zone_id >= 0): whether it has discovery, claim and processing rows."""
    t = F.col("event_type")
    return _zone_rows(events).groupBy("zone_id").agg(
        F.bool_or(t == DISCOVERED).alias("discovered"),
        F.bool_or(t == CLAIMED).alias("claimed"),
        F.bool_or(t == PROCESSED).alias("processed"),
    )


def funnel_from_flags(flags: DataFrame) -> DataFrame:
    """The single funnel row from per-zone stage flags."""
    d, c, p = F.col("discovered"), F.col("claimed"), F.col("processed")
    counts = flags.agg(
        F.count_if(d).alias("discovered_zones"),
        F.count_if(c).alias("claimed_zones"),
        F.count_if(p).alias("processed_zones"),
        F.count_if(d & c).alias("_discovered_and_claimed"),
        F.count_if(c & p).alias("_claimed_and_processed"),
    )
    return counts.select(
        "discovered_zones",
        "claimed_zones",
        "processed_zones",
        F.try_divide(F.col("_discovered_and_claimed").cast("double"), F.col("discovered_zones")).alias(
            "claim_rate"
        ),
        F.try_divide(F.col("_claimed_and_processed").cast("double"), F.col("claimed_zones")).alias(
            "completion_rate"
        ),
    )


def zone_funnel(events: DataFrame) -> DataFrame:
    """Zones discovered, claimed and processed, with claim and completion rates."""
    return funnel_from_flags(zone_stage_flags(events))


def zone_lifecycle(events: DataFrame) -> DataFrame:
    """One row per zone: first time of each stage, claim and completion counts, furthest stage."""
    t = F.col("event_type")
    ts = nan_to_null("timestamp")
    per_zone = _zone_rows(events).groupBy("zone_id").agg(
        F.min(F.when(t == DISCOVERED, ts)).alias("discovered_at"),
        F.min(F.when(t == CLAIMED, ts)).alias("first_claimed_at"),
        F.min(F.when(t == PROCESSED, ts)).alias("first_processed_at"),
        F.count_if(t == CLAIMED).alias("claims"),
        F.count_if(t == PROCESSED).alias("completions"),
        F.count_distinct(F.when(t == CLAIMED, F.col("drone_id"))).alias("claim_drones"),
        F.bool_or(t == DISCOVERED).alias("_d"),
    )
    stage = (
        F.when(F.col("completions") > 0, "processed")
        .when(F.col("claims") > 0, "claimed")
        .when(F.col("_d"), "discovered")
        .otherwise("other")
    )
    return per_zone.select(
        "zone_id",
        "discovered_at",
        "first_claimed_at",
        "first_processed_at",
        "claims",
        "completions",
        "claim_drones",
        stage.alias("stage"),
    )


def double_claimed_zones(events: DataFrame) -> DataFrame:
    """Zones whose claim rows carry at least two distinct drones."""
    claims = _zone_rows(events).where(F.col("event_type") == CLAIMED)
    per_zone = claims.groupBy("zone_id").agg(
        F.count("*").alias("claim_rows"),
        F.count_distinct("drone_id").alias("claim_drones"),
    )
    return per_zone.where(F.col("claim_drones") >= 2)


def zone_claim_latency(events: DataFrame) -> DataFrame:
    """Per zone with a discovery and a claim: seconds from first discovery to first claim.

    Latencies can be negative when a claim arrives stamped before its discovery.
    """
    life = zone_lifecycle(events)
    return life.where(F.col("discovered_at").isNotNull() & F.col("first_claimed_at").isNotNull()).select(
        "zone_id",
        "discovered_at",
        "first_claimed_at",
        (F.col("first_claimed_at") - F.col("discovered_at")).alias("claim_latency_sec"),
        "claim_drones",
    )


def zone_claim_latency_stats(events: DataFrame) -> DataFrame:
    """One row: number of zones with a claim latency and its exact mean, min, quartiles, max."""
    return quantile_summary(zone_claim_latency(events), "claim_latency_sec", count_name="zones").select(
        "zones", "mean", "min", "q1", "median", "q3", "max"
    )


def drone_battery_drain_rate(events: DataFrame) -> DataFrame:
    """Per claiming drone: pairs, total seconds and battery used, and battery used per second.

    Over the claim-to-completion pairs; the rate is total drain over total time.
    """
    per_drone = claims_with_later_completions(events).groupBy("drone_id").agg(
        F.sum("pairs").alias("pairs"),
        F.sum("seconds").alias("busy_seconds"),
        F.sum("drain").alias("battery_used"),
    )
    return per_drone.withColumn(
        "drain_per_second", F.try_divide(F.col("battery_used"), F.col("busy_seconds"))
    )


def zone_rework(events: DataFrame) -> DataFrame:
    """Zones (zone_id >= 0) with more than one processing row.

    completions counts processing rows, repeats included; processing_drones the
    distinct non-NULL drones among them; rework_span_sec the time from the first
    to the last completion (NULL and NaN times skipped).
    """
    ts = nan_to_null("timestamp")
    done = _zone_rows(events).where(F.col("event_type") == PROCESSED)
    per_zone = done.groupBy("zone_id").agg(
        F.count("*").alias("completions"),
        F.count_distinct("drone_id").alias("processing_drones"),
        (F.max(ts) - F.min(ts)).alias("rework_span_sec"),
    )
    return per_zone.where(F.col("completions") > 1)


_CLEAN = """
SELECT * FROM drone_events
WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND event_type IS NOT NULL
  AND drone_id IS NOT NULL AND zone_id IS NOT NULL
  AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  AND battery IS NOT NULL AND NOT isnan(battery) AND state IS NOT NULL
  AND mode IS NOT NULL AND mission_time IS NOT NULL AND NOT isnan(mission_time)
"""

_PAIRS = f"""
WITH clean AS ({_CLEAN}),
pairs AS (
  SELECT c.zone_id, c.timestamp AS claimed_at, c.drone_id, p.timestamp AS processed_at,
         p.timestamp - c.timestamp AS processing_duration_sec,
         c.mode, c.battery AS claim_battery, p.battery AS processed_battery
  FROM clean c JOIN clean p ON c.zone_id = p.zone_id
  WHERE c.event_type = 'zone_claimed' AND p.event_type = 'zone_processed'
    AND p.timestamp - c.timestamp > 0
)
"""

ZONE_PROCESSING_TIMES_SQL = (
    _PAIRS + "SELECT zone_id, claimed_at, drone_id, processed_at, processing_duration_sec FROM pairs"
)

MEAN_ZONE_PROCESSING_TIME_SQL = _PAIRS + "SELECT avg(processing_duration_sec) AS avg_duration_sec FROM pairs"

ZONE_DURATION_STATS_SQL = (
    _PAIRS
    + """SELECT count(*) AS pairs, avg(processing_duration_sec) AS mean,
       min(processing_duration_sec) AS min,
       quantile_cont(processing_duration_sec, 0.25) AS q1,
       quantile_cont(processing_duration_sec, 0.5) AS median,
       quantile_cont(processing_duration_sec, 0.75) AS q3,
       max(processing_duration_sec) AS max
FROM pairs"""
)

DRONE_ZONE_DURATIONS_SQL = (
    _PAIRS
    + """SELECT drone_id, count(*) AS pairs, avg(processing_duration_sec) AS avg_duration_sec,
       min(processing_duration_sec) AS min_duration_sec, max(processing_duration_sec) AS max_duration_sec
FROM pairs GROUP BY drone_id"""
)

ZONE_TIME_AND_DRAIN_BY_MODE_SQL = (
    _PAIRS
    + """SELECT mode, count(*) AS pairs, avg(processing_duration_sec) AS avg_duration_sec,
       avg(claim_battery - processed_battery) AS avg_battery_drain
FROM pairs GROUP BY mode"""
)

ZONE_FUNNEL_SQL = """
WITH z AS (
  SELECT zone_id,
         bool_or(event_type = 'zone_discovered') AS d,
         bool_or(event_type = 'zone_claimed') AS c,
         bool_or(event_type = 'zone_processed') AS p
  FROM drone_events WHERE zone_id >= 0 GROUP BY zone_id
)
SELECT count(*) FILTER (WHERE d) AS discovered_zones,
       count(*) FILTER (WHERE c) AS claimed_zones,
       count(*) FILTER (WHERE p) AS processed_zones,
       CASE WHEN count(*) FILTER (WHERE d) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE d AND c))::DOUBLE / count(*) FILTER (WHERE d) END AS claim_rate,
       CASE WHEN count(*) FILTER (WHERE c) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE c AND p))::DOUBLE / count(*) FILTER (WHERE c) END AS completion_rate
FROM z
"""

ZONE_LIFECYCLE_SQL = """
SELECT zone_id,
       min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) FILTER (WHERE event_type = 'zone_discovered') AS discovered_at,
       min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) FILTER (WHERE event_type = 'zone_claimed') AS first_claimed_at,
       min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) FILTER (WHERE event_type = 'zone_processed') AS first_processed_at,
       count(*) FILTER (WHERE event_type = 'zone_claimed') AS claims,
       count(*) FILTER (WHERE event_type = 'zone_processed') AS completions,
       count(DISTINCT drone_id) FILTER (WHERE event_type = 'zone_claimed') AS claim_drones,
       CASE WHEN count(*) FILTER (WHERE event_type = 'zone_processed') > 0 THEN 'processed'
            WHEN count(*) FILTER (WHERE event_type = 'zone_claimed') > 0 THEN 'claimed'
            WHEN count(*) FILTER (WHERE event_type = 'zone_discovered') > 0 THEN 'discovered'
            ELSE 'other' END AS stage
FROM drone_events WHERE zone_id >= 0 GROUP BY zone_id
"""

DOUBLE_CLAIMED_ZONES_SQL = """
SELECT zone_id, count(*) AS claim_rows, count(DISTINCT drone_id) AS claim_drones
FROM drone_events WHERE event_type = 'zone_claimed' AND zone_id >= 0
GROUP BY zone_id HAVING count(DISTINCT drone_id) >= 2
"""


ZONE_CLAIM_LATENCY_SQL = f"""
WITH life AS ({ZONE_LIFECYCLE_SQL})
SELECT zone_id, discovered_at, first_claimed_at, first_claimed_at - discovered_at AS claim_latency_sec,
       claim_drones
FROM life WHERE discovered_at IS NOT NULL AND first_claimed_at IS NOT NULL
"""

ZONE_CLAIM_LATENCY_STATS_SQL = f"""
WITH lat AS ({ZONE_CLAIM_LATENCY_SQL})
SELECT count(claim_latency_sec) AS zones, avg(claim_latency_sec) AS mean, min(claim_latency_sec) AS min,
       quantile_cont(claim_latency_sec, 0.25) AS q1, quantile_cont(claim_latency_sec, 0.5) AS median,
       quantile_cont(claim_latency_sec, 0.75) AS q3, max(claim_latency_sec) AS max
FROM lat
"""

DRONE_BATTERY_DRAIN_RATE_SQL = (
    _PAIRS
    + """SELECT drone_id, count(*) AS pairs, sum(processing_duration_sec) AS busy_seconds,
       sum(claim_battery - processed_battery) AS battery_used,
       sum(claim_battery - processed_battery) / sum(processing_duration_sec) AS drain_per_second
FROM pairs GROUP BY drone_id"""
)

ZONE_REWORK_SQL = """
SELECT zone_id, count(*) AS completions, count(DISTINCT drone_id) AS processing_drones,
       max(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END)
         - min(CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END) AS rework_span_sec
FROM drone_events WHERE event_type = 'zone_processed' AND zone_id >= 0
GROUP BY zone_id HAVING count(*) > 1
"""
