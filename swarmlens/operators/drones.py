"""Per-drone work summaries, the leaderboard, reports and battery statistics.

The summary reads the event table once: rows are grouped first by drone and
the zone of a high-priority work row, which map-side combining shrinks to one
row per (drone, zone), and then by drone alone. That gives the processed count
over all rows, the mean battery and the distinct zones over work rows, with no
window and no second scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.columns import (
    battery_tier,
    efficiency_class,
    is_present,
    nan_to_null,
    percent_label,
    report_decimal,
)
from swarmlens.operators.enrich import is_priority_work, processed_counts
from swarmlens.schema import CLAIMED, DISABLED, PROCESSED, REPORT_COLUMNS

def leaderboard_order() -> list:
    """Leaderboard order: throughput, then mean work battery, then id; NULLs last."""
    return [
        F.desc("processed_zones"),
        F.desc_nulls_last("avg_battery_during_mission"),
        F.asc_nulls_last("drone_id"),
    ]


def drone_summary(events: DataFrame, near: float = 200.0) -> DataFrame:
    """One row per drone_id (NULL included) with at least one high-priority work row."""
    work = is_priority_work(near=near)
    battery = nan_to_null("battery")
    per_zone = events.groupBy("drone_id", F.when(work, F.col("zone_id")).alias("_zone")).agg(
        F.count_if(F.col("event_type") == PROCESSED).alias("_processed"),
        F.count_if(work).alias("_work_rows"),
        F.sum(F.when(work, battery)).alias("_battery_sum"),
        F.count(F.when(work, battery)).alias("_battery_n"),
    )
    per_drone = per_zone.groupBy("drone_id").agg(
        F.sum("_processed").cast("long").alias("processed_zones"),
        F.sum("_work_rows").alias("_work_rows"),
        F.try_divide(F.sum("_battery_sum"), F.sum("_battery_n")).alias("avg_battery_during_mission"),
        F.count("_zone").cast("long").alias("unique_zones_handled"),
    )
    return per_drone.where(F.col("_work_rows") > 0).select(
        "drone_id",
        efficiency_class("processed_zones").alias("drone_efficiency"),
        "processed_zones",
        "avg_battery_during_mission",
        "unique_zones_handled",
    )


def leaderboard(events: DataFrame, k: int = 10, near: float = 200.0) -> DataFrame:
    """Top `k` drones of the summary, in leaderboard order."""
    return top_of_summary(drone_summary(events, near=near), k)


def top_of_summary(summary: DataFrame, k: int = 10) -> DataFrame:
    """The first `k` rows of a drone summary in leaderboard order."""
    return summary.orderBy(*leaderboard_order()).limit(k)


def report_of_summary(summary: DataFrame, limit: int = 1000) -> DataFrame:
    """Drone-grain report rows from a drone summary: leaderboard order, battery as DECIMAL(5,2)."""
    return top_of_summary(summary, limit).withColumn(
        "avg_battery_during_mission", report_decimal("avg_battery_during_mission")
    ).select(*REPORT_COLUMNS)


def drone_report(events: DataFrame, limit: int = 1000, near: float = 200.0) -> DataFrame:
    """Drone-grain report: the summary in leaderboard order, battery as DECIMAL(5,2)."""
    return report_of_summary(drone_summary(events, near=near), limit)


def event_report(events: DataFrame, limit: int = 1000, near: float = 200.0) -> DataFrame:
    """Event-grain report: one row per high-priority work row under the report names.

    The last two columns hold the row's own battery and zone id, as the report
    always has; rows are ordered by all five columns, NULLs first.
    """
    counts = processed_counts(events).withColumnRenamed("drone_id", "_drone_id")
    work = events.where(is_priority_work(near=near))
    joined = work.join(counts, work["drone_id"].eqNullSafe(counts["_drone_id"]), "left")
    processed = F.coalesce(F.col("processed_zones"), F.lit(0)).cast("long")
    rows = joined.select(
        F.col("drone_id"),
        efficiency_class(processed).alias("drone_efficiency"),
        processed.alias("processed_zones"),
        report_decimal(nan_to_null("battery")).alias("avg_battery_during_mission"),
        F.col("zone_id").alias("unique_zones_handled"),
    )
    return rows.orderBy(*[F.asc_nulls_first(c) for c in REPORT_COLUMNS]).limit(limit)


def valid_readings(events: DataFrame) -> DataFrame:
    """Rows with a drone and a battery that is neither NULL nor NaN."""
    return events.where(F.col("drone_id").isNotNull() & is_present("battery", double=True))


def drone_battery_stats(events: DataFrame) -> DataFrame:
    """Mean battery and number of valid readings per drone."""
    return valid_readings(events).groupBy("drone_id").agg(
        F.avg("battery").alias("avg_battery"), F.count("*").alias("readings")
    )


def most_active_drones(events: DataFrame, k: int = 10) -> DataFrame:
    """The `k` drones with most readings (ties to the lower id), listed by mean battery."""
    top = drone_battery_stats(events).orderBy(F.desc("readings"), F.asc("drone_id")).limit(k)
    return top.select(
        "drone_id", "avg_battery", "readings", percent_label("avg_battery").alias("battery_label")
    ).orderBy(F.desc("avg_battery"), F.asc("drone_id"))


def drone_battery_tiers(events: DataFrame, medium: float = 50.0, high: float = 80.0) -> DataFrame:
    """Battery tier of every drone with valid readings, from its mean battery."""
    stats = drone_battery_stats(events)
    return stats.select(
        "drone_id", "avg_battery", battery_tier("avg_battery", medium, high).alias("battery_tier")
    )


def disabled_drones(events: DataFrame) -> DataFrame:
    """Drones that reported failures: failure count, lowest and mean battery at failure."""
    battery = nan_to_null("battery")
    failures = events.where((F.col("event_type") == DISABLED) & F.col("drone_id").isNotNull())
    return failures.groupBy("drone_id").agg(
        F.count("*").alias("failures"),
        F.min(battery).alias("min_battery"),
        F.avg(battery).alias("avg_battery"),
    )


def drone_reliability(events: DataFrame) -> DataFrame:
    """Per worker drone (id >= 0): claim and processing events, failures, failures per 100 work events.

    The rate is NULL for drones with failures but no work events.
    """
    t = F.col("event_type")
    per_drone = events.where(F.col("drone_id") >= 0).groupBy("drone_id").agg(
        F.count_if(t.isin(CLAIMED, PROCESSED)).alias("work_events"),
        F.count_if(t == DISABLED).alias("failures"),
    )
    rate = F.try_divide(F.col("failures") * F.lit(100.0), F.col("work_events"))
    return per_drone.where((F.col("work_events") > 0) | (F.col("failures") > 0)).select(
        "drone_id", "work_events", "failures", rate.alias("failures_per_100_work")
    )


_WORK_CTE = """
WITH c AS (
  SELECT drone_id, count(*) FILTER (WHERE event_type = 'zone_processed') AS processed_zones
  FROM drone_events GROUP BY drone_id
), w AS (
  SELECT * FROM drone_events
  WHERE event_type IN ('zone_claimed', 'zone_processed')
    AND sqrt(pow(x - 800, 2) + pow(y - 350, 2)) < 200
), s AS (
  SELECT w.drone_id,
         CASE WHEN max(c.processed_zones) >= 5 THEN 'Highly Effective'
              WHEN max(c.processed_zones) >= 2 THEN 'Effective'
              ELSE 'Needs Optimization' END AS drone_efficiency,
         max(c.processed_zones) AS processed_zones,
         avg(CASE WHEN isnan(w.battery) THEN NULL ELSE w.battery END) AS avg_battery_during_mission,
         count(DISTINCT w.zone_id) AS unique_zones_handled
  FROM w JOIN c ON w.drone_id IS NOT DISTINCT FROM c.drone_id
  GROUP BY w.drone_id
)
"""

DRONE_SUMMARY_SQL = _WORK_CTE + "SELECT * FROM s"

DRONE_LEADERBOARD_SQL = (
    _WORK_CTE
    + """SELECT * FROM s
ORDER BY processed_zones DESC, avg_battery_during_mission DESC NULLS LAST, drone_id ASC NULLS LAST
LIMIT 10"""
)

DRONE_REPORT_SQL = (
    _WORK_CTE
    + """SELECT drone_id, drone_efficiency, processed_zones,
       TRY_CAST(CAST(avg_battery_during_mission AS VARCHAR) AS DECIMAL(5,2)) AS avg_battery_during_mission,
       unique_zones_handled
FROM s
ORDER BY processed_zones DESC, s.avg_battery_during_mission DESC NULLS LAST, drone_id ASC NULLS LAST
LIMIT 1000"""
)

EVENT_REPORT_SQL = """
WITH c AS (
  SELECT drone_id, count(*) FILTER (WHERE event_type = 'zone_processed') AS processed_zones
  FROM drone_events GROUP BY drone_id
), w AS (
  SELECT * FROM drone_events
  WHERE event_type IN ('zone_claimed', 'zone_processed')
    AND sqrt(pow(x - 800, 2) + pow(y - 350, 2)) < 200
)
SELECT w.drone_id,
       CASE WHEN c.processed_zones >= 5 THEN 'Highly Effective'
            WHEN c.processed_zones >= 2 THEN 'Effective'
            ELSE 'Needs Optimization' END AS drone_efficiency,
       c.processed_zones,
       CASE WHEN isnan(w.battery) THEN NULL
            ELSE TRY_CAST(CAST(w.battery AS VARCHAR) AS DECIMAL(5,2)) END AS avg_battery_during_mission,
       w.zone_id AS unique_zones_handled
FROM w JOIN c ON w.drone_id IS NOT DISTINCT FROM c.drone_id
ORDER BY 1 NULLS FIRST, 2 NULLS FIRST, 3 NULLS FIRST, 4 NULLS FIRST, 5 NULLS FIRST
LIMIT 1000
"""

DRONE_BATTERY_STATS_SQL = """
SELECT drone_id, avg(battery) AS avg_battery, count(*) AS readings
FROM drone_events
WHERE drone_id IS NOT NULL AND battery IS NOT NULL AND NOT isnan(battery)
GROUP BY drone_id
"""

MOST_ACTIVE_DRONES_SQL = f"""
WITH s AS ({DRONE_BATTERY_STATS_SQL}),
t AS (SELECT * FROM s ORDER BY readings DESC, drone_id ASC LIMIT 10)
SELECT drone_id, avg_battery, readings, printf('%.1f', round_even(avg_battery, 1)) || '%' AS battery_label
FROM t ORDER BY avg_battery DESC, drone_id ASC
"""

DRONE_BATTERY_TIERS_SQL = f"""
WITH s AS ({DRONE_BATTERY_STATS_SQL})
SELECT drone_id, avg_battery,
       CASE WHEN avg_battery >= 80 THEN 'High' WHEN avg_battery >= 50 THEN 'Medium' ELSE 'Low' END
         AS battery_tier
FROM s
"""

DISABLED_DRONES_SQL = """
SELECT drone_id, count(*) AS failures,
       min(CASE WHEN isnan(battery) THEN NULL ELSE battery END) AS min_battery,
       avg(CASE WHEN isnan(battery) THEN NULL ELSE battery END) AS avg_battery
FROM drone_events
WHERE event_type = 'drone_disabled' AND drone_id IS NOT NULL
GROUP BY drone_id
"""


DRONE_RELIABILITY_SQL = """
SELECT drone_id,
       count(*) FILTER (WHERE event_type IN ('zone_claimed', 'zone_processed')) AS work_events,
       count(*) FILTER (WHERE event_type = 'drone_disabled') AS failures,
       CASE WHEN count(*) FILTER (WHERE event_type IN ('zone_claimed', 'zone_processed')) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE event_type = 'drone_disabled') * 100.0
                 / count(*) FILTER (WHERE event_type IN ('zone_claimed', 'zone_processed')) END
         AS failures_per_100_work
FROM drone_events WHERE drone_id >= 0
GROUP BY drone_id
HAVING count(*) FILTER (WHERE event_type IN ('zone_claimed', 'zone_processed', 'drone_disabled')) > 0
"""
