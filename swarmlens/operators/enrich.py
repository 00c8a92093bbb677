"""Event enrichment: distance, per-drone processed count, zone priority, battery status.

The per-drone processed count is attached with an aggregate joined back on
`drone_id` rather than a window: a window sends every row of one drone to one
task, and the main scout alone holds about a tenth of all rows. The aggregate
combines map-side, so its output has one row per drone; Spark (with adaptive
execution) broadcasts it when its measured size is under the broadcast limit and
otherwise falls back to a sort-merge join whose skewed partitions it splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.columns import (
    all_present,
    battery_status,
    dist_to_center,
    nan_to_null,
    zone_priority,
)
from swarmlens.schema import CLAIMED, EVENT_COLUMNS, PROCESSED


def processed_counts(events: DataFrame) -> DataFrame:
    """One row per distinct drone_id (NULL included): processed-zone events, repeats counted."""
    return events.groupBy("drone_id").agg(
        F.count_if(F.col("event_type") == PROCESSED).cast("long").alias("processed_zones")
    )


def row_local_enrichment(events: DataFrame) -> DataFrame:
    """The ten event columns (NaN battery as NULL) plus the derived columns that depend on
    the row alone: dist_to_center, zone_priority_class, battery_status."""
    base = events.withColumn("battery", nan_to_null("battery"))
    dist = dist_to_center("x", "y")
    return base.select(
        *EVENT_COLUMNS,
        dist.alias("dist_to_center"),
        zone_priority(dist).alias("zone_priority_class"),
        battery_status("battery").alias("battery_status"),
    )


def attach_processed(rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Enriched rows from row-local rows and per-drone counts (drone_id, processed_zones)."""
    counts = counts.withColumnRenamed("drone_id", "_drone_id").withColumnRenamed("processed_zones", "_pz")
    joined = rows.join(counts, rows["drone_id"].eqNullSafe(counts["_drone_id"]), "left")
    return joined.select(
        *EVENT_COLUMNS,
        "dist_to_center",
        F.coalesce(F.col("_pz"), F.lit(0)).cast("long").alias("processed_zones"),
        "zone_priority_class",
        "battery_status",
    )


def enrich(events: DataFrame) -> DataFrame:
    """The ten event columns (NaN battery as NULL) plus the four derived columns."""
    return attach_processed(row_local_enrichment(events), processed_counts(events))


def is_priority_work(x="x", y="y", event_type="event_type", near: float = 200.0):
    """High-priority claim or processing row: exact type and distance under `near`."""
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    return t.isin(CLAIMED, PROCESSED) & (dist_to_center(x, y) < near)


def priority_work(events: DataFrame, near: float = 200.0) -> DataFrame:
    """Claim and processing events within `near` of the priority centre, repeats kept."""
    return events.where(is_priority_work(near=near))


def complete_rows(events: DataFrame) -> DataFrame:
    """Rows with no NULL in any column and no NaN in any double column."""
    return events.where(all_present())


PROCESSED_ZONE_COUNTS_SQL = """
SELECT drone_id, count(*) FILTER (WHERE event_type = 'zone_processed') AS processed_zones
FROM drone_events GROUP BY drone_id
"""

PRIORITY_WORK_EVENTS_SQL = """
SELECT * FROM drone_events
WHERE event_type IN ('zone_claimed', 'zone_processed')
  AND sqrt(pow(x - 800, 2) + pow(y - 350, 2)) < 200
"""

COMPLETE_EVENTS_SQL = """
SELECT * FROM drone_events
WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND event_type IS NOT NULL
  AND drone_id IS NOT NULL AND zone_id IS NOT NULL
  AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  AND battery IS NOT NULL AND NOT isnan(battery) AND state IS NOT NULL
  AND mode IS NOT NULL AND mission_time IS NOT NULL AND NOT isnan(mission_time)
"""

ENRICHED_EVENTS_SQL = """
WITH e AS (
  SELECT timestamp, event_type, drone_id, zone_id, x, y,
         CASE WHEN isnan(battery) THEN NULL ELSE battery END AS battery,
         state, mode, mission_time,
         sqrt(pow(x - 800, 2) + pow(y - 350, 2)) AS d
  FROM drone_events
), c AS (
  SELECT drone_id, count(*) FILTER (WHERE event_type = 'zone_processed') AS n
  FROM drone_events GROUP BY drone_id
)
SELECT e.timestamp, e.event_type, e.drone_id, e.zone_id, e.x, e.y, e.battery, e.state, e.mode,
       e.mission_time, e.d AS dist_to_center, c.n AS processed_zones,
       CASE WHEN e.d < 200 THEN 'High' WHEN e.d BETWEEN 200 AND 400 THEN 'Medium' ELSE 'Low' END
         AS zone_priority_class,
       CASE WHEN e.battery > 70 THEN 'High' WHEN e.battery BETWEEN 30 AND 70 THEN 'Medium'
            ELSE 'Critical' END AS battery_status
FROM e JOIN c ON e.drone_id IS NOT DISTINCT FROM c.drone_id
"""
