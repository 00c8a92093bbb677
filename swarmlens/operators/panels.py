"""Dashboard figures: headline counts, distributions, density grids and data checks.

Every panel is a distributed aggregate over the event table. Figures that need
a table-wide value (a total, the extent of positions) take it from a scalar
subquery, which Spark computes once and inlines as a constant, instead of a
window over all rows or a join against a one-row table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.columns import (
    battery_status,
    count_label,
    dist_to_center,
    efficiency_class,
    event_time,
    grid_bin,
    is_present,
    mean_label,
    nan_to_null,
    percent_label,
    zone_priority,
)
from swarmlens.operators.drones import DRONE_REPORT_SQL, drone_battery_tiers
from swarmlens.operators.enrich import enrich
from swarmlens.operators.stats import box_stats, box_stats_sql
from swarmlens.schema import DOUBLE_COLUMNS, EVENT_COLUMNS, EVENT_TYPES, STATES

GRID_BINS = 60


def has_columns(df: DataFrame, columns) -> bool:
    """Whether `df` has every one of `columns`; panels over frames without them are skipped."""
    return set(columns) <= set(df.columns)


def event_kpis(events: DataFrame) -> DataFrame:
    """One row: total events, distinct non-NULL drone ids, and the total with thousands commas."""
    kpis = events.agg(
        F.count("*").alias("total_events"), F.count_distinct("drone_id").alias("unique_drones")
    )
    return kpis.select("total_events", "unique_drones", count_label("total_events").alias("total_label"))


def event_type_distribution(events: DataFrame) -> DataFrame:
    """Count and share of each exact event_type text, most frequent first."""
    counts = events.where(F.col("event_type").isNotNull()).groupBy("event_type").agg(
        F.count("*").alias("count")
    )
    # The total is summed over the per-type counts, so the events are scanned once.
    total = counts.select(F.sum("count")).scalar()
    share = F.col("count") / total
    return counts.select(
        "event_type", "count", share.alias("share"), percent_label(share * 100).alias("pct_label")
    ).orderBy(F.desc("count"), F.asc("event_type"))


def located(events: DataFrame) -> DataFrame:
    """Rows with both coordinates present."""
    return events.where(F.col("x").isNotNull() & F.col("y").isNotNull())


def with_grid_cells(rows: DataFrame, extent_rows: DataFrame, bins: int = GRID_BINS) -> DataFrame:
    """Add x_bin and y_bin over the extent of the located rows of `extent_rows`."""
    ext = located(extent_rows)
    x_lo = ext.select(F.min("x")).scalar()
    x_hi = ext.select(F.max("x")).scalar()
    y_lo = ext.select(F.min("y")).scalar()
    y_hi = ext.select(F.max("y")).scalar()
    return rows.withColumns(
        {"x_bin": grid_bin("x", x_lo, x_hi, bins), "y_bin": grid_bin("y", y_lo, y_hi, bins)}
    )


def spatial_density(events: DataFrame, bins: int = GRID_BINS) -> DataFrame:
    """Located rows per occupied cell of a bins x bins grid over their observed extent."""
    cells = with_grid_cells(located(events), events, bins)
    return cells.groupBy("x_bin", "y_bin").agg(F.count("*").alias("count"))


def spatial_density_by_type(events: DataFrame, bins: int = GRID_BINS) -> DataFrame:
    """Located rows per (event_type, cell); the extent is that of all located rows."""
    cells = with_grid_cells(located(events), events, bins)
    return cells.groupBy("event_type", "x_bin", "y_bin").agg(F.count("*").alias("count"))


def battery_by_priority(events: DataFrame) -> DataFrame:
    """Mean battery per zone priority class: always three rows, High, Medium and Low."""
    cls = zone_priority(dist_to_center("x", "y"))
    b = nan_to_null("battery")
    means = events.agg(
        F.avg(F.when(cls == "High", b)).alias("High"),
        F.avg(F.when(cls == "Medium", b)).alias("Medium"),
        F.avg(F.when(cls == "Low", b)).alias("Low"),
    )
    return means.select(
        F.expr("stack(3, 'High', High, 'Medium', Medium, 'Low', Low) AS (zone_priority, avg_battery)")
    )


def priority_battery_matrix(events: DataFrame) -> DataFrame:
    """Rows per (zone priority class, battery status) pair."""
    return events.groupBy(
        zone_priority(dist_to_center("x", "y")).alias("zone_priority_class"),
        battery_status("battery").alias("battery_status"),
    ).agg(F.count("*").alias("events"))


def battery_box_by_tier(events: DataFrame) -> DataFrame:
    """Box statistics of drone mean batteries within each battery tier."""
    return box_stats(drone_battery_tiers(events), "battery_tier", "avg_battery")


def battery_box_by_efficiency(events: DataFrame) -> DataFrame:
    """Box statistics of event battery readings within each drone efficiency class."""
    rows = enrich(events).select(
        efficiency_class("processed_zones").alias("drone_efficiency"), "battery"
    )
    return box_stats(rows, "drone_efficiency", "battery")


def event_quality_report(events: DataFrame) -> DataFrame:
    """Per column: missing rows (NULL, or NaN for doubles) and present out-of-domain rows."""
    doubles = set(DOUBLE_COLUMNS)
    invalid = {
        "timestamp": F.col("timestamp") < 0,
        "event_type": ~F.col("event_type").isin(*EVENT_TYPES),
        "zone_id": F.col("zone_id") < -1,
        "battery": (F.col("battery") < 0) | (F.col("battery") > 100),
        "state": ~F.col("state").isin(*STATES),
        "mode": ~F.col("mode").isin(0, 1),
        "mission_time": is_present("timestamp", double=True)
        & (F.col("mission_time") != F.col("timestamp")),
    }
    aggs = []
    for name in EVENT_COLUMNS:
        present = is_present(name, double=name in doubles)
        aggs.append(F.count_if(~present).alias(f"{name}__missing"))
        bad = invalid.get(name)
        aggs.append(
            (F.count_if(present & bad) if bad is not None else F.lit(0).cast("long")).alias(
                f"{name}__invalid"
            )
        )
    wide = events.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__missing`, `{n}__invalid`" for n in EVENT_COLUMNS)
    return wide.select(
        F.expr(f"stack({len(EVENT_COLUMNS)}, {pairs}) AS (column_name, missing_rows, invalid_rows)")
    )


def event_time_histogram(events: DataFrame, slice_seconds: float = 10.0) -> DataFrame:
    """Rows per (slice of run time, event_type); slice = floor(timestamp / slice_seconds)."""
    ts = F.col("timestamp")
    timed = events.where(is_present("timestamp", double=True))
    return timed.groupBy(
        F.floor(ts / F.lit(slice_seconds)).cast("long").alias("bucket"), "event_type"
    ).agg(F.count("*").alias("events"))


def repeated_event_rows(events: DataFrame) -> DataFrame:
    """Distinct rows delivered more than once, with their number of copies."""
    return (
        events.groupBy(*EVENT_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )


def event_preview(events: DataFrame, n: int = 20) -> DataFrame:
    """First `n` rows ordered by all ten columns (NULL first, NaN after numbers), with event_time."""
    first = events.orderBy(*[F.asc_nulls_first(c) for c in EVENT_COLUMNS]).limit(n)
    return first.withColumn("event_time", event_time("timestamp"))


def row_counts(events: DataFrame, enriched: DataFrame) -> DataFrame:
    """Two labelled row counts: the event table and the enriched table built from it."""
    a = events.agg(F.count("*").alias("n_rows")).select(
        F.lit("Total rows in events:").alias("label"), "n_rows"
    )
    b = enriched.agg(F.count("*").alias("n_rows")).select(
        F.lit("Rows in drone_analytics:").alias("label"), "n_rows"
    )
    return a.unionByName(b)


# --- panels over the exported drone report --------------------------------------------


def report_kpis(report: DataFrame) -> DataFrame:
    """One row: report rows, distinct non-NULL drones, mean processed_zones and its label."""
    kpis = report.agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("drone_id").alias("distinct_drones"),
        F.avg("processed_zones").alias("avg_processed_zones"),
    )
    return kpis.withColumn("mean_label", mean_label("avg_processed_zones"))


def efficiency_distribution(report: DataFrame) -> DataFrame:
    """Report rows per drone efficiency class, most frequent first."""
    return (
        report.groupBy("drone_efficiency")
        .agg(F.count("*").alias("count"))
        .orderBy(F.desc("count"), F.asc("drone_efficiency"))
    )


def zones_vs_battery(report: DataFrame) -> DataFrame:
    """One scatter point per report row: mean work battery against processed events."""
    return report.select("drone_id", "avg_battery_during_mission", "processed_zones")


EVENT_KPIS_SQL = """
SELECT count(*) AS total_events, count(DISTINCT drone_id) AS unique_drones,
       format('{:,}', count(*)) AS total_label
FROM drone_events
"""

EVENT_TYPE_DISTRIBUTION_SQL = """
WITH c AS (SELECT event_type, count(*) AS count FROM drone_events
           WHERE event_type IS NOT NULL GROUP BY event_type),
t AS (SELECT sum(count) AS total FROM c)
SELECT event_type, count, count / total AS share,
       printf('%.1f', round_even(count / total * 100, 1)) || '%' AS pct_label
FROM c, t ORDER BY count DESC, event_type ASC
"""

_BOUNDS = """
b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh
      FROM drone_events WHERE x IS NOT NULL AND y IS NOT NULL),
cells AS (
  SELECT e.*,
         CASE WHEN xh = xl THEN 0 ELSE least(floor((x - xl) * 60 / (xh - xl)), 59) END::INT AS x_bin,
         CASE WHEN yh = yl THEN 0 ELSE least(floor((y - yl) * 60 / (yh - yl)), 59) END::INT AS y_bin
  FROM drone_events e, b WHERE x IS NOT NULL AND y IS NOT NULL
)
"""

SPATIAL_DENSITY_SQL = "WITH " + _BOUNDS + "SELECT x_bin, y_bin, count(*) AS count FROM cells GROUP BY 1, 2"

SPATIAL_DENSITY_BY_TYPE_SQL = (
    "WITH " + _BOUNDS + "SELECT event_type, x_bin, y_bin, count(*) AS count FROM cells GROUP BY 1, 2, 3"
)

_CLASSES = """
SELECT *,
  CASE WHEN sqrt(pow(x - 800, 2) + pow(y - 350, 2)) < 200 THEN 'High'
       WHEN sqrt(pow(x - 800, 2) + pow(y - 350, 2)) BETWEEN 200 AND 400 THEN 'Medium'
       ELSE 'Low' END AS zone_priority_class,
  CASE WHEN isnan(battery) THEN 'Critical' WHEN battery > 70 THEN 'High'
       WHEN battery BETWEEN 30 AND 70 THEN 'Medium' ELSE 'Critical' END AS battery_status
FROM drone_events
"""

BATTERY_BY_PRIORITY_SQL = f"""
WITH e AS ({_CLASSES}),
k AS (SELECT * FROM (VALUES ('High'), ('Medium'), ('Low')) t(zone_priority))
SELECT k.zone_priority,
       (SELECT avg(CASE WHEN isnan(battery) THEN NULL ELSE battery END) FROM e
        WHERE e.zone_priority_class = k.zone_priority) AS avg_battery
FROM k
"""

PRIORITY_BATTERY_MATRIX_SQL = f"""
WITH e AS ({_CLASSES})
SELECT zone_priority_class, battery_status, count(*) AS events FROM e GROUP BY 1, 2
"""

BATTERY_BOX_BY_TIER_SQL = box_stats_sql(
    """SELECT drone_id, avg(battery) AS avg_battery,
       CASE WHEN avg(battery) >= 80 THEN 'High' WHEN avg(battery) >= 50 THEN 'Medium' ELSE 'Low' END
         AS battery_tier
FROM drone_events WHERE drone_id IS NOT NULL AND battery IS NOT NULL AND NOT isnan(battery)
GROUP BY drone_id""",
    "battery_tier",
    "avg_battery",
)

BATTERY_BOX_BY_EFFICIENCY_SQL = box_stats_sql(
    """WITH c AS (SELECT drone_id, count(*) FILTER (WHERE event_type = 'zone_processed') AS n
           FROM drone_events GROUP BY drone_id)
SELECT CASE WHEN c.n >= 5 THEN 'Highly Effective' WHEN c.n >= 2 THEN 'Effective'
            ELSE 'Needs Optimization' END AS drone_efficiency,
       CASE WHEN isnan(e.battery) THEN NULL ELSE e.battery END AS battery
FROM drone_events e JOIN c ON e.drone_id IS NOT DISTINCT FROM c.drone_id""",
    "drone_efficiency",
    "battery",
)

EVENT_QUALITY_REPORT_SQL = """
SELECT * FROM (
SELECT 'timestamp' AS column_name, count(*) FILTER (WHERE timestamp IS NULL OR isnan(timestamp)) AS missing_rows,
       count(*) FILTER (WHERE timestamp < 0 AND NOT isnan(timestamp)) AS invalid_rows FROM drone_events
UNION ALL SELECT 'event_type', count(*) FILTER (WHERE event_type IS NULL),
       count(*) FILTER (WHERE event_type NOT IN ('zone_discovered', 'zone_claimed', 'zone_processed', 'drone_disabled')) FROM drone_events
UNION ALL SELECT 'drone_id', count(*) FILTER (WHERE drone_id IS NULL), 0 FROM drone_events
UNION ALL SELECT 'zone_id', count(*) FILTER (WHERE zone_id IS NULL), count(*) FILTER (WHERE zone_id < -1) FROM drone_events
UNION ALL SELECT 'x', count(*) FILTER (WHERE x IS NULL OR isnan(x)), 0 FROM drone_events
UNION ALL SELECT 'y', count(*) FILTER (WHERE y IS NULL OR isnan(y)), 0 FROM drone_events
UNION ALL SELECT 'battery', count(*) FILTER (WHERE battery IS NULL OR isnan(battery)),
       count(*) FILTER (WHERE NOT isnan(battery) AND (battery < 0 OR battery > 100)) FROM drone_events
UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL),
       count(*) FILTER (WHERE state NOT IN ('SCOUT', 'CLAIMING', 'WORKED', 'PAINTED', 'DISABLED')) FROM drone_events
UNION ALL SELECT 'mode', count(*) FILTER (WHERE mode IS NULL), count(*) FILTER (WHERE mode NOT IN (0, 1)) FROM drone_events
UNION ALL SELECT 'mission_time', count(*) FILTER (WHERE mission_time IS NULL OR isnan(mission_time)),
       count(*) FILTER (WHERE NOT isnan(mission_time) AND NOT isnan(timestamp) AND mission_time <> timestamp) FROM drone_events
)
"""

EVENT_TIME_HISTOGRAM_SQL = """
SELECT floor(timestamp / 10)::BIGINT AS bucket, event_type, count(*) AS events
FROM drone_events WHERE timestamp IS NOT NULL AND NOT isnan(timestamp)
GROUP BY 1, 2
"""

REPEATED_EVENT_ROWS_SQL = """
SELECT timestamp, event_type, drone_id, zone_id, x, y, battery, state, mode, mission_time, count(*) AS copies
FROM drone_events
GROUP BY ALL HAVING count(*) > 1
"""

EVENT_PREVIEW_SQL = """
SELECT *, CASE WHEN timestamp IS NULL OR isnan(timestamp) THEN NULL
               ELSE make_timestamp(round(timestamp * 1000000)::BIGINT) END AS event_time
FROM drone_events
ORDER BY timestamp ASC NULLS FIRST, event_type ASC NULLS FIRST, drone_id ASC NULLS FIRST,
         zone_id ASC NULLS FIRST, x ASC NULLS FIRST, y ASC NULLS FIRST, battery ASC NULLS FIRST,
         state ASC NULLS FIRST, mode ASC NULLS FIRST, mission_time ASC NULLS FIRST
LIMIT 20
"""

EVENT_ROW_COUNTS_SQL = """
SELECT 'Total rows in events:' AS label, count(*) AS n_rows FROM drone_events
UNION ALL SELECT 'Rows in drone_analytics:', count(*) FROM drone_events
"""


REPORT_KPIS_SQL = f"""
WITH report AS ({DRONE_REPORT_SQL})
SELECT count(*) AS report_rows, count(DISTINCT drone_id) AS distinct_drones,
       avg(processed_zones) AS avg_processed_zones,
       CASE WHEN avg(processed_zones) > 0 THEN printf('%.1f', round_even(avg(processed_zones), 1))
            ELSE 'N/A' END AS mean_label
FROM report
"""

EFFICIENCY_DISTRIBUTION_SQL = f"""
WITH report AS ({DRONE_REPORT_SQL})
SELECT drone_efficiency, count(*) AS count FROM report
GROUP BY drone_efficiency ORDER BY count DESC, drone_efficiency ASC
"""

ZONES_VS_BATTERY_SQL = f"""
WITH report AS ({DRONE_REPORT_SQL})
SELECT drone_id, avg_battery_during_mission, processed_zones FROM report
"""

REPORT_READBACK_SQL = f"""
WITH report AS ({DRONE_REPORT_SQL})
SELECT drone_id, drone_efficiency, processed_zones, CAST(avg_battery_during_mission AS DOUBLE)
         AS avg_battery_during_mission, unique_zones_handled
FROM report
"""
