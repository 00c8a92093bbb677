"""Reports per mission run: how work was shared, how far drones flew, what is left to do.

Zones are numbered on through all runs, `ZONES_PER_RUN` for each, so a zone's
run follows from its id. Every group below is one run or one drone of a run,
which the number of zones in a run bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.functions.columns import dist_to_center, is_present, nan_to_null, zone_priority

ZONES_PER_RUN = 200


def _is(event_type: str) -> Column:
    return F.col("event_type").eqNullSafe(event_type)


def _with_run(events: DataFrame) -> DataFrame:
    """Rows that belong to a zone, with the zone's `run_id`."""
    return events.where(F.col("zone_id") >= 0).withColumn("run_id", F.floor(F.col("zone_id") / ZONES_PER_RUN).cast("long"))


def _located() -> Column:
    return is_present("timestamp", double=True) & is_present("x", double=True) & is_present("y", double=True)


def _distance(x1, y1, x2, y2) -> Column:
    return F.sqrt((x1 - x2) * (x1 - x2) + (y1 - y2) * (y1 - y2))


def mission_run_report(events: DataFrame) -> DataFrame:
    """Per run: zones by stage, drones at work, the busiest drone's zones, length, and most zones in work at once.

    A zone is in work from its first claim until its first completion, if that comes later.
    """
    ts = nan_to_null("timestamp")
    parts = (
        _with_run(events)
        .groupBy("run_id", "zone_id", "drone_id")
        .agg(
            F.bool_or(_is("zone_claimed")).alias("claimed"),
            F.bool_or(_is("zone_processed")).alias("processed"),
            F.min(F.when(_is("zone_claimed"), ts)).alias("claim"),
            F.min(F.when(_is("zone_processed"), ts)).alias("done"),
            F.min(ts).alias("first"),
            F.max(ts).alias("last"),
        )
    )
    zones = parts.groupBy("run_id", "zone_id").agg(
        F.bool_or("claimed").alias("claimed"),
        F.bool_or("processed").alias("processed"),
        *[F.min(c).alias(c) for c in ("claim", "done", "first")],
        F.max("last").alias("last"),
    )
    runs = zones.groupBy("run_id").agg(
        F.count("*").alias("zones"),
        F.count_if("claimed").alias("claimed_zones"),
        F.count_if("processed").alias("processed_zones"),
        (F.max("last") - F.min("first")).alias("run_seconds"),
    )
    by_drone = parts.where("drone_id is not null and (claimed or processed)").groupBy("run_id", "drone_id").agg(F.count_if("processed").alias("n"))
    drones = by_drone.groupBy("run_id").agg(F.count("*").alias("drones"), F.max("n").alias("most"))
    # At equal times ends and starts cancel out, as a zone's end is no longer part of its work.
    change = lambda at, by: F.struct(F.col(at).alias("at"), F.lit(by).alias("by"))
    changes = zones.where("done > claim").select("run_id", F.inline(F.array(change("claim", 1), change("done", -1))))
    steps = changes.groupBy("run_id", "at").agg(F.sum("by").alias("by"))
    in_work = steps.select("run_id", F.sum("by").over(Window.partitionBy("run_id").orderBy("at")).alias("in_work"))
    peaks = in_work.groupBy("run_id").agg(F.max("in_work").alias("peak"))
    or_zero = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return runs.join(drones, "run_id", "left").join(peaks, "run_id", "left").select(
        "run_id",
        "zones",
        "claimed_zones",
        "processed_zones",
        or_zero("drones").alias("drones"),
        or_zero("most").alias("most_zones_by_drone"),
        "run_seconds",
        or_zero("peak").alias("peak_zones_in_work"),
    )


def work_stops(events: DataFrame) -> DataFrame:
    """Each place and time at which a drone claimed or processed a zone, with the stop before it (from_x, from_y)."""
    stop = ["timestamp", "zone_id", "x", "y"]
    stops = _with_run(events).where((_is("zone_claimed") | _is("zone_processed")) & F.col("drone_id").isNotNull() & _located()).select("run_id", "drone_id", *stop).distinct()
    order = Window.partitionBy("run_id", "drone_id").orderBy(*stop)
    return stops.withColumns({"from_x": F.lag("x").over(order), "from_y": F.lag("y").over(order)})


def drone_flight_routes(events: DataFrame) -> DataFrame:
    """Per run and drone: stops, distance, longest leg, time and speed of the way between its work stops."""
    leg = _distance(F.col("x"), F.col("y"), F.col("from_x"), F.col("from_y"))
    routes = work_stops(events).withColumn("leg", F.coalesce(leg, F.lit(0.0))).groupBy("run_id", "drone_id").agg(
        F.count("*").alias("stops"),
        F.sum("leg").alias("distance"),
        F.max("leg").alias("longest_leg"),
        (F.max("timestamp") - F.min("timestamp")).alias("flight_seconds"),
    )
    return routes.withColumn("avg_speed", F.try_divide("distance", "flight_seconds"))


def unfinished_zone_dispatch(events: DataFrame) -> DataFrame:
    """Every discovered or claimed zone that was never processed, with the drone of its run that ended nearest.

    Zone and drone take their first and last known position. Ties go to the smaller drone_id.
    """
    rows = _with_run(events)
    place = F.struct("timestamp", "x", "y")
    is_open = _is("zone_claimed") | _is("zone_discovered")
    zones = (
        rows.groupBy("run_id", "zone_id")
        .agg(F.bool_or(is_open).alias("open"), F.bool_or(_is("zone_processed")).alias("processed"), F.min(F.when(_located(), place)).alias("at"))
        .where("open and not processed")
        .select("zone_id", "run_id", "at.x", "at.y")
    )
    last = rows.where((_is("zone_claimed") | _is("zone_processed")) & (F.col("drone_id") >= 0) & _located()).groupBy("run_id", "drone_id").agg(F.max(place).alias("at"))
    # One row per run with its few drones, so zones and drones never multiply into pairs.
    fleets = last.groupBy("run_id").agg(F.collect_list(F.struct("drone_id", "at.x", "at.y")).alias("fleet"))
    near = F.array_min(F.transform("fleet", lambda d: F.struct(_distance(F.col("x"), F.col("y"), d["x"], d["y"]).alias("distance"), d["drone_id"].alias("drone_id"))))
    found = zones.join(fleets, "run_id", "left").withColumn("near", F.when(F.col("x").isNotNull(), near))
    return found.select("zone_id", "run_id", "x", "y", zone_priority(dist_to_center("x", "y")).alias("zone_priority_class"), "near.drone_id", "near.distance")


_RUN_ROWS = "r AS (SELECT *, zone_id // 200 AS run_id FROM drone_events WHERE zone_id >= 0)"
_LOCATED = "timestamp IS NOT NULL AND NOT isnan(timestamp) AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)"

MISSION_RUN_REPORT_SQL = f"""
WITH {_RUN_ROWS},
t AS (SELECT *, CASE WHEN isnan(timestamp) THEN NULL ELSE timestamp END AS ts FROM r),
z AS (SELECT run_id, zone_id, min(ts) FILTER (WHERE event_type = 'zone_claimed') AS a,
             min(ts) FILTER (WHERE event_type = 'zone_processed') AS b FROM t GROUP BY 1, 2),
p AS (SELECT m.run_id, m.zone_id, count(*) AS n FROM z m JOIN z o
        ON m.run_id = o.run_id AND o.a <= m.a AND m.a < o.b WHERE m.a < m.b GROUP BY 1, 2),
d AS (SELECT run_id, drone_id, count(DISTINCT zone_id) AS n FROM t
      WHERE event_type = 'zone_processed' AND drone_id IS NOT NULL GROUP BY 1, 2)
SELECT run_id, count(DISTINCT zone_id) AS zones,
       count(DISTINCT zone_id) FILTER (WHERE event_type = 'zone_claimed') AS claimed_zones,
       count(DISTINCT zone_id) FILTER (WHERE event_type = 'zone_processed') AS processed_zones,
       count(DISTINCT drone_id) FILTER (WHERE event_type IN ('zone_claimed', 'zone_processed')) AS drones,
       coalesce((SELECT max(n) FROM d WHERE d.run_id = t.run_id), 0) AS most_zones_by_drone,
       max(ts) - min(ts) AS run_seconds,
       coalesce((SELECT max(n) FROM p WHERE p.run_id = t.run_id), 0) AS peak_zones_in_work
FROM t GROUP BY run_id
"""

DRONE_FLIGHT_ROUTES_SQL = f"""
WITH {_RUN_ROWS},
s AS (SELECT DISTINCT run_id, drone_id, timestamp, zone_id, x, y FROM r
      WHERE event_type IN ('zone_claimed', 'zone_processed') AND drone_id IS NOT NULL AND {_LOCATED}),
l AS (SELECT *, coalesce(sqrt(pow(x - lag(x) OVER w, 2) + pow(y - lag(y) OVER w, 2)), 0) AS leg FROM s
      WINDOW w AS (PARTITION BY run_id, drone_id ORDER BY timestamp, zone_id, x, y))
SELECT run_id, drone_id, count(*) AS stops, sum(leg) AS distance, max(leg) AS longest_leg,
       max(timestamp) - min(timestamp) AS flight_seconds,
       sum(leg) / nullif(max(timestamp) - min(timestamp), 0) AS avg_speed
FROM l GROUP BY 1, 2
"""

UNFINISHED_ZONE_DISPATCH_SQL = f"""
WITH {_RUN_ROWS},
u AS (SELECT run_id, zone_id FROM r GROUP BY 1, 2
      HAVING count(*) FILTER (WHERE event_type IN ('zone_discovered', 'zone_claimed')) > 0
         AND count(*) FILTER (WHERE event_type = 'zone_processed') = 0),
a AS (SELECT zone_id, x, y FROM r WHERE {_LOCATED}
      QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY timestamp, x, y) = 1),
d AS (SELECT run_id, drone_id, x, y FROM r
      WHERE {_LOCATED} AND drone_id >= 0 AND event_type IN ('zone_claimed', 'zone_processed')
      QUALIFY row_number() OVER (PARTITION BY run_id, drone_id ORDER BY timestamp DESC, x DESC, y DESC) = 1)
SELECT u.zone_id, u.run_id, a.x, a.y,
       CASE WHEN sqrt(pow(a.x - 800, 2) + pow(a.y - 350, 2)) < 200 THEN 'High'
            WHEN sqrt(pow(a.x - 800, 2) + pow(a.y - 350, 2)) <= 400 THEN 'Medium' ELSE 'Low' END AS zone_priority_class,
       CASE WHEN a.x IS NOT NULL THEN d.drone_id END AS drone_id,
       sqrt(pow(a.x - d.x, 2) + pow(a.y - d.y, 2)) AS distance
FROM u LEFT JOIN a ON a.zone_id = u.zone_id LEFT JOIN d ON d.run_id = u.run_id
QUALIFY row_number() OVER (PARTITION BY u.zone_id ORDER BY distance, d.drone_id) = 1
"""
