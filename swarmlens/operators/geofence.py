"""Geofence filters and per-fence event counts.

Each fence is covered with square cells of a size of its own, a power of two, so
that a small fence beside a huge one does not share its cells. Events are keyed by their cell
of every size in use, and meet only the fences of these cells. A cell without an edge of
the fence lies wholly inside or outside: outside ones are left out, and events in inside
ones need no polygon test.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swarmlens.functions.columns import is_present
from swarmlens.functions.geometry import bounding_box, polygon_edges, strictly_inside_edges, strictly_inside_sql
from swarmlens.plans.storage import checkpointed
from swarmlens.schema import EVENT_COLUMNS

# Most cells along the longer side of a fence, but for one.
GRID_STEPS = 32

_BOX = ("_xl", "_xh", "_yl", "_yh")


def _touches(edge: Column, size: Column) -> Column:
    """Whether an edge comes near the cell (_cx, _cy): no line parallel to an axis or to the edge parts them."""
    # The cell is taken a little larger than it is, so that rounding never hides an edge.
    low = lambda c: (F.col(c) - 1 / 1024) * size
    high = lambda c: (F.col(c) + 1 + 1 / 1024) * size
    a, b = edge["a"], edge["b"]
    near = lambda axis, c: (F.greatest(a[axis], b[axis]) >= low(c)) & (F.least(a[axis], b[axis]) <= high(c))
    side = lambda x, y: (b["x"] - a["x"]) * (y - a["y"]) - (b["y"] - a["y"]) * (x - a["x"])
    sides = [side(x, y) for x in (low("_cx"), high("_cx")) for y in (low("_cy"), high("_cy"))]
    return near("x", "_cx") & near("y", "_cy") & (F.least(*sides) <= 0) & (F.greatest(*sides) >= 0)


def usable_fences(fences: DataFrame) -> DataFrame:
    """Fences with at least three different corners, none of them null or not finite."""
    finite = lambda c: c.isNotNull() & (F.abs(c) < float("inf"))
    return fences.where(F.forall("vertices", lambda v: v.isNotNull() & finite(v["x"]) & finite(v["y"])) & (F.size(F.array_distinct("vertices")) >= 3))


def fence_cells(fences: DataFrame) -> DataFrame:
    """The cells that each fence covers or touches: fence_id, _level (the cell's size is 2 to its power), _cx, _cy, _whole.

    For cells that are not wholly inside, the columns of the polygon test are set too. Only usable
    fences have cells.
    """
    x_lo, x_hi, y_lo, y_hi = bounding_box(F.col("vertices"))
    boxes = usable_fences(fences).select(
        "fence_id",
        polygon_edges(F.col("vertices")).alias("_edges"),
        *[value.alias(name) for value, name in zip((x_lo, x_hi, y_lo, y_hi), _BOX, strict=True)],
        F.size(F.array_distinct("vertices")).alias("_nv"),
    )
    # Cells far smaller than the coordinates themselves would be lost in rounding.
    side = F.greatest((F.col("_xh") - F.col("_xl")) / GRID_STEPS, (F.col("_yh") - F.col("_yl")) / GRID_STEPS, *[F.abs(c) / (1 << 30) for c in _BOX])
    size = F.pow(F.lit(2.0), F.col("_level"))
    steps = lambda low, high: F.explode(F.sequence(F.floor(F.col(low) / size), F.floor(F.col(high) / size)))
    cells = boxes.withColumn("_level", F.ceil(F.log2(side)).cast("int")).withColumn("_cx", steps("_xl", "_xh")).withColumn("_cy", steps("_yl", "_yh"))
    cells = cells.withColumns({"_crossed": F.exists("_edges", lambda e: _touches(e, size)), "_mx": (F.col("_cx") + 0.5) * size, "_my": (F.col("_cy") + 0.5) * size})
    whole = ~F.col("_crossed") & strictly_inside_edges("_mx", "_my", "_edges", _BOX, "_nv")
    of_test = [F.when(F.col("_crossed"), F.col(c)).alias(c) for c in ("_edges", *_BOX, "_nv")]
    return cells.withColumn("_whole", whole).where("_crossed or _whole").select("fence_id", "_level", "_cx", "_cy", "_whole", *of_test)


def inside_fences(points: DataFrame, fences: DataFrame) -> DataFrame:
    """Every row of `points` (with x and y) once for each fence that it lies strictly inside, with its fence_id."""
    cells = checkpointed(fence_cells(fences))
    # Sizes are powers of two, so there are few even among many fences.
    levels = sorted(r[0] for r in cells.select("_level").distinct().collect())
    located = points.where(is_present("x", double=True) & is_present("y", double=True))
    place = lambda axis, level: F.floor(F.col(axis) / 2.0**level)
    keys = [F.struct(F.lit(level).alias("_level"), place("x", level).alias("_cx"), place("y", level).alias("_cy")) for level in levels or [0]]
    keyed = located.withColumn("_cell", keys[0] if len(keys) == 1 else F.explode(F.array(*keys))).select(*points.columns, "_cell.*")
    inside = F.col("_whole") | strictly_inside_edges("x", "y", "_edges", _BOX, "_nv")
    return keyed.join(cells, ["_level", "_cx", "_cy"]).where(inside).select(*points.columns, "fence_id")


def within_fence(events: DataFrame, fences: DataFrame, fence_id: int = 1) -> DataFrame:
    """Events strictly inside the polygon of fence `fence_id`, repeats kept."""
    fence = fences.where(F.col("fence_id") == fence_id)
    found = fence.count()
    if found != 1:
        raise ValueError(f"expected exactly one fence with id {fence_id}, found {found}")
    return inside_fences(events, fence).drop("fence_id")


def fence_event_counts(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Events of each exact event_type strictly inside each fence; only non-zero counts."""
    # Events of a zone share its position, which is tested once.
    places = events.groupBy("event_type", "x", "y").agg(F.count("*").alias("n"))
    return inside_fences(places, fences).groupBy("fence_id", "event_type").agg(F.sum("n").alias("events"))


def fence_dwell(events: DataFrame, fences: DataFrame) -> DataFrame:
    """Per fence and drone: claims and completions strictly inside, and their share of all the drone's work."""
    work = events.where(F.col("event_type").isin("zone_claimed", "zone_processed") & F.col("drone_id").isNotNull())
    totals = work.groupBy("drone_id").agg(F.count("*").alias("_all"))
    inside = inside_fences(work.select("event_type", "drone_id", "x", "y"), fences).groupBy("fence_id", "drone_id").agg(
        F.count_if(F.col("event_type") == "zone_claimed").alias("claim_events"),
        F.count_if(F.col("event_type") == "zone_processed").alias("processing_events"),
    )
    share = (F.col("claim_events") + F.col("processing_events")) / F.col("_all")
    return inside.join(totals, "drone_id").select("fence_id", "drone_id", "claim_events", "processing_events", share.alias("work_share"))


GEOFENCE_EVENTS_SQL = f"""
WITH f AS (SELECT vertices FROM geofences WHERE fence_id = 1)
SELECT {", ".join(EVENT_COLUMNS)} FROM drone_events, f
WHERE x IS NOT NULL AND y IS NOT NULL AND {strictly_inside_sql("x", "y", "f.vertices")}
"""

GEOFENCE_EVENT_COUNTS_SQL = f"""
SELECT f.fence_id, e.event_type, count(*) AS events
FROM drone_events e, geofences f
WHERE e.x IS NOT NULL AND e.y IS NOT NULL AND f.vertices IS NOT NULL
  AND {strictly_inside_sql("e.x", "e.y", "f.vertices")}
GROUP BY 1, 2
"""

FENCE_DWELL_SQL = f"""
WITH w AS (SELECT * FROM drone_events
           WHERE event_type IN ('zone_claimed', 'zone_processed') AND drone_id IS NOT NULL),
n AS (SELECT drone_id, count(*) AS n FROM w GROUP BY 1)
SELECT f.fence_id, w.drone_id, count(*) FILTER (WHERE event_type = 'zone_claimed') AS claim_events,
       count(*) FILTER (WHERE event_type = 'zone_processed') AS processing_events, count(*) / any_value(n.n) AS work_share
FROM w JOIN n USING (drone_id), geofences f
WHERE w.x IS NOT NULL AND w.y IS NOT NULL AND f.vertices IS NOT NULL
  AND {strictly_inside_sql("w.x", "w.y", "f.vertices")}
GROUP BY 1, 2
"""
