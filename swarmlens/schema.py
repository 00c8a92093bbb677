"""Schemas and fixed field geometry of drone-fleet telemetry.

The event table has ten positional columns. Every column is nullable: the data
arrives dirty and the jobs keep every row unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Event columns in table (and CSV field) order.
EVENT_COLUMNS = (
    "timestamp",
    "event_type",
    "drone_id",
    "zone_id",
    "x",
    "y",
    "battery",
    "state",
    "mode",
    "mission_time",
)

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("drone_id", T.IntegerType()),
        T.StructField("zone_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("battery", T.DoubleType()),
        T.StructField("state", T.StringType()),
        T.StructField("mode", T.IntegerType()),
        T.StructField("mission_time", T.DoubleType()),
    ]
)

DOUBLE_COLUMNS = tuple(f.name for f in EVENT_SCHEMA if isinstance(f.dataType, T.DoubleType))

# The CSV header line every landed file should start with.
EVENT_HEADER = ",".join(EVENT_COLUMNS)

# Event types and states the fleet emits; anything else is out of domain.
EVENT_TYPES = ("zone_discovered", "zone_claimed", "zone_processed", "drone_disabled")
STATES = ("SCOUT", "CLAIMING", "WORKED", "PAINTED", "DISABLED")

DISCOVERED, CLAIMED, PROCESSED, DISABLED = EVENT_TYPES

# Field geometry: work rectangle, base station, and the centre priority is measured from.
FIELD_X = (200.0, 1200.0)
FIELD_Y = (200.0, 500.0)
BASE = (800.0, 650.0)
PRIORITY_CENTER = (800.0, 350.0)
FIELD_POLYGON = (
    (FIELD_X[0], FIELD_Y[0]),
    (FIELD_X[1], FIELD_Y[0]),
    (FIELD_X[1], FIELD_Y[1]),
    (FIELD_X[0], FIELD_Y[1]),
)

# Report columns shared by the leaderboard, the summary and the exported reports.
REPORT_COLUMNS = (
    "drone_id",
    "drone_efficiency",
    "processed_zones",
    "avg_battery_during_mission",
    "unique_zones_handled",
)

# Derived columns the enrichment appends, in order.
ENRICHED_EXTRA_COLUMNS = (
    "dist_to_center",
    "processed_zones",
    "zone_priority_class",
    "battery_status",
)
