"""One trusted event table from stored and newly landed events.

Known names are spelled one way, NaN becomes NULL, rows with an impossible value
go to a quarantine table, and each delivery is kept once. Table and quarantine
are committed together and replace the previous version.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.columns import nan_to_null
from swarmlens.plans.storage import VersionedTable
from swarmlens.schema import DOUBLE_COLUMNS, EVENT_COLUMNS, EVENT_TYPES, STATES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _spelled(name: str, known: tuple[str, ...]) -> Column:
    """The known name that a text stands for but for outer white space and case, else the text."""
    lower = lambda text: F.translate(text, _UPPER, _UPPER.lower())
    plain = lower(F.btrim(F.col(name), F.lit(" \t\r\n")))
    return F.coalesce(*[F.when(plain == k.lower(), F.lit(k)) for k in known], F.col(name)).alias(name)


def normalized(events: DataFrame) -> DataFrame:
    """The ten event columns with NaN as NULL and known names in their one spelling."""
    names = {"event_type": EVENT_TYPES, "state": STATES}
    return events.select(
        *[
            _spelled(c, names[c]) if c in names else nan_to_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )


def is_impossible() -> Column:
    """Whether a normalized row has a value outside its column's domain; NULL never is."""
    checks = (
        F.col("timestamp") < 0,
        ~F.col("event_type").isin(*EVENT_TYPES),
        F.col("zone_id") < -1,
        ~F.col("battery").between(0, 100),
        ~F.col("state").isin(*STATES),
        ~F.col("mode").isin(0, 1),
        F.col("mission_time") != F.col("timestamp"),
    )
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in checks])


def store_clean_events(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Store the distinct possible rows of `events` as the clean table and all others in quarantine; return the clean ones."""
    rows = normalized(events)
    table = VersionedTable(spark, posixpath.join(root, "clean_events"))
    table.commit({"data": rows.where(~is_impossible()).distinct(), "quarantine": rows.where(is_impossible())})
    return table.read()
