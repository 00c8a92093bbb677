"""Train and test sets in which no event ever changes sides."""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swarmlens.operators.enrich import complete_rows
from swarmlens.plans.storage import VersionedTable
from swarmlens.schema import EVENT_COLUMNS, EVENT_SCHEMA

#: One row in so many is a test row.
TEST_ONE_IN = 5


def keyed_split(seed: int = 42) -> Column:
    """'train' or 'test', from nothing but the row's ten values and the seed.

    Equal rows are always on the same side, in any table, order or layout. 0 and -0 are equal.
    """
    values = [F.col(f.name) + F.lit(0.0) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in EVENT_SCHEMA]
    return F.when(F.pmod(F.xxhash64(F.lit(seed), *values), F.lit(TEST_ONE_IN)) == 0, "test").otherwise("train")


def store_training_set(spark: SparkSession, events: DataFrame, root: str, seed: int = 42) -> DataFrame:
    """Store all complete events with their `split`, a folder for each side, and read them back."""
    table = VersionedTable(spark, posixpath.join(root, "training_set"))
    rows = complete_rows(events).select(*EVENT_COLUMNS, keyed_split(seed).alias("split"))
    table.commit({"data": rows}, partition_by=("split",))
    return table.read()
