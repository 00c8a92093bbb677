"""Landing jobs: parse landed files into the stored event table and its quarantine.

Both tables sit beside each other under one storage folder and are replaced
whole on every run through a committed version (see `VersionedTable`).
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.plans.storage import VersionedTable
from swarmlens.schema import EVENT_COLUMNS
from swarmlens.sources import csv_files
from swarmlens.sources.landed import file_lines, parse_landed, rejected_lines

log = logging.getLogger(__name__)


def ingest_landed(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Parse landed files and store the rows as the event table, replacing its contents.

    Logs the number of rows written and returns the stored table.
    """
    table = VersionedTable(spark, posixpath.join(root, "landed_events"))
    table.commit({"data": parse_landed(files)})
    stored = table.read()
    log.info("landed events written: %d", stored.count())
    return stored


def quarantine_rejects(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Store malformed landed lines in the quarantine table beside the event table."""
    table = VersionedTable(spark, posixpath.join(root, "landed_rejects"))
    table.commit({"data": rejected_lines(files)})
    return table.read()


def load_inferred(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load landed files as text with column types inferred from the values.

    The decoded data lines (each file's header dropped once) are landed as
    UTF-8 text; the inferred columns are named after the event columns, and a
    missing field of a short line is NULL.
    """
    table = VersionedTable(spark, posixpath.join(root, "landed_text"))
    version = table.begin()
    path = posixpath.join(table.version_path(version), "data")
    file_lines(files).where(F.col("line_no") > 1).select("line").write.text(path)
    table.mark_committed(version)
    # All ten columns are named first: left to itself, the reader takes their number from one line.
    as_text = ", ".join(f"`{name}` string" for name in EVENT_COLUMNS)
    text = spark.read.schema(as_text).option("encoding", "UTF-8").csv(path)
    return text.select(*[F.col(name).try_cast(kind).alias(name) for name, kind in _inferred_types(text).items()])


def _inferred_types(text: DataFrame) -> dict[str, str]:
    """For each text column the narrowest of int, bigint, double and string that takes all its values."""
    kinds = ("int", "bigint", "double")
    misfits = text.agg(
        *[
            F.count_if(F.col(name).isNotNull() & F.col(name).try_cast(kind).isNull()).alias(f"{name} {kind}")
            for name in text.columns
            for kind in kinds
        ]
    ).first()
    return {name: next((k for k in kinds if not misfits[f"{name} {k}"]), "string") for name in text.columns}
