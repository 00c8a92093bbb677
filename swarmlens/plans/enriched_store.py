"""The stored enriched table, kept so that adding rows never rewrites old ones.

Of the enriched columns only `processed_zones` depends on other rows, and only
through a per-drone count. The table is therefore stored as append-only parts
of row-local enriched rows plus one small per-drone count table. A merge writes
the new rows as a new part, adds their counts to the count table, and commits
a version naming every part folder it covers together with the new counts (and
any bookkeeping such as merged file paths). Each attempt writes a fresh folder,
so an interrupted merge leaves a folder no commit names, and nothing is
overwritten. Reading joins the committed parts with
the counts, so every old row carries its drone's current count, exactly as a
full rebuild would, while each merge writes only its own rows.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.operators.enrich import attach_processed, processed_counts, row_local_enrichment
from swarmlens.plans.storage import VersionedTable, fresh_part_folder, read_parts, with_part
from swarmlens.schema import EVENT_SCHEMA


class EnrichedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.state = VersionedTable(spark, posixpath.join(self.root, "state"))

    def last_part(self) -> int:
        meta = self.state.read("meta")
        return -1 if meta is None else int(meta.first()["last_part"])

    def read_state(self, name: str) -> DataFrame | None:
        return self.state.read(name)

    def append(self, events: DataFrame, part: int | None = None, extra: dict[str, DataFrame] | None = None) -> int:
        """Add the ten-column rows `events` as part `part` (default: the next) and commit.

        Each attempt writes a fresh folder; only folders named in a commit are read,
        so an interrupted attempt is ignored and never overwritten.
        """
        part = self.last_part() + 1 if part is None else part
        self._commit(events, part, self.state.read("parts"), self.state.read("counts"), extra)
        return part

    def replace(self, events: DataFrame, extra: dict[str, DataFrame] | None = None) -> None:
        """Make the ten-column rows `events` the whole table, in one commit."""
        self._commit(events, 0, None, None, extra)

    def _commit(self, events, part: int, parts: DataFrame | None, old: DataFrame | None, extra) -> None:
        folder = fresh_part_folder(self.root, "rows", part)
        rows = row_local_enrichment(events)
        rows.write.mode("errorifexists").parquet(folder)
        # From the stored rows, so that `events` is worked out once.
        counts = processed_counts(self.spark.read.schema(rows.schema).parquet(folder))
        if old is not None:
            counts = old.unionByName(counts).groupBy("drone_id").agg(
                F.sum("processed_zones").cast("long").alias("processed_zones")
            )
        meta = self.spark.range(1).select(F.lit(part).cast("long").alias("last_part"))
        parts = with_part(parts, self.spark, folder, rows.schema)
        self.state.commit({"counts": counts, "meta": meta, "parts": parts, **(extra or {})})

    def read(self) -> DataFrame | None:
        """The enriched table as of the last commit."""
        # Rows and counts of one commit, even if another is made meanwhile.
        version = self.state.current_version()
        if version is None:
            return None
        schema = row_local_enrichment(self.spark.createDataFrame([], EVENT_SCHEMA)).schema
        rows = read_parts(self.spark, self.state.read("parts", version=version), schema)
        return attach_processed(rows, self.state.read("counts", version=version))
