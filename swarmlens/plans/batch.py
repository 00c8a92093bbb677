"""Batch jobs that store tables and files: enrichment, report exports, the fleet run,
and merges of newly landed files into stored tables.

Every stored output is a `VersionedTable`: a run writes a new version and
commits it with a marker at the end, so a stopped run leaves nothing a reader
sees, and a rerun replaces every output whole.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.operators.drones import (
    drone_report,
    drone_summary,
    event_report,
    leaderboard_order,
    report_of_summary,
    top_of_summary,
)
from swarmlens.operators.enrich import enrich
from swarmlens.plans.enriched_store import EnrichedStore
from swarmlens.plans.storage import VersionedTable, checkpointed, list_dir
from swarmlens.plans.summary_store import DroneSummaryStore
from swarmlens.schema import EVENT_COLUMNS
from swarmlens.sources import csv_files
from swarmlens.sources.landed import parse_landed

log = logging.getLogger(__name__)


# --- enrichment and reports ------------------------------------------------------------


def store_enriched(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    """Build the enriched table from `events`, replace the stored one in one commit, read it back.

    `refresh_enriched` merges landed files into this same table; after a rebuild it merges them anew.
    """
    store = _enriched_store(spark, root)
    store.replace(events.select(*EVENT_COLUMNS), extra={"merged_files": spark.createDataFrame([], "path string")})
    return store.read()


def _enriched_store(spark: SparkSession, root: str) -> EnrichedStore:
    return EnrichedStore(spark, posixpath.join(root, "drone_analytics"))


def export_report(spark: SparkSession, report: DataFrame, root: str, name: str) -> DataFrame:
    """Write `report` as one CSV file with header and byte-order mark; return its rows read back."""
    table = VersionedTable(spark, posixpath.join(root, name))
    version = table.begin()
    path = csv_files.write_report(report, posixpath.join(table.version_path(version), "report"))
    table.mark_committed(version)
    return csv_files.read_report(spark, path)


def report_file(spark: SparkSession, root: str, name: str) -> str:
    """Path of the newest committed CSV file of report `name`."""
    table = VersionedTable(spark, posixpath.join(root, name))
    folder = table.current_path("report")
    files = [] if folder is None else [n for n in list_dir(spark, folder) if n.endswith(".csv")]
    if len(files) != 1:
        raise FileNotFoundError(f"no report file {name!r} under {folder or root}")
    return posixpath.join(folder, files[0])


def export_drone_report(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    return export_report(spark, drone_report(events), root, "drone_report")


def export_event_report(spark: SparkSession, events: DataFrame, root: str) -> DataFrame:
    return export_report(spark, event_report(events), root, "event_report")


# --- the fleet batch run ----------------------------------------------------------------


def run_fleet_batch(
    spark: SparkSession, files: DataFrame, root: str, events_table: str = "drone_db.events"
) -> DataFrame:
    """Ingest landed files, register and enrich events, store, count, rank and export.

    All outputs of a run go into one version folder committed at the end:
    the decoded UTF-8 event text (header dropped once per file), the enriched
    table, the drone report CSV, and the run's reports (see `run_reports`). Only then is
    the event table registered over the landed text, without copying it, so a stopped run
    changes nothing that others read. Returns the drone report rows.
    """
    run = VersionedTable(spark, posixpath.join(root, "fleet_batch"))
    version = run.begin()
    base = run.version_path(version)

    # Rows are counted while they are written.
    landed_rows, enriched_rows = Observation(), Observation()
    count = F.count(F.lit(1)).alias("n")
    landing = posixpath.join(base, "landing")
    csv_files.write_events_csv(parse_landed(files).observe(landed_rows, count), landing)
    events = csv_files.read_events_csv(spark, landing)
    enrich(events).observe(enriched_rows, count).write.parquet(posixpath.join(base, "drone_analytics"))

    # One row per drone, computed once for both the leaderboard and the report.
    summary = checkpointed(drone_summary(events))
    report_path = csv_files.write_report(report_of_summary(summary), posixpath.join(base, "drone_report"))
    counts = [("events", landed_rows.get["n"]), ("enriched events", enriched_rows.get["n"])]
    place = F.row_number().over(Window.orderBy(*leaderboard_order())).alias("place")
    run.commit(
        {
            "row_counts": spark.createDataFrame(counts, "label string, n_rows long"),
            # The window runs over the leaderboard's ten rows.
            "leaderboard": top_of_summary(summary).select(place, "*"),
        },
        version=version,
    )
    csv_files.register_events(spark, landing, events_table)
    log.info("fleet run %d: %s", version, counts)
    return csv_files.read_report(spark, report_path)


def run_reports(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame] | None:
    """Row counts (label, n_rows) and leaderboard (place and its columns) of the newest finished fleet run, if any."""
    run = VersionedTable(spark, posixpath.join(root, "fleet_batch"))
    return None if run.current_version() is None else (run.read("row_counts"), run.read("leaderboard"))


# --- merging newly landed files -----------------------------------------------------------


def _new_batch(files: DataFrame, merged: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Landed files not merged before, and their paths."""
    paths = files.select("path")
    if merged is not None:
        files = files.join(merged.select("path"), "path", "left_anti")
        paths = files.select("path")
    return files, paths


def refresh_enriched(spark: SparkSession, base_events: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Merge landed files into the stored enriched table so it equals a full rebuild.

    The table is that of `store_enriched`, built from `base_events` if it isn't there yet. Each call
    adds the rows of landed files not merged before as a new part; old rows are
    not rewritten, yet read with their drone's new processed count (see
    `EnrichedStore`). The new part, the counts and the merged paths are
    committed together, so a rerun adds no file twice.
    """
    store = _enriched_store(spark, root)
    if store.last_part() < 0:
        store_enriched(spark, base_events, root)
    merged = store.read_state("merged_files")
    new_files, new_paths = _new_batch(files, merged)
    if not new_files.isEmpty():
        store.append(
            parse_landed(new_files).select(*EVENT_COLUMNS),
            extra={"merged_files": merged.unionByName(new_paths)},
        )
    return store.read()


def upsert_drone_summary(spark: SparkSession, base_events: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Upsert landed files into the stored per-drone summary so it equals a full recomputation.

    The stored state is mergeable (per-drone sums and append-only distinct work
    zones, see `DroneSummaryStore`), so a batch adds its partials without
    re-reading or rewriting old events. Merged paths are recorded in the same
    commit; files merged before are skipped.
    """
    store = DroneSummaryStore(spark, posixpath.join(root, "drone_summary_upsert"))
    if store.last_part() < 0:
        store.append(base_events.select(*EVENT_COLUMNS), extra={"merged_files": spark.createDataFrame([], "path string")})
    merged = store.read_state("merged_files")
    new_files, new_paths = _new_batch(files, merged)
    if not new_files.isEmpty():
        store.append(
            parse_landed(new_files).select(*EVENT_COLUMNS),
            extra={"merged_files": merged.unionByName(new_paths)},
        )
    return store.summary()


__all__ = [
    "export_drone_report",
    "export_event_report",
    "refresh_enriched",
    "report_file",
    "run_fleet_batch",
    "run_reports",
    "store_enriched",
    "upsert_drone_summary",
]
