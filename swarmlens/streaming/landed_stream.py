"""Streaming jobs over CSV files arriving in a landing folder.

The source is Spark's file stream over the `binaryFile` format: new files are
taken oldest first by modification time, each path once, and progress is
recorded in the query's checkpoint, so a restarted job resumes after the last
committed batch with no file lost or counted twice.

Sinks are exactly-once: appends go through Spark's file sink, stateful
aggregations keep their state in the checkpoint, and tables merged per batch
are committed as versions that record the last batch id merged (a replayed
batch is skipped) and name the part folders they include (each attempt writes
a fresh folder, so nothing is overwritten or deleted).
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swarmlens.operators.drones import leaderboard, leaderboard_order
from swarmlens.operators.enrich import complete_rows, enrich
from swarmlens.operators.panels import GRID_BINS, located
from swarmlens.operators.zones import PAIR_COLUMNS, funnel_from_flags
from swarmlens.plans.summary_store import DroneSummaryStore
from swarmlens.plans.enriched_store import EnrichedStore
from swarmlens.plans.storage import VersionedTable, fresh_part_folder, read_parts, with_part
from swarmlens.schema import CLAIMED, DISCOVERED, EVENT_COLUMNS, EVENT_SCHEMA, PROCESSED
from swarmlens.sources.landed import parse_landed, rejected_lines
from swarmlens.functions.columns import battery_status, grid_bin

POINT_SCHEMA = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])

TAKEN_SCHEMA = T.StructType(
    [
        T.StructField("digest", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("path", T.StringType()),
    ]
)

BINARY_FILE_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def landed_file_stream(
    spark: SparkSession, landing: str, strip_prefix: str = "", max_bytes_per_trigger: int = 1 << 30, names: str = "*.csv"
) -> DataFrame:
    """Stream of landed files: path, modification_time, length, content, oldest first.

    Takes files at any depth below the folder `landing` whose names match `names`. Name the folder
    rather than a pattern of its files: Spark lists a folder at once, but files of a pattern one by one.
    `strip_prefix` is removed from the front of each file URI, so paths read as
    the landing system names them. A batch takes waiting files up to
    `max_bytes_per_trigger` together (one at least), so a backlog of many small files takes few batches.
    """
    raw = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", names)
        .option("maxFileAge", "36500d")
        .load(landing)
    )
    path = F.col("path")
    if strip_prefix:
        path = F.when(
            F.col("path").startswith(strip_prefix), F.substring(F.col("path"), len(strip_prefix) + 1, 1 << 30)
        ).otherwise(F.col("path"))
    return raw.select(
        path.alias("path"), F.col("modificationTime").alias("modification_time"), "length", "content"
    )


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _stored_or_empty(spark: SparkSession, table: VersionedTable, like: DataFrame) -> DataFrame:
    """The stored table; before any file has landed, an empty one with the columns of `like`."""
    stored = table.read()
    return spark.createDataFrame([], like.schema) if stored is None else stored


# --- ingest ---------------------------------------------------------------------------------


def stream_event_ingest(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Append parsed rows of each new file to the event table and malformed lines to quarantine.

    Two queries over the same file stream, each writing through Spark's parquet
    file sink: the sink's log makes every batch appear exactly once, and files of
    a failed attempt are ignored rather than deleted. Returns the event table
    (path, line_no and the ten event columns).
    """
    events_path = posixpath.join(out_root, "events")
    rejects_path = posixpath.join(out_root, "rejects")
    queries = [
        parse_landed(files)
        .writeStream.format("parquet")
        .option("path", events_path)
        .option("checkpointLocation", posixpath.join(checkpoint, "events"))
        .start(),
        rejected_lines(files)
        .writeStream.format("parquet")
        .option("path", rejects_path)
        .option("checkpointLocation", posixpath.join(checkpoint, "rejects"))
        .start(),
    ]
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    return spark.read.parquet(events_path)


# --- running aggregates ---------------------------------------------------------------------------


def stream_event_type_counts(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Running count of rows per exact non-NULL event_type over all parsed rows."""
    counts = (
        parse_landed(files).where(F.col("event_type").isNotNull()).groupBy("event_type").agg(F.count("*").alias("count"))
    )
    table = VersionedTable(spark, posixpath.join(out_root, "event_type_counts"))

    def write(batch: DataFrame, batch_id: int) -> None:
        table.commit({"data": batch})

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    return _stored_or_empty(spark, table, counts)


def stream_zone_funnel(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Zone funnel over all parsed rows; per-zone stage flags live in the stream's state."""
    t = F.col("event_type")
    flags = (
        parse_landed(files)
        .where(F.col("zone_id") >= 0)
        .groupBy("zone_id")
        .agg(
            F.max((t == DISCOVERED).cast("int")).alias("_d"),
            F.max((t == CLAIMED).cast("int")).alias("_c"),
            F.max((t == PROCESSED).cast("int")).alias("_p"),
        )
    )
    table = VersionedTable(spark, posixpath.join(out_root, "zone_funnel"))

    def write(batch: DataFrame, batch_id: int) -> None:
        as_bool = batch.select(
            (F.col("_d") == 1).alias("discovered"), (F.col("_c") == 1).alias("claimed"), (F.col("_p") == 1).alias("processed")
        )
        table.commit({"data": funnel_from_flags(as_bool)})

    _run(flags.writeStream.outputMode("complete").foreachBatch(write), checkpoint)
    stored = table.read()
    if stored is None:
        return funnel_from_flags(spark.createDataFrame([], "discovered boolean, claimed boolean, processed boolean"))
    return stored


def stream_zone_processing_times(
    spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str
) -> DataFrame:
    """Claim-to-completion pairs formed by a stream-stream join on zone_id.

    A pair is emitted once, when the later of its two rows arrives, however late.
    Without an event-time bound on lateness the join keeps every complete claim
    and completion row in its state store.
    """
    rows, t = parse_landed(files).select(*EVENT_COLUMNS), F.col("event_type")
    # The type is looked at first, so that other columns are only parsed in rows of that type.
    claims = complete_rows(rows.where(t == CLAIMED)).select(
        F.col("zone_id").alias("c_zone"), F.col("timestamp").alias("claimed_at"), "drone_id"
    )
    completions = complete_rows(rows.where(t == PROCESSED)).select(
        F.col("zone_id").alias("p_zone"), F.col("timestamp").alias("processed_at")
    )
    pairs = (
        claims.join(completions, F.col("c_zone") == F.col("p_zone"))
        .withColumn("processing_duration_sec", F.col("processed_at") - F.col("claimed_at"))
        .where(F.col("processing_duration_sec") > 0)
        .select(F.col("c_zone").alias("zone_id"), "claimed_at", "drone_id", "processed_at", "processing_duration_sec")
    )
    path = posixpath.join(out_root, "zone_pairs")
    _run(pairs.writeStream.outputMode("append").format("parquet").option("path", path), checkpoint)
    return spark.read.parquet(path).select(*PAIR_COLUMNS)


# --- tables merged per batch ----------------------------------------------------------------------


class _MergedTable:
    """A versioned table whose commits record the last stream batch merged into it."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = VersionedTable(spark, root)
        self.spark = spark

    def last_batch(self) -> int:
        marker = self.table.read("last_batch")
        if marker is None:
            return -1
        row = marker.first()
        return -1 if row is None else int(row[0])

    def commit(self, parts: dict[str, DataFrame], batch_id: int) -> None:
        parts = dict(parts)
        parts["last_batch"] = self.spark.range(1).select(F.lit(batch_id).cast("long").alias("batch_id"))
        self.table.commit(parts)


def stream_drone_leaderboard(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Drone leaderboard over all parsed rows, kept from mergeable per-drone state.

    Each batch merges its per-drone sums and appends its distinct work zones
    (see `DroneSummaryStore`), with the batch id as part number; a committed
    batch is skipped on replay.
    """
    store = DroneSummaryStore(spark, posixpath.join(out_root, "drone_summary"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_part():
            return
        store.append(parse_landed(batch).select(*EVENT_COLUMNS), part=batch_id)

    _run(files.writeStream.foreachBatch(write), checkpoint)
    summary = store.summary()
    if summary is None:
        return leaderboard(spark.createDataFrame([], EVENT_SCHEMA))
    return summary.orderBy(*leaderboard_order()).limit(10)


def stream_enriched_events(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Enriched table over all parsed rows, equal to a full rebuild after every batch.

    Each batch becomes one append-only part of row-local enriched rows, with the
    batch id as part number, and its processed counts are added to the stored
    per-drone counts in the same commit (see `EnrichedStore`): rows stored earlier
    are never rewritten yet read with their drone's latest count. A replayed
    batch rewrites its own part before committing, or is skipped once committed.
    """
    store = EnrichedStore(spark, posixpath.join(out_root, "enriched_events"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= store.last_part():
            return
        store.append(parse_landed(batch).select(*EVENT_COLUMNS), part=batch_id)

    _run(files.writeStream.foreachBatch(write), checkpoint)
    out = store.read()
    if out is None:
        return enrich(spark.createDataFrame([], EVENT_SCHEMA))
    return out


def _last_reports(files: DataFrame) -> DataFrame:
    """Per drone the newest report, place, battery and state of `files`, each with its place in the order.

    Order is by modification_time, path and line, so reports of several batches merge by their maximum.
    """
    # The parser carries `path` along as it is, so it can hold the file's place in the order.
    rows = parse_landed(files.withColumn("path", F.struct("modification_time", "path"))).where(F.col("drone_id").isNotNull())

    def last(*columns: str) -> Column:
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns], F.lit(True))
        return F.max(F.when(known, F.struct("path", "line_no", *columns)))

    return rows.groupBy("drone_id").agg(
        F.max(F.struct("path", "line_no", "event_type")).alias("report"),
        last("x", "y").alias("place"),
        last("battery").alias("power"),
        last("state").alias("doing"),
    )


def stream_fleet_status(spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str) -> DataFrame:
    """Each drone's last report, and its last known position, battery and state.

    Reports are in order of modification_time, path and line. Each commit holds one row per drone,
    and names the parts that list a digest per file, by which files that are sent again are left
    out: of equal files in one batch the earliest counts, else the one of the earlier batch.
    """
    state = _MergedTable(spark, posixpath.join(out_root, "fleet_status"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        sent = batch.where(F.col("length") > 0).select("modification_time", "path", "length", F.sha2("content", 256).alias("digest"))
        earliest = F.min(F.struct("modification_time", "path"))
        firsts = sent.groupBy("digest", "length").agg(earliest.alias("first")).select("digest", "length", "first.path")
        known = state.table.read("files")
        folder = fresh_part_folder(out_root, "files_taken", batch_id)
        new = firsts.join(read_parts(spark, known, TAKEN_SCHEMA), ["digest", "length"], "left_anti")
        new.write.mode("errorifexists").parquet(folder)
        taken = spark.read.schema(TAKEN_SCHEMA).parquet(folder)
        board = _last_reports(batch.join(taken.select("path"), "path", "left_semi"))
        old = state.table.read("board")
        if old is not None:
            columns = [c for c in board.columns if c != "drone_id"]
            board = old.unionByName(board).groupBy("drone_id").agg(*[F.max(c).alias(c) for c in columns])
        state.commit({"board": board, "files": with_part(known, spark, folder, TAKEN_SCHEMA)}, batch_id)

    _run(files.writeStream.foreachBatch(write), checkpoint)
    board = state.table.read("board")
    if board is None:
        board = _last_reports(spark.createDataFrame([], files.schema))
    return board.select(
        "drone_id",
        "report.path.path",
        "report.line_no",
        "report.event_type",
        "place.x",
        "place.y",
        "power.battery",
        battery_status(F.col("power.battery")).alias("battery_status"),
        "doing.state",
    )


def stream_spatial_density(
    spark: SparkSession, files: DataFrame, out_root: str, checkpoint: str, bins: int = GRID_BINS
) -> DataFrame:
    """Density grid over all located parsed rows.

    Located positions of each batch are appended to a folder of their own,
    named in the batch's commit. While a batch stays inside the current extent
    its cell counts are added to the stored grid; when it widens the extent, the
    grid is recounted from all committed positions.
    """
    state = _MergedTable(spark, posixpath.join(out_root, "density_grid"))

    def grid(points: DataFrame, ext) -> DataFrame:
        lo_x, hi_x, lo_y, hi_y = (F.lit(float(v)) for v in ext)
        return points.select(
            grid_bin("x", lo_x, hi_x, bins).alias("x_bin"), grid_bin("y", lo_y, hi_y, bins).alias("y_bin")
        ).groupBy("x_bin", "y_bin").agg(F.count("*").alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= state.last_batch():
            return
        # A fresh folder per attempt; only folders named in a commit are read.
        folder = fresh_part_folder(out_root, "positions", batch_id)
        located(parse_landed(batch)).select("x", "y").write.mode("errorifexists").parquet(folder)
        positions = with_part(state.table.read("positions"), spark, folder, POINT_SCHEMA)
        points = spark.read.schema(POINT_SCHEMA).parquet(folder)
        bext = points.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
        old_ext = state.table.read("extent")
        old = None if old_ext is None else old_ext.first()
        if bext[0] is None:
            if old is None:
                state.commit({"positions": positions}, batch_id)
                return
            ext, cells = tuple(old), state.table.read("grid")
        elif old is None:
            ext = tuple(bext)
            cells = grid(points, ext)
        else:
            ext = (min(old[0], bext[0]), max(old[1], bext[1]), min(old[2], bext[2]), max(old[3], bext[3]))
            if ext == tuple(old):
                cells = (
                    state.table.read("grid")
                    .unionByName(grid(points, ext))
                    .groupBy("x_bin", "y_bin")
                    .agg(F.sum("count").alias("count"))
                )
            else:
                cells = grid(read_parts(spark, positions, POINT_SCHEMA), ext)
        extent = spark.createDataFrame([ext], "x_lo double, x_hi double, y_lo double, y_hi double")
        state.commit({"extent": extent, "grid": cells, "positions": positions}, batch_id)

    _run(files.writeStream.foreachBatch(write), checkpoint)
    out = state.table.read("grid")
    if out is None:
        return spark.createDataFrame([], "x_bin int, y_bin int, count bigint")
    return out.select(F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), F.col("count").cast("long"))
