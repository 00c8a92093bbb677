"""Event-type classifier: frequency indexes, feature vectors, split, random forest.

Indexes are built as DataFrames (value counts ranked within each column), and
rows are indexed by joining them, so no label list has to live on the driver.
The split draws one seeded uniform number per cleaned row right after the scan,
before any join can reorder rows, so the same input laid out the same way
always splits the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from swarmlens.operators.enrich import complete_rows
from swarmlens.operators.forest import RandomForest, fit_forest
from swarmlens.plans.storage import checkpointed

INDEXED_COLUMNS = ("event_type", "state", "mode")
FEATURES = ("drone_id", "zone_id", "x", "y", "battery", "state_index", "mode_index", "mission_time")


def category_index(clean: DataFrame) -> DataFrame:
    """column, value, n, index: values of event_type, state and mode (as text) by frequency.

    Index 0 is the most frequent value of its column; ties go by value in
    code-point order. Values are range-partitioned in index order, and each gets
    its partition's offset plus its rank inside it, so no task ranks a whole column.
    """
    # Equal rows are counted first, so that few have to be taken apart.
    pairs = clean.groupBy(*INDEXED_COLUMNS).agg(F.count("*").alias("n")).select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                    for c in INDEXED_COLUMNS
                ]
            )
        ).alias("p"),
        "n",
    ).select("p.column", "p.value", "n")
    # Saved first: range partitioning samples the counts before it deals them out.
    counts = checkpointed(pairs.groupBy("column", "value").agg(F.sum("n").alias("n")))
    order = [F.desc("n"), F.asc("value")]
    # Saved again, so every later step sees the same range partition of each value.
    ranged = checkpointed(counts.repartitionByRange("column", *order).withColumn("_pid", F.spark_partition_id()))
    sizes = ranged.groupBy("column", "_pid").agg(F.count("*").alias("_size"))
    before = Window.partitionBy("column").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column", "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("column", "_pid").orderBy(*order)
    return (
        ranged.withColumn("_rank", F.row_number().over(local) - 1)
        .join(offsets, ["column", "_pid"])
        .select("column", "value", "n", (F.col("_off") + F.col("_rank")).cast("int").alias("index"))
    )


def _index_of(index: DataFrame, column: str, alias: str) -> DataFrame:
    return index.where(F.col("column") == column).select(
        F.col("value").alias(f"_{alias}_value"), F.col("index").cast("double").alias(alias)
    )


# Most bytes of an index that joins copy to every executor.
MAX_COPIED_BYTES = 32 << 20


def _copied_if_small(index: DataFrame, table: DataFrame) -> DataFrame:
    """`table`, made from `index`, marked to be copied to every executor if the index is small.

    Rows then stay where they are instead of meeting by state or mode, which have few
    values. A larger index is joined by value, and AQE splits the frequent ones.
    """
    size = index.agg(F.sum(F.octet_length("value") + 64)).first()[0] or 0
    return F.broadcast(table) if size <= MAX_COPIED_BYTES else table


def with_indexes(rows: DataFrame, index: DataFrame, label: bool = True) -> DataFrame:
    """Attach state_index, mode_index and (with `label`) the event_type label by joining the index.

    Rows whose state or mode has no index are dropped (inner joins).
    """
    out = rows.withColumn("_mode_text", F.col("mode").cast("string"))
    joins = [("state", "state_index", "state"), ("mode", "mode_index", "_mode_text")]
    if label:
        joins.append(("event_type", "label", "event_type"))
    for column, alias, key in joins:
        idx = _copied_if_small(index, _index_of(index, column, alias))
        out = out.join(idx, out[key] == idx[f"_{alias}_value"]).drop(f"_{alias}_value")
    return out.drop("_mode_text")


def assemble(rows: DataFrame, features=FEATURES) -> DataFrame:
    """Add the array `features` of the numeric feature columns as doubles, in order."""
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in features]))


def feature_vectors(events: DataFrame) -> DataFrame:
    """label and the eight features, as doubles, for every cleaned row."""
    clean = complete_rows(events)
    indexed = with_indexes(clean, category_index(clean))
    return indexed.select("label", *[F.col(c).cast("double").alias(c) for c in FEATURES])


def split(clean: DataFrame, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add `split` = 'test' with probability `test_fraction`, independently per row, else 'train'."""
    return clean.withColumn(
        "split", F.when(F.rand(seed) < test_fraction, "test").otherwise("train")
    )


def train_event_classifier(train: DataFrame, num_trees: int = 50, max_depth: int = 10, seed: int = 42) -> RandomForest:
    """Random forest (Gini, 32 bins) predicting `label` from `features`, for any number of labels."""
    return fit_forest(train, len(FEATURES), num_trees, max_depth, max_bins=32, seed=seed)


class EventClassifier:
    """Cleaned rows, their index, split and fitted forest, built once and shared."""

    def __init__(self, events: DataFrame, test_fraction: float = 0.2, seed: int = 42, **forest):
        clean = complete_rows(events)
        self.index = category_index(clean).persist()
        rows = with_indexes(split(clean, test_fraction, seed), self.index)
        # Training and scoring read these rows several times; spread them over every core.
        parallelism = events.sparkSession.sparkContext.defaultParallelism
        if rows.rdd.getNumPartitions() < parallelism:
            rows = rows.repartition(parallelism)
        # The features repeat other columns, so they are not kept.
        self.indexed = rows.persist()
        self.rows = assemble(self.indexed)
        self.train = self.rows.where(F.col("split") == "train")
        self.test = self.rows.where(F.col("split") == "test")
        self.model = train_event_classifier(self.train, seed=seed, **forest)

    def label_mapping(self) -> DataFrame:
        """index -> event_type text of the label index."""
        return self.index.where(F.col("column") == "event_type").select(
            F.col("index").cast("double").alias("prediction"), F.col("value").alias("predicted_event_type")
        )

    def predict(self, rows: DataFrame) -> DataFrame:
        """Scored rows with `predicted_event_type`, the text of the predicted label index."""
        scored = self.model.transform(rows)
        return scored.join(_copied_if_small(self.index, self.label_mapping()), "prediction")

    def accuracy(self) -> DataFrame:
        """One row: train rows, test rows and the share of test rows predicted correctly."""
        counts = self.rows.agg(
            F.count_if(F.col("split") == "train").alias("train_rows"),
            F.count_if(F.col("split") == "test").alias("test_rows"),
        )
        correct = self.model.transform(self.test).agg(
            F.try_divide(
                F.count_if(F.col("prediction") == F.col("label")).cast("double"), F.count("*")
            ).alias("accuracy")
        )
        return counts.select("train_rows", "test_rows", correct.scalar().alias("accuracy"))

    def report(self) -> DataFrame:
        """Every event type with its index, test rows, predictions, hits, precision and recall."""
        pairs = self.model.transform(self.test).groupBy("label", "prediction").agg(F.count("*").alias("n"))
        none, n = F.lit(0).cast("long"), F.col("n")
        hits = F.when(F.col("label") == F.col("prediction"), n).otherwise(none)
        entry = lambda of, test, predicted, correct: F.struct(
            F.col(of).alias("prediction"), test.alias("test"), predicted.alias("predicted"), correct.alias("correct")
        )
        entries = pairs.select(F.inline(F.array(entry("label", n, none, hits), entry("prediction", none, n, none))))
        sums = entries.groupBy("prediction").agg(*[F.sum(c).alias(c) for c in ("test", "predicted", "correct")])
        rows = self.label_mapping().join(sums, "prediction", "left").na.fill(0, ["test", "predicted", "correct"])
        return rows.select(
            F.col("prediction").cast("int").alias("label_index"),
            F.col("predicted_event_type").alias("event_type"),
            F.col("test").alias("test_rows"),
            F.col("predicted").alias("predicted_rows"),
            F.col("correct").alias("correct_rows"),
            F.try_divide("correct", "predicted").alias("precision"),
            F.try_divide("correct", "test").alias("recall"),
        )

    def score(self, events: DataFrame) -> DataFrame:
        """Predictions for complete rows whose state and mode have an index."""
        rows = assemble(with_indexes(complete_rows(events), self.index, label=False))
        return self.predict(rows)

    def unpersist(self) -> None:
        self.indexed.unpersist()
        self.index.unpersist()


CATEGORY_INDEX_SQL = """
WITH clean AS (
  SELECT * FROM drone_events
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND event_type IS NOT NULL
    AND drone_id IS NOT NULL AND zone_id IS NOT NULL
    AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
    AND battery IS NOT NULL AND NOT isnan(battery) AND state IS NOT NULL
    AND mode IS NOT NULL AND mission_time IS NOT NULL AND NOT isnan(mission_time)
), pairs AS (
  SELECT 'event_type' AS "column", event_type AS value FROM clean
  UNION ALL SELECT 'state', state FROM clean
  UNION ALL SELECT 'mode', CAST(mode AS VARCHAR) FROM clean
), counts AS (SELECT "column", value, count(*) AS n FROM pairs GROUP BY 1, 2)
SELECT "column", value, n,
       (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value ASC) - 1)::INT AS index
FROM counts
"""

FEATURE_VECTORS_SQL = f"""
WITH idx AS ({CATEGORY_INDEX_SQL.strip()}),
clean AS (
  SELECT * FROM drone_events
  WHERE timestamp IS NOT NULL AND NOT isnan(timestamp) AND event_type IS NOT NULL
    AND drone_id IS NOT NULL AND zone_id IS NOT NULL
    AND x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
    AND battery IS NOT NULL AND NOT isnan(battery) AND state IS NOT NULL
    AND mode IS NOT NULL AND mission_time IS NOT NULL AND NOT isnan(mission_time)
)
SELECT CAST(l."index" AS DOUBLE) AS label, CAST(c.drone_id AS DOUBLE) AS drone_id,
       CAST(c.zone_id AS DOUBLE) AS zone_id, c.x, c.y, c.battery,
       CAST(s."index" AS DOUBLE) AS state_index, CAST(m."index" AS DOUBLE) AS mode_index, c.mission_time
FROM clean c
JOIN idx l ON l."column" = 'event_type' AND l.value = c.event_type
JOIN idx s ON s."column" = 'state' AND s.value = c.state
JOIN idx m ON m."column" = 'mode' AND m.value = CAST(c.mode AS VARCHAR)
"""
