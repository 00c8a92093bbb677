"""Training runs of the event classifier, stored with what is needed to read its predictions."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from swarmlens.operators.classifier import EventClassifier
from swarmlens.plans.storage import VersionedTable


def _runs(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(root, "event_classifier"))


def run_training(spark: SparkSession, events: DataFrame, root: str, **forest) -> DataFrame:
    """Train on `events`; store accuracy and label mapping in one commit; return train_rows, test_rows and accuracy."""
    model = EventClassifier(events, **forest)
    runs = _runs(spark, root)
    runs.commit({"accuracy": model.accuracy(), "labels": model.label_mapping()})
    model.unpersist()
    return runs.read("accuracy")


def stored_labels(spark: SparkSession, root: str) -> DataFrame | None:
    """prediction (label index) and predicted_event_type of the newest finished training run, if any."""
    return _runs(spark, root).read("labels")
