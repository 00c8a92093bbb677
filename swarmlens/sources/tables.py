"""Readers for the stored telemetry tables (Parquet)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.schema import EVENT_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table `name` inside a data folder holding one Parquet dataset per table."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """The event table at `path`, cast to the event schema and in column order."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in EVENT_SCHEMA])


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored copy of landed raw files: path, modification_time, length, content."""
    return spark.read.parquet(path).select("path", "modification_time", "length", "content")


def read_geofences(spark: SparkSession, path: str) -> DataFrame:
    """Geofence polygons: fence_id, name, kind, vertices (array of x/y structs)."""
    return spark.read.parquet(path).select("fence_id", "name", "kind", "vertices")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, table_path(data_dir, "drone_events"))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed_files(spark, table_path(data_dir, "landed_files"))


def geofences(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_geofences(spark, table_path(data_dir, "geofences"))


__all__ = [
    "events",
    "geofences",
    "landed_files",
    "read_events",
    "read_geofences",
    "read_landed_files",
    "table_path",
]
