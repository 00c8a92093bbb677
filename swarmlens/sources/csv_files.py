"""CSV sources and sinks: event files, the UTF-8 landing, and exported reports.

Event CSV is read by position with a fixed schema: quotes are ordinary
characters, `\\N` and empty fields are NULL, white space is kept, malformed
values become NULL and extra fields are ignored. Reports are written as one
CSV file with a header whose first bytes are a UTF-8 byte-order mark, so
spreadsheet programs detect the encoding.
"""

from __future__ import annotations

import logging
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swarmlens.plans.storage import list_dir, path_exists
from swarmlens.schema import EVENT_SCHEMA, REPORT_COLUMNS

log = logging.getLogger(__name__)

BOM = "\ufeff"

# Options shared by the event CSV reader and writer: comma separated, LF line
# ends, no quoting, white space kept, \N for NULL.
EVENT_CSV_OPTIONS = {
    "sep": ",",
    "lineSep": "\n",
    "quote": "",
    "escape": "",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("drone_id", T.IntegerType()),
        T.StructField("drone_efficiency", T.StringType()),
        T.StructField("processed_zones", T.LongType()),
        T.StructField("avg_battery_during_mission", T.DecimalType(5, 2)),
        T.StructField("unique_zones_handled", T.LongType()),
    ]
)


def read_events_csv(spark: SparkSession, path: str, header: bool = False) -> DataFrame:
    """Event rows from delimited text at `path`, bound by position to the event schema.

    With `header`, the first line of every file is skipped exactly once.
    """
    return (
        spark.read.options(**EVENT_CSV_OPTIONS)
        .option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .schema(EVENT_SCHEMA)
        .csv(path)
    )


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write event rows as headerless UTF-8 text that `read_events_csv` reads back unchanged."""
    events.select(*[f.name for f in EVENT_SCHEMA]).write.options(**EVENT_CSV_OPTIONS).option(
        "header", "false"
    ).mode("errorifexists").csv(path)


def events_table_ddl(table: str, location: str) -> str:
    """DDL registering event text at `location` as table `table`, without copying the files."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in EVENT_SCHEMA)
    opts = ", ".join(f"'{k}' '{v.replace(chr(92), chr(92) * 2)}'" for k, v in EVENT_CSV_OPTIONS.items())
    return f"CREATE TABLE {table} ({cols}) USING csv OPTIONS ({opts}, 'header' 'false') LOCATION '{location}'"


def register_events(spark: SparkSession, location: str, table: str = "drone_db.events") -> DataFrame:
    """Create the database if needed, replace the table definition, keep the files."""
    if "." in table:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.split('.')[0]}")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(events_table_ddl(table, location))
    return spark.table(table)


def write_report(report: DataFrame, path: str, bom: bool = True) -> str:
    """Write a report as one CSV file with a header; returns the file's path.

    Reports are capped in size, so one task writes the one file. NULL is an
    empty field. With `bom`, the file starts with a UTF-8 byte-order mark.
    Logs a warning when the report has no data rows.
    """
    cols = report.columns
    named = report.select(
        *[F.col(c).alias((BOM + c) if (bom and i == 0) else c) for i, c in enumerate(cols)]
    )
    named.coalesce(1).write.option("header", "true").option("nullValue", "").option(
        "emptyValue", ""
    ).mode("errorifexists").csv(path)
    files = sorted(n for n in list_dir(report.sparkSession, path) if n.endswith(".csv"))
    if len(files) != 1:
        raise RuntimeError(f"expected one report file under {path}, found {len(files)}")
    out = posixpath.join(path, files[0])
    if report.sparkSession.read.text(out).limit(2).count() < 2:
        log.warning("report at %s has no data rows", out)
    return out


def read_report(spark: SparkSession, path: str, schema: T.StructType = REPORT_SCHEMA) -> DataFrame:
    """Read an exported report back with its header; a leading byte-order mark is dropped.

    Raises FileNotFoundError when the report is missing.
    """
    if not path_exists(spark, path):
        raise FileNotFoundError(f"report file not found: {path}")
    df = spark.read.option("header", "true").option("encoding", "UTF-8").schema(schema).csv(path)
    return df.toDF(*[c.lstrip(BOM) for c in df.columns])


def read_drone_report(spark: SparkSession, path: str) -> DataFrame:
    """The drone report's rows with the battery as a double."""
    df = read_report(spark, path)
    return df.select(
        *[
            F.col(c).cast("double").alias(c) if c == "avg_battery_during_mission" else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )


def read_csv_inferred(spark: SparkSession, path: str, header: bool = True, max_rows: int | None = None):
    """CSV with column types inferred from the text, or None when the path is missing."""
    try:
        df = (
            spark.read.option("header", str(header).lower())
            .option("inferSchema", "true")
            .option("encoding", "UTF-8")
            .csv(path)
        )
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    return df.limit(max_rows) if max_rows is not None else df
