"""Where jobs store tables, and how a stored table is replaced in one commit.

A stored table lives under a root folder as numbered versions, `v=000001`,
`v=000002`, ... . A version is written completely by Spark jobs and only then
marked committed by a small `_COMMITTED` file; readers take the newest
committed version. A run stopped part way leaves an uncommitted folder that no
reader sees, and a rerun writes the next number, so output is never partial,
mixed or doubled. Several datasets can be committed together as sub-folders of
one version (for example a table and the list of files merged into it).

Old versions are kept; pruning them is left to the storage's retention policy.
"""

from __future__ import annotations

import hashlib
import json
import os
import posixpath
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"v=(\d{6,})$")
COMMIT_MARKER = "_COMMITTED"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables: the session's checkpoint folder.

    Falls back to the checkpoint folder set on the SparkContext, then to the SQL
    warehouse folder, so a session that names neither still has a shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty if it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small new text file; an existing file at `path` is an error, never replaced."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class VersionedTable:
    """A folder of numbered versions, each committed whole by a marker file."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        out = []
        for name in list_dir(self.spark, self.root):
            m = _VERSION.match(name)
            if m:
                out.append(int(m.group(1)))
        return sorted(out)

    def version_path(self, version: int) -> str:
        return posixpath.join(self.root, f"v={version:06d}")

    def current_version(self) -> int | None:
        """Newest committed version number, or None when nothing is committed yet."""
        for v in reversed(self._versions()):
            if path_exists(self.spark, posixpath.join(self.version_path(v), COMMIT_MARKER)):
                return v
        return None

    def current_path(self, part: str = "data") -> str | None:
        v = self.current_version()
        return None if v is None else posixpath.join(self.version_path(v), part)

    def read(self, part: str = "data", fmt: str = "parquet", version: int | None = None) -> DataFrame | None:
        """The part of a committed version (the newest, unless named), read with the schema it was written with."""
        version = self.current_version() if version is None else version
        if version is None:
            return None
        base = self.version_path(version)
        schema = T.StructType.fromJson(json.loads(read_text_file(self.spark, posixpath.join(base, f"_{part}.schema"))))
        return self.spark.read.format(fmt).schema(schema).load(posixpath.join(base, part))

    def begin(self) -> int:
        """Number of a fresh version folder, above every existing one, committed or not.

        An interrupted earlier attempt is therefore never reused or mixed in.
        """
        versions = self._versions()
        return (versions[-1] + 1) if versions else 1

    def mark_committed(self, version: int) -> None:
        write_text_file(self.spark, posixpath.join(self.version_path(version), COMMIT_MARKER), f"{version}\n")

    def commit(self, parts: dict[str, DataFrame], fmt: str = "parquet", version: int | None = None, partition_by: tuple[str, ...] = ()) -> int:
        """Write every part into a version folder, a fresh one unless `begin` gave it, then mark it committed."""
        version = self.begin() if version is None else version
        base = self.version_path(version)
        for name, df in parts.items():
            df.write.format(fmt).partitionBy(*partition_by).mode("errorifexists").save(posixpath.join(base, name))
            # Kept beside the data so empty parts read back with their columns.
            write_text_file(self.spark, posixpath.join(base, f"_{name}.schema"), df.schema.json())
        self.mark_committed(version)
        return version


def dataset_root(spark: SparkSession, data_dir: str) -> str:
    """Storage folder for tables derived from the data folder `data_dir`.

    Named after the folder plus a short digest of its full path, so jobs over
    different data folders never share stored tables.
    """
    full = os.path.abspath(data_dir) if "://" not in data_dir else data_dir
    name = re.sub(r"[^A-Za-z0-9_.-]", "_", posixpath.basename(full.rstrip("/"))) or "data"
    digest = hashlib.sha1(full.encode("utf-8")).hexdigest()[:10]
    return posixpath.join(storage_root(spark), "swarmlens", f"{name}-{digest}")


def checkpointed(df: DataFrame) -> DataFrame:
    """`df` computed once and saved to the session's checkpoint folder, lineage cut.

    For small intermediate tables that several later steps read: they are not
    recomputed from their sources for each step, and survive executor loss.
    Without a checkpoint folder the DataFrame is returned as it is.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        # The session may name the folder without the context having taken it up.
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not configured:
            return df
        sc.setCheckpointDir(configured)
    return df.checkpoint(eager=True)


def fresh_part_folder(root: str, name: str, part: int) -> str:
    """A folder for part `part` that no earlier attempt used, so nothing is ever overwritten."""
    return posixpath.join(root, name, f"part-{part:09d}-{uuid.uuid4().hex[:12]}")


#: Parts of one level that are merged into one part of the next.
PARTS_PER_LEVEL = 8


def with_part(parts: DataFrame | None, spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The committed part list `parts` plus `folder`: path and level of each part.

    New parts have level 0. Once PARTS_PER_LEVEL parts of a level are there, their rows are
    written again as one part of the next level. So the list grows with the logarithm
    of the number of merges, and a row is rewritten once per level. The first part, often a whole
    base table, is on a level of its own and never rewritten. Merged folders stay as they are
    for readers of earlier commits.
    """
    listed = [] if parts is None else [(p["path"], p["level"]) for p in parts.collect()]
    listed.append((folder, 0 if listed else -1))
    level, small = 0, []
    while len(full := [path for path, at in listed if at == level]) + bool(small) >= PARTS_PER_LEVEL:
        small += full
        level += 1
    if small:
        merged = posixpath.join(posixpath.dirname(folder), f"merged-{level}-{uuid.uuid4().hex[:12]}")
        spark.read.schema(schema).parquet(*small).write.mode("errorifexists").parquet(merged)
        listed = [entry for entry in listed if entry[0] not in small] + [(merged, level)]
    return spark.createDataFrame(listed, "path string, level int")


def read_parts(spark: SparkSession, parts: DataFrame | None, schema: T.StructType) -> DataFrame:
    """Rows of every committed part folder (none when the list is empty)."""
    paths = [] if parts is None else [r["path"] for r in parts.collect()]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
