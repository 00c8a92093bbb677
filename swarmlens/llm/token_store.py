"""Store token ids as bit-plane shuffled blocks, and read documents back.

Documents are dealt out by doc_id into shards, encoded, and written as blocks of
a fixed number of ids. A block holds byte planes: first the lowest byte of every
id, then the second, and so on, each compressed with zstandard. High bytes vary
little, so their planes nearly vanish. Blocks are rows of a Parquet table: Spark
commits them whole, replaces those of lost tasks, and any store it reaches will do.
A second table, the index, says which ids of the whole corpus each block holds.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swarmlens.llm.token_ids import encoder_of, shared_model
from swarmlens.plans.storage import storage_root

BLOCK_IDS = 1 << 16
END_ID = 1

_BLOCK = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int32()), ("planes", pa.list_(pa.binary())), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32()))])
_BLOCK_DDL = "shard int, block int, n_ids int, planes array<binary>, doc_ids array<long>, ends array<int>"
_DOCS = "doc_id long, shard int, start_in_shard long, n_tokens long, ids binary"


def to_planes(ids: bytes) -> list[bytes]:
    """The four byte planes of little-endian 32-bit ids, each compressed."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T
    return [zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> bytes:
    """The ids that to_planes was given."""
    out = np.empty((n_ids, 4), np.uint8)
    for k, plane in enumerate(planes):
        out[:, k] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane, max_output_size=n_ids), np.uint8)
    return out.tobytes()


def _blocks(batches: Iterator[pa.RecordBatch], model, block_ids: int) -> Iterator[pa.RecordBatch]:
    encoder, shard, size = encoder_of(model), TaskContext.get().partitionId(), 4 * block_ids
    end = END_ID.to_bytes(4, "little")
    held, block, docs, ends = bytearray(), 0, [], []

    def take(n: int) -> pa.RecordBatch:
        row = {"shard": shard, "block": block, "n_ids": n // 4, "planes": to_planes(bytes(held[:n])), "doc_ids": docs, "ends": ends}
        return pa.RecordBatch.from_pylist([row], _BLOCK)

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            held += encoder.encode(text.as_py()) + end
            while len(held) > size:
                yield take(size)
                del held[:size]
                block, docs, ends = block + 1, [], []
            docs.append(doc_id)
            ends.append(len(held) // 4)
    if held:
        yield take(len(held))


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, block_ids: int = BLOCK_IDS) -> None:
    """Write the ids of every text and an end id, in ascending doc_id order, to the new `folder`.

    Null texts have only the end id, null doc_ids come first, and rows with the same
    doc_id stand in the order of their texts' hashes.
    """
    rows = docs.selectExpr("cast(doc_id as long) doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    work = partial(_blocks, model=shared_model(docs.sparkSession, tokenizer), block_ids=block_ids)
    blocks = posixpath.join(folder, "blocks")
    # The planes are compressed already.
    rows.mapInArrow(work, _BLOCK_DDL).write.option("compression", "none").parquet(blocks)
    written = docs.sparkSession.read.schema(_BLOCK_DDL).parquet(blocks).select("shard", "block", "n_ids")
    shards = written.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("shard_start"))
    in_shard = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    index = written.withColumn("start", in_shard).join(starts, "shard").select("shard", "block", "n_ids", "shard_start", (F.col("shard_start") + F.col("start")).alias("start"))
    index.write.parquet(posixpath.join(folder, "index"))


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, held, start = None, b"", 0
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if row["shard"] != shard:
                shard, held, start = row["shard"], b"", 0
            ids, at = from_planes(row["planes"], row["n_ids"]), 0
            for doc_id, end in zip(row["doc_ids"], row["ends"], strict=True):
                own, held, at = held + ids[at : 4 * end], b"", 4 * end
                out.append({"doc_id": doc_id, "shard": shard, "start_in_shard": start, "n_tokens": len(own) // 4, "ids": own})
                start += len(own) // 4
            held += ids[at:]
        kinds = [("doc_id", pa.int64()), ("shard", pa.int32()), ("start_in_shard", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
        yield pa.RecordBatch.from_pylist(out, pa.schema(kinds))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: doc_id, start (ids of all documents before it), n_tokens, ids."""
    blocks = spark.read.schema(_BLOCK_DDL).parquet(posixpath.join(folder, "blocks"))
    starts = spark.read.parquet(posixpath.join(folder, "index")).groupBy("shard").agg(F.min("shard_start").alias("shard_start"))
    found = blocks.repartition("shard").sortWithinPartitions("shard", "block").mapInArrow(_documents, _DOCS)
    return found.join(F.broadcast(starts), "shard").select("doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"), "n_tokens", "ids")


def new_token_folder(spark: SparkSession) -> str:
    """A folder name not used before, in the session's shared storage."""
    return posixpath.join(storage_root(spark), "swarmlens", f"tokens-{uuid.uuid4().hex}")
