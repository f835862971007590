"""Token records: whole documents as framed binary records, with an offset index.

A record file is a row of frames, each

    length of the data (8 bytes) | masked CRC-32 of those 8 bytes (4)
    data: the token ids           | masked CRC-32 of the data (4)

all little-endian.  The frames can be read front to back without anything else.  The
index, a Parquet table beside the files, holds for each document its file and the
offset of its frame, so that a training job can read documents in any order.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.tokens import encoder

LENGTH, CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")
#: Bytes of a frame besides its data.
FRAME = LENGTH.size + 2 * CHECKSUM.size
#: Added to a rotated checksum, so that data which itself holds checksums is safe.
MASK = 0xA282EAD8
#: Neighbouring frames are read together up to this many bytes.
READ_BYTES = 8_000_000
INDEX = "shard int, file string, offset long, n_tokens long, first_token long, id_bytes int"


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    length = LENGTH.pack(len(data))
    return b"".join(
        (length, CHECKSUM.pack(masked_checksum(length)), data, CHECKSUM.pack(masked_checksum(data)))
    )


def unframe(buffer: bytes, at: int = 0) -> bytes:
    """The data of the frame that starts at ``at``; ``ValueError`` if it is damaged."""
    length = buffer[at : at + LENGTH.size]
    start = at + LENGTH.size + CHECKSUM.size
    if len(length) < LENGTH.size or CHECKSUM.unpack_from(buffer, at + LENGTH.size)[0] != masked_checksum(length):
        raise ValueError(f"damaged length of the record at byte {at}")
    data = buffer[start : start + LENGTH.unpack(length)[0]]
    if start + len(data) + CHECKSUM.size > len(buffer) or CHECKSUM.unpack_from(buffer, start + len(data))[0] != masked_checksum(data):
        raise ValueError(f"damaged data of the record at byte {at}")
    return data


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a local path or a URI such as ``hdfs://`` or ``s3://``."""
    return fs.FileSystem.from_uri(folder)


def write_records(
    docs: DataFrame, folder: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Writes every document as one record, in ascending order of ``key``.

    ``folder`` must be reachable by all executors.  A null text counts as empty, and
    every record ends with ``end_id``.  Rows with equal keys are all written, next to
    each other.  Each task writes one file under a name of its own and reports its
    offsets; only the report of a task that Spark commits gets into the index, so a
    repeated task leaves at most an unused file behind.  Rows are dealt out by key and
    position in the input, so that even a key that many rows share is spread.
    """
    ordered = (
        docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
        .withColumn("position", F.monotonically_increasing_id())
        .repartitionByRange("key", "position")
        .sortWithinPartitions("key", "position")
        .select("key", "text", F.spark_partition_id().alias("shard"))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, out = encoder(tokenizer), None
        end = np.array([end_id], encode.dtype).tobytes()
        offset = first = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            shard = batch["shard"][0].as_py()
            if out is None:
                store, path = file_system(folder)
                store.create_dir(path)
                file = f"records-{shard:06d}-{uuid.uuid4().hex[:8]}.bin"
                out = store.open_output_stream(f"{path}/{file}")
            offsets, counts, firsts = [], [], []
            for ids in encode.encode(batch["text"].to_pylist()):
                offsets.append(offset)
                counts.append(len(ids) // encode.dtype.itemsize + 1)
                firsts.append(first)
                offset += out.write(frame(ids + end))
                first += counts[-1]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["shard"], pa.array([file] * n), pa.array(offsets, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(firsts, pa.int64()), pa.array([encode.dtype.itemsize] * n, pa.int32())],
                ["key", "shard", "file", "offset", "n_tokens", "first_token", "id_bytes"],
            )
        if out is not None:
            out.close()

    kind = ordered.schema["key"].dataType.simpleString()
    ordered.mapInArrow(write, f"key {kind}, {INDEX}").write.parquet(f"{folder}/index")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record: its ``key``, ``start`` (tokens in all records before it),
    ``n_tokens`` and ``ids``, an array of little-endian unsigned 32-bit integers as
    binary.  Both checksums of each frame are verified."""
    index = spark.read.parquet(f"{folder}/index")
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    placed = index.join(starts, "shard").select(
        "key", (F.col("shard_start") + F.col("first_token")).alias("start"), "n_tokens", "file", "offset", "id_bytes"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("file", "offset", "n_tokens", "id_bytes"))))
            at = 0
            while at < len(rows):
                file, begin, _, size = rows[at]
                upto, end = at, begin
                while upto < len(rows) and rows[upto][:2] == (file, end) and (upto == at or end - begin < READ_BYTES):
                    end += rows[upto][2] * size + FRAME
                    upto += 1
                with store.open_input_file(f"{path}/{file}") as f:
                    buffer = f.read_at(end - begin, begin)
                ids = [np.frombuffer(unframe(buffer, r[1] - begin), f"<u{size}").astype("<u4").tobytes() for r in rows[at:upto]]
                part = batch.slice(at, upto - at)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], part["start"], part["n_tokens"], pa.array(ids, pa.binary())], ["key", "start", "n_tokens", "ids"]
                )
                at = upto

    kind = index.schema["key"].dataType.simpleString()
    files = max(1, shards.count())
    return (
        placed.repartition(files, "file").sortWithinPartitions("file", "offset")
        .mapInArrow(read, f"key {kind}, start long, n_tokens long, ids binary")
    )
