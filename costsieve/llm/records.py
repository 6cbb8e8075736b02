"""Token sequences as files of length-delimited binary records, with an index to read them by.

A record is the length of its data (8 bytes), a masked checksum of that length (4), the data,
and a masked checksum of the data (4), all little-endian: the framing that TFRecord readers know.
The data are token ids as unsigned integers of 2 bytes where the vocabulary's ids fit, else of 4.

Documents are dealt over tasks by ranges of their id; each task writes one file. The index has a
row for each record: readers take records in any order, or part of them, without a scan of the
files. It names the files that count, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import io
import re
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.byte_tokens import byte_encoder
from costsieve.llm.frames import land, map_rows, text_rows
from costsieve.session import run_dir

LENGTH, CHECKSUM = struct.Struct("<Q"), struct.Struct("<I")
HEAD, TAIL = LENGTH.size + CHECKSUM.size, CHECKSUM.size
# Records that a file holds within so many bytes are read by one task.
STRETCH = 32 << 20
READ_AHEAD = 1 << 20

CRC32C = 0x82F63B78  # the polynomial, lowest bit first
BLOCK = 256


def _checksum_table() -> np.ndarray:
    """Row k: what each byte value adds to a checksum when k more bytes follow."""
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CRC32C), table >> 1)
    rows = [table]
    for _ in range(BLOCK - 1):
        rows.append((rows[-1] >> 8) ^ table[rows[-1] & 255])
    return np.array(rows)


TABLE = _checksum_table()
FLAT = TABLE.ravel()
FOLLOWING = np.arange(BLOCK)[::-1] * 256
CARRY = TABLE[BLOCK - 4:][::-1].tolist()


def crc32c(data: bytes) -> int:
    """The Castagnoli checksum. Blocks are summed up at once, then joined one after the other."""
    padded = np.zeros(-(-max(len(data), 4) // BLOCK) * BLOCK, np.uint8)
    if len(data) < 4:
        state = 0xFFFFFFFF
        for byte in data:
            state = (state >> 8) ^ int(TABLE[0, (state ^ byte) & 255])
        return state ^ 0xFFFFFFFF
    start = len(padded) - len(data)
    padded[start:] = np.frombuffer(data, np.uint8)
    padded[start:start + 4] ^= 255
    state = 0
    for block in np.bitwise_xor.reduce(FLAT.take(padded.reshape(-1, BLOCK) + FOLLOWING), axis=1).tolist():
        state = (block ^ CARRY[0][state & 255] ^ CARRY[1][state >> 8 & 255]
                 ^ CARRY[2][state >> 16 & 255] ^ CARRY[3][state >> 24])
    return state ^ 0xFFFFFFFF


def masked(data: bytes) -> bytes:
    """A checksum turned and shifted, so that data which hold checksums themselves stay safe."""
    crc = crc32c(data)
    return CHECKSUM.pack(((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF)


@lru_cache(maxsize=4096)
def _head(size: int) -> bytes:
    length = LENGTH.pack(size)
    return length + masked(length)


def frame(data: bytes) -> bytes:
    return _head(len(data)) + data + masked(data)


def unframe(head: bytes, rest: bytes) -> bytes:
    """The data of a record, from its first HEAD bytes and what follows; fails if any of it is damaged."""
    data = rest[:-TAIL]
    if head != _head(len(data)) or rest[-TAIL:] != masked(data):
        raise ValueError("a record is damaged: its length or checksum doesn't match")
    return data


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Python tasks reach it, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def write_records(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end: int = 0) -> DataFrame:
    """Write every document's ids, closed by ``end``, in rising order of document id, and return the
    index: ``id``, ``start`` (ids of all documents before it), ``file``, ``offset`` (of its record),
    ``size`` (bytes of data) and ``width`` (bytes of an id).

    Null and empty texts are written as their end token alone. A null id comes first; documents that
    share an id are all written, in the order of a hash of their texts. An empty table gives an empty
    index; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "records")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    uri = re.sub("^file:/+", "/", store.makeQualified(path).toString())

    rows = text_rows(docs, id_col, text_col)
    order = ["id", F.xxhash64("text")]
    dealt = rows.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
    schema = f"id {rows.schema['id'].dataType.simpleString()}, shard int, before bigint, file string, offset bigint, size bigint, width int"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, shard = byte_encoder(vocabulary), TaskContext.get().partitionId()
        closing = end.to_bytes(tool.width, "little")
        files, base = open_store(uri)
        file, offset, before, out = f"{base}/{shard:06d}-{uuid.uuid4().hex[:12]}.tfrecord", 0, 0, None
        for batch in filter(len, batches):
            out = out or files.open_output_stream(file)
            places = []
            for text in batch.column("text").to_pylist():
                data = tool.encode(text) + closing
                out.write(frame(data))
                places.append((shard, before, file, offset, len(data), tool.width))
                offset += HEAD + len(data) + TAIL
                before += len(data) // tool.width
            columns = zip(*places, strict=True)
            types = (pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                names=["id", "shard", "before", "file", "offset", "size", "width"])
        if out:
            out.close()

    written = land(dealt.mapInArrow(write, schema), "record-index")
    # One row for each file.
    shards = written.groupBy("shard").agg(F.sum(F.expr("size div width")).alias("ids")).orderBy("shard").collect()
    starts = np.cumsum([0, *(r.ids for r in shards)]).tolist()
    offsets = spark.createDataFrame([(r.shard, s) for r, s in zip(shards, starts)], "shard int, earlier bigint")
    return written.join(F.broadcast(offsets), "shard").select(
        "id", (F.col("earlier") + F.col("before")).alias("start"), "file", "offset", "size", "width")


def read_records(index: DataFrame) -> DataFrame:
    """``id``, ``start`` and ``ids`` (binary: little-endian unsigned 32-bit integers) of the records that
    ``index`` names, all or some of those that ``write_records`` returned. Fails on a damaged record."""
    place = [F.col("file"), F.expr(f"offset div {STRETCH}")]
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = index.repartition(parts, *place).sortWithinPartitions("file", "offset")

    def read(batch: pa.RecordBatch) -> Iterator[tuple]:
        name, source = None, None
        for key, start, file, offset, size, width in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if file != name:
                store, path = open_store(file)
                name, source = file, io.BufferedReader(store.open_input_file(path), READ_AHEAD)
            source.seek(offset)
            data = unframe(source.read(HEAD), source.read(size + TAIL))
            yield key, start, np.frombuffer(data, f"<u{width}").astype("<u4").tobytes()

    return map_rows(near, read, "id, start bigint, ids binary")
