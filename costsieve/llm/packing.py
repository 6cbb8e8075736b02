"""Packing tokenised documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for packing, and there are at most
``capacity`` lengths, so the plan is made on counts: for the longest length left, a
single, pair or triple of lengths that exactly fills the gap is taken as often as
the counts allow; where none does, the largest length that fits goes in and the rest
of the gap is tried again. Pieces then find their places by their rank within
their length, which is counted in hash buckets so that a length shared by very many
documents is spread over tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costsieve.llm.frames import land, map_rows, text_rows
from costsieve.llm.wordpieces import merger

# Ranks within a length are counted per bucket.
BUCKETS = 128


def exact_fill(counts: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that add up to ``gap``, largest first."""
    if counts[gap]:
        return [gap]

    def pair(total: int, highest: int) -> list[int] | None:
        large = np.arange(min(highest, total - 1), (total - 1) // 2, -1)
        small = total - large
        fits = (counts[large] > 0) & (counts[small] > (large == small))
        return [int(large[k]), int(small[k])] if len(large) and fits[k := int(fits.argmax())] else None

    if found := pair(gap, gap - 1):
        return found
    available = np.flatnonzero(counts[:gap - 1])[::-1]
    for first in available[available >= gap / 3].tolist():
        counts[first] -= 1
        rest = pair(gap - first, first)
        counts[first] += 1
        if rest:
            return [first, *rest]
    return None


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """``counts[n]`` pieces have length n. Returns (how many sequences, the lengths in each)."""
    counts, capacity, plan = counts.copy(), len(counts) - 1, []
    while len(left := np.flatnonzero(counts)):
        content, gap = [int(left[-1])], capacity - int(left[-1])
        counts[left[-1]] -= 1
        while gap:
            more = exact_fill(counts, gap)
            if more is None:
                fitting = np.flatnonzero(counts[:gap])
                if not len(fitting):
                    break
                more = [int(fitting[-1])]
            content += more
            gap -= sum(more)
            np.subtract.at(counts, more, 1)
        lengths, each = np.unique(content, return_counts=True)
        again = int((counts[lengths] // each).min())
        counts[lengths] -= again * each
        plan.append((1 + again, content))
    return plan


def places(plan: list[tuple[int, list[int]]], capacity: int) -> np.ndarray:
    """The plan as rows (length * 2**40 + first rank, first sequence, offset), rising: each row
    holds for the ranks up to the next row's, one sequence further for each rank."""
    rows, used, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for times, content in plan:
        offset = 0
        for length in content:
            rows.append(((length << 40) + int(used[length]), sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, capacity: int, end: int) -> DataFrame:
    """Each document's ids, closed by ``end``, in pieces of at most ``capacity``."""
    closing = np.array([end], "<u4").tobytes()

    def cut(batch: pa.RecordBatch) -> Iterator[tuple]:
        tool = merger(vocabulary)
        for key, text in zip(batch.column("id").to_pylist(), batch.column("text").to_pylist(), strict=True):
            ids = tool.encode(text) + closing
            for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                part = ids[4 * start:4 * (start + capacity)]
                yield key, piece, start, len(part) // 4, zlib.crc32(part)

    return map_rows(text_rows(docs, id_col, text_col), cut,
                    "id, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end: int = 1) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` of every
    piece. Null and empty texts are packed as their end token alone, repeated rows are packed
    again, and an empty table gives no rows; other columns of ``docs`` are ignored."""
    bucket = F.pmod(F.xxhash64("id", "piece"), F.lit(BUCKETS))
    pieces = land(token_pieces(docs, vocabulary, id_col, text_col, capacity, end).withColumn("bucket", bucket), "pieces")
    # At most capacity * BUCKETS rows, whatever the number of documents.
    sizes = pieces.groupBy("length", "bucket").count().orderBy("length", "bucket").collect()
    counts = np.zeros(capacity + 1, np.int64)
    before = np.zeros((capacity + 1, BUCKETS), np.int64)
    for r in sizes:
        before[r.length, r.bucket] = counts[r.length]
        counts[r.length] += r["count"]
    table = places(plan_sequences(counts), capacity)

    def place(batch: pa.RecordBatch) -> Iterator[tuple]:
        length, bucket, local = (batch.column(c).to_numpy() for c in ("length", "bucket", "local"))
        key = (length << 40) + before[length, bucket] + local - 1
        row = np.searchsorted(table[:, 0], key, "right") - 1
        sequence = table[row, 1] + key - table[row, 0]
        kept = [batch.column(c).to_pylist() for c in ("id", "piece", "start", "length", "ids_crc32")]
        return zip(*kept, sequence.tolist(), table[row, 2].tolist(), strict=True)

    order = Window.partitionBy("length", "bucket").orderBy("id", "piece")
    return map_rows(pieces.withColumn("local", F.row_number().over(order).cast("bigint")), place,
                    "id, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
