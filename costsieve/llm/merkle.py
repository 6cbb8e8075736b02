"""A Merkle manifest of a table: one hash that changes with any row, and a proof for each row.

Rows are leaves of one tree per group, and the groups' top nodes are leaves of a last tree. While
a tree has several nodes on a level, every FAN consecutive ones become the hash of their digests.

A tree is built in tiers. Each builder takes an aligned run of SPAN leaves and writes its nodes
into a log in the order in which they are complete: children first, then their parent. The place
of a node in that log follows from the sizes of the subtrees before it, so the siblings that a
proof needs are read by address. What a builder leaves over, one node, is a leaf of the next tier;
the proofs of that tier are handed down to all rows below.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costsieve.llm.frames import land, map_rows

FAN, LEVELS = 16, 3
SPAN = FAN ** LEVELS
DIGEST = 64  # characters of a digest in hex


def row_digest(columns: list[Column]) -> Column:
    """The hash of a row: each value as ``-`` if null, else its length in bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def place(level: int, index: int, leaves: int) -> int:
    """Where the log of a tree with so many leaves holds node ``index`` of ``level`` (leaves: 0)."""
    end = min((index + 1) * FAN ** level, leaves)
    below = sum(-(-end // FAN ** k) for k in range(level))
    above = sum(index // FAN ** (k - level) for k in range(level + 1, LEVELS + 1))
    return below + index + above


def write_log(leaves: list[str], levels: int) -> str:
    """The digests of a tree's nodes, one after the other, each parent after the last of its children."""
    log: list[str] = []
    open_runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        digest = sha256("".join(open_runs[level]).encode()).hexdigest()
        open_runs[level].clear()
        log.append(digest)
        open_runs[level + 1].append(digest)

    for k, leaf in enumerate(leaves, 1):
        log.append(leaf)
        open_runs[0].append(leaf)
        for level in range(levels):
            if k % FAN ** (level + 1) == 0 or k == len(leaves):
                close(level)
    return "".join(log)


def sibling_paths(log: str, leaves: int, levels: int) -> list[list[str]]:
    """For each leaf, from its own level up: the digests before and after it in its run, read from the log."""
    above: list[list[str]] = [[]]
    for level in reversed(range(levels)):
        count, here = -(-leaves // FAN ** level), []
        for first in range(0, count, FAN):
            places = (DIGEST * place(level, k, leaves) for k in range(first, min(first + FAN, count)))
            run = [log[p:p + DIGEST] for p in places]
            here += (["".join(run[:k]), "".join(run[k + 1:]), *above[first // FAN]] for k in range(len(run)))
        above = here
    return above


def fold(digest: str, path: list[str]) -> str:
    """The top node that a digest leads to along the siblings of its path."""
    for before, after in zip(path[::2], path[1::2], strict=True):
        digest = sha256((before + digest + after).encode()).hexdigest()
    return digest


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` with the ``node`` number of each in its ``tree``, from 0, and the tree's ``size``."""
    order = ["tree", "id", "leaf"]
    # Numbers rise over the sorted partitions; what they count too much is the same for all rows
    # that a partition holds of one tree.
    placed = land(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("row", F.monotonically_increasing_id()).withColumn("part", F.expr("row >> 33")), "leaves")
    parts = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = parts.select("tree", "part", (F.col("first") - before).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(shifts, ["tree", "part"]).withColumn("node", F.col("row") - F.col("shift"))


def _tier(nodes: DataFrame, name: str) -> DataFrame:
    """The logs of all builders of one tier: their ``log``, its ``top`` node, and the ``members`` they read."""
    member = nodes.select(F.struct("node", "leaf", "id", "claim").alias("m")).schema["m"].dataType.simpleString()
    runs = nodes.groupBy("tree", F.expr(f"node div {SPAN}").alias("block")).agg(
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("node", "leaf", "id", "claim"))).alias("members"))

    def build(batch: pa.RecordBatch) -> Iterator[tuple]:
        for tree, block, size, members in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            log = write_log([m["leaf"] for m in members], levels_of(size))
            yield tree, block, size, log, log[-DIGEST:], members

    return land(map_rows(runs, build, f"tree string, block bigint, size bigint, log string, top string, members array<{member}>"), name)


def levels_of(size: int) -> int:
    """Levels above the leaves that one builder makes in a tree of ``size`` leaves."""
    return next((k for k in range(LEVELS) if FAN ** k >= size), LEVELS)


def _build(leaves: DataFrame) -> list[DataFrame]:
    """All tiers of the trees over ``leaves``, from the leaves up."""
    tiers = [_tier(_numbered(leaves), "merkle-log")]
    while not (rest := tiers[-1].where(F.col("size") > SPAN)).isEmpty():
        tiers.append(_tier(rest.select(
            "tree", F.col("block").alias("node"), F.expr(f"(size + {SPAN - 1}) div {SPAN}").alias("size"),
            F.col("top").alias("leaf"), F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("claim")), "merkle-log"))
    return tiers


def _roots(tiers: list[DataFrame]) -> DataFrame:
    tops = [t.where(F.col("size") <= SPAN).select("tree", F.col("top").alias("root")) for t in tiers]
    for more in tops[1:]:
        tops[0] = tops[0].unionByName(more)
    return tops[0]


def _paths(tiers: list[DataFrame], outer: DataFrame) -> DataFrame:
    """The ``path`` of every builder of the lowest tier, from ``outer``: the paths of the trees' roots."""
    found = None
    for k, tier in reversed(list(enumerate(tiers))):
        own = tier.where(F.col("size") <= SPAN).join(outer, "tree").select("tree", "block", "path")
        found = own if found is None else found.unionByName(own)
        if k:
            found = land(_handed_down(tier, found).select("tree", F.col("node").alias("block"), "path"), "paths")
    return found


def _handed_down(tier: DataFrame, paths: DataFrame) -> DataFrame:
    """The ``path`` of every member of a tier's builders, from the builders' own."""
    def extend(batch: pa.RecordBatch) -> Iterator[tuple]:
        for tree, size, log, members, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for m, own in zip(members, sibling_paths(log, len(members), levels_of(size)), strict=True):
                yield tree, m["node"], m["id"], own + path

    return map_rows(tier.join(paths, ["tree", "block"]).select("tree", "size", "log", "members", "path"), extend,
                    "tree string, node bigint, id string, path array<string>")


def prove_rows(rows: DataFrame) -> DataFrame:
    """``id``, ``leaf``, ``subroot`` (top of its group's tree), ``root``, ``proof_sha256`` (hash of all
    siblings on the way up) and ``folded_root`` of every row. ``rows`` has the columns ``id``, ``group``,
    ``leaf`` and ``claim``: the digest to check against the manifest, null where it is the leaf itself.

    Groups and the rows in them are in rising order, nulls first; rows that share an id are in the
    order of their digests. An empty table gives no rows.
    """
    spark = rows.sparkSession
    # Null sorts first and equals itself.
    tree = F.coalesce(F.concat(F.lit("="), F.col("group").cast("string")), F.lit("-"))
    tiers = _build(rows.select(tree.alias("tree"), "id", "leaf", "claim"))
    subroots = land(_roots(tiers), "subroots")
    crown = _build(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("id"), F.col("root").alias("leaf"),
                                   F.lit(None).cast("string").alias("claim")))
    top = _roots(crown).first()
    root = top.root if top else ""
    above = _handed_down(crown[0], _paths(crown, spark.createDataFrame([("", [])], "tree string, path array<string>")))
    outer = land(above.select(F.col("id").alias("tree"), "path"), "subroot-paths")

    def prove(batch: pa.RecordBatch) -> Iterator[tuple]:
        for size, log, members, path, subroot in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            for m, own in zip(members, sibling_paths(log, len(members), levels_of(size)), strict=True):
                own += path
                yield (m["id"], m["leaf"], subroot, root, sha256("".join(own).encode()).hexdigest(),
                       fold(m["claim"] or m["leaf"], own))

    found = tiers[0].join(_paths(tiers, outer), ["tree", "block"]).join(subroots.withColumnRenamed("root", "subroot"), "tree")
    kind = rows.schema["id"].dataType.simpleString()
    return map_rows(found.select("size", "log", "members", "path", "subroot"), prove,
                    f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
