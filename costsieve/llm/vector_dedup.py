"""Near-duplicate vectors with a forest of random-projection trees.

Each tree splits the vectors again and again along a random direction, at the median of a
bounded sample. A vector belongs to one leaf and also visits the leaf on the other side
of its closest split. Vectors are compared only within leaves; a pair that meets in
several leaves counts in the first, so links can be counted without listing them. Equal
vectors are one node from the start.

Splits would cut a group larger than a leaf to pieces, so large groups stay out of the trees.
A sample shows their centres. Every vector linked with a centre is compared with all that could
link with it: those within twice the angle of a link from the centre. This is done in blocks,
so that one group spreads over many tasks.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.components import connected_components
from costsieve.llm.frames import arrow_schema, land, map_rows

SIMILAR = 0.95
TREES = 8
LEAF = 500
# Vectors that place the splits; every vector is put into the trees.
SAMPLE = 20_000
BLOCK = 256
# A large group has so many linked vectors in the sample, and about half a leaf in all.
LEAST_SEEN = 8
# Large groups are compared in blocks of about this many vectors.
GROUP_BLOCK = 16_000
# Centres this close belong to one region, whose vectors are compared together.
SAME_REGION = 0.9
# The cosine of twice the angle of a link, with room for rounding.
REACH = 2 * SIMILAR ** 2 - 1 - 1e-9


def plant(sample: np.ndarray, depth: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """One tree: a direction for each level and a threshold for each node (root 1, children 2n, 2n + 1)."""
    random = np.random.default_rng(seed)
    directions = random.normal(size=(depth, sample.shape[1]))
    thresholds, node = np.zeros(1 << depth), np.ones(len(sample), np.int64)
    for level, direction in enumerate(directions):
        along = sample @ direction
        order = np.lexsort((along, node))
        for own in np.split(order, np.flatnonzero(np.diff(node[order])) + 1):
            if len(own):
                thresholds[node[own[0]]] = np.median(along[own])
        node = 2 * node + (along > thresholds[node])
    return directions, thresholds


def leaves(vectors: np.ndarray, tree: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own leaf and the one across its closest split."""
    directions, thresholds = tree
    along = vectors @ directions.T
    node, margins = np.ones(len(vectors), np.int64), np.zeros(along.shape)
    for level in range(along.shape[1]):
        margins[:, level] = along[:, level] - thresholds[node]
        node = 2 * node + (margins[:, level] > 0)
    if not along.shape[1]:
        return node, node - 2
    closest, visit = np.abs(margins).argmin(1), np.ones(len(vectors), np.int64)
    for level in range(along.shape[1]):
        visit = 2 * visit + ((along[:, level] > thresholds[visit]) ^ (closest == level))
    return node, visit


def compare_leaf(tree: int, leaf: int, nodes: np.ndarray, vectors: np.ndarray, homes: np.ndarray,
                 visits: np.ndarray, sizes: np.ndarray) -> Iterator[tuple]:
    """(node, vectors linked to it, a node of its group) for the pairs that first meet in this leaf."""
    own = homes[:, tree] == leaf
    counts, group = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for start in range(0, len(nodes), BLOCK):
        i, j = np.nonzero(vectors[start:start + BLOCK] @ vectors.T >= SIMILAR)
        i += start
        keep = (i < j) & (own[i] | own[j])
        i, j = i[keep], j[keep]
        met = np.zeros(len(i), bool)
        for t in range(tree):
            met |= (homes[i, t] == homes[j, t]) | (homes[i, t] == visits[j, t]) | (visits[i, t] == homes[j, t])
        # Two vectors that visit each other's leaf meet twice in a tree: the lower leaf counts.
        twice = (homes[i, tree] == visits[j, tree]) & (visits[i, tree] == homes[j, tree])
        keep = ~met & ~(twice & (np.minimum(homes[i, tree], homes[j, tree]) < leaf))
        i, j = i[keep], j[keep]
        counts += np.bincount(i, sizes[j], len(nodes)).astype(np.int64) + np.bincount(j, sizes[i], len(nodes)).astype(np.int64)
        while (apart := group[i] != group[j]).any():
            i, j = i[apart], j[apart]
            low, high = np.minimum(group[i], group[j]), np.maximum(group[i], group[j])
            np.minimum.at(group, high, low)
            while (group[group] != group).any():
                group = group[group]
    for k in np.flatnonzero(counts).tolist():
        yield nodes[k].item(), int(counts[k]), nodes[group[k]].item()


def find_centres(sample: np.ndarray, least: float) -> list[int]:
    """Vectors linked with ``least`` or more that aren't linked with a centre before them."""
    counts = np.concatenate([(sample[k:k + BLOCK] @ sample.T >= SIMILAR).sum(1) for k in range(0, len(sample), BLOCK)])
    free, centres = np.ones(len(sample), bool), []
    for k in np.argsort(-counts, kind="stable")[:(counts >= least).sum()].tolist():
        if free[k]:
            near = sample @ sample[k] >= SIMILAR
            if (near & free).sum() >= least:
                centres.append(k)
                free &= ~near
    return centres


def find_regions(centres: np.ndarray) -> np.ndarray:
    """A number for each centre, the same for those that a chain of close centres connects."""
    near, region = centres @ centres.T >= SAME_REGION, np.full(len(centres), -1)
    for k in range(len(centres)):
        edge = np.array([k]) if region[k] < 0 else np.zeros(0, np.int64)
        while len(edge):
            region[edge] = k
            edge = np.flatnonzero(near[edge].any(0) & (region < 0))
    return region


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest centre of each vector, -1 if they don't link, and the cosines with all centres."""
    if not len(centres):
        return np.full(len(vectors), -1), np.zeros((len(vectors), 0))
    cosines = vectors @ centres.T
    closest = cosines.argmax(1)
    return np.where(cosines[np.arange(len(vectors)), closest] >= SIMILAR, closest, -1), cosines


def compare_blocks(same: bool, first: np.ndarray, inner: np.ndarray, homes: np.ndarray, vectors: np.ndarray,
                   sizes: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Links of each vector of two blocks (or within one, if ``same``) of a region, and which vector
    links with which centre's. Only pairs with an ``inner`` vector, one of the region's own, count.
    A vector of another region gets its links there."""
    links, ties = np.zeros(len(vectors)), set()

    def meet(i: np.ndarray, j: np.ndarray, both: bool) -> None:
        if not len(i) or not len(j):
            return
        j = j[np.argsort(homes[j], kind="stable")]
        starts = np.flatnonzero(np.diff(homes[j], prepend=-1))
        others = vectors[j].T
        for k in range(0, len(i), BLOCK):
            part = i[k:k + BLOCK]
            near = vectors[part] @ others >= SIMILAR
            weights = near.astype(float)
            links[part] += weights @ sizes[j]
            if both:
                links[j] += sizes[part] @ weights
            row, column = np.nonzero(np.logical_or.reduceat(near, starts, axis=1))
            # A vector with a centre stands for that centre: ~home is below 0, a vector's place is not.
            own = np.where(homes[part[row]] >= 0, ~homes[part[row]], part[row])
            ties.update(zip(own.tolist(), homes[j[starts[column]]].tolist(), strict=True))

    if same:
        meet(np.flatnonzero(inner), np.flatnonzero(inner), False)
        links[inner] -= sizes[inner]
        meet(np.flatnonzero(~inner), np.flatnonzero(inner), True)
    else:
        meet(np.flatnonzero(first), np.flatnonzero(~first & inner), True)
        meet(np.flatnonzero(~first & ~inner), np.flatnonzero(first & inner), True)
    links[(homes >= 0) & ~inner] = 0
    return links.astype(np.int64), sorted(ties)


def link_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every row. Vectors link at a cosine of
    SIMILAR or more. Null, zero and non-finite vectors, vectors with a null component and vectors of
    unequal length link with nothing; an empty table gives no rows; other columns are ignored.
    Ids are integers; rows that share an id are counted as separate vectors of that id."""
    rows = vectors.select(vectors[id_col].alias("id"), vectors[vector_col].cast("array<double>").alias("v"))
    usable = (F.size("v") > 0) & F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(
        "v", lambda x: x != 0)
    valid = rows.where(usable)
    nodes = land(valid.groupBy("v").agg(F.min("id").alias("node"), F.count("*").alias("size")), "nodes")
    parts = []
    for width, total in nodes.groupBy(F.size("v")).count().collect():  # one row for each length of vector
        own = nodes.where(F.size("v") == width)
        sample = own.orderBy(F.xxhash64("node")).limit(SAMPLE).select("node", "v").collect() if total > LEAF else []
        fit = _unit(np.array([r.v for r in sample], float).reshape(-1, width))
        share = len(fit) / total
        chosen = find_centres(fit, max(LEAST_SEEN, LEAF / 2 * share)) if sample else []
        centres = fit[chosen]
        if chosen:
            parts.append(_group_links(own, centres, [sample[k].node for k in chosen], fit, share))
            fit = fit[nearest_centres(fit, centres)[0] < 0]
            total = len(fit) / share
        depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
        parts.append(_links(own, [plant(fit, depth, 100 + t) for t in range(TREES)], centres))
    if not parts:
        return rows.select("id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    found = land(found, "found")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("peer").alias("b")))
    known = land(nodes.join(counts, "node", "left").join(groups, "node", "left").select(
        "v", (F.coalesce("links", F.lit(0)) + F.col("size") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "known")
    linked = land(valid.join(known, "v").select("id", "n_links", "component_id"), "linked")
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "id", F.lit(0).cast("bigint").alias("n_links"), F.col("id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("id") == F.col("component_id"))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that no square overflows or vanishes.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _group_links(nodes: DataFrame, centres: np.ndarray, heads: list, sample: np.ndarray, share: float) -> DataFrame:
    """Links of all pairs with a vector that links with a centre; ``heads`` are the centres' nodes."""
    regions = find_regions(centres)
    seen = nearest_centres(sample, centres)[1] >= REACH
    blocks = {r: int(np.ceil(seen[:, regions == r].any(1).sum() / share / GROUP_BLOCK)) for r in set(regions.tolist())}

    def place(batch: pa.RecordBatch) -> Iterator[tuple]:
        vectors = _unit(np.array(batch.column("v").to_pylist(), float))
        homes, cosines = nearest_centres(vectors, centres)
        near = cosines >= REACH
        for k, (node, size) in enumerate(zip(batch.column("id").to_pylist(), batch.column("size").to_pylist(), strict=True)):
            unit = vectors[k].tobytes()
            for region in set(regions[near[k]].tolist()):
                own = zlib.crc32(unit) % blocks[region]
                for other in range(blocks[region]):
                    yield (node, size, region, min(own, other), max(own, other), own, int(homes[k]), unit)

    def compare(table: pa.Table) -> pa.Table:
        region, low, high = (table.column(c)[0].as_py() for c in ("region", "low", "high"))
        ids, homes = table.column("id").to_pylist(), table.column("home").to_numpy()
        links, ties = compare_blocks(
            low == high, table.column("own").to_numpy() == low, (homes >= 0) & (regions[homes] == region), homes,
            np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(table.num_rows, -1),
            table.column("size").to_numpy())
        rows = [(ids[k], int(links[k]), heads[homes[k]] if homes[k] >= 0 else ids[k]) for k in np.flatnonzero(links).tolist()]
        rows += [(heads[~a] if a < 0 else ids[a], 0, heads[b]) for a, b in ties if ~a != b]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    kind = nodes.schema["node"].dataType.simpleString()
    out = f"node {kind}, links bigint, peer {kind}"
    schema = arrow_schema(out)
    placed = map_rows(nodes.withColumnRenamed("node", "id"), place, "id, size bigint, region int, low int, high int, "
                      "own int, home int, unit binary")
    return placed.groupBy("region", "low", "high").applyInArrow(compare, out)


def _links(nodes: DataFrame, forest: list[tuple[np.ndarray, np.ndarray]], centres: np.ndarray) -> DataFrame:
    """Links between vectors that link with none of the ``centres``."""
    def place(batch: pa.RecordBatch) -> Iterator[tuple]:
        vectors = _unit(np.array(batch.column("v").to_pylist(), float))
        free = nearest_centres(vectors, centres)[0] < 0
        both = [leaves(vectors, tree) for tree in forest]
        homes, visits = (np.stack([b[k] for b in both], 1) for k in (0, 1))
        for k, (node, size) in enumerate(zip(batch.column("id").to_pylist(), batch.column("size").to_pylist(), strict=True)):
            for tree in range(len(forest) if free[k] else 0):
                for leaf in {int(homes[k, tree]), int(visits[k, tree])} - {-1}:
                    yield node, size, tree, leaf, homes[k].tolist(), visits[k].tolist(), vectors[k].tobytes()

    def compare(table: pa.Table) -> pa.Table:
        rows = list(compare_leaf(
            table.column("tree")[0].as_py(), table.column("leaf")[0].as_py(), table.column("id").to_numpy(),
            np.frombuffer(b"".join(table.column("unit").to_pylist())).reshape(table.num_rows, -1),
            np.array(table.column("homes").to_pylist()), np.array(table.column("visits").to_pylist()),
            table.column("size").to_numpy()))
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        return pa.table([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

    kind = nodes.schema["node"].dataType.simpleString()
    out = f"node {kind}, links bigint, peer {kind}"
    schema = arrow_schema(out)
    placed = map_rows(nodes.withColumnRenamed("node", "id"), place, "id, size bigint, tree int, leaf bigint, "
                      "homes array<bigint>, visits array<bigint>, unit binary")
    return placed.groupBy("tree", "leaf").applyInArrow(compare, out)
