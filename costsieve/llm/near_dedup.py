"""Near duplicates by consistent weighted sampling over five-word shingles.

A text is a set of shingles weighted by TF-IDF: repeated shingles count more, but less
than in proportion, and shingles that many texts share count a little less. Improved
consistent weighted sampling draws shingles so that two texts draw the same one with a
probability equal to their weighted Jaccard similarity; texts that agree on a band of
draws are compared exactly.

Texts with the same words are one node from the start. In a bucket of texts that agree on
a band, each is compared with one head: the text that shares the most buckets with others,
which of many edited copies is the original. Two texts unlike the head can only be alike,
or like one of its copies, if they differ from the head in the same shingles: each that
differs in shingles of its own is less like the other than like the head. So texts of
several classes are grouped anew by bands of draws from those differences, and each new group
has a head of its own, until no group is left to compare. A large group of copies takes a few
comparisons for each text, not one for each pair.

Draws can miss a link, so in the end texts of several classes under one head are joined on the
shingles in which they differ from it. Two texts that are alike agree in most of these; with the
rarest first, they must share one before the differences that come earlier add up to more than
two alike texts can have. That leaves few pairs to compare, and loses none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsieve.llm.components import connected_components
from costsieve.llm.frames import fold_rows, land, map_rows, text_rows
from costsieve.llm.words import groups, hash_words, mix

SHINGLE = 5
SIMILAR = 0.8
BANDS, ROWS = 12, 4
# A head's texts are dealt over so many keys where they are picked by head.
PARTS = 16
# Shingles are counted in hash slots. A share of texts up to COMMON counts as rare.
SLOTS = 1 << 16
COMMON = 0.01
# Even a shingle that every text holds keeps this weight: large groups of copies share theirs.
LEAST_WEIGHT = 0.8
# Similarities are sums of 32-bit floats.
ROUNDING = 1e-4

POOL = 1 << 16
_random = np.random.default_rng(23)
# Draws of the sampling scheme for each entry of the pool: r and c are Gamma(2, 1), beta is uniform.
R = _random.gamma(2, 1, POOL)
LOG_C = np.log(_random.gamma(2, 1, POOL))
BETA = _random.random(POOL)
TURNS = _random.integers(1, 1 << 63, BANDS * ROWS, np.uint64) | np.uint64(1)


def ordered(x: np.ndarray) -> np.ndarray:
    """Floats as unsigned 32-bit integers of the same order, in the upper half of 64 bits."""
    bits = x.astype(np.float32).view(np.uint32)
    flipped = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31))
    return flipped.astype(np.uint64) << np.uint64(32)


# Nearly all shingles weigh 1, for which the draw depends on the pool entry alone.
UNIT = ordered(LOG_C + R * BETA - R)


def shingle_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of each text (rising), how often each occurs, the bounds of each text's
    shingles, and a digest of each text's words. A text of one to four words is one shingle."""
    words = hash_words(texts)
    rolled = np.zeros(max(len(words.hashes) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        rolled = mix(rolled + words.hashes[k:k + len(rolled)])
    within = words.text[:len(rolled)] == words.text[SHINGLE - 1:]
    shingles, text = rolled[within], words.text[:len(rolled)][within]
    cuts = np.searchsorted(text, np.arange(len(texts) + 1))
    found, counts, sizes, prints = [], [], [0], []
    for a, b, c, d in zip(words.bounds[:-1], words.bounds[1:], cuts[:-1], cuts[1:], strict=True):
        own = shingles[c:d] if d > c else mix(words.hashes[a:b]).sum(keepdims=True) if b > a else shingles[:0]
        own = np.sort(own)
        firsts = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.zeros(0, np.int64)
        found.append(own[firsts])
        counts.append(np.diff(firsts, append=len(own)))
        sizes.append(len(firsts))
        prints.append(hashlib.md5(words.hashes[a:b].tobytes(), usedforsecurity=False).digest())
    return np.concatenate(found), np.concatenate(counts), np.cumsum(sizes), prints


def slot_weights(rows: DataFrame) -> np.ndarray:
    """The IDF part of a shingle's weight by hash slot, from the number of texts in which it occurs."""
    def add(state: np.ndarray, batch: pa.RecordBatch) -> None:
        texts = batch.column("text").to_pylist()
        state[SLOTS] += len(texts)
        for part in groups(texts):
            shingles, *_ = shingle_counts(texts[part])
            state[:SLOTS] += np.bincount((shingles % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)

    def report(state: np.ndarray) -> Iterator[tuple]:
        return ((k, n) for k, n in enumerate(state.tolist()) if n)

    counts = np.zeros(SLOTS + 1)
    parts = fold_rows(rows, lambda: np.zeros(SLOTS + 1, np.int64), add, report, "slot int, n bigint")
    for r in parts.groupBy("slot").agg(F.sum("n").alias("n")).collect():  # at most SLOTS + 1 rows
        counts[r.slot] = r.n
    # Rare shingles fill all slots alike; what a slot has beyond that comes from common ones.
    share = (counts[:SLOTS] - np.median(counts[:SLOTS])) / max(counts[SLOTS], 1)
    return np.clip(np.log(np.clip(share, COMMON, 1)) / np.log(COMMON), LEAST_WEIGHT, 1)


def weigh(shingles: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[(shingles % np.uint64(SLOTS)).astype(np.int64)]


def sample_bands(shingles: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """BANDS hashes of every text's draws. Texts must not be empty."""
    plain = weights == 1
    other = np.flatnonzero(~plain)
    log_weight = np.log(weights[other])
    low = shingles & np.uint64(0xFFFFFFFF)
    bands = np.zeros((len(bounds) - 1, BANDS), np.uint64)
    for k, turn in enumerate(TURNS):
        entry = ((shingles * turn) >> np.uint64(48)).astype(np.int64)
        draw = UNIT[entry] | low
        if len(other):
            r, beta = R[entry[other]], BETA[entry[other]]
            step = np.floor(log_weight / r + beta)
            # The draw is the shingle together with its step on the scale of weights.
            draw[other] = ordered(LOG_C[entry[other]] - r * (step - beta) - r) | (
                mix(shingles[other] + step.astype(np.int64).view(np.uint64) * turn) & np.uint64(0xFFFFFFFF)
                if step.any() else low[other])
        least = np.minimum.reduceat(draw, bounds[:-1]) & np.uint64(0xFFFFFFFF)
        bands[:, k // ROWS] = mix(bands[:, k // ROWS] + least + np.uint64(k + 1))
    return bands


def compare(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> tuple[float, np.ndarray, np.ndarray]:
    """Weighted Jaccard similarity of two (rising shingles, weights), the shingles whose weights differ,
    and by how much."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    gaps = np.abs(a[1][i] - b[1][j])
    uneven = gaps > 0
    differ = np.concatenate([a[0][i][uneven], np.delete(a[0], i), np.delete(b[0], j)])
    gaps = np.concatenate([gaps[uneven], np.delete(a[1], i), np.delete(b[1], j)])
    return float(shared / (a[1].sum() + b[1].sum() - shared)) if len(a[0]) or len(b[0]) else 0.0, differ, gaps


def contrast_bands(differ: np.ndarray) -> list[int]:
    """BANDS hashes of draws from the shingles in which two texts differ; none if they don't."""
    if not len(differ):
        return []
    spread, bands = mix(differ), np.zeros(BANDS, np.uint64)
    for k, turn in enumerate(TURNS):
        bands[k // ROWS] = mix(bands[k // ROWS:k // ROWS + 1] + (spread * turn).min() + np.uint64(k + 1))[0]
    return bands.view(np.int64).tolist()


def _signatures(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    def sign(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
        for part in groups(texts):
            shingles, counts, bounds, prints = shingle_counts(texts[part])
            full = np.flatnonzero(np.diff(bounds))
            bands = iter(sample_bands(shingles, weigh(shingles, counts, idf), np.append(bounds[full], bounds[-1]))
                         .view(np.int64).tolist() if len(full) else ())
            filled = np.diff(bounds) > 0
            for key, own, some in zip(keys[part], prints, filled.tolist(), strict=True):
                if some:
                    yield key, own, next(bands)

    return map_rows(rows, sign, "id, words binary, bands array<bigint>")


def pack_weights(weights: np.ndarray) -> bytes:
    """Nearly all weights are 1, so only the places and values of the others are kept."""
    odd = np.flatnonzero(weights != 1)
    return odd.astype(np.uint32).tobytes() + weights[odd].astype(np.float32).tobytes()


def unpack_weights(packed: bytes, size: int) -> np.ndarray:
    places, values = np.split(np.frombuffer(packed, np.uint32), 2)
    weights = np.ones(size, np.float32)
    weights[places] = values.view(np.float32)
    return weights


def _weighted_sets(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """The shingles of every text, rising, cut to 32 bits: enough to tell those of two texts apart."""
    def build(batch: pa.RecordBatch) -> Iterator[tuple]:
        keys, texts = batch.column("id").to_pylist(), batch.column("text").to_pylist()
        for part in groups(texts):
            shingles, counts, bounds, _ = shingle_counts(texts[part])
            weights = weigh(shingles, counts, idf).astype(np.float32)
            for key, a, b in zip(keys[part], bounds[:-1], bounds[1:], strict=True):
                short, first = np.unique(shingles[a:b].astype(np.uint32), return_index=True)
                yield key, short.tobytes(), pack_weights(weights[a:b][first])

    return map_rows(rows, build, "id, shingles binary, weights binary")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Adds to each ``node`` and ``head`` whether they are ``alike`` enough, the total ``weight`` of the
    node's shingles, the ``differences`` (32-bit shingles) with their ``gaps``, and ``contrasts``: bands
    of draws from the differences."""
    def run(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = [batch.column(c).to_pylist() for c in
                   ("id", "head", "popular", "shingles", "weights", "head_shingles", "head_weights")]
        for node, head, popular, own, weights, other, other_weights in zip(*columns, strict=True):
            own, other = np.frombuffer(own, np.uint32), np.frombuffer(other, np.uint32)
            weights = unpack_weights(weights, len(own))
            score, differ, gaps = compare((own, weights), (other, unpack_weights(other_weights, len(other))))
            yield (node, head, popular, score >= SIMILAR, float(weights.sum()), differ.tobytes(),
                   pack_weights(gaps), contrast_bands(differ.astype(np.uint64)))

    # Few texts are heads, so theirs are picked out before any set is shuffled.
    heads = sets.toDF("head", "head_shingles", "head_weights").join(pairs.select("head").distinct(), "head", "left_semi")
    both = pairs.join(sets.toDF("node", "shingles", "weights"), "node").join(heads, "head").withColumnRenamed("node", "id")
    kind = pairs.schema["head"].dataType.simpleString()
    return map_rows(both, run, f"id, head {kind}, popular bigint, alike boolean, weight double, differences binary, "
                    "gaps binary, contrasts array<bigint>").withColumnRenamed("id", "node")


def first_differences(differences: np.ndarray, gaps: np.ndarray, common: np.ndarray, most: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The differences to look for in other texts, rarest first, and what lies before and from each on.
    ``common`` has a count for every hash slot; a text alike to this one has all but ``most`` of them."""
    order = np.lexsort((differences, common[differences % SLOTS]))
    differences, gaps = differences[order], gaps[order].astype(np.float64)
    before = np.cumsum(gaps) - gaps
    some = before <= most
    return differences[some], before[some], gaps.sum() - before[some]


def _under_torn_heads(placed: DataFrame) -> DataFrame:
    """Rows of ``placed`` whose ``head`` has texts of several classes. A head can have a third of all
    texts, so each head's rows are dealt over PARTS keys."""
    torn = placed.groupBy("head").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    keys = torn.select("head", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("part"))
    part = F.pmod(F.xxhash64("node"), F.lit(PARTS)).cast("int")
    return placed.withColumn("part", part).join(keys, ["head", "part"], "left_semi").drop("part")


def _remaining_links(compared: DataFrame, classes: DataFrame, sets: DataFrame) -> DataFrame:
    """``node`` and ``head``: pairs of alike texts of different classes that were compared with one head."""
    placed = compared.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    rows = land(_under_torn_heads(placed).select(
        F.col("node").alias("id"), "head", "class", "weight", "differences", "gaps"), "torn")

    def tally(state: np.ndarray, batch: pa.RecordBatch) -> None:
        found = np.frombuffer(b"".join(batch.column("differences").to_pylist()), np.uint32)
        state += np.bincount(found % SLOTS, minlength=SLOTS)

    parts = fold_rows(rows, lambda: np.zeros(SLOTS, np.int64), tally,
                      lambda state: ((k, n) for k, n in enumerate(state.tolist()) if n), "slot int, n bigint")
    common = np.zeros(SLOTS, np.int64)
    for r in parts.groupBy("slot").agg(F.sum("n").alias("n")).collect():  # at most SLOTS rows
        common[r.slot] = r.n

    def spread(batch: pa.RecordBatch) -> Iterator[tuple]:
        columns = (batch.column(c).to_pylist() for c in ("id", "head", "class", "weight", "differences", "gaps"))
        for node, head, own_class, weight, differences, gaps in zip(*columns, strict=True):
            differences = np.frombuffer(differences, np.uint32)
            # Alike texts weigh at most 1 / SIMILAR times as much as each other.
            most = apart(weight, weight / SIMILAR)
            found = first_differences(differences, unpack_weights(gaps, len(differences)), common, most)
            for shingle, before, rest in zip(*(x.tolist() for x in found), strict=True):
                yield node, head, own_class, weight, shingle, before, rest

    kind = rows.schema["head"].dataType.simpleString()
    spots = land(map_rows(rows, spread, f"id, head {kind}, class {kind}, weight double, shingle bigint, before double, rest double")
                 .withColumnRenamed("id", "node").withColumn("spot", F.xxhash64("head", "shingle")).drop("head", "shingle"), "spots")
    # Where most texts with a difference are in one class already, only the others are looked up.
    usual = (spots.groupBy("spot", "class").count().groupBy("spot")
             .agg(F.max_by("class", F.struct("count", "class")).alias("usual"), F.count("*").alias("classes")).where("classes > 1"))
    spots = land(spots.join(usual.drop("classes"), "spot").withColumn("unusual", F.col("class") != F.col("usual")).drop("usual"), "spots")
    other = spots.select("spot", *(F.col(c).alias(f"other_{c}") for c in spots.columns if c != "spot"))
    most = apart(F.col("weight"), F.col("other_weight"))
    pairs = spots.where("unusual").join(other, (spots["spot"] == other["spot"]) & (F.col("class") != F.col("other_class"))
        & (F.col("before") + F.col("other_before") + F.abs(F.col("rest") - F.col("other_rest")) <= most)
        & (~F.col("other_unusual") | (F.col("node") < F.col("other_node"))))
    pairs = pairs.select(F.least("node", "other_node").alias("node"), F.greatest("node", "other_node").alias("head")).distinct()
    fresh = land(pairs.withColumn("popular", F.lit(0).cast("bigint")), "rest-pairs")
    return land(_compared(fresh, sets).where("alike").select("node", "head"), "rest-links")


def apart(weight, other):
    """The most by which the shingles of two alike texts of these weights can differ, with room for rounding."""
    return (weight + other) * ((1 - SIMILAR) / (1 + SIMILAR) + ROUNDING)


def _mixed_buckets(added: DataFrame, earlier: DataFrame | None, classes: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``popular`` of texts that differ from their head in the same way, where they are
    not all in one class. Only buckets with rows in ``added`` are looked at: classes never part, so in any
    other bucket of ``earlier`` all texts have met its head."""
    if earlier is not None:
        added = added.unionByName(earlier.join(added.select("bucket").distinct(), "bucket", "left_semi"))
    placed = added.join(classes, "node", "left").withColumn("class", F.coalesce("component", "node"))
    mixed = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high")
    return placed.join(mixed, "bucket", "left_semi").select("bucket", "node", "popular")


def _linked_classes(members: DataFrame, sets: DataFrame) -> DataFrame | None:
    """``node`` and ``component`` of texts with links, from ``members``: the ``node`` and how ``popular``
    it is for every ``bucket``. None if no two texts met."""
    compared = classes = earlier = None
    while True:
        heads = members.groupBy("bucket").agg(F.min(F.struct(-F.col("popular"), "node"))["node"].alias("head"))
        fresh = members.join(heads, "bucket").where("node <> head").select("node", "head", "popular").distinct()
        if compared is not None:
            fresh = fresh.join(compared, ["node", "head"], "left_anti")
        fresh = land(fresh, "pairs")
        if fresh.isEmpty():
            if compared is None or (found := _remaining_links(compared, classes, sets)).isEmpty():
                return classes
            return land(connected_components(classes.union(found).toDF("a", "b")), "classes")
        found = land(_compared(fresh, sets), "compared")
        compared = found if compared is None else compared.unionByName(found)
        classes = land(connected_components(compared.where("alike").select(F.col("node").alias("a"), F.col("head").alias("b"))),
                       "classes")
        added = land(found.select("node", "popular", "head", F.posexplode("contrasts").alias("band", "draws")).select(
            "node", "popular", F.xxhash64("head", "band", "draws").alias("bucket")), "contrasts")
        members = land(_mixed_buckets(added, earlier, classes), "members")
        earlier = added if earlier is None else earlier.unionByName(added)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``class_id`` (smallest id of its class) and ``kept`` (whether it is that one) of every
    row. Texts are in one class if links of similarity SIMILAR or more connect them. Null texts and
    texts without a word are like no other and each stay; rows that share an id share its verdict;
    an empty table gives no rows; other columns are ignored."""
    rows = text_rows(docs, id_col, text_col)
    idf = slot_weights(rows)
    signed = land(_signatures(rows, idf), "signatures")
    distinct = land(signed.groupBy("words").agg(F.min("id").alias("node"), F.first("bands").alias("bands")), "distinct")
    keys = distinct.select("node", F.posexplode("bands").alias("band", "draws")).select(
        "node", F.xxhash64("band", "draws").alias("bucket"))
    shared = land(keys.groupBy("bucket").count().where("count > 1"), "buckets")
    members = land(keys.join(shared, "bucket"), "members")
    popular = land(members.groupBy("node").agg(F.sum("count").alias("popular")), "popular")
    sets = land(_weighted_sets(rows.join(popular.select(F.col("node").alias("id")), "id", "left_semi"), idf)
                .dropDuplicates(["id"]), "sets")
    members = land(members.select("bucket", "node").join(popular, "node"), "members")

    classes = _linked_classes(members, sets)
    nodes = distinct.select("words", F.col("node").alias("class_id"))
    if classes is not None:
        nodes = distinct.join(classes, "node", "left").select("words", F.coalesce("component", "node").alias("class_id"))
    found = land(signed.select("id", "words").join(land(nodes, "nodes"), "words").select("id", "class_id")
                 .distinct(), "found")
    own = docs.select(docs[id_col].alias("id"))
    return own.join(found, "id", "left").select(
        "id", F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce(F.col("class_id") == F.col("id"), F.lit(True)).alias("kept"))
