"""Vector links against all pairs, and components against a plain search."""

from __future__ import annotations

import random

import numpy as np

from costsieve.llm import vector_dedup
from costsieve.llm.components import connected_components
from costsieve.llm.frames import open_session


def components_of(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_links_equal_all_pairs(spark, monkeypatch):
    open_session(spark)
    monkeypatch.setattr(vector_dedup, "LEAF", 40)
    chance = np.random.default_rng(2)
    centres = chance.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[chance.integers(0, 12, 240)] + chance.normal(0, 0.15, (240, 16))])
    vectors[70] = vectors[71] = vectors[72]
    vectors[73] = vectors[74] * 1e-200
    rows = [(k, v.tolist(), "x") for k, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] + [1.0] * 15, [1.0, 0.0], [1.0, 0.001]]
    rows += [(1000 + k, v, "x") for k, v in enumerate(odd)]
    found = {r.id: tuple(r)[1:] for r in vector_dedup.link_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string")).collect()}
    unit = vectors / np.abs(vectors).max(1)[:, None]
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    links = [*zip(*(x.tolist() for x in np.nonzero(near))), (1006, 1007)]
    group = components_of([r[0] for r in rows], links)
    degree = dict(enumerate(near.sum(1).tolist())) | {1006: 1, 1007: 1}
    assert found == {k: (degree.get(k, 0), group[k], group[k] == k) for k in group}
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0


def test_large_groups_keep_their_links(spark, monkeypatch):
    """One group holds a third of the vectors, another has as many pairs just below a link as above."""
    open_session(spark)
    monkeypatch.setattr(vector_dedup, "LEAF", 40)
    monkeypatch.setattr(vector_dedup, "GROUP_BLOCK", 300)
    chance = np.random.default_rng(4)
    centres = chance.normal(size=(2, 32))
    vectors = np.concatenate([centres[0] + chance.normal(0, 0.1, (1000, 32)), centres[1] + chance.normal(0, 0.22, (400, 32)),
                              chance.normal(size=(1600, 32))])
    vectors[5] = vectors[6]
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    found = {r.id: r for r in vector_dedup.link_vectors(spark.createDataFrame(
        [(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")).collect()}
    links = np.array([found[k].n_links for k in range(len(vectors))])
    assert (links <= near.sum(1)).all()
    assert links[:1000].tolist() == near.sum(1)[:1000].tolist()
    assert links.sum() >= 0.98 * near.sum()
    assert {found[k].component_id for k in range(1000)} == {0}


def test_components(spark):
    open_session(spark)
    chance = random.Random(6)
    links = [(k, k + 1) for k in range(0, 60)] + [(100, k) for k in range(101, 180)] + [
        (chance.randrange(200, 400), chance.randrange(200, 400)) for _ in range(120)] + [(5, 4), (7, 7), (500, 500)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = components_of({x for p in links for x in p}, links)
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert found == {k: v for k, v in expected.items() if k in linked}
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0
