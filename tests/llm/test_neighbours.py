"""Embedding links against brute force."""

from __future__ import annotations

import numpy as np

from linewise.llm import neighbours
from linewise.llm.neighbours import SmallWorld, embedding_components, linked


def test_links_and_components_match_brute_force(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(1500, 24))
    x[200:260] = x[0] + rng.normal(size=(60, 24)) * 0.05  # a dense group
    x[300:400] = x[400:500] * 3 + rng.normal(size=(100, 24)) * 0.2
    x[700:705] = x[699]
    x = x.astype(np.float32)
    rows = [(i * 2 + 1, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(9001, None, "x"), (9003, [0.0] * 24, "x"), (9005, [float("nan")] * 24, "x"), (9007, [None] + [1.0] * 23, "x"), (9009, [float("inf")] * 24, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id string").repartition(4)
    got = {r.vec_id: r for r in embedding_components(table, shard_size=700).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(50):
        label = np.where(near, label[None, :], len(x)).min(axis=1)
    right = [got[2 * i + 1].n_links == near[i].sum() - 1 and got[2 * i + 1].component_id == 2 * label[i] + 1 for i in range(len(x))]
    assert len(got) == len(rows) + len(odd) and np.mean(right) > 0.98
    assert all(got[v].n_links == 0 and got[v].component_id == v and got[v].kept for v, *_ in odd)
    assert embedding_components(table.limit(0)).count() == 0


def _hurried(width):
    """A search that misses the links of every eighth vector below a beam of ``width``."""
    def search(graph, vectors, queries, cosine, beam):
        for q, near in linked(graph, vectors, queries, cosine, beam):
            yield q, near if beam >= width or q % 8 else near[:1]

    return search


def _pairs(spark, copies):
    """400 pairs of near vectors, and ``copies`` rows of each of 30 others."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 24))
    x = np.concatenate((x, x + rng.normal(size=x.shape) * 0.05, np.repeat(rng.normal(size=(30, 24)), copies, 0)))
    return spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x.astype(np.float32))], "vec_id long, embedding array<float>").repartition(4)


def test_copies_do_not_hide_lost_links(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "linked", _hurried(96))
    got = {r.vec_id: r.n_links for r in embedding_components(_pairs(spark, 1000)).collect()}
    assert len(got) == 30_800 and all(n == (1 if i < 800 else 999) for i, n in got.items())


def test_beams_widen_until_the_links_are_found(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "linked", _hurried(300))  # 48, 96 and 192 find the same
    got = {r.vec_id: r.n_links for r in embedding_components(_pairs(spark, 1)).collect()}
    assert len(got) == 830 and all(n == (i < 800) for i, n in got.items())


def test_the_widest_beam_visits_every_vector():
    links = np.full((600, 3), -1, np.int32)
    links[:300, 0] = np.arange(1, 301) % 300
    links[300:, 0] = np.arange(300, 600) ^ 1  # pairs that only link to each other
    graph = SmallWorld.__new__(SmallWorld)
    graph.x = neighbours._unit(np.random.default_rng(0).normal(size=(600, 8)))
    graph.links = SmallWorld._reachable(links)
    graph.layers = [graph.links]
    assert set(graph.search(graph.x[:1], 600)[0][0].tolist()) == set(range(600))
