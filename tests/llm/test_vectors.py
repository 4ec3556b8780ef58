"""Vector operators against comparing all pairs; the vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import topk, vectorgraph


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(0)
    heads = rng.normal(size=(40, 16))
    near = heads[rng.integers(0, 40, 400)] + rng.normal(size=(400, 16)) * 0.15
    rows = [(i, x.astype(np.float32).tolist()) for i, x in enumerate([*near, *np.repeat(heads[:1], 60, axis=0)])]
    return rows + [(900, None), (950, [0.0] * 16), (951, [float("nan")] * 16), (952, [None] * 16), (953, [float("inf")] + [1.0] * 15)]


def test_groups_match_all_pairs(spark, vectors, monkeypatch):
    monkeypatch.setattr(vectorgraph, "SHARD_ROWS", 100)
    got = {r["vec_id"]: r for r in vectorgraph.near_duplicate_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<float>")).collect()}
    units = np.array([v for _, v in vectors[:460]], float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    root = np.arange(460)
    for _ in range(30):
        root = np.where(near, root, 460).min(axis=1)
    assert len(got) == len(vectors)
    expected = near.sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(460)])
    assert (found <= expected).all() and found.sum() >= 0.99 * expected.sum()
    assert np.mean([got[i]["component_id"] == root[i] for i in range(460)]) > 0.99
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (900, 950, 951, 952, 953))


def test_top_products_match_all_pairs(spark, vectors):
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    got = topk.top_products(frame, F.col("vec_id") % 50 == 0, 5, block_rows=150).orderBy("query_id", "rank").collect()
    whole = {i: np.floor(np.array(v, float) * 256) for i, v in vectors if i < 900 or i == 950}
    for query in (i for i in whole if i % 50 == 0):
        best = sorted((-int(whole[query] @ x), i) for i, x in whole.items() if i != query)[:5]
        assert [(-r["score"], r["vec_id"]) for r in got if r["query_id"] == query] == best
    assert topk.top_products(frame.where("false"), F.lit(True)).count() == 0
    assert vectorgraph.near_duplicate_vectors(frame.where("false")).count() == 0


def test_copies_of_a_query_displace_no_neighbour(spark):
    rng = np.random.default_rng(1)
    rows = [(i, x.tolist()) for i, x in enumerate(rng.normal(size=(600, 8)))]
    rows += [(0, (np.array(rows[0][1]) * 3).tolist())] * 9
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [(i, np.floor(np.array(v) * 256)) for i, v in rows]
    best = sorted((-int(q @ x), i) for q in (whole[0][1], whole[-1][1]) for i, x in whole if i)[:5]
    got = topk.top_products(frame, F.col("vec_id") == 0, 5).orderBy("rank").collect()
    assert [(-r["score"], r["vec_id"]) for r in got] == best


@pytest.mark.parametrize("spread", [0.02, 10.0])
def test_trees_skip_what_cannot_be_among_the_best(monkeypatch, spread):
    """Clustered candidates are mostly skipped, scattered ones are searched all the same."""
    rng = np.random.default_rng(4)
    heads = rng.normal(size=(50, 24)) * 3
    points = np.floor((heads[rng.integers(0, 50, 6000)] + rng.normal(size=(6000, 24)) * spread) * 256).astype(np.int64)
    points[5000:5400] = points[0]
    ids, asked = rng.permutation(6000), np.arange(0, 6000, 3)
    compared, better = [], topk.better
    monkeypatch.setattr(topk, "better", lambda *a: compared.append(a[2].size) or better(*a))
    got = topk.largest(points[asked], ids[asked], points, ids, 5)
    assert len(list(topk.cover_tree(points.astype(float), topk.LEAF).leaves())) > 10
    scores = points[asked] @ points.T
    for i, own in zip(asked, scores):
        order = [j for j in np.lexsort((ids, -own))[:6] if j != i][:5]
        rows = got[got["query_id"] == ids[i]]
        assert rows["vec_id"].tolist() == ids[order].tolist() and rows["score"].tolist() == own[order].tolist()
    if spread < 1:
        assert sum(compared) < 0.5 * scores.size


@pytest.mark.parametrize("sizes", [[100] * 30, [1200] + [1] * 2400])
def test_dense_groups_keep_their_links(spark, monkeypatch, sizes):
    monkeypatch.setattr(vectorgraph, "SHARD_ROWS", 300 if len(sizes) > 30 else vectorgraph.SHARD_ROWS)
    monkeypatch.setattr(vectorgraph, "CROWD", 900 if len(sizes) > 30 else vectorgraph.CROWD)
    rng = np.random.default_rng(8)
    heads = np.repeat(rng.normal(size=(len(sizes), 32)), sizes, axis=0)
    units = heads + rng.normal(size=heads.shape) * 0.15
    frame = spark.createDataFrame([(i, v.tolist(), "clash", 0) for i, v in enumerate(units)], "vec_id long, embedding array<double>, node string, links int")
    got = vectorgraph.near_duplicate_vectors(frame).orderBy("vec_id").toPandas()
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    near = units @ units.T >= 0.9
    assert got["n_links"].sum() >= 0.99 * (near.sum() - len(near)) > 80_000
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    assert (got["component_id"] == np.repeat(first, sizes)).mean() > 0.99


def test_repeated_ids_each_count(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.01]), (1, [1.0, 0.0]), (2, [0.0, 1.0])]
    got = vectorgraph.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r["vec_id"], r["n_links"]) for r in got) == [(1, 2), (1, 2), (1, 2), (2, 0)]
