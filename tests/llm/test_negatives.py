"""Hard negatives against comparing all rows; the vectors are made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsflow.llm import negatives

SCHEMA = "vec_id long, embedding array<double>, label int, row string, block string, score int"


def brute_force(rows, is_anchor):
    usable = {(i, label, tuple(np.floor(np.array(v, float) * 256).astype(int))) for i, v, label in rows
              if i is not None and label is not None and v and None not in v and np.isfinite(v).all()}
    for i, label, x in usable:
        if is_anchor(i):
            others = sorted((-int(np.dot(x, y)), j, kind) for j, kind, y in usable if j != i)
            for score, j, _ in [o for o in others if o[2] == label][:5]:
                fit = [o for o in others if o[2] != label and 80 * -score <= 100 * -o[0] <= 100 * -score][:5]
                yield from ((i, j, n, other, -score, -s) for n, (s, other, _) in enumerate(fit, 1))


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(4)
    heads = rng.normal(size=(12, 8))
    near = np.round(heads[rng.integers(0, 12, 500)] + rng.normal(size=(500, 8)) * 0.1, 2)
    found = [(i, v.tolist(), int(rng.integers(0, 4))) for i, v in enumerate(near)]
    found += [(500 + i, near[0].tolist(), i % 3) for i in range(60)]
    return found + [found[20], found[21], (600, None, 1), (620, [None] * 8, 1), (640, near[3].tolist(), None), (None, near[3].tolist(), 1),
                    (660, [float("nan")] * 8, 1), (680, (-near[5]).tolist(), 77), (700, [0.0] * 8, 0), (720, [], 0)]


@pytest.mark.parametrize("block_rows, group_rows", [(4096, 2048), (50, 7)])
def test_matches_all_pairs(spark, rows, block_rows, group_rows, monkeypatch):
    monkeypatch.setattr(negatives, "CHUNK_BLOCKS", 5)
    frame = spark.createDataFrame([(*r, "clash", "clash", 1) for r in rows], SCHEMA)
    got = negatives.hard_negatives(frame, F.col("vec_id") % 20 == 0, block_rows=block_rows, group_rows=group_rows)
    expected = sorted(brute_force(rows, lambda i: i % 20 == 0))
    assert len(expected) > 300 and sorted(map(tuple, got.collect())) == expected


def test_without_rows_or_anchors(spark, rows):
    frame = spark.createDataFrame([(*r, "", "", 1) for r in rows], SCHEMA)
    assert negatives.hard_negatives(frame.where("false"), F.lit(True)).count() == 0
    assert negatives.hard_negatives(frame, F.lit(None).cast("boolean")).count() == 0


def test_bounds_skip_blocks_of_clustered_vectors(spark):
    rng = np.random.default_rng(6)
    pair = np.array([[1, 1], [1, -1]])
    heads = np.kron(np.kron(pair, pair), pair) * 2
    frame = spark.createDataFrame([(i, (heads[i % 8] + rng.normal(size=8) * 0.05).tolist()) for i in range(800)], "id long, embedding array<double>")
    rows = frame.select("id", F.lit(0).alias("label"), negatives.whole_vector("embedding").alias("vector"), F.lit(True).alias("asks"))
    blocks = negatives._stored_blocks(rows, 50)
    asking = blocks.where("id % 8 = 0").select(F.lit(0).cast("long").alias("group"), "vector", F.array(F.lit(1_500_000).cast("long")).alias("low"),
                                               F.array(F.lit(1 << 40)).alias("high"))
    needed = negatives.blocks_to_read(asking, negatives._zone_maps(blocks), 1, 16).count()
    assert 2 <= needed <= 4


def test_curve_visits_neighbours_in_turn():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = negatives.hilbert_keys(cells, 3)
    path = cells[sorted(range(len(keys)), key=keys.__getitem__)]
    assert len(set(keys)) == 512 and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
