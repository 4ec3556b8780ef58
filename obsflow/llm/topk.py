"""Exact search for the largest inner products with two cover trees.

Queries and candidates are dealt to blocks, and every pair of blocks is one
group. In a group both sides are put in a cover tree. Each leaf of the query
tree visits the nodes of the candidate tree from the most promising on, and
skips a node if, by centres and covering radii, no candidate in it can reach
the worst of the best scores that the leaf's queries have so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import saved, table

BLOCK_ROWS = 8192
#: Candidates and queries of a node that isn't divided further, and children of one that is.
LEAF, GROUP, CHILDREN = 256, 32, 16
#: Candidates that a group of queries is compared with first; each further batch is twice as large.
BATCH = 512
#: Below all scores.
NONE = -(1 << 62)


@dataclass
class Node:
    """Rows within ``radius`` of the row ``centre``; a leaf has no children."""

    centre: int
    rows: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)

    def leaves(self) -> Iterator[Node]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


def cover_tree(points: np.ndarray, leaf: int, rows: np.ndarray | None = None, centre: int = 0) -> Node:
    """A node's children cover its rows, and their centres are further apart than any row is from its own.

    Centres are added, each the row furthest from those before, until the
    children have half the radius or there are ``CHILDREN`` of them.
    """
    rows = np.arange(len(points)) if rows is None else rows
    near = np.linalg.norm(points[rows] - points[centre], axis=1)
    node = Node(centre, rows, float(near.max(initial=0)))
    if len(rows) <= leaf or not node.radius:
        return node
    heads, owner = [centre], np.zeros(len(rows), np.int64)
    while near.max() > node.radius / 2 and len(heads) < CHILDREN:
        head = int(rows[near.argmax()])
        away = np.linalg.norm(points[rows] - points[head], axis=1)
        owner[away < near] = len(heads)
        near = np.minimum(near, away)
        heads.append(head)
    node.children = [cover_tree(points, leaf, rows[owner == i], head) for i, head in enumerate(heads)]
    return node


def better(best: np.ndarray, names: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best scores of each row and their ids, after more candidates; ties go to the smaller id."""
    k = best.shape[1]
    least = best[:, -1:]
    if len(ids) > k and least.min() == NONE:
        least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k:-k + 1 or None])
    who, at = np.nonzero((scores >= least) & (scores > NONE))
    row = np.concatenate([np.repeat(np.arange(len(best)), k), who])
    value = np.concatenate([best.ravel(), scores[who, at].astype(np.int64)])
    name = np.concatenate([names.ravel(), ids[at]])
    order = np.lexsort((name, -value, row))
    first = order[np.searchsorted(row[order], np.arange(len(best)))[:, None] + np.arange(k)]
    return value[first], name[first]


def largest(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> pd.DataFrame:
    """(query_id, vec_id, score) of the ``k`` largest inner products of each query, ties to the smaller id."""
    exact = float(np.abs(queries).max(initial=0)) * float(np.abs(points).max(initial=0)) * queries.shape[1] < 2**52
    own, other = queries.astype(float), points.astype(float)
    q, p = (own, other) if exact else (queries, points)
    norms = np.linalg.norm(own, axis=1), np.linalg.norm(other, axis=1)
    best, names = np.full((len(queries), k), NONE), np.zeros((len(queries), k), np.int64)
    root = cover_tree(other, LEAF)
    for group in cover_tree(own, GROUP).leaves():
        rows, size = group.rows, norms[0][group.centre]

        def limits(nodes: list[Node]) -> np.ndarray:
            """No query of the group has a larger product with a row of the node; with room for rounding."""
            centres, radii = [n.centre for n in nodes], np.array([n.radius for n in nodes])
            reach = size * radii + norms[1][centres] * group.radius + group.radius * radii
            return other[centres] @ own[group.centre] + reach * (1 + 1e-9) + 1e-9 * size * norms[1][centres]

        heap, turn, waiting = [(-float(limits([root])[0]), 0, root)], 0, []
        worst, batch, held = NONE, BATCH, 0
        while heap or waiting:
            limit, _, node = heapq.heappop(heap) if heap else (np.inf, 0, None)
            useful = -limit >= worst
            if useful and node.children:
                for bound, child in zip(limits(node.children), node.children):
                    turn += 1
                    heapq.heappush(heap, (-float(bound), turn, child))
                continue
            if useful:
                waiting.append(node.rows)
                held += len(node.rows)
            else:
                heap = []
            if waiting and (not heap or held >= batch):
                near, waiting, held = np.concatenate(waiting), [], 0
                scores = q[rows] @ p[near].T
                # However many rows have the query's id, they take no place among the best.
                scores[ids[near] == query_ids[rows][:, None]] = NONE
                best[rows], names[rows] = better(best[rows], names[rows], scores, ids[near])
                worst, batch = best[rows, -1].min(), 2 * batch
    who, at = np.nonzero(best > NONE)
    return pd.DataFrame({"query_id": query_ids[who], "vec_id": names[who, at], "score": best[who, at]})


def _whole(vector: str) -> Column:
    """256 times each component, rounded down; NULL if one is missing or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` other rows with the largest inner product for each query.

    Components count as 256 times their value, rounded down. Rows whose vector
    is NULL or holds a missing or non-finite component take no part. Fewer rows
    than ``k`` give all. Rows that repeat a query's id count as the query's own.
    """
    rows = saved(vectors.select(F.col(id_column).cast("long").alias("id"), _whole(vector_column).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
                 .where("vector is not null and id is not null"), "whole_vectors")
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, groups = 1 + count // block_rows, 1 + asking // block_rows
    number = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").dropDuplicates(["id", "vector"]).select("id", "vector", number(groups, 1).alias("group")).withColumn("block", each(blocks))
    points = rows.select("id", "vector", number(blocks, 2).alias("block")).withColumn("group", each(groups))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return largest(np.stack(left["vector"]), left["id"].to_numpy(), np.stack(right["vector"]), right["id"].to_numpy(), k)

    found = queries.groupBy("block", "group").cogroup(points.groupBy("block", "group")).applyInPandas(run, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five largest inner products for every fiftieth embedding."""
    return top_products(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)
