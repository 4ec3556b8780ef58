"""Near-duplicate vectors found by searching a robust-pruned neighbour graph.

Vectors go to the shards of their nearest cluster centres, so that shards
overlap. Each shard links its vectors to a pruned choice of neighbours; the
lists of a vector from all its shards are united. Every vector then searches
its shards from the medoid of each connected part. A group of very many
near-copies has a shard of its own, in which nearly all pairs are links; there
the vectors are compared in blocks instead. A sample compared with all rows
tells the recall; if that falls short, everything is repeated with more overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import saved, table
from obsflow.llm.components import connected_components

SHARD_ROWS = 1500
#: Shards with more rows than this are compared in blocks of SHARD_ROWS.
CROWD = 4 * SHARD_ROWS
#: Vectors sampled to place the cluster centres, and centres at most; shards grow beyond that.
FIT_ROWS, MAX_CENTRES = 20_000, 4096
#: Candidates and neighbours per vector, and how much nearer a neighbour must be to a third vector to stand for it.
CANDIDATES, NEIGHBOURS, NEAREST, ALPHA = 48, 24, 8, 1.2
#: A search follows vectors this far below the threshold, and always its BEAM best.
SLACK, BEAM = 0.15, 24
AUDIT_ROWS, RECALL = 200, 0.99
LINKS = "node long, links long, name long, root long"


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no missing or non-finite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(column: pa.Array | pd.Series) -> np.ndarray:
    values = np.stack(column.to_numpy(zero_copy_only=False) if isinstance(column, pa.Array) else column.to_numpy()).astype(float)
    values /= np.abs(values).max(axis=1, keepdims=True)
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def centres(units: np.ndarray, count: int, threshold: float, rounds: int = 5) -> np.ndarray:
    """Cluster centres on the sphere, begun at evenly spread rows; of those closer than ``threshold`` one stays."""
    found = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(rounds):
        near = (units @ found.T).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, units)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(size > 0, sums / np.maximum(size, 1e-12), found)
    kept = np.ones(len(found), bool)
    for i in range(len(found)):
        if kept[i]:
            kept[i + 1:] &= found[i + 1:] @ found[i] < threshold
    return found[kept]


def prune(units: np.ndarray) -> np.ndarray:
    """Neighbours of each row, -1 where there are fewer: the nearest ones, then those that no kept one stands for."""
    rows, many = len(units), min(CANDIDATES, len(units) - 1)
    out = np.full((rows, NEIGHBOURS), -1, np.int64)
    if not many:
        return out
    for first in range(0, rows, 256):
        own = np.arange(first, min(first + 256, rows))
        near = units[own] @ units.T
        near[np.arange(len(own)), own] = -np.inf
        found = np.argpartition(-near, many - 1, axis=1)[:, :many]
        score = np.take_along_axis(near, found, 1)
        order = np.argsort(-score, axis=1)
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        far = np.sqrt(np.maximum(0, 2 - 2 * score))
        between = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("bcd,bed->bce", units[found], units[found])))
        open_ = np.ones(found.shape, bool)
        each = np.arange(len(own))
        for place in range(NEIGHBOURS):
            at = np.minimum(place, many - 1) if place < NEAREST else open_.argmax(axis=1)
            at = np.broadcast_to(at, len(own))
            going = open_[each, at] if place >= NEAREST else np.full(len(own), place < many)
            out[own[going], place] = found[each, at][going]
            open_[each, at] = False
            if place >= NEAREST:
                open_ &= ~(ALPHA * between[each, at] <= far)
    return out


def search(units: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, threshold: float) -> np.ndarray:
    """Cosines of ``queries`` (row numbers) with the rows that the search meets, -2 for all others."""
    found = np.full((len(queries), len(units)), -2.0)
    done = np.zeros(found.shape, bool)
    who, node = np.repeat(np.arange(len(queries)), len(starts)), np.tile(starts, len(queries))
    while len(who):
        found[who, node] = np.einsum("ij,ij->i", units[queries[who]], units[node])
        worst = np.partition(found, -min(BEAM, len(units)), axis=1)[:, -min(BEAM, len(units))]
        going = (found > -2) & ~done & (found >= np.minimum(worst, threshold - SLACK)[:, None])
        who, node = np.nonzero(going)
        done |= going
        ahead = graph[node]
        pairs = (who[:, None] * len(units) + ahead)[ahead >= 0]
        pairs = np.unique(pairs)
        who, node = pairs // len(units), pairs % len(units)
        fresh = found[who, node] == -2
        who, node = who[fresh], node[fresh]
    return found


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    graph, nodes = prune(_units(rows["vector"])), rows["node"].to_numpy()
    return pd.DataFrame({"node": nodes, "near": [nodes[g[g >= 0]] for g in graph]})


def _medoids(units: np.ndarray, graph: np.ndarray) -> np.ndarray:
    """The most central row of each connected part of the graph."""
    root = np.arange(len(units))
    a, b = np.nonzero(graph >= 0)
    _join(root, a, graph[a, b])
    _, part = np.unique(root, return_inverse=True)
    sums = np.zeros((part.max() + 1, units.shape[1]))
    np.add.at(sums, part, units)
    order = np.lexsort((-np.einsum("ij,ij->i", units, sums[part]), part))
    return order[np.searchsorted(part[order], np.arange(len(sums)))]


def _first_common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest shard that is in both of two lists, a pair of lists to a row; -1 fills up short ones."""
    none = np.iinfo(np.int32).max
    return np.where((a[:, :, None] == b[:, None, :]).any(axis=2) & (a >= 0), a, none).min(axis=1, initial=none)


def _compare_blocks(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links between the vectors of two blocks of a shard, or within one, by comparing all of them."""
        units, nodes, copies, shards = _units(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy(), np.stack(rows["shards"])
        shard, block, first, second = (rows[c].to_numpy() for c in ("shard", "block", "first", "second"))
        left, right = np.flatnonzero(block == first[0]), np.flatnonzero(block == second[0])
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for start in range(0, len(left), 256):
            part = left[start:start + 256]
            who, node = np.nonzero(units[part] @ units[right].T >= threshold)
            who, node = part[who], right[node]
            who, node = who[who != node], node[who != node]
            here = _first_common(shards[who], shards[node]) == shard[0]
            np.add.at(links, who, np.where(here, copies[node], 0))
            if first[0] != second[0]:
                np.add.at(links, node, np.where(here, copies[who], 0))
            _join(root, who, node)
        names = rows["name"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": links, "name": names, "root": names[_settled(root)]})

    return run


def _search_shard(threshold: float):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        """Links of the vectors of one shard; a link that several shards share counts in the first of them."""
        rows = rows.sort_values("node", ignore_index=True)
        units, nodes, copies = _units(rows["vector"]), rows["node"].to_numpy(), rows["copies"].to_numpy()
        shard, shards = int(rows["shard"].iloc[0]), np.stack(rows["shards"])
        own = [np.unique(np.concatenate([x, [-1]])) for x in rows["near"]]
        places = [np.searchsorted(nodes, x) for x in own]
        graph = np.full((len(rows), max(map(len, own))), -1)
        for i, (x, at) in enumerate(zip(own, places)):
            inside = at[(at < len(nodes)) & (nodes[np.minimum(at, len(nodes) - 1)] == x)]
            graph[i, :len(inside)] = inside
        # Neighbours see each other, so that a search can go both ways.
        a, b = np.nonzero(graph >= 0)
        back = pd.Series(a).groupby(graph[a, b]).apply(lambda x: x.to_numpy()[:2 * NEIGHBOURS])
        widest = max(map(len, back), default=0)
        reverse = np.full((len(rows), widest), -1)
        for i, x in back.items():
            reverse[i, :len(x)] = x
        graph = np.hstack([graph, reverse])
        starts = _medoids(units, graph)
        links, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for first in range(0, len(rows), 256):
            queries = np.arange(first, min(first + 256, len(rows)))
            who, node = np.nonzero(search(units, graph, starts, queries, threshold) >= threshold)
            who = queries[who]
            who, node = who[who != node], node[who != node]
            np.add.at(links, who, np.where(_first_common(shards[who], shards[node]) == shard, copies[node], 0))
            _join(root, who, node)
        names = rows["name"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": links, "name": names, "root": names[_settled(root)]})

    return run


def _settled(root: np.ndarray) -> np.ndarray:
    while (root[root] != root).any():
        root[:] = root[root]
    return root


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked rows the same, smallest root."""
    while True:
        _settled(root)
        x, y = root[a], root[b]
        if (x == y).all():
            return
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))


def _links(distinct: DataFrame, sample: np.ndarray, rows: int, overlap: int, threshold: float, crowd: int) -> DataFrame:
    places = centres(sample, min(MAX_CENTRES, len(sample), 1 + rows // SHARD_ROWS), threshold)
    overlap = min(overlap, len(places))
    # The nearest centre of a linked vector is at most this much further away than the own one.
    reach = 2 * np.arccos(threshold)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                near = _units(batch.column("vector")) @ places.T
                shards = np.argpartition(-near, overlap - 1, axis=1)[:, :overlap].astype(np.int32)
                angle = np.arccos(np.clip(np.take_along_axis(near, shards, 1), -1, 1))
                shards[angle > angle.min(axis=1, keepdims=True) + reach] = -1
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(shards), pa.list_(pa.int32()))], [*batch.schema.names, "shards"])

    schema = distinct.schema.simpleString()[7:-1]
    members = saved(distinct.mapInArrow(assign, f"{schema},shards:array<int>"), "members")
    dealt = members.withColumn("shard", F.explode("shards")).where("shard >= 0")
    # One row per centre at most.
    crowded = F.broadcast(saved(dealt.groupBy("shard").count().where(F.col("count") > crowd), "crowded_shards"))
    lists = dealt.join(crowded, "shard", "left_anti").select("shard", "node", "vector").groupBy("shard").applyInPandas(_build, "node long, near array<long>")
    graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    searched = members.join(graph, "node").withColumn("shard", F.explode("shards")).where("shard >= 0").join(crowded, "shard", "left_anti")
    found = searched.groupBy("shard").applyInPandas(_search_shard(threshold), LINKS)

    blocks = F.ceil(F.col("count") / SHARD_ROWS)
    paired = (dealt.join(crowded, "shard").withColumn("block", F.pmod(F.xxhash64("node"), blocks)).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    compared = paired.groupBy("shard", "first", "second").applyInPandas(_compare_blocks(threshold), LINKS)
    return saved(found.unionByName(compared), "vector_links")


def _recall(distinct: DataFrame, links: DataFrame, threshold: float) -> float:
    """Share of the links of some vectors, found by comparing them with all, that the search found too.

    Half of them are vectors known to have links, since others may tell nothing.
    """
    some = lambda rows: rows.select("node", "vector").orderBy(F.xxhash64("node")).limit(AUDIT_ROWS)
    linked = distinct.join(links.where("links > 0").select("node").distinct(), "node", "left_semi")
    asked = some(distinct).union(some(linked)).dropDuplicates(["node"]).toPandas()
    units, nodes = _units(asked["vector"]), asked["node"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(nodes), np.int64)
        for batch in batches:
            if batch.num_rows:
                near = (_units(batch.column("vector")) @ units.T >= threshold) & (batch.column("node").to_numpy()[:, None] != nodes)
                total += batch.column("copies").to_numpy() @ near
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(total)], ["node", "all"])

    every = distinct.mapInArrow(count, "node long, all long").groupBy("node").agg(F.sum("all").alias("all"))
    found = links.groupBy("node").agg(F.sum("links").alias("found"))
    total, got = every.join(found, "node").agg(F.sum("all"), F.sum("found")).first()
    return got / total if total else 1.0


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           threshold: float = 0.9, overlap: int = 3) -> DataFrame:
    """(id, n_links, component_id, kept) of every row.

    Two rows are linked if the cosine of their vectors is ``threshold`` or
    more; every link is computed in double precision before it counts.
    Vectors that are NULL, zero or hold a missing or non-finite component have
    no links. All vectors must have the same length. Equal vectors are searched
    once and linked to each other. Rows with a repeated id each count as a link,
    and belong to one component.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.withColumn("vector", F.when(usable("vector"), F.col("vector")))
    distinct = rows.where("vector is not null and id is not null").groupBy("vector").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("copies"))
    distinct = saved(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    count = distinct.count()
    if not count:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    every = max(1, count // FIT_ROWS)
    sample = _units(distinct.where(F.pmod(F.xxhash64("node"), F.lit(every)) == 0).select("vector").limit(2 * FIT_ROWS).toPandas()["vector"]) if every > 1 else _units(distinct.select("vector").toPandas()["vector"])
    crowd = CROWD
    while True:
        links = _links(distinct, sample, count, overlap, threshold, crowd)
        if _recall(distinct, links, threshold) >= RECALL:
            break
        # More overlap, and no more trust in the graph: in the end this compares all vectors.
        overlap, crowd = 2 * overlap, 0
    groups = connected_components(links.select("name", "root"), "name", "root").withColumnRenamed("node", "name")
    totals = links.groupBy("node").agg(F.sum("links").alias("links"))
    named = distinct.join(totals, "node", "left").join(groups, "name", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "name").alias("component_id"))
    found = rows.join(named, "vector", "left")
    component = F.coalesce("component_id", "id")
    return found.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return near_duplicate_vectors(table(spark, sf_dir, "embeddings"), threshold=0.9)
