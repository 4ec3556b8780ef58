"""Hard negatives: rows of another label that score almost like an anchor's own kind.

All rows are stored in blocks along a Hilbert curve through the space of the
vectors, each with the least and greatest value of every dimension. From these
zone maps interval arithmetic bounds the scores an anchor can reach in a block,
and an anchor reads only blocks whose bounds meet one of its score windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from obsflow.llm.common import saved
from obsflow.llm.whitening import matrix, whole_vector
from obsflow.operators.positions import with_positions

#: Rows of a block, anchors that share a list of blocks, and blocks whose zone maps are looked at together.
BLOCK_ROWS, GROUP_ROWS, CHUNK_BLOCKS = 4096, 2048, 4096
CURVE_BITS = 4
FOUND = "row long, window int, id long, score long"
ANY_SCORE = 1 << 62


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers, exact as long as the results fit 64 bits."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64)
    return a @ b


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Places along a Hilbert curve of points in a grid with ``2**bits`` cells a side; keys sort as bytes.

    Works on whole columns: each bit undoes the turns and mirrorings of its
    sub-cubes, then the bits of all dimensions are interleaved in Gray-code order.
    """
    x = [column.copy() for column in cells.astype(np.int64).T]
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for i in range(len(x)):
            mirrored = (x[i] >> level & 1).astype(bool)
            swapped = np.where(mirrored, 0, (x[0] ^ x[i]) & below)
            x[0] ^= np.where(mirrored, below, swapped)
            x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    parity = np.zeros_like(x[-1])
    for level in range(bits - 1, 0, -1):
        parity ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    planes = [(column ^ parity) >> level & 1 for level in range(bits - 1, -1, -1) for column in x]
    return [row.tobytes() for row in np.packbits(np.stack(planes, axis=1).astype(np.uint8), axis=1)]


def score_range(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each row of ``x`` with vectors inside each box (``low``, ``high``: a box a row)."""
    up, down = np.maximum(x, 0), np.minimum(x, 0)
    return products(up, low.T) + products(down, high.T), products(up, high.T) + products(down, low.T)


def _meets(anchors: pd.DataFrame, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether any score window of each anchor overlaps what it can score in each box."""
    least, most = score_range(np.stack(anchors["vector"]), low, high)
    met = np.zeros(least.shape, bool)
    for floor, top in zip(np.stack(anchors["low"]).T, np.stack(anchors["high"]).T):
        met |= (floor <= top)[:, None] & (floor[:, None] <= most) & (top[:, None] >= least)
    return met


def first_in_block(anchors: pd.DataFrame, rows: pd.DataFrame, same_label: bool, k: int) -> pd.DataFrame:
    """The ``k`` rows with the highest scores in each window of each anchor, ties to the smaller id."""
    parts = [pd.DataFrame({"row": [], "window": [], "id": [], "score": []})]
    if len(anchors) and len(rows):
        rows = rows.sort_values("id")
        points = np.stack(rows["vector"])
        anchors = anchors[_meets(anchors, points.min(axis=0)[None], points.max(axis=0)[None])[:, 0]]
        ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
        for start in range(0, len(anchors), 256):
            part = anchors.iloc[start:start + 256]
            scores = products(np.stack(part["vector"]), points.T)
            fits = ((part["label"].to_numpy()[:, None] == labels) == same_label) & (part["id"].to_numpy()[:, None] != ids)
            for window, (low, high) in enumerate(zip(np.stack(part["low"]).T, np.stack(part["high"]).T)):
                inside = fits & (scores >= low[:, None]) & (scores <= high[:, None])
                ranked = np.where(inside, scores, -ANY_SCORE)
                least = np.partition(ranked, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(part), -ANY_SCORE)
                who, at = np.nonzero(inside & (ranked >= least[:, None]))
                order = np.lexsort((at, -scores[who, at], who))
                who, at = who[order], at[order]
                first = np.arange(len(who)) - np.searchsorted(who, who) < k
                who, at = who[first], at[first]
                parts.append(pd.DataFrame({"row": part["row"].to_numpy()[who], "window": window, "id": ids[at], "score": scores[who, at]}))
    return pd.concat(parts)


def _stored_blocks(rows: DataFrame, block_rows: int) -> DataFrame:
    """The rows with their place on the curve (``row``) and ``block``, stored in that order."""
    largest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(batch.schema.get_field_index("vector"))
            x = matrix(vectors, len(vectors[0]) if len(vectors) else 0)
            cells = ((x / (2 * largest + 1) + 0.5) * (1 << CURVE_BITS)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hilbert_keys(cells, CURVE_BITS) if x.size else [b""] * len(vectors), pa.binary())],
                                             [*batch.schema.names, "place"])

    placed = rows.mapInArrow(run, StructType([*rows.schema.fields, StructField("place", BinaryType())]))
    numbered, _ = with_positions(placed, [F.col(c) for c in ("place", "id", "label")], "row")
    return saved(numbered.drop("place").withColumn("block", F.floor((F.col("row") - 1) / block_rows)), "blocks")


def _zone_maps(blocks: DataFrame) -> DataFrame:
    """(block, low, high): least and greatest value of each dimension; a block read in pieces has a row for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, vectors = batch.column(0).to_numpy(), batch.column(1)
            x = matrix(vectors, len(vectors[0]) if len(vectors) else 0)
            starts = np.flatnonzero(np.diff(number, prepend=-1))
            low, high = (f.reduceat(x, starts).tolist() if len(starts) else [] for f in (np.minimum, np.maximum))
            yield pa.RecordBatch.from_arrays([pa.array(number[starts]), pa.array(low, pa.list_(pa.int64())), pa.array(high, pa.list_(pa.int64()))],
                                             ["block", "low", "high"])

    return saved(blocks.select("block", "vector").mapInArrow(run, "block long, low array<long>, high array<long>"), "zones")


def blocks_to_read(anchors: DataFrame, zones: DataFrame, groups: int, blocks: int) -> DataFrame:
    """(group, block) for every block that the windows of some anchor in the group may need."""
    def run(asking: pd.DataFrame, boxes: pd.DataFrame) -> pd.DataFrame:
        if asking.empty or boxes.empty:
            return pd.DataFrame({"group": [], "block": []})
        met = _meets(asking, np.stack(boxes["low"]), np.stack(boxes["high"])).any(axis=0)
        return pd.DataFrame({"group": asking["group"].iloc[0], "block": boxes["block"][met].unique()})

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    chunks = 1 + blocks // CHUNK_BLOCKS
    asking = anchors.select("group", "vector", "low", "high").withColumn("chunk", each(chunks)).groupBy("group", "chunk")
    boxes = (zones.withColumn("chunk", F.floor(F.col("block") / CHUNK_BLOCKS)).withColumn("group", each(groups))
             .groupBy("group", "chunk"))
    return asking.cogroup(boxes).applyInPandas(run, "group long, block long").distinct()


def first_in_windows(anchors: DataFrame, blocks: DataFrame, zones: DataFrame, sizes: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """(row, window, rank, id, score): the ``k`` best rows in each score window of each anchor.

    An anchor first searches the block it lies in. The scores found there raise
    the lower ends of its windows, which leaves fewer other blocks to read.
    """
    best = Window.partitionBy("row", "window").orderBy(F.desc("score"), "id")
    ranked = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    at_home = anchors.groupBy("home").cogroup(blocks.groupBy("block")).applyInPandas(
        lambda asking, rows: first_in_block(asking, rows, same_label, k), FOUND)
    at_home = saved(at_home, "found_at_home")
    full = at_home.where(F.lit(True)).groupBy("row", "window").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("least")).where(F.col("n") >= k)
    raised = full.groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("window", "least"))).alias("reached"))
    asking = saved(anchors.join(raised, "row", "left").withColumn("low", F.transform("low", lambda x, i: F.greatest(
        x, F.coalesce(F.try_element_at("reached", i), x)))).drop("reached"), "asking")
    pairs = saved(blocks_to_read(asking, zones, *sizes), "blocks_to_read")

    def elsewhere(asking: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        away = asking[asking["home"] != rows["block"].iloc[0]] if len(rows) else asking
        return first_in_block(away, rows, same_label, k)

    found = (asking.join(pairs, "group").groupBy("group", "block")
             .cogroup(blocks.join(pairs, "block").groupBy("group", "block")).applyInPandas(elsewhere, FOUND))
    return saved(ranked(at_home.unionByName(found)), "found")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80,
                   id_column: str = "vec_id", label_column: str = "label", vector_column: str = "embedding",
                   block_rows: int = BLOCK_ROWS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Scores are inner products with the anchor, of components that count as 256
    times their value, rounded down; higher ones come first, ties go to the
    smaller id. An anchor's positives are its first ``positives`` other rows of
    the same label. For each of them the first ``negatives`` rows of other
    labels are returned that score no more than it, and at least
    ``least_percent`` percent of it; a positive with a negative score has none.

    Rows without id or label, or whose vector is NULL, empty or holds a missing
    or non-finite component, take no part, nor do those of another length than
    the most frequent one (ties: the longest). Rows equal in id, label and
    vector count once, and rows with an anchor's id are never its partners.
    Other columns are ignored; an empty table gives an empty one.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"), whole_vector(vector_column).alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks")).where("id is not null and label is not null and size(vector) > 0")
    rows = saved(rows.groupBy("id", "label", "vector").agg(F.max("asks").alias("asks")), "whole_vectors")
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    blocks = _stored_blocks(rows.where(F.size("vector") == (width["width"] if width else 0)), block_rows)
    zones = _zone_maps(blocks)
    anchors, asking = with_positions(blocks.where("asks"), [F.col("row")], "number")
    count = blocks.agg(F.max("block")).first()[0] or 0
    sizes = 1 + asking // group_rows, int(count) + 1
    anchors = anchors.select("row", "id", "label", "vector", F.col("block").alias("home"), F.floor((F.col("number") - 1) / group_rows).alias("group"))

    window = lambda low, high: {"low": low, "high": high}
    everything = anchors.withColumns(window(F.array(F.lit(-ANY_SCORE)), F.array(F.lit(ANY_SCORE))))
    like = first_in_windows(everything, blocks, zones, sizes, True, positives).select("row", "rank", "id", "score")
    # The least whole number that is not below the given share of the score.
    share = F.col("score") * least_percent
    floor = ((share + F.pmod(-share, F.lit(100))) / 100).cast("long")
    by_rank = F.array_sort(F.collect_list(F.struct("rank", floor.alias("low"), F.col("score").alias("high"))))
    # Anchors with fewer positives get empty windows for the others.
    padded = lambda field, empty: F.slice(F.concat(F.col(f"windows.{field}"), F.array_repeat(F.lit(empty).cast("long"), positives)), 1, positives)
    bounded = anchors.join(like.groupBy("row").agg(by_rank.alias("windows")), "row").withColumns(window(padded("low", 1), padded("high", 0))).drop("windows")
    unlike = first_in_windows(bounded, blocks, zones, sizes, False, negatives)
    found = unlike.select("row", (F.col("window") + 1).alias("place"), F.col("rank").alias("nth"), F.col("id").alias("negative_id"),
                          F.col("score").alias("negative_score"))
    positive = like.select("row", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return (found.join(positive, ["row", "place"]).join(anchors.select("row", F.col("id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", F.col("nth").alias("rank"), "negative_id", "positive_score", "negative_score"))
