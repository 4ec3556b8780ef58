"""Near-duplicate documents by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import looked_up, saved, table, text_groups
from obsflow.llm.components import connected_components

SEED = 42
#: Distinct fingerprints that may share a segment value before its rows are matched by whole balls instead.
CROWD = 64
LOW_HALF = 0xFFFFFFFF


def fingerprint(text: bytes, words_per_shingle: int) -> bytes:
    """The 64-bit SimHash of the ASCII-lower-cased word shingles, big-endian; zero without words."""
    words = text.lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    if len(words) <= words_per_shingle:
        return xxhash.xxh64_digest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:len(words) - words_per_shingle] + 1).tolist()]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, ends[words_per_shingle - 1:].tolist())])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(bits.sum(axis=0, dtype=np.int64) * 2 > len(bits)).tobytes()


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 words_per_shingle: int = 3) -> DataFrame:
    """(id, fingerprint as a signed long) of every row; a NULL text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, end, data, offsets in text_groups(batch, "text", 4 << 20):
                found += [fingerprint(data[offsets[i]:offsets[i + 1]], words_per_shingle) for i in range(end - first)]
            values = np.frombuffer(b"".join(found), ">i8").astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(values)], ["id", "fingerprint"])

    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        run, "id long, fingerprint long")


def _distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _ball(value: Column, first_bit: int, bits: int) -> Column:
    """``value`` and all values that differ from it in one of ``bits`` bits."""
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)) for b in range(first_bit, first_bit + bits)))
    return F.transform(flips, lambda f: value.bitwiseXOR(f))


def close_pairs(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``max_bits`` (1 or 2) of each other.

    ``prints`` holds one row (node, fingerprint) per distinct fingerprint. Each
    fingerprint is filed under its high and its low half. Two fingerprints at
    distance two or less either differ in at most one bit of the high half or
    agree in the low half, so a search looks up the one-bit ball of the high
    half and the exact low half, and checks full distances.

    Halves shared by more than ``CROWD`` fingerprints would give a number of
    pairs that grows with the square of the crowd. Whatever reaches such a
    half is matched over the whole fingerprint instead: two fingerprints are
    within two bits exactly if their one-bit balls share a value, and at most
    65 fingerprints can share one. Those sharing it are linked to the smallest.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    value = F.col("fingerprint")
    high, low = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(LOW_HALF))
    half = lambda k, v: F.struct(F.lit(k).alias("half"), v.alias("value"))
    entries = prints.select("node", "fingerprint", F.inline(F.array(half(0, high), half(1, low))))
    # Of two values that differ in one bit, the one without the bit finds the other.
    up = F.filter(_ball(high, 0, 32), lambda v: v >= high)
    probes = prints.select("node", "fingerprint", F.inline(F.concat(
        F.transform(up, lambda v: half(0, v)), F.array(half(1, low)))))
    crowded = saved(entries.groupBy("half", "value").count().where(F.col("count") > CROWD).select("half", "value"), "crowded")
    if not crowded.isEmpty():
        entries = entries.join(crowded, ["half", "value"], "left_anti")
    a, b = probes.alias("a"), entries.alias("b")
    pairs = a.join(b, (F.col("a.half") == F.col("b.half")) & (F.col("a.value") == F.col("b.value"))
                   & (F.col("a.node") != F.col("b.node"))
                   & (_distance("a.fingerprint", "b.fingerprint") <= max_bits)).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    if crowded.isEmpty():
        return pairs
    dense = probes.join(crowded, ["half", "value"], "left_semi").select("node", "fingerprint").distinct()
    points = dense.select("node", "fingerprint", F.explode(_ball(value, 0, 64)).alias("point"))
    if max_bits == 1:
        near = points.alias("a").join(dense.alias("b"), (F.col("point") == F.col("b.fingerprint")) & (F.col("a.node") != F.col("b.node")))
        return pairs.union(near.select("a.node", "b.node"))
    groups = points.groupBy("point").agg(F.collect_list("node").alias("nodes")).where(F.size("nodes") > 1)
    return pairs.union(groups.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b")).where("a <> b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    words_per_shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(id, fingerprint as hex, component_id) of every row.

    component_id is the smallest id reachable over fingerprints that differ in
    at most ``max_bits`` bits. Empty and NULL texts share the zero fingerprint
    and are linked like any others. Rows with a repeated id are kept; a NULL id
    gives a NULL id, and its text links only through other rows. An empty table
    gives an empty result. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, id_column, text_column, words_per_shingle), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("rows")).where("node is not null"), "distinct")
    groups = connected_components(close_pairs(distinct, max_bits), "a", "b")
    named = distinct.join(groups, "node", "left").select("fingerprint", "rows", F.coalesce("component", "node").alias("component_id"))
    return looked_up(prints, named, "fingerprint", prints.count()).select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word shingles, at most two differing bits."""
    return near_duplicates(table(spark, sf_dir, "documents"), words_per_shingle=3, max_bits=2)
