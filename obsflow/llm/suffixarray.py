"""Removal of long byte strings that occur more than once, by sharded suffix arrays.

1. Every start of a ``length``-byte string is filed under the smallest hash of
   the ``GRAM``-byte substrings of its string. Equal strings have equal smallest
   hashes, so stretches under a hash seen once hold no repeat.
2. Stretches under a repeated hash whose surroundings are all identical repeat
   as a whole. The others go, once per distinct text, to shards by hash.
3. Each shard sorts its suffixes and compares neighbours in the suffix array.
   A hash with too much text for a shard is spread over several, whose sorted
   strings are then merged by binary search.
4. Repeated starts return to their documents, where the bytes they cover go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import saved, table, text_groups

GRAM = 128
BLOCK = 1 << 18
#: Bytes of text in a shard, about.
SHARD_BYTES = 2 << 20
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def _gram_hashes(raw: np.ndarray, gram: int) -> np.ndarray:
    """A hash of the ``gram`` bytes (a power of two, eight at least) from each position."""
    words = np.ndarray((len(raw) - 7,), "<u8", raw.tobytes(), strides=(1,)).copy()
    words *= MIX[0]
    words ^= words >> np.uint64(32)
    size = 8
    while size < gram:
        words = words[:-size] * MIX[1] + words[size:]
        words ^= words >> np.uint64(29)
        size *= 2
    words *= MIX[2]
    return words ^ (words >> np.uint64(31))


def stretches(raw: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """(text, first start, number of starts, hash, whether it occurs again inside) of the stretches
    of consecutive texts; starts count from the beginning of ``raw``.
    """
    found = []
    gram = min(GRAM, 1 << (length.bit_length() - 1))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for first in range(0, len(raw) - length + 1, BLOCK):
        hashes = _gram_hashes(raw[first:first + BLOCK + length - 1], gram)
        low = np.uint64((1 << 20) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        width, size = length - gram + 1, 1
        while size * 2 <= width:
            least, size = np.minimum(least[:-size], least[size:]), size * 2
        if size < width:
            least = np.minimum(least[:size - width], least[width - size:])
        at = (least & low).astype(np.int64)
        own, owner = hashes[at], text[first:first + len(at)]
        inside = np.arange(first, first + len(at)) + length <= offsets[owner + 1]
        begins = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1])]))
        ends = np.append(begins[1:], len(own))
        begins, ends = begins[inside[begins]], ends[inside[begins]]
        found.append((owner[begins], begins + first, ends - begins, own[begins], at[begins] != at[ends - 1]))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, k) for k in (int, int, int, np.uint64, bool))


def _index(docs: DataFrame, length: int) -> DataFrame:
    """The stretches of every text; ``piece`` is a hash of all bytes that a stretch's strings cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_groups(batch, "text", 1 << 20):
                texts, starts, sizes, grams, again = stretches(np.frombuffer(data, np.uint8), offsets, length)
                ends = (starts + sizes + length - 1).tolist()
                pieces = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts.tolist(), ends)]
                same = [batch.column(c).slice(row, end - row).take(pa.array(texts)) for c in ("id", "check")]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array((starts - offsets[texts]).astype(np.int32)), pa.array(sizes.astype(np.int32)), pa.array(grams.view(np.int64)),
                     pa.array(np.array(pieces, np.uint64).view(np.int64)), pa.array(again)],
                    ["id", "check", "start", "size", "gram", "piece", "again"])

    return docs.mapInArrow(run, "id long, check long, start int, size int, gram long, piece long, again boolean")


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``text`` sorted by their first ``depth`` bytes, by Larsson-Sadakane refinement,
    and for each whether it is still tied with the one before.

    Suffixes are sorted by eight bytes; then each round doubles the depth by
    sorting only the groups that are still tied, with the ranks of the
    positions further on as keys.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    words = np.ndarray((len(text),), ">u8", padded.tobytes(), strides=(1,)).astype(np.uint64)
    order = np.argsort(words)
    tied = words[order][1:] == words[order][:-1]
    size = 8
    rank = np.zeros(len(text) + depth, np.int64)
    slots = np.arange(len(text))
    while True:
        heads = np.concatenate([[True], ~tied])
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(heads, np.arange(len(slots)), 0))] + 1
        group = np.concatenate([~heads[1:], [False]]) | ~heads
        slots = slots[group]
        if size >= depth or not len(slots):
            sorted_rank = rank[order]
            return order, np.concatenate([[False], sorted_rank[1:] == sorted_rank[:-1]])
        ahead = min(size, depth - size)
        here = order[slots]
        keys = rank[here] << 32 | rank[here + ahead]
        new = np.argsort(keys)
        order[slots], keys = here[new], keys[new]
        tied = keys[1:] == keys[:-1]
        size += ahead


#: Pairs that are compared one after another, each in long steps.
FEW = 32


def _match(text: np.ndarray, a: int, b: int) -> int:
    """Length of the common prefix of two positions."""
    done, step = 0, 256
    while (size := min(step, len(text) - max(a, b) - done)) > 0:
        differ = text[a + done:a + done + size] != text[b + done:b + done + size]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + size, step * 2
    return done


def common_prefixes(text: np.ndarray, order: np.ndarray, wanted: np.ndarray, enough: int) -> np.ndarray:
    """Length of the common prefix of positions and the one sorted before them, by Kasai's rule; zero unless ``wanted``.
    A longer one may be given as any length from ``enough`` on.

    If a position's neighbour in ``order`` is one further than that of the
    position before it, their common prefix is one byte shorter. So only the
    first pair of each such row is compared, and the pair after a difference.
    """
    place = np.arange(len(text))
    before = np.full(len(text), -1)
    slots = np.flatnonzero(wanted)
    before[order[slots]] = order[slots - 1]
    heads = np.concatenate([[True], (before[1:] != before[:-1] + 1) | (before[:-1] < 0)])
    words = np.ndarray((len(text),), "<u8", np.concatenate([text, np.zeros(8, np.uint8)]).tobytes(), strides=(1,))
    shared = np.zeros(len(text), np.int64)
    fresh = np.flatnonzero(heads & (before >= 0))
    left, most = shared, np.zeros(len(text), np.int64)
    while len(fresh):
        going, firsts = fresh, np.flatnonzero(heads)
        most[firsts] = np.diff(np.append(firsts, len(text))) + enough
        while len(going) > FEW:
            a, b = going + shared[going], before[going] + shared[going]
            inside = np.maximum(a, b) < len(text)
            going, a, b = going[inside], a[inside], b[inside]
            differ = words[a] ^ words[b]
            lowest = differ & (~differ + np.uint64(1))
            shared[going] += np.where(differ == 0, 8, np.log2(np.maximum(lowest, np.uint64(1)).astype(float)).astype(np.int64) // 8)
            going = going[(differ == 0) & (shared[going] < most[going])]
        for at in going.tolist():
            shared[at] += _match(text, at + int(shared[at]), int(before[at] + shared[at]))
        head = np.maximum.accumulate(np.where(heads, place, 0))
        left = shared[head] - (place - head)
        fresh = np.flatnonzero((left == -1) & (before >= 0))
        heads[fresh] = True
    return np.where(before >= 0, np.minimum(np.maximum(left, 0), len(text) - np.maximum(place, before)), 0)


def repeated_positions(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Those of the allowed ``starts`` whose ``length`` bytes also begin at another allowed start."""
    order, tied = suffix_order(text, length)
    group = np.cumsum(common_prefixes(text, order, tied, length)[order] < length)
    allowed = starts[order]
    times = np.bincount(group[allowed], minlength=group[-1] + 1 if len(group) else 0)
    return np.sort(order[allowed & (times[group] > 1)])


FOUND = "gram long, piece long, first int, last int, part int, strings binary"
STRING = np.dtype([("digest", "<u8"), ("piece", "<i8"), ("at", "<i4")])


def _runs(gram: np.ndarray, piece: np.ndarray, at: np.ndarray) -> pd.DataFrame:
    """Runs of consecutive places ``at`` in the same piece; rows come ordered by piece and place."""
    cuts = np.flatnonzero((np.diff(at) != 1) | (np.diff(piece) != 0) | (np.diff(gram) != 0))
    first, last = np.concatenate([[0], cuts + 1]), np.append(cuts, len(at) - 1)
    return pd.DataFrame({"gram": gram[first], "piece": piece[first], "first": at[first], "last": at[last], "part": None, "strings": None})


def _search(rows: pd.DataFrame, length: int) -> pd.DataFrame:
    """Runs of repeated starts in the texts of a shard; for texts spread over shards also their sorted strings."""
    rows = rows.drop_duplicates(["gram", "piece"]).reset_index(drop=True)
    gram, piece = rows["gram"].to_numpy(), rows["piece"].to_numpy()
    sizes = rows["text"].map(len).to_numpy()
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(rows)), sizes)
    place = np.arange(ends[-1])
    at = repeated_positions(np.frombuffer(b"".join(rows["text"]), np.uint8), place + length <= ends[owner], length)
    out = []
    if len(at):
        own = owner[at]
        out.append(_runs(gram[own], piece[own], at - (ends - sizes)[own]))
    for key, spread in rows[rows["parts"] > 1].groupby("gram"):
        strings = np.array([(xxhash.xxh3_64_intdigest(text[i:i + length]), own, i) for own, text in zip(spread["piece"], spread["text"])
                            for i in range(len(text) - length + 1)], STRING)
        strings.sort(order="digest")
        parts = int(spread["parts"].iloc[0])
        bounds = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
        cuts = np.searchsorted(strings["digest"], bounds)
        out.append(pd.DataFrame({"gram": key, "piece": 0, "first": 0, "last": 0, "part": range(parts),
                                 "strings": [x.tobytes() for x in np.split(strings, cuts)]}))
    return pd.concat(out) if out else pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})


def _merge(rows: pd.DataFrame) -> pd.DataFrame:
    """Runs of starts whose strings occur more than once in one range of several shards."""
    strings = np.concatenate([np.frombuffer(x, STRING) for x in rows["strings"]])
    merged = np.sort(strings["digest"])
    times = np.searchsorted(merged, strings["digest"], "right") - np.searchsorted(merged, strings["digest"])
    again = np.sort(strings[times > 1], order=["piece", "at"])
    if not len(again):
        return pd.DataFrame({c.split()[0]: [] for c in FOUND.split(", ")})
    return _runs(np.full(len(again), rows["gram"].iloc[0]), again["piece"], again["at"])


def repeated_runs(docs: DataFrame, length: int, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """(id, check, first, last) of runs of starts whose ``length``-byte strings start elsewhere too.

    ``docs`` has the columns id, check (CRC-32 of the text) and text.
    """
    index = saved(_index(docs, length), "stretches")
    marks = index.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), F.min("piece").alias("low"), F.max("piece").alias("high"), F.max("again").alias("again")
    ).where("n > 1 or again").selectExpr("gram", "low = high and not again as whole")
    near = saved(index.drop("again").join(marks, "gram"), "repeated_stretches")
    bytes_ = F.col("size") + F.lit(length - 1)
    texts = saved(near.where("not whole").groupBy("gram", "piece").agg(
        F.min(F.struct("id", "check", "start", "size")).alias("at"), (F.count(F.lit(1)) > 1).alias("copied")).select("gram", "piece", "copied", "at.*"), "texts")
    loads = saved(texts.groupBy("gram").agg(F.sum(bytes_.cast("long")).alias("bytes")), "loads")
    shards = 1 + (loads.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    wide = loads.where(F.col("bytes") > 2 * shard_bytes).select("gram", F.ceil(F.col("bytes") / shard_bytes).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    wanted = texts.join(wide, "gram", "left").select(
        "id", "check", F.struct("gram", "piece", "start", bytes_.alias("bytes"), parts.alias("parts"),
                                F.pmod(F.xxhash64("gram", F.pmod("piece", parts)), F.lit(shards)).alias("shard")).alias("piece")
    ).groupBy("id", "check").agg(F.collect_list("piece").alias("pieces"))
    cut = docs.join(wanted, ["id", "check"]).select(F.inline(F.transform("pieces", lambda p: F.struct(
        p["gram"].alias("gram"), p["piece"].alias("piece"), p["parts"].alias("parts"), p["shard"].alias("shard"),
        F.substring(F.col("text").cast("binary"), p["start"] + 1, p["bytes"]).alias("text")))))
    found = saved(cut.groupBy("shard").applyInPandas(lambda rows: _search(rows, length), FOUND), "found")
    merged = found.where("part is not null").groupBy("gram", "part").applyInPandas(_merge, FOUND)
    copied = texts.where("copied").selectExpr("gram", "piece", "0 as first", "size - 1 as last")
    columns = ["gram", "piece", "first", "last"]
    runs = near.where("not whole").join(
        found.where("part is null").select(columns).union(merged.select(columns)).union(copied), ["gram", "piece"])
    return runs.selectExpr("id", "check", "start + first as first", "start + last as last").union(
        near.where("whole").selectExpr("id", "check", "start as first", "start + size - 1 as last"))


def remove_repeats(docs: DataFrame, length: int = 400, id_column: str = "doc_id", text_column: str = "text",
                   shard_bytes: int = SHARD_BYTES, whole_characters: bool = False) -> DataFrame:
    """Every row of ``docs`` with the bytes of its text that no repeat covers.

    A byte goes if a ``length``-byte string over it also starts anywhere else,
    in the same or another text; no copy is spared. The text column is replaced
    by ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    runs), as are columns of these names. A cut may fall inside a
    character; with ``whole_characters`` what is left of it goes as well.
    NULL texts count as empty; texts shorter than ``length`` stay whole. Each
    repeated row counts as a text of its own, so its long texts go altogether.
    """
    if length < 16:
        raise ValueError("length must be 16 bytes or more")
    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*added, text_column)]
    text = F.coalesce(F.col(text_column), F.lit(""))
    body = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(-1)).alias("id"), F.crc32(text.cast("binary")).alias("check"),
                       text.alias("text"), F.struct(*others).alias("row"))
    runs = repeated_runs(body.select("id", "check", "text"), length, shard_bytes)
    spans = runs.groupBy("id", "check").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    joined = body.join(spans, ["id", "check"], "left").select("row", "text", "runs")
    schema = joined.select("row").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_groups(batch, "text", 2 << 20):
                runs = batch.column("runs").slice(first, end - first).to_pylist()
                found = [_cut(data[offsets[i]:offsets[i + 1]], own, length) for i, own in enumerate(runs)]
                kept, removed, spans = zip(*found)
                if whole_characters:
                    kept = [k.decode("utf-8", "ignore").encode() if s else k for k, s in zip(kept, spans)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(first, end - first), pa.array(kept, pa.binary()), pa.array(np.diff(offsets)),
                     pa.array(removed, pa.int64()), pa.array(spans, pa.int64())], ["row", *added])

    return joined.mapInArrow(run, schema).select("row.*", *added)


def _cut(text: bytes, runs: list[dict] | None, length: int) -> tuple[bytes, int, int]:
    """``text`` without the bytes covered by strings at ``runs``, the number of bytes and of spans removed."""
    kept, at, spans = [], 0, 0
    last = -1
    for run in sorted(runs or [], key=lambda r: r["first"]):
        if run["first"] > at or last < 0:
            kept.append(text[at:run["first"]])
            spans += 1
        last = max(at, run["last"] + length)
        at = last
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), spans


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur more than once.

    ``text`` shows it with a replacement character where a cut splits one; the digest is of the exact bytes.
    """
    left = remove_repeats(table(spark, sf_dir, "documents").select("doc_id", "text"), 400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
                       F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
