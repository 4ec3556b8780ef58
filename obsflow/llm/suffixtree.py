"""Log-probability of texts under a probabilistic suffix tree.

The tree predicts the next byte from the longest known context of up to
``DEPTH`` bytes, which may reach over several words. Contexts are states of the
tree if they change the prediction of their own suffix by enough. The tree is a
table that grows with the training texts; each chunk of documents is joined
with the part of it that its own bytes can reach.

A text is a row of lower-cased words and one end. The tree reads each word
followed by a space, and a line feed for the end.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.common import fold, saved, table, text_groups

#: A context and the byte after it fit in the lower 56 bits of a long.
DEPTH = 6
#: Least occurrences of a context in the training texts.
LEAST = 2
#: Least divergence of a context from its suffix, in nats for all its occurrences together and for each.
TOTAL_GAIN, EACH_GAIN = 50.0, 0.02
#: Bytes of text whose words and contexts are looked up together.
CHUNK_BYTES = 24 << 20
#: Bytes of text whose contexts are counted at once.
COUNT_BYTES = 4 << 20
#: Contexts with their next bytes that are held before equal ones are merged.
MERGED_GRAMS = 1 << 21
END = b"\n"


def _grams(raw: bytes) -> np.ndarray:
    """Each byte of ``raw``, which begins a text, with the ``DEPTH`` before it; the byte itself is the lowest.

    Contexts stop at the end of the text before, which they may include.
    """
    data = bytes(7 - len(END)) + END + raw
    gram = np.ndarray(len(raw), ">u8", data, strides=(1,)).astype(np.int64) & ((1 << 8 * (DEPTH + 1)) - 1)
    begins = np.flatnonzero(np.frombuffer(END + raw, np.uint8) == END[0])
    for size in range(1, DEPTH):
        gram[begins[begins + size <= len(raw)] + size - 1] &= (1 << 8 * (size + 1)) - 1
    return gram


@dataclass
class Level:
    """All grams whose contexts have one length: sorted, with probability and log10 of the longest state's."""

    grams: np.ndarray
    p: np.ndarray
    log: np.ndarray


def longer(shorter: Level | None, size: int, grams: np.ndarray, n: np.ndarray) -> Level:
    """The level of contexts of ``size`` bytes, from that below it and the sorted grams with their counts.

    The prediction of a context is smoothed by that of its suffix. The context
    becomes a state if the two diverge by enough; otherwise the suffix's state counts.
    """
    if shorter is None:
        above, log = np.full(len(grams), 1 / 256), np.zeros(len(grams))
    else:
        place = np.searchsorted(shorter.grams, grams & ((1 << 8 * size) - 1))
        above, log = shorter.p[place], shorter.log[place]
    context = grams >> 8
    first = np.flatnonzero(np.diff(context, prepend=-1))
    lengths = np.diff(first, append=len(grams))
    each = lambda x: np.repeat(np.add.reduceat(x, first), lengths) if len(x) else x
    total, kinds = each(n), each((n > 0).astype(np.int64)) + 1
    # A context that reaches back before its text is one of the shorter ones.
    whole = context >> (8 * (size - 1)) > 0 if size else np.full(len(grams), True)
    p = np.where(whole, (n + kinds * above) / (total + kinds), above)
    rest = kinds / (total + kinds)
    gain = each(np.where(n > 0, p * np.log(p / above), 0.0)) + rest * np.log(rest) * (1 - each(np.where(n > 0, above, 0.0)))
    state = whole & (total >= LEAST) & (gain >= EACH_GAIN) & (gain * total >= TOTAL_GAIN) if size else whole
    return Level(grams, p, np.where(state, np.log10(p), log))


def _summed(grams: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct last ``size`` + 1 bytes of ``grams``, sorted, and the sums of their counts."""
    names, place = np.unique(grams & ((1 << 8 * (size + 1)) - 1), return_inverse=True)
    sums = np.zeros(len(names), np.int64)
    np.add.at(sums, place, n)
    return names, sums


def _merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all parts, sorted, with the sums of their counts; few parts are held at once."""
    waiting, many, most = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0, MERGED_GRAMS
    for part in parts:
        waiting.append(part)
        many += len(part[0])
        if many > most:
            waiting = [_summed(*map(np.concatenate, zip(*waiting)), DEPTH)]
            many = len(waiting[0][0])
            most = max(MERGED_GRAMS, 2 * many)
    return _summed(*map(np.concatenate, zip(*waiting)), DEPTH)


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def _unpacked(own: pa.Table, column: str, kind: type) -> Iterator[np.ndarray]:
    """The arrays of ``size`` values of eight bytes that a column holds packed, one per row."""
    for size, data in zip(own.column("size").to_pylist(), own.column(column)):
        yield np.frombuffer(pa.decompress(data.as_buffer(), 8 * size, codec="zstd"), kind)


def _packets(grams: np.ndarray, n: np.ndarray, groups: int) -> Iterator[tuple[int, int, bytes, bytes]]:
    """(group, size, grams, counts): sorted grams by group, the same for all contexts that end in the same two bytes.

    Grams are packed as their differences, which take one or two bytes each.
    """
    group = ((grams >> 8 & 0xFFFF) * 0x9E3779B1 >> 20) % groups
    order = np.argsort(group, kind="stable")
    ends = np.searchsorted(group[order], np.arange(groups + 1))
    for number in np.flatnonzero(np.diff(ends)).tolist():
        own = order[ends[number]:ends[number + 1]]
        yield number, len(own), _packed(np.diff(grams[own], prepend=0)), _packed(n[own])


def byte_scores(packets: DataFrame, pairs: DataFrame) -> DataFrame:
    """(chunk, size, grams, logs): log10 probability of the last byte of each gram after its longest context in the tree.

    ``packets`` holds the packed grams of each chunk and group with their counts,
    0 for those that no training text has. A group meets in one task, which
    then has all counts of its contexts and of their suffixes. Only ``pairs``, the
    counts of byte pairs, of which there are at most 65,536, go to every task.
    """
    counted = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pair, pair_n = counted["pair"].to_numpy(np.int64), counted["n"].to_numpy(np.int64)

    def run(own: pa.Table) -> pa.Table:
        grams, n = _merged(zip(map(np.cumsum, _unpacked(own, "grams", np.int64)), _unpacked(own, "counts", np.int64)))
        level = None
        for size in range(DEPTH + 1):
            level = longer(level, size, *(_summed(pair, pair_n, size) if size < 2 else _summed(grams, n, size)))
        logs = [_packed(level.log[np.searchsorted(level.grams, np.cumsum(x))]) for x in _unpacked(own, "grams", np.int64)]
        return own.select(["chunk", "size", "grams"]).append_column("logs", pa.array(logs, pa.binary()))

    return packets.groupBy("group").applyInArrow(run, "chunk long, size long, grams binary, logs binary")


def _chunk_parts(docs: DataFrame, groups: int) -> DataFrame:
    """What each chunk has, and how often its training texts have it.

    Rows are words (chunk, word, n), pairs of bytes (chunk, pair, n) or packed
    grams (chunk, group, size, grams, counts); other columns are NULL.
    """
    schema = pa.schema([("chunk", pa.int64()), ("word", pa.binary()), ("pair", pa.int64()), ("n", pa.int64()),
                        ("group", pa.int64()), ("size", pa.int64()), ("grams", pa.binary()), ("counts", pa.binary())])

    def rows(chunk: int, many: int, **columns: Iterable) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.full(many, chunk)) if f.name == "chunk" else pa.array(columns[f.name], f.type)
                                           if f.name in columns else pa.nulls(many, f.type) for f in schema], schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, Counter] = {}
        waiting: dict[tuple[int, bool], list[bytes]] = defaultdict(list)
        sizes: Counter = Counter()
        grams: dict[int, tuple[np.ndarray, np.ndarray]] = {}

        def count(chunk: int, train: bool) -> None:
            own, n = np.unique(_grams(b"".join(waiting.pop((chunk, train)))), return_counts=True)
            grams[chunk] = _merged([*([grams[chunk]] if chunk in grams else []), (own, n * train)])
            sizes[chunk, train] = 0

        for batch in batches:
            chunks, train = batch.column("chunk").to_pylist(), batch.column("train").to_pylist()
            for first, end, data, offsets in text_groups(batch, "text", 1 << 20):
                for i in range(end - first):
                    key = chunks[first + i], train[first + i]
                    own = found.setdefault(key[0], Counter())
                    words = [*data[offsets[i]:offsets[i + 1]].lower().split(), END]
                    own.update(words if key[1] else dict.fromkeys(words, 0))
                    waiting[key].append(b" ".join(words))
                    sizes[key] += len(waiting[key][-1])
                    if sizes[key] > COUNT_BYTES:
                        count(*key)
        for key in list(waiting):
            count(*key)
        for chunk, counts in found.items():
            yield rows(chunk, len(counts), word=list(counts), n=list(counts.values()))
            own, n = grams.pop(chunk)
            pair, pair_n = _summed(own, n, 1)
            yield rows(chunk, len(pair), pair=pair, n=pair_n)
            for group, size, packed, packed_n in _packets(own, n, groups):
                yield rows(chunk, 1, group=[group], size=[size], grams=[packed], counts=[packed_n])

    return docs.mapInArrow(run, "chunk long, word binary, pair long, n long, group long, size long, grams binary, counts binary")


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Scores of every row under a model of the rows that are not ``held_out``.

    Returns the id, held_out, n_tokens, n_known, train_tokens, base_score and
    score. ``base_score`` is that of single words with add-one counts, ``score``
    that of the tree; both are log10 probabilities of the whole text. NULL texts
    count as empty and consist of their end. Repeated rows count repeatedly.
    Without training texts no token is known and all bytes are equally likely.

    Documents are dealt to chunks of about ``chunk_bytes``; only the words and
    contexts that a chunk has are looked up for it, so no task needs the whole
    vocabulary or tree.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    body = docs.select(F.col(id_column).alias("id"), text.alias("text"), (~F.coalesce(held_out, F.lit(False))).alias("train"))
    chunks = 1 + (body.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // chunk_bytes
    body = body.withColumn("chunk", F.pmod(F.xxhash64("id", F.length("text")), F.lit(chunks)))
    same = Window.partitionBy("word")
    parts = saved(_chunk_parts(body.repartition(int(chunks), "chunk"), 4 * int(chunks)), "parts")
    words = parts.where("word is not null").select("chunk", "word", "n").withColumns({
        "count": F.sum("n").over(same), "first": F.col("chunk") == F.min("chunk").over(same)})
    words = saved(words, "words")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("first") & (F.col("count") > 0))).first()

    packets = parts.where("grams is not null").select("chunk", "group", "size", "grams", "counts")
    logs = byte_scores(packets, parts.where("pair is not null"))
    known = words.select("chunk", "word", "count").unionByName(logs, allowMissingColumns=True)

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        own = right.filter(pc.is_valid(right.column("word")))
        counts = dict(zip(own.column("word").to_pylist(), own.column("count").to_pylist()))
        own = right.filter(pc.is_valid(right.column("grams")))
        grams = pd.Index(np.concatenate([np.cumsum(x) for x in _unpacked(own, "grams", np.int64)]))
        logs = np.concatenate(list(_unpacked(own, "logs", np.float64)))
        out = []
        for batch in left.combine_chunks().to_batches():
            for first, end, data, offsets in text_groups(batch, "text", 2 << 20):
                texts = [[*data[a:b].lower().split(), END] for a, b in zip(offsets, offsets[1:])]
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                cuts = np.cumsum(sizes) - sizes
                seen = np.fromiter(map(counts.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
                base = np.log10((seen + 1) / (total + distinct + 1))
                raw = b"".join([b" ".join(own) for own in texts])
                begins = np.concatenate([[0], np.flatnonzero(np.frombuffer(raw, np.uint8) == 10)[:-1] + 1])
                score = np.add.reduceat(logs[grams.get_indexer(_grams(raw))], begins)
                rows = batch.slice(first, end - first)
                out.append(pa.table([rows.column("id"), pa.array([not x for x in rows.column("train").to_pylist()]), pa.array(sizes),
                                     pa.array(np.add.reduceat((seen > 0).astype(np.int64), cuts)), pa.array(np.full(len(sizes), total)),
                                     pa.array(np.add.reduceat(base, cuts)), pa.array(score)], names=names))
        return pa.concat_tables(out) if out else pa.table({n: [] for n in names})

    names = [id_column, "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"`{id_column}` {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return body.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(run, schema)


def text_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, with a seventh of them held out of the model."""
    return score_texts(table(spark, sf_dir, "documents"), fold("doc_id", 7) == 2)
