"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

A text is split where the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
would split it, but without a regular expression: each character becomes a
symbol, each symbol a transition function over the kinds of open token, and
composing these functions tells at every position whether a token starts there.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.common import table, text_groups

#: Symbols of characters. A space that a token may begin with is JOINED; other white space before
#: a visible character is LONE; white space before more of it or the end is RUN. SHORT and LONG
#: are apostrophes that begin a contraction of one letter ('s 't 'm 'd) or two ('re 've 'll);
#: one that continues a run of other characters or follows a JOINED space begins none.
LETTER, NUMBER, OTHER, SHORT, LONG, JOINED, LONE, RUN, END = range(9)
SPACE = RUN
#: Kinds of open token before a character: CLOSED takes nothing more, PREFIX is a lone leading
#: space, LAST1 and LAST2 wait for the letters of a contraction.
CLOSED, IN_LETTERS, IN_NUMBERS, IN_OTHERS, PREFIX, IN_SPACE, LAST1, LAST2 = range(8)
WHITE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SEPARATOR = sys.maxunicode + 1


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The open token after ``symbol``, and whether the symbol starts a token."""
    if symbol == LETTER:
        if state in (LAST1, LAST2):
            return (CLOSED if state == LAST1 else LAST1), False
        return IN_LETTERS, state not in (IN_LETTERS, PREFIX)
    if symbol == NUMBER:
        return IN_NUMBERS, state not in (IN_NUMBERS, PREFIX)
    if symbol == OTHER:
        return IN_OTHERS, state not in (IN_OTHERS, PREFIX)
    if symbol == RUN:
        return IN_SPACE, state != IN_SPACE
    return {SHORT: LAST1, LONG: LAST2, JOINED: PREFIX}.get(symbol, CLOSED), True


@lru_cache(1)
def _starts() -> np.ndarray:
    """Whether a token starts at the last of four symbols, by their number in base nine.

    Transition functions compose associatively, and the composition of any
    three of them no longer depends on the state before: the three symbols
    before a character fix the open token.
    """
    function = np.array([[_step(s, x)[0] for s in range(8)] for x in range(9)])
    two = np.array([[function[b][function[a]] for b in range(9)] for a in range(9)])
    three = np.array([[[function[c][two[a, b]] for c in range(9)] for b in range(9)] for a in range(9)])
    assert (three == three[..., :1]).all()
    begins = np.array([[_step(s, x)[1] for x in range(9)] for s in range(8)])
    return begins[three[..., 0]].reshape(-1)


@lru_cache(1)
def _classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": NUMBER}
    found = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(SEPARATOR)] + [END], np.uint8)
    found[WHITE] = SPACE
    return found


def token_starts(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Byte positions in ``data`` where a piece starts; each text adds an empty piece before its own."""
    raw = np.frombuffer(data, np.uint8)
    chars = np.frombuffer(data.decode("utf-8").encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((raw & 0xC0) != 0x80)
    firsts = np.searchsorted(at, offsets[:-1])
    chars, at = np.insert(chars, firsts, SEPARATOR), np.insert(at, firsts, offsets[:-1])
    symbols = _classes().take(chars)
    ahead = np.append(symbols[1:], END)
    white = np.flatnonzero((symbols == SPACE) & (ahead != SPACE) & (ahead != END))
    symbols[white] = np.where(chars[white] == 32, JOINED, LONE)
    quotes = np.flatnonzero(chars == 39)
    quotes = quotes[~np.isin(symbols[quotes - 1], (OTHER, JOINED))]
    if len(quotes):
        padded = np.append(chars, [SEPARATOR] * 2)
        one, two = padded[quotes + 1], padded[quotes + 2]
        symbols[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
        pairs = [(one == ord(a)) & (two == ord(b)) for a, b in ("re", "ve", "ll")]
        symbols[quotes[np.logical_or.reduce(pairs)]] = LONG
    padded = np.concatenate([np.full(3, END, np.uint16), symbols])
    pair = padded[:-1] * np.uint16(9) + padded[1:]
    return at[_starts().take(pair[:-2] * np.uint16(81) + pair[2:])]


class Encoder:
    """Ranks of a ``.tiktoken`` file, and the ids of pieces seen so far."""

    #: Pieces kept before the cache starts anew.
    KEEP = 400_000
    #: Pieces merged at once, which bounds the memory this takes.
    AT_ONCE = 16_384

    def __init__(self, ranks: bytes) -> None:
        self.ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
        self.tokens = {b: a for a, b in self.ranks.items()}
        self.none = max(self.tokens) + 1
        known = {}
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                a, b = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if a is not None and b is not None:
                    known[a << 32 | b] = rank
        self.pairs = np.array(sorted(known), np.int64)
        self.merged = np.array([known[k] for k in self.pairs.tolist()], np.int32)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.slots: dict[bytes, int] = {b"": 0}
        self.ids, self.ends = array("I"), array("q", [0, 0])

    def learn(self, pieces: list[bytes], found: Iterable[list[int]]) -> None:
        for piece, own in zip(pieces, found):
            self.slots[piece] = len(self.ends) - 1
            self.ids.extend(own)
            self.ends.append(len(self.ids))

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the adjacent pair of lowest rank is merged until none is known."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        parts = [piece[i:i + 1] for i in range(len(piece))]
        none = self.none
        pairs = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while pairs and (least := min(pairs)) < none:
            i = pairs.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        return [ranks[p] for p in parts]

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of ids joined, or ``none``; a negative id stands for no token."""
        keys = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0), self.merged[at], self.none)

    def merge_all(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """``merge`` of many pieces of at most ``width`` bytes at once, one merge of each per round."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        raw = np.frombuffer(b"".join([p.ljust(width, b"\0") for p in pieces]), np.uint8).reshape(-1, width)
        column = np.arange(width + 1)
        ids = np.full((len(pieces), width + 1), -1, np.int32)
        ids[:, :-1] = np.where(column[:-1] < sizes[:, None], self.single[raw], -1)
        ranks = np.full((len(pieces), width + 1), self.none, np.int32)
        ranks[:, :-1] = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        rows = np.arange(len(pieces))
        while True:
            at = ranks[rows].argmin(axis=1)
            rank = ranks[rows, at]
            going = rank < self.none
            rows, at, rank = rows[going], at[going], rank[going]
            if not len(rows):
                return [row[:n] for row, n in zip(ids.tolist(), (ids >= 0).sum(axis=1).tolist())]
            moved = np.minimum(column + (column > at[:, None]), width)
            own, own_ranks = np.take_along_axis(ids[rows], moved, 1), np.take_along_axis(ranks[rows], moved, 1)
            each = np.arange(len(rows))
            own[each, at] = rank
            own_ranks[each, at] = self.pair_ranks(rank, own[each, at + 1])
            before = at > 0
            own_ranks[each[before], at[before] - 1] = self.pair_ranks(own[each[before], at[before] - 1], rank[before])
            ids[rows], ranks[rows] = own, own_ranks

    def encode(self, data: bytes, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and where each text's ids begin and end."""
        if len(self.slots) > self.KEEP:
            self.forget()
        starts = token_starts(data, offsets)
        at = starts.tolist()
        pieces = [data[a:b] for a, b in zip(at, [*at[1:], len(data)])]
        slots = self.slots
        new = sorted(set(pieces).difference(slots), key=len)
        first = 0
        for width in (8, 12, 16, 24, 40):
            after = bisect_right(new, width, key=len)
            while first < after:
                some = new[first:min(first + self.AT_ONCE, after)]
                self.learn(some, self.merge_all(some, width))
                first += len(some)
        self.learn(new[first:], map(self.merge, new[first:]))
        slot = np.fromiter(map(slots.__getitem__, pieces), np.int64, len(pieces))
        bounds = np.array(self.ends)
        sizes = (bounds[1:] - bounds[:-1])[slot]
        after = np.cumsum(sizes)
        found = np.array(self.ids)[np.repeat(bounds[:-1][slot] - after + sizes, sizes) + np.arange(after[-1] if len(after) else 0)]
        # The empty piece before each text marks where its ids begin.
        marks = np.flatnonzero(slot == 0)
        return found, np.append(after[marks], len(found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(2)
def encoder(ranks: bytes) -> Encoder:
    """One encoder for each Python worker."""
    return Encoder(ranks)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, ranks: bytes, text_column: str = "text", with_offsets: bool = False) -> DataFrame:
    """``docs`` with binary column ``ids`` (little-endian unsigned 32-bit) in place of the text.

    Every character counts, and nothing is read as a special token. An empty
    or NULL text has no ids. With ``with_offsets`` a binary column ``offsets``
    gives for each id the byte of the text at which its token starts. Columns
    of ``docs`` named ``ids`` or ``offsets`` are replaced.
    """
    added = ["ids", *["offsets"] * with_offsets]
    kept = docs.drop(*added)
    schema = kept.drop(text_column).schema
    for name in added:
        schema = schema.add(name, "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        lengths = np.zeros(max(own.tokens) + 1, np.int64)
        lengths[list(own.tokens)] = [len(t) for t in own.tokens.values()]
        for batch in batches:
            for first, end, data, offsets in text_groups(batch, text_column, 1 << 20):
                ids, cuts = own.encode(data, offsets)
                columns = [ids.astype("<u4")]
                if with_offsets:
                    size = lengths[ids]
                    begin = np.cumsum(size) - size
                    columns.append((begin - np.repeat(offsets[:-1], np.diff(cuts))).astype("<u4"))
                packed = [pa.Array.from_buffers(pa.large_binary(), end - first, [None, pa.py_buffer(cuts * 4), pa.py_buffer(c)]).cast(pa.binary()) for c in columns]
                rest = batch.slice(first, end - first).drop_columns([text_column])
                yield pa.RecordBatch.from_arrays([*rest.columns, *packed], [*rest.schema.names, *added])

    return kept.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: bytes, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``encoded`` with the bytes of its ids in place of them; NULL ids give empty bytes."""
    schema = encoded.drop(ids_column, bytes_column).schema.add(bytes_column, "binary")
    if ids_column != bytes_column:
        encoded = encoded.drop(bytes_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(ranks)
        for batch in batches:
            for first, end, data, offsets in text_groups(batch, ids_column, 4 << 20):
                texts = pa.array([own.decode(data[offsets[i]:offsets[i + 1]]) for i in range(end - first)], pa.binary())
                rest = batch.slice(first, end - first).drop_columns([ids_column])
                yield pa.RecordBatch.from_arrays([*rest.columns, texts], [*rest.schema.names, bytes_column])

    return encoded.mapInArrow(run, schema)


def encoding_roundtrip(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), ranks).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode(encoded, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, sf_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Encodes and decodes all documents; the rank file defaults to the one in TOKENIZER_DIR."""
    return encoding_roundtrip(table(spark, sf_dir, "documents"), read_ranks(ranks_path or default_ranks()))


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
