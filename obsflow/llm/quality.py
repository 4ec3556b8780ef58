"""Document quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables: one per feature and one per chosen pair of
features, each learned by boosting shallow trees over binned values in turn.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from obsflow.llm.common import fold, saved, table, text_groups

FEATURES = ["log_bytes", "word_length", "upper", "digits", "symbols", "stops", "spaces", "lines", "distinct_words",
            "distinct_lines", "longest_run", "beyond_ascii", "ended_words", "symbol_kinds"]
STOPS = b".,;:?'\"()-"
#: Labelled rows that a fit reads at most, taken in an order given by a hash of the id.
FIT_ROWS = 60_000


def _kinds() -> np.ndarray:
    kinds = np.zeros((256, 7))
    for i, chars in enumerate([range(65, 91), range(48, 58), [c for c in range(33, 127) if not chr(c).isalnum() and c not in STOPS],
                               STOPS, b" \t\r\x0b\x0c", b"\n", range(128, 256)]):
        kinds[list(chars), i] = 1
    return kinds


KINDS = _kinds()


def features(text: bytes) -> list[float]:
    """Values of ``FEATURES``; all zero for a text without words."""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, digits, symbols, stops, spaces, breaks, beyond = (counts @ KINDS / len(text)).tolist()
    lines = [x for x in text.split(b"\n") if x.strip()]
    changes = np.flatnonzero(np.diff(np.frombuffer(text, np.uint8)))
    longest = np.diff(np.concatenate([[-1], changes, [len(text) - 1]])).max()
    ended = sum(map(bytes.isalnum, [w[-1:] for w in words])) / len(words)
    return [np.log1p(len(text)), (len(text) - len(words)) / len(words), upper, digits, symbols, stops, spaces, breaks,
            len(set(words)) / len(words) ** 0.8, len(set(lines)) / len(lines), np.log(longest), beyond, ended,
            float(((counts > 0) @ KINDS)[2])]


def document_features(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", carried: Sequence[str] = ()) -> DataFrame:
    """(id, the ``carried`` columns, features as an array) of every row; a NULL text counts as empty."""
    own = docs.select(F.col(id_column).alias("id"), *carried)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[float]] = []
            for first, end, data, offsets in text_groups(batch, "text", 8 << 20):
                found += [features(data[offsets[i]:offsets[i + 1]]) for i in range(end - first)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(found, pa.list_(pa.float64()))], [*names, "features"])

    names = own.columns
    return docs.select(F.col(id_column).alias("id"), *carried, F.col(text_column).alias("text")).mapInArrow(
        run, own.schema.add("features", ArrayType(DoubleType())))


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; the score is the logistic of their sum."""

    edges: list[np.ndarray]
    base: float
    singles: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(self.bins(values))))

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = self.base + self.singles[np.arange(bins.shape[1]), bins].sum(axis=1)
        for (a, b), cells in self.pairs.items():
            total += cells[bins[:, a] // PAIR_STEP, bins[:, b] // PAIR_STEP]
        return total


BINS, PAIR_STEP = 64, 8
SMOOTH = 5.0


def _halves(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best cut of a row of bins into two leaves."""
    g, h = np.cumsum(gradient), np.cumsum(weight)
    gain = g**2 / (h + SMOOTH) + (g[-1] - g) ** 2 / (h[-1] - h + SMOOTH) - g[-1] ** 2 / (h[-1] + SMOOTH)
    at = int(gain[:-1].argmax()) if len(gain) > 1 else 0
    return float(gain[at]), at + 1


def _tree(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Values per bin of a tree with up to four leaves."""
    _, cut = _halves(gradient, weight)
    found = np.zeros(len(gradient))
    for low, high in ((0, cut), (cut, len(gradient))):
        middle = low + _halves(gradient[low:high], weight[low:high])[1] if high - low > 1 else high
        for a, b in ((low, middle), (middle, high)):
            found[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + SMOOTH)
    return found


def _pair_tree(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best cut of a grid into four quarters."""
    g, h = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
    quarters = lambda x: [x[:-1, :-1], x[-1:, :-1] - x[:-1, :-1], x[:-1, -1:] - x[:-1, :-1], x[-1, -1] - x[-1:, :-1] - x[:-1, -1:] + x[:-1, :-1]]
    leaves = [(a, b + SMOOTH) for a, b in zip(quarters(g), quarters(h))]
    gain = sum(a**2 / b for a, b in leaves)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values = [(a / b)[i, j] for a, b in leaves]
    found = np.empty_like(gradient)
    found[:i + 1, :j + 1], found[i + 1:, :j + 1], found[:i + 1, j + 1:], found[i + 1:, j + 1:] = values
    return float(gain[i, j]), found


def fit(values: np.ndarray, labels: np.ndarray, rounds: int = 150, pairs: int = 6, rate: float = 0.15) -> AdditiveModel:
    """Boosts one tree per feature in turn, then one per pair for the pairs with the largest gain."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    edges = [np.unique(np.quantile(values[:, i], np.linspace(0, 1, BINS + 1)[1:-1])) if len(values) else np.zeros(0) for i in range(len(FEATURES))]
    model = AdditiveModel(edges, float(np.log(share / (1 - share))), np.zeros((len(FEATURES), BINS)))
    if not 0 < labels.sum() < len(labels):
        return model
    bins = model.bins(values)
    margin = np.full(len(labels), model.base)

    def slopes(cell: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(cell, labels - p, cells), np.bincount(cell, p * (1 - p), cells)

    for _ in range(rounds):
        for i in range(len(FEATURES)):
            step = rate * _tree(*slopes(bins[:, i], BINS))
            model.singles[i] += step
            margin += step[bins[:, i]]
    side = BINS // PAIR_STEP
    grid = {(a, b): bins[:, a] // PAIR_STEP * side + bins[:, b] // PAIR_STEP for a in range(len(FEATURES)) for b in range(a)}
    cut = lambda cell: _pair_tree(*(x.reshape(side, side) for x in slopes(cell, side * side)))
    chosen = sorted(grid, key=lambda k: -cut(grid[k])[0])[:pairs]
    model.pairs = {k: np.zeros((side, side)) for k in chosen}
    for _ in range(rounds // 3):
        for k in chosen:
            step = rate * cut(grid[k])[1]
            model.pairs[k] += step
            margin += step.reshape(-1)[grid[k]]
    return model


def score_documents(docs: DataFrame, labels: DataFrame, train: F.Column, fit_rows: int = FIT_ROWS,
                    carried: Sequence[str] = ()) -> DataFrame:
    """(doc_id, the ``carried`` columns, score) of every row of ``docs``, higher for texts like those of label 1.

    ``labels`` holds (doc_id, quality); only rows for which ``train`` is true
    are learned from, at most ``fit_rows`` of them, chosen by a hash of the id.
    NULL labels and ids are skipped. Without two kinds of label every text gets
    the same score. Texts without words have all features zero and are scored
    like any other. Repeated rows are kept, columns not ``carried`` ignored.
    """
    found = saved(document_features(docs, carried=carried), "quality")
    known = labels.where("doc_id is not null and quality in (0, 1)").where(train).select(F.col("doc_id").alias("id"), "quality")
    # Only about twice as many rows as wanted meet to be ordered, however many are labelled.
    share = min(1.0, 2 * fit_rows / max(1, known.count()))
    drawn = found.join(known, "id").where(F.xxhash64("id") <= min(int((share - 0.5) * 2**64), 2**63 - 1))
    rows = drawn.orderBy(F.xxhash64("id"), "id", "quality").limit(fit_rows).select("features", "quality").toPandas()
    values = np.stack(rows["features"]) if len(rows) else np.zeros((0, len(FEATURES)))
    model = fit(values, rows["quality"].to_numpy(float))

    @F.pandas_udf("double")
    def score(column: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(column)) if len(column) else [], dtype=float)

    return found.select(F.col("id").alias("doc_id"), *carried, score("features").alias("score"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labelled ones."""
    held_out = fold("doc_id", 4) == 2
    scored = score_documents(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
