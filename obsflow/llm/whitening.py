"""Whitening of embeddings along their principal components.

Executors sum products of whole numbers, so the covariance is exact. Its
eigenvectors are first found in single precision and then corrected by matrix
products in higher precision (Ogita and Aishima's iteration); eigenvalues too
close for that are separated by a small problem of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from obsflow.llm.common import saved, table

WHOLE = pa.decimal128(38, 0)


def whole_vector(column: str) -> Column:
    """256 times each component, rounded down; NULL if the vector or a component is missing or not finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(finite, F.transform(column, lambda x: F.floor(x.cast("double") * 256).cast("long")))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of an Arrow column, one to a row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _products(z: np.ndarray) -> np.ndarray:
    """``z.T @ z`` in whole numbers of any size."""
    largest = int(np.abs(z).max(initial=0))
    if largest**2 * len(z) < 2**53:
        return (z.astype(float).T @ z).astype(np.int64).astype(object)
    return z.astype(object).T @ z.astype(object)


def _sums(vectors: DataFrame, centre: np.ndarray, with_products: bool) -> tuple[list[int], list[list[int]]]:
    """Sums of the vectors less ``centre``, and of the products of each two dimensions.

    Every task sends one row per dimension, which Spark adds up; the driver
    gets as many numbers as a covariance matrix has, whatever the row count.
    """
    width = len(centre)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, products = np.zeros(width, object), np.zeros((width, width), object)
        for batch in batches:
            z = matrix(batch.column(0), width) - centre
            sums = sums + z.sum(axis=0)
            if with_products:
                products = products + _products(z)
        found = [[Decimal(int(s)), *(Decimal(int(p)) for p in row if with_products)] for s, row in zip(sums, products)]
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(found, pa.list_(WHOLE))], ["dimension", "sums"])

    parts = vectors.mapInArrow(run, "dimension int, sums array<decimal(38,0)>")
    total = (parts.select("dimension", F.posexplode("sums").alias("place", "value"))
             .groupBy("dimension", "place").agg(F.sum("value").alias("value")).collect())
    found = [[0] * (1 + width * with_products) for _ in range(width)]
    for row in total:
        found[row["dimension"]][row["place"]] = int(row["value"])
    return [row[0] for row in found], [row[1:] for row in found]


def covariance(vectors: DataFrame, width: int) -> tuple[int, list[int], np.ndarray]:
    """Row count, sum of each dimension and covariance of a column of whole-number vectors.

    Rows are centred on the rounded mean before they are multiplied; what the
    rounding leaves is taken off exactly. Entries are rounded once, to extended precision.
    """
    n = vectors.count()
    sums, _ = _sums(vectors, np.zeros(width, np.int64), False)
    centre = np.array([round(Fraction(s, max(n, 1))) for s in sums], np.int64)
    rest, products = _sums(vectors, centre, True)
    exact = np.zeros((width, width), np.longdouble)
    for i in range(width):
        for j in range(width):
            top, bottom = n * products[i][j] - rest[i] * rest[j], max(n, 1) ** 2
            high = float(Fraction(top, bottom))
            exact[i, j] = np.longdouble(high) + np.longdouble(float(Fraction(top, bottom) - Fraction(high)))
    return n, sums, exact


def refined_eigenvectors(matrix_: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix to double precision.

    Starts from single-precision eigenvectors. Each step measures how far they
    are from orthonormal and from diagonalising the matrix, and corrects both
    with a few matrix products in extended precision. Where eigenvalues lie
    closer than the present error, the vectors are only made orthonormal, and
    the matrix restricted to them is solved apart.
    """
    a = matrix_.astype(np.longdouble)
    size = np.abs(a).max(initial=0)
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(steps):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        error = 2 * (np.linalg.norm(off.astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        # Runs of eigenvalues that this step could not tell apart.
        cuts = np.flatnonzero(-np.diff(values) > error) + 1
        for run in np.split(np.arange(len(a)), cuts):
            if len(run) > 1:
                part = x[:, run]
                middle = values[run].mean()
                inner = part.T @ (a @ part - middle * part)
                scale = np.abs(inner).max()
                if scale:
                    turn = np.linalg.eigh(((inner + inner.T) / (2 * scale)).astype(float))[1][:, ::-1]
                    x[:, run] = part @ turn
        if np.abs(change).max() < 1e-17 or error < 1e-17:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def whitened_vectors(vectors: DataFrame, components: int = 4, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for every usable row and leading component.

    Components of a vector count as 256 times their value, rounded down. Rows
    whose vector is NULL, empty or holds a missing or non-finite component are
    left out, as are those of another length than the most frequent one (ties:
    the longest). The principal components are those of the distinct vectors,
    ``n`` in number, so copies don't weigh more. ``deviation`` is the squared
    distance of n times the vector from the sum of all, NULL if it exceeds a
    long. ``whitened`` has mean 0 and variance 1 over the distinct vectors,
    uncorrelated between components; ``identity_error`` is how far their
    covariance, measured on all distinct vectors, is from that. A component
    along which the vectors don't differ has NULL in both, and no share
    (``explained``) where nothing differs. Repeated rows are kept, other
    columns ignored; an empty table gives an empty one.
    """
    rows = vectors.select(F.col(id_column).alias("id"), whole_vector(vector_column).alias("vector")).where(F.size("vector") > 0)
    rows = saved(rows, "whole_vectors")
    lengths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = lengths["width"] if lengths else 0
    rows = rows.where(F.size("vector") == width)
    distinct = saved(rows.select("vector").distinct(), "distinct_vectors")
    n, sums, spread = covariance(distinct, width)
    values, axes = refined_eigenvectors(spread)
    kept = min(components, width)
    trace = float(np.trace(spread)) if width else 0.0
    real = [values[i] > trace * 1e-15 for i in range(kept)]
    scale = np.array([1 / np.sqrt(values[i]) if real[i] else np.nan for i in range(kept)])
    project = axes[:, :kept] * scale if kept else np.zeros((width, 0))
    total = np.array(sums, object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = all(abs(s) < 2**62 for s in sums)
        for batch in batches:
            x = matrix(batch.column(batch.num_columns - 1), width)
            far = None
            if small and int(np.abs(x).max(initial=0)) * n < 2**62:
                far = x * n - total.astype(np.int64)
            if far is None or int(np.abs(far).max(initial=0)) ** 2 * width >= 2**63:
                far = x.astype(object) * n - total
            squares = [int(v) if v < 2**63 else None for v in (far * far).sum(axis=1)]
            found = ((far.astype(float) / n) @ project).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(squares, pa.int64()), pa.array(found, pa.list_(pa.float64()))],
                                             [*batch.schema.names[:-1], "deviation", "whitened"])

    def apply(frame: DataFrame) -> DataFrame:
        schema = frame.drop("vector").schema.add("deviation", LongType()).add("whitened", ArrayType(DoubleType()))
        return frame.mapInArrow(run, schema)

    usable = [i for i in range(kept) if real[i]]
    pairs = [(i, j) for i in usable for j in usable if i <= j]
    error = None
    if pairs:
        at = lambda i: F.col("whitened")[i]
        measured = apply(distinct).agg(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).first()
        error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    shares = [float(values[i]) / trace if trace else None for i in range(kept)]
    out = apply(rows.select("id", "vector")).select("id", "deviation", F.posexplode("whitened").alias("place", "value"))
    share = F.lit(shares).cast("array<double>")[F.col("place")]
    return out.select(F.col("id").alias(id_column), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                      F.when(~F.isnan("value"), F.col("value")).alias("whitened"), share.alias("explained"),
                      F.lit(error).cast("double").alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding along the four leading principal components, each scaled to variance 1."""
    return whitened_vectors(table(spark, sf_dir, "embeddings"), 4)
