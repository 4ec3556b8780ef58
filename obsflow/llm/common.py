"""Shared pieces of the text operators: tables, saved intermediate results, text buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.session import run_dir, ship_package


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A stored table, in a session whose Python workers can import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = f"{run_dir(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, facts: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` with the other columns of ``facts``, which has one row per ``key``; NULL where it has none.

    ``facts`` also has a column ``rows``: how many of the ``total`` rows have the
    key. Facts of keys with over a thousandth of all rows, of which there are fewer
    than a thousand, are broadcast, and the rows stay spread over all tasks. Only
    the other rows meet by key.
    """
    others = [c for c in facts.columns if c not in (key, "rows")]
    often = F.col("rows") > total / 1000
    found = lambda name: F.struct(*others).alias(name)
    marked = rows.join(F.broadcast(facts.where(often).select(key, found("_sent"))), key, "left").withColumn(
        "_turn", F.when(F.col("_sent").isNull(), -1).otherwise(F.monotonically_increasing_id()))
    met = marked.join(facts.where(~often).select(key, F.lit(-1).cast("long").alias("_turn"), found("_met")), [key, "_turn"], "left")
    return met.select(*rows.columns, F.coalesce("_sent", "_met").alias("_found")).select(*rows.columns, "_found.*")


def fold(id_column: str | Column, folds: int) -> Column:
    """A stable fold number from the CRC-32 of an id written as text."""
    column = F.col(id_column) if isinstance(id_column, str) else id_column
    return F.crc32(F.coalesce(column.cast("string"), F.lit("")).cast("binary")) % folds


def text_groups(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[tuple[int, int, bytes, np.ndarray]]:
    """Runs of rows with about ``limit`` bytes of text: (first row, end row, bytes, offsets).

    ``offsets`` has one entry more than the run has rows and counts from the
    run's first byte. A NULL text counts as empty. A longer text forms a run of its own.
    """
    texts = batch.column(column)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) else "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, ends, data = texts.buffers()
    kind = np.int64 if wide else np.int32
    offsets = (np.frombuffer(ends, kind, len(texts) + 1, texts.offset * kind().itemsize).astype(np.int64)
               if len(texts) else np.zeros(1, np.int64))
    view = memoryview(data) if data is not None else memoryview(b"")
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, bytes(view[offsets[row]:offsets[end]]), offsets[row:end + 1] - offsets[row]
        row = end
