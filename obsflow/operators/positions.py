"""Exact positions in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order (Spark samples the keys,
so partitions stay balanced however the keys are skewed), numbered inside
each partition, and shifted by the row counts of the partitions before them.
Only one count per partition reaches the driver.  The numbered rows are
checkpointed first, so both passes see the same partitioning even when an
executor is lost and a stage recomputes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from obsflow.session import run_dir, shared_dir

_LOW_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: Sequence[Column], out: str = "position",
                   partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add the 1-based position of each row under ``order``; return it and the row count.

    ``order`` must be a total order over the rows (for example a unique key).
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *order)
              .sortWithinPartitions(*order)
              .withColumn("_rid", F.monotonically_increasing_id()))
    shared_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    ranged = ranged.withColumn("_part", F.shiftright("_rid", 33)).withColumn(
        "_idx", F.col("_rid").bitwiseAND(F.lit(_LOW_BITS)))
    counts = sorted((r["_part"], r["n"]) for r in
                    ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return ranged.withColumn(out, F.lit(None).cast("long")).drop("_rid", "_part", "_idx"), 0
    offset_df = spark.createDataFrame(offsets, "_part long, _offset long")
    numbered = (ranged.join(F.broadcast(offset_df), "_part")
                .withColumn(out, F.col("_offset") + F.col("_idx") + F.lit(1))
                .drop("_rid", "_part", "_idx", "_offset"))
    return numbered, running


def split_by_position(df: DataFrame, order: Sequence[Column], fraction: float = 0.8,
                      out: str = "split") -> DataFrame:
    """Label the first ``floor(fraction * n)`` rows under ``order`` 'train', the rest 'test'."""
    numbered, n = with_positions(df, order)
    cut = int(Fraction(str(fraction)) * n)
    return (numbered.withColumn(out, F.when(F.col("position") <= F.lit(cut), F.lit("train"))
                                .otherwise(F.lit("test")))
            .drop("position"))


def row_at(df: DataFrame, order: Sequence[Column], fraction: float = 0.8) -> Row | None:
    """The row at position ``floor(fraction * n)`` under ``order``, the last of that share; None if there is none.

    The sorted rows are written once, so that counting them and looking one up
    see the same places.  One count per partition reaches the driver.
    """
    spark = df.sparkSession
    path = run_dir(spark, "positions") + "/rows"
    (df.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order).sortWithinPartitions(*order)
     .withColumn("_rid", F.monotonically_increasing_id()).write.parquet(path))
    ranged = spark.read.parquet(path)
    counts = sorted((r["part"], r["count"]) for r in ranged.groupBy(F.shiftright("_rid", 33).alias("part")).count().collect())
    place = int(Fraction(str(fraction)) * sum(n for _, n in counts)) - 1
    for part, n in counts:
        if 0 <= place < n:
            return ranged.where(F.col("_rid") == (part << 33) + place).drop("_rid").first()
        place -= n
    return None
