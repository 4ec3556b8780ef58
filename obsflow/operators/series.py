"""Neighbours within per-key ordered series, computed in parallel segments.

The rolling mean, the next-reading target, condition changes and gaps all
look at the rows just before or after a row in its city's time order.  A
plain ``Window.partitionBy("city")`` sorts each city in a single task, so one
hot city would bound the whole job.  Here each series is cut into segments
(by default one UTC day of the order column); windows run per (key, segment),
and only the edge rows of each segment - its last ``lags`` and first
``leads`` rows - travel to find neighbours across segment boundaries,
however many empty segments lie between.  The work per task is bounded by
one key's segment, not by its whole history.

The rows are shuffled once, on columns that are never NULL: the key as text,
whether it is NULL, and the segment.  Removing copies, the windows and the
join with the edge rows all use these columns with plain equality, so that
partitioning serves every step.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
_BEFORE_ALL = -(1 << 63)


def segment_of(ts: Column, seconds: int = DAY_SECONDS) -> Column:
    """Segment number of a wall-clock timestamp: whole ``seconds`` since 1970."""
    epoch = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    return F.floor(epoch / F.lit(seconds)).cast("long")


def with_neighbours(source: DataFrame, keys: Sequence[str], order: str, values: Sequence[str],
                    lags: int = 2, leads: int = 1,
                    prepare: Callable[[DataFrame, list[str]], DataFrame] | None = None,
                    segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """``source`` with the ``values`` of the previous ``lags`` and next ``leads`` rows.

    ``(keys, order)`` must be unique, if need be after ``prepare``: it gets
    the shuffled rows and the columns they are partitioned on, and may drop or
    rewrite rows within one ``(keys, order)`` value.  For ``j`` in ``1..lags``
    the struct column ``_prev{j}`` holds the values of the j-th row before,
    NULL when there is none; ``_next{j}`` likewise after.  A NULL ``order``
    value sorts first.  Key columns compare with NULL equal to NULL.
    """
    series = []
    rows = source
    for i, k in enumerate(keys):
        rows = (rows.withColumn(f"_key{i}", F.coalesce(F.col(k).cast("string"), F.lit("")))
                .withColumn(f"_null{i}", F.col(k).isNull()))
        series += [f"_key{i}", f"_null{i}"]
    segment = series + ["_seg"]
    rows = rows.withColumn("_seg", F.coalesce(segment_of(F.col(order), segment_seconds), F.lit(_BEFORE_ALL)))
    rows = rows.repartition(*segment)
    if prepare is not None:
        rows = prepare(rows, segment)

    in_order = Window.partitionBy(*segment).orderBy(F.col(order).asc_nulls_first())
    rows = rows.withColumn("_val", F.struct(*values)).withColumn("_pos", F.row_number().over(in_order))
    for j in range(1, lags + 1):
        rows = rows.withColumn(f"_inprev{j}", F.lag("_val", j).over(in_order))
    for j in range(1, leads + 1):
        rows = rows.withColumn(f"_innext{j}", F.lead("_val", j).over(in_order))
    rows = rows.withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*segment)))
    pos, cnt = F.col("_pos"), F.col("_cnt")

    # Grouping by the keys too changes no group; it keeps both uses of the
    # shuffled rows alike in their columns, so that Spark shuffles them once.
    last, first = pos > cnt - lags, pos <= leads
    placed = F.struct("_pos", "_val")
    edges = (rows.where(last | first).groupBy(*segment, *keys)
             .agg(F.array_sort(F.collect_list(F.when(last, placed))).alias("_tail"),
                  F.array_sort(F.collect_list(F.when(first, placed))).alias("_head")))
    # Every segment holds at least one row, so the `lags` segments before one
    # hold its `lags` predecessors (and likewise for successors).
    by_segment = Window.partitionBy(*series).orderBy("_seg")
    around = []
    if lags:
        around.append(F.flatten(F.collect_list("_tail").over(by_segment.rowsBetween(-lags, -1))).alias("_before"))
    if leads:
        around.append(F.flatten(F.collect_list("_head").over(by_segment.rowsBetween(1, leads))).alias("_after"))

    out = rows.join(edges.select(*segment, *around), segment, "left")

    for j in range(1, lags + 1):
        # The j-th predecessor of the row at position p <= j lies (j - p)
        # places before the end of the preceding segments' tail.
        idx = F.size("_before") - (F.lit(j) - pos)
        outside = F.when(idx >= 1, F.element_at("_before", idx.cast("int"))["_val"])
        out = out.withColumn(f"_prev{j}", F.when(pos > j, F.col(f"_inprev{j}")).otherwise(outside))
    for j in range(1, leads + 1):
        idx = pos + F.lit(j) - cnt
        outside = F.when(idx <= F.size("_after"), F.element_at("_after", idx.cast("int"))["_val"])
        out = out.withColumn(f"_next{j}", F.when(pos + j <= cnt, F.col(f"_innext{j}")).otherwise(outside))
    return out.drop(*segment, "_val", "_pos", "_cnt", "_before", "_after",
                    *[f"_inprev{j}" for j in range(1, lags + 1)], *[f"_innext{j}" for j in range(1, leads + 1)])


def with_segments_in_reach(rows: DataFrame, order: str, reach_seconds: int,
                           segment_seconds: int = DAY_SECONDS) -> DataFrame:
    """Rows with ``_seg``, each once for every segment that a window of ``reach_seconds`` behind may need it in.

    ``_own`` is true for a row in its own segment.  Windows over time can then
    run per key and segment; afterwards only own rows count.
    """
    ts = F.col(order)
    own = segment_of(ts, segment_seconds)
    last = segment_of(ts + F.make_dt_interval(secs=F.lit(reach_seconds)), segment_seconds)
    return (rows.withColumn("_seg", F.explode(F.sequence(own, last)))
            .withColumn("_own", F.col("_seg") == own))
