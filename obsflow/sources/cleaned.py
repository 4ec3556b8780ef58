"""The cleaned table on storage: full rebuilds, each followed by merges of some cities.

A rebuild writes ``rebuild=N/merge=0`` under the table's folder; a merge adds
``merge=M`` beside it with all rows of the cities it touches.  Files are never
changed once written.  Readers take the latest complete rebuild and, of each
city, the rows of its latest merge, so a write that fails changes nothing for
them.  Older rebuilds can be deleted when nobody reads them any more.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.schemas import CLEANED_COLUMNS
from obsflow.session import folder_names, path_exists


def _numbers(spark: SparkSession, path: str, name: str) -> list[int]:
    return sorted(int(f.split("=")[1]) for f in folder_names(spark, path) if f.startswith(f"{name}="))


def _complete(spark: SparkSession, folder: str) -> bool:
    return path_exists(spark, f"{folder}/_SUCCESS")


def _latest_rebuild(spark: SparkSession, path: str) -> str:
    for n in reversed(_numbers(spark, path, "rebuild")):
        if _complete(spark, f"{path}/rebuild={n}/merge=0"):
            return f"{path}/rebuild={n}"
    raise FileNotFoundError(f"no complete cleaned table at {path}")


def write_rebuild(rows: DataFrame, path: str, also: Sequence[str] = ()) -> None:
    """Replace the whole table.  ``also`` names further columns to store, which merges don't keep up to date."""
    n = max(_numbers(rows.sparkSession, path, "rebuild"), default=0) + 1
    rows.select(*CLEANED_COLUMNS, *also).write.parquet(f"{path}/rebuild={n}/merge=0")


def write_merge(rows: DataFrame, path: str) -> None:
    """Replace the rows of the cities in ``rows``, NULL being one of them; others stay."""
    rebuild = _latest_rebuild(rows.sparkSession, path)
    m = max(_numbers(rows.sparkSession, rebuild, "merge")) + 1
    rows.select(*CLEANED_COLUMNS).write.parquet(f"{rebuild}/merge={m}")


def _folders(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """All complete writes since the last rebuild, with the number of each as ``merge``, and the last number."""
    rebuild = _latest_rebuild(spark, path)
    merges = [m for m in _numbers(spark, rebuild, "merge") if _complete(spark, f"{rebuild}/merge={m}")]
    return spark.read.option("basePath", rebuild).parquet(*[f"{rebuild}/merge={m}" for m in merges]), merges[-1]


def read(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last complete write left it."""
    rows, last = _folders(spark, path)
    if last:
        # Nothing replaces the last merge, so only older rows are held against later ones.
        # City names, one per series, are few beside the rows; sent to every task they save shuffling the table.
        latest = rows.where("merge > 0").groupBy("city").agg(F.max("merge").alias("merge")).alias("latest")
        older = rows.where(F.col("merge") < last).alias("rows").join(
            F.broadcast(latest), F.col("rows.city").eqNullSafe(F.col("latest.city")) & (F.col("rows.merge") < F.col("latest.merge")), "left_anti")
        rows = rows.where(F.col("merge") == last).unionByName(older)
    return rows.select(*CLEANED_COLUMNS)


def read_rebuild(spark: SparkSession, path: str) -> DataFrame:
    """The table as its last rebuild left it, with all columns stored then."""
    return spark.read.parquet(f"{_latest_rebuild(spark, path)}/merge=0")


def read_last_merge(spark: SparkSession, path: str) -> DataFrame:
    """The rows that the last complete write brought: after a merge, all of the cities it touched."""
    rows, last = _folders(spark, path)
    return rows.where(F.col("merge") == last).select(*CLEANED_COLUMNS)
