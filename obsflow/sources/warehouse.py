"""Raw and cleaned layers as catalog schemas, for work with SQL and plain table names.

The raw table fills in the load time of rows that are inserted without one.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.plans.cleaning import cleaned_frame
from obsflow.schemas import CLEANED_COLUMNS, RAW, READING
from obsflow.session import prepare

LOAD_TIME = "ingested_at"


@dataclass(frozen=True)
class Warehouse:
    """Names of the two schemas, and the folder that holds their tables."""

    folder: str
    raw_schema: str = "raw"
    cleaned_schema: str = "cleaned"

    @property
    def raw(self) -> str:
        return f"`{self.raw_schema}`.weather_observations"

    @property
    def cleaned(self) -> str:
        return f"`{self.cleaned_schema}`.weather_observations_cleaned"


def create(spark: SparkSession, places: Warehouse) -> None:
    """Create both schemas and the raw table where absent; what exists stays as it is.

    The cleaned table comes with its first write.
    """
    prepare(spark)
    for schema in (places.raw_schema, places.cleaned_schema):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION :folder", args={"folder": f"{places.folder}/{schema}"})
    columns = [f"{name} {RAW[name].dataType.simpleString()}" for name in READING]
    spark.sql(f"CREATE TABLE IF NOT EXISTS {places.raw} ({', '.join(columns)}, "
              f"{LOAD_TIME} TIMESTAMP_NTZ DEFAULT localtimestamp()) USING parquet")


def insert_readings(rows: DataFrame, places: Warehouse) -> None:
    """Append readings; without a column for the load time all get the time of this insert."""
    columns = ", ".join(c for c in [*READING, LOAD_TIME] if c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {places.raw} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def read_raw(spark: SparkSession, places: Warehouse) -> DataFrame:
    """The raw readings with all columns of a raw table; these never came from a topic."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in RAW.fields if f.name not in (*READING, LOAD_TIME)}
    return spark.table(places.raw).withColumns(missing)


def rebuild_cleaned(spark: SparkSession, places: Warehouse) -> DataFrame:
    """Replace the whole cleaned table by one built from the raw table, and return it.

    The new rows go to a folder of their own.  The table points to it once it
    is complete, so until then, and after a failure, readers see the old one.
    """
    folder = f"{places.folder}/{places.cleaned_schema}/rebuild_{uuid.uuid4().hex}"
    cleaned_frame(read_raw(spark, places)).select(*CLEANED_COLUMNS).write.parquet(folder)
    if spark.catalog.tableExists(places.cleaned):
        spark.sql(f"ALTER TABLE {places.cleaned} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(places.cleaned)
    else:
        spark.catalog.createTable(places.cleaned, path=folder, source="parquet")
    return spark.table(places.cleaned)
