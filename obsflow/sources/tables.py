"""Named tables: read, describe, create, append and overwrite.

Tables live as Parquet folders (or single files) under a base path, one per
name.  Other formats and catalog tables are reachable through ``fmt`` and
``options``, for example ``fmt="jdbc"`` with a ``dbtable`` option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.schemas import RAW, RAW_COLUMNS
from obsflow.session import path_exists


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read a whole named table."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(base, name))
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "jdbc":
        return reader.option("dbtable", name).load()
    return reader.load(table_path(base, name))


def read_table_at(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table of known columns, also when it has no rows yet."""
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, base: str) -> DataFrame:
    """The raw readings table with its nine columns in table order."""
    return read_table(spark, base, "weather_observations").select(*RAW_COLUMNS)


def type_name(dt: T.DataType) -> str:
    """SQL type name in upper case, e.g. TIMESTAMP_NTZ or ARRAY<BIGINT>."""
    return dt.simpleString().upper()


def describe(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of each table: name, 1-based ordinal, column and type.

    Only schemas are read, never rows.
    """
    rows = [(name, i + 1, f.name, type_name(f.dataType))
            for name, df in tables.items() for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(
        rows, "table_name string, ordinal int, column_name string, data_type string")


def create_raw_table(spark: SparkSession, path: str) -> None:
    """Create an empty raw table at ``path`` unless one exists; safe to repeat."""
    if not path_exists(spark, path):
        spark.createDataFrame([], RAW).write.mode("ignore").parquet(path)


def append_raw(rows: DataFrame, path: str) -> None:
    """Append rows to the raw table; existing files are never touched."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in RAW.fields]) \
        .write.mode("append").parquet(path)
