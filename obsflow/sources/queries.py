"""Tables loaded by SQL text, for users who know which columns and rows they want."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

#: What training starts from.
MODEL_COLUMNS = """
SELECT city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, temp_rolling_avg_c
FROM weather_observations_cleaned
ORDER BY city, observed_at
"""


def query_table(table: DataFrame, name: str, text: str = MODEL_COLUMNS, parameters: Mapping[str, Any] | None = None) -> DataFrame:
    """The result of the query ``text``, in which ``table`` is known as ``name``.

    ``parameters`` fill named markers such as ``:city``; they are passed apart
    from the text, so quotes or SQL words in them are data.  Spark reads only
    the columns and rows that the query needs.  The text has to be a query: it
    is parsed as a subquery, in which statements that write, create or drop
    are syntax errors.  The session's own tables and views can be named too.
    """
    spark = table.sparkSession
    view = f"queried_{uuid.uuid4().hex}"
    table.createTempView(view)
    try:
        return spark.sql(f"WITH `{name}` AS (TABLE {view})\nSELECT * FROM (\n{text.strip().rstrip(';')}\n)", args=dict(parameters or {}))
    finally:
        spark.catalog.dropTempView(view)
