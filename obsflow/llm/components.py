"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.common import looked_up, saved


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node with a link; component is the smallest node reachable.

    Each pass first ties all larger neighbours of a node to its smallest one,
    then ties smaller neighbours likewise, until every component is a star.
    Passes grow with the logarithm of the component size. A pass keeps at most
    one row per link, and the links of a node with very many stay spread over
    all tasks: they get its minimum by broadcast, those of other nodes by a join.
    """
    stars = saved(
        links.select(F.greatest(left, right).cast("long").alias("u"), F.least(left, right).cast("long").alias("v"))
        .where("u <> v").distinct(), "links")
    state = None
    while True:
        new_state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if new_state == state or not new_state[0]:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                stars.select("v", "v").distinct())
        state = new_state
        both, many = stars.union(stars.select("v", "u")), new_state[0]
        low = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"), F.count_if(F.col("v") > F.col("u")).alias("rows"))
        large = looked_up(both.where("v > u"), low, "u", many).select(F.col("v").alias("u"), F.col("low").alias("v"))
        low = large.groupBy("u").agg(F.min("v").alias("low"), F.count(F.lit(1)).alias("rows"))
        small = looked_up(large, low, "u", many).where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = saved(small.union(low.select("u", "low")).distinct(), "links")
