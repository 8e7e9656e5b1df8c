"""Connected components of a graph of ids, and joins that keep large texts in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.session import materialize

#: Rows of ids and small columns that may be broadcast (about 64 MB); more are joined by a shuffle.
BROADCAST_ROWS = 2_000_000


def connected_components(pairs: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``pairs`` (two long columns).

    Links are turned towards the smallest neighbour until every node points at
    its component's smallest one (alternating large and small stars), which takes
    a number of steps that grows with the logarithm of the longest path.  Hot
    nodes are combined before the shuffle and split by adaptive joins.
    """
    a, b = (F.col(c) for c in pairs.columns)
    links = materialize(pairs.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct(), "links")
    state = None
    while (now := links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()) != state:
        state = now
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(small.union(low.select("u", F.col("m").alias("v"))).distinct(), "links")
    roots = links.select(F.col("v").alias("u"), "v").distinct()
    return links.union(roots).select(F.col("u").alias("node"), F.col("v").alias("component"))


def join_small(large: DataFrame, small: DataFrame, on: str | list[str], how: str = "inner", values: str = "1") -> DataFrame:
    """Join wide rows with narrow ones: broadcast if those are few, else by a shuffle.

    ``values`` is how many values a narrow row has besides its key, for rows with arrays.
    The narrow rows are written first, since they are both counted and joined.
    """
    small = materialize(small, "narrow-rows")
    held = small.agg(F.sum(F.expr(values).cast("long"))).first()[0] or 0
    return large.join(F.broadcast(small) if held <= BROADCAST_ROWS else small, on, how)
