"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has columns ``a`` and ``b``; direction and repeats do not matter.
    Returns (id, component) for every id that has a link to another one. Large
    and small stars alternate: each id points its larger, then its smaller
    neighbours to the smallest it knows, until every component is one star.
    Links never outgrow their first number, and each round's are kept as a
    table, so a lost executor costs one round.
    """
    greater, less = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = materialize(links.where("a != b").select(greater, less).distinct())
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        state = now
