"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from survrate.llm.tables import stored


def smallest_reachable(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with.

    Nodes without an edge are not listed.  In turn, every node's larger and
    smaller neighbours are linked to the smallest one around it, which keeps the
    components and flattens each into a star.  No step gathers the neighbours
    of a node.  The smallest ones are written out before each join, which can then
    split the links of a node that has very many.
    """
    stars = edges.select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("component"),
    ).where("node > component").distinct()
    seen = None
    while True:
        both = stars.unionByName(stars.select(
            F.col("component").alias("node"), F.col("node").alias("component")))
        lowest = stored(
            both.groupBy("node").agg(F.min("component").alias("low")).select(
                "node", F.least("node", "low").alias("low")), "smallest-around")
        large = both.join(lowest, "node").where("component > node").select(
            F.col("component").alias("node"), F.col("low").alias("component")).distinct()
        lowest = stored(large.groupBy("node").agg(F.min("component").alias("low")), "smallest-around")
        small = large.join(lowest, "node")
        stars = stored(
            small.where("component > low").select(
                F.col("component").alias("node"), F.col("low").alias("component"),
            ).unionByName(lowest.withColumnRenamed("low", "component")).distinct(),
            "components")
        now = stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)")),
        ).first()
        if now == seen:
            return stars
        seen = now
