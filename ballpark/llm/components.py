"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every linked id: rows of ``id`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``. Each round points the larger
    neighbours of every node, then the smaller ones, at its smallest neighbour, until
    every component is a star around its smallest id. The number of rounds grows with the
    logarithm of the longest chain; every round is joins and aggregations of narrow rows,
    written down before the next, and a hub's links are never gathered in one place.
    """
    high, low = F.greatest("a", "b"), F.least("a", "b")
    stars = stored(links.where("a <> b").select(high.alias("v"), low.alias("m")).distinct(), "links")
    seen = None
    while True:
        size = stars.agg(F.count("*"), F.sum(F.pmod(F.xxhash64("v", "m"), F.lit(2**40)))).first()
        if tuple(size) == seen:
            return stars.select(F.col("v").alias("id"), F.col("m").alias("component")).unionAll(
                stars.select("m", "m").distinct()
            )
        seen = tuple(size)
        both = stars.unionAll(stars.select("m", "v")).toDF("u", "v")
        roots = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(roots, "u").where("v > u").select("v", "m").distinct()
        roots = large.groupBy("v").agg(F.min("m").alias("root"))
        small = large.join(roots, "v").select(
            F.inline(F.array(F.struct("v", F.col("root").alias("m")), F.struct(F.col("m").alias("v"), F.col("root").alias("m"))))
        )
        stars = stored(small.where("v <> m").distinct(), "links")
