"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.ordering import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node
    of ``links`` (columns ``a`` and ``b``) except the smallest of each component.

    Each round hangs every node's larger neighbours, then its smaller ones,
    on its smallest neighbour, until each component is one star.  That takes
    about log(longest path) rounds.  Each round is stored, so a lost executor
    costs one round at most.  Smallest neighbours are combined before they
    are shuffled, and large stars are joined as skewed partitions."""
    stars = materialize(links.filter("a != b")
                        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return stars.withColumnRenamed("low", "component")
        state = now
        both = stars.unionAll(stars.select("low", "node")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (both.filter("other > node").join(lowest, "node")
                 .select(F.col("other").alias("node"), F.least("node", "low").alias("low")).distinct())
        lowest = large.groupBy("node").agg(F.min("low").alias("lowest"))
        small = (large.join(lowest, "node")
                 .select(F.explode(F.array(F.struct("node", F.col("lowest").alias("low")),
                                           F.struct(F.col("low").alias("node"), F.col("lowest").alias("low")))).alias("link"))
                 .select("link.*").filter("node != low"))
        stars = materialize(small.distinct())
