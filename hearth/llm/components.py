"""Connected components of graphs that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.sources.sinks import stored


def components(links: DataFrame) -> DataFrame:
    """For each member of the links (a, b), the smallest member that it is connected to.

    Every round ties each member's larger neighbours to the least member of its
    neighbourhood and then each member and its smaller neighbours to the least of them, until
    nothing changes; the number of rounds grows with the logarithm of a component's size. Rounds
    are written to the session's checkpoint folder, so lost executors cost no earlier round.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    state = None
    while True:
        both = links.union(links.select("low", "high")).toDF("member", "other")
        least = both.groupBy("member").agg(F.min("other").alias("least")).select("member", F.least("member", "least").alias("least"))
        links = both.join(least, "member").where("other > member").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        least = links.groupBy("high").agg(F.min("low").alias("least"))
        tied = links.join(least, "high")
        links = stored(tied.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high <> low").union(least).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("high").alias("member"), F.col("low").alias("component"))
        state = now
