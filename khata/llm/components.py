"""Connected components of a link table, as repeated DataFrame joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from khata.llm.tables import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 31))).first())


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots; root is the smallest node it reaches.

    ``links`` has long columns ``a`` and ``b``. Each round hangs every node's larger
    neighbours, then its smaller ones, on the smallest neighbour; the links shrink
    to one star per component. Rounds grow with the logarithm of a component's
    length, and each round is written to the shared folder.
    """
    links = saved(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = _state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every node keeps a link to its own smallest neighbour, so nothing comes apart.
        large = saved(large.union(least.where("m < a")).distinct(), "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = saved(small.union(least).distinct(), "links")
        if (now := _state(links)) == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
