"""Connected components of a link table.

``connected_components`` alternates two steps until nothing changes: every node
passes the smallest node it knows to its larger neighbours, then to its smaller
ones. The number of rounds grows with the logarithm of the longest chain, no
step gathers a component in one place, and each round is written to the
checkpoint folder so that a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stardeck.session import run_dir, save


def _smallest_seen(links: DataFrame) -> DataFrame:
    """Each node with the smallest node among itself and its ``b`` values."""
    return links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest member) for every node that has a link.

    ``links`` has two integer columns ``a`` and ``b``, in either order; NULL
    ends, loops and repeated links are ignored. A link table without rows gives
    no rows.
    """
    spark = links.sparkSession
    work = run_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = save(links, f"{work}/0")
    before, step = None, 0
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before, step = now, step + 1
        both = links.union(links.select("b", "a"))
        larger = both.join(_smallest_seen(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = save(larger.where("a <> b").distinct(), f"{work}/{step}-larger")
        low = _smallest_seen(larger)
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = save(smaller.union(low.select("a", "low")).distinct(), f"{work}/{step}")
