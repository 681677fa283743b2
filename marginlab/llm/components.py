"""Connected components of a link table, by repeated contraction towards the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlab.sources.sinks import stage


def _towards_minimum(links: DataFrame) -> DataFrame:
    """Replace each link (a, b), a > b, so that both ends point at the smallest neighbour of either end.

    Minima are aggregated before they are joined back, so a node with very many
    links is summed up on the map side and its links can be split over tasks.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("near")).select(
        F.col("a").alias("node"), F.least("a", "near").alias("least"))
    at_a = links.join(least, links.a == least.node).select("a", "b", F.col("least").alias("m"))
    low = least.select(F.col("node").alias("other"), F.col("least").alias("m_b"))
    ends = at_a.join(low, at_a.b == low.other).select("a", "b", F.least("m", "m_b").alias("m"))
    moved = ends.select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("x"))
    return moved.select("x.a", F.col("x.m").alias("b")).where("a > b").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """Label every node that has a link with the smallest id it can reach.

    ``links`` has two long columns, one row per link in either direction;
    nulls and links of a node to itself are left out.  Returns (node,
    component).  Every step is written below the shared folder, so a lost
    executor costs one step, and the loop ends when a step changes nothing.
    """
    a, b = (F.col(f"`{name}`").cast("long") for name in links.columns[:2])
    links = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = stage(spark, links, "links")
    seen = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen or not now[0]:
            break
        seen = now
        links = stage(spark, _towards_minimum(links), "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
