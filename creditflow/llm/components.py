"""Connected components of a graph whose edges are rows of a frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.session import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``component`` for every node that has an edge and is
    not itself the smallest of its component.

    ``edges`` has two columns of node numbers, in any order and with repeats.
    Every round links each node's larger neighbours, then its smaller ones, to
    the smallest node next to it, until only stars are left. Counts of rounds
    grow with the logarithm of the graph, and each ends in a written table.
    """
    spark = edges.sparkSession
    a, b = (F.col(name) for name in edges.columns)
    pairs, before = edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), None
    while True:
        folder = new_work_dir(spark, "components")
        pairs.write.parquet(folder)
        pairs = spark.read.schema("u long, v long").parquet(folder)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        pairs = _to_smallest_below(_to_smallest_around(pairs))


def _to_smallest_around(pairs: DataFrame) -> DataFrame:
    """Link the larger neighbours of each node to the smallest node next to it."""
    both = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _to_smallest_below(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low"))
    others = pairs.join(lowest, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return others.union(lowest.select("u", F.col("low").alias("v"))).distinct()
