"""Per-group ranks and totals for groups of any size.

Most groups (journeys of ordinary users) are small: a window partitioned by
the group key computes ranks and totals inside one task. A group that can be
very large (a journey of a heavy user) must not be sorted in one task, so
:class:`SpreadGroups` computes the same values spread over many tasks:

* rank: range-partition the rows by (group key, order) so one group spans
  several partitions, number the rows inside each (partition, group) piece,
  and add the sizes of the group's pieces in earlier partitions (a small
  table: at most one piece per partition boundary plus one per group);
* total: an aggregate per group (map-side partial aggregation) joined back
  on the group key; adaptive execution splits a skewed join partition.

Each spread step reads its input twice, so its result is checkpointed into
the session's checkpoint folder: the next step starts from a short lineage
instead of doubling the plan.

Both classes offer the same two methods so a computation is written once
and run on either side of a split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import ensure_checkpoint_dir


class WindowGroups:
    """Ranks and totals with windows: for groups known to be small."""

    def __init__(self, keys: Sequence[str]):
        self.keys = list(keys)

    def rank(self, df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
        return df.withColumn(name, F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(*order)).cast("int"))

    def totals(self, df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        w = Window.partitionBy(*self.keys)
        return df.select("*", *[agg.over(w).alias(name) for name, agg in aggs.items()])


class SpreadGroups:
    """Ranks and totals spread over many tasks: for groups of any size."""

    def __init__(self, keys: Sequence[str], partitions: int):
        self.keys = list(keys)
        self.partitions = int(partitions)

    @staticmethod
    def _cut(df: DataFrame) -> DataFrame:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    def rank(self, df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
        keys = self.keys
        ranged = (df.repartitionByRange(self.partitions, *[F.col(k) for k in keys], *order)
                  .withColumn("_piece", F.spark_partition_id()))
        local = self._cut(ranged.withColumn("_local", F.row_number().over(
            Window.partitionBy("_piece", *keys).orderBy(*order))))
        pieces = local.groupBy("_piece", *keys).agg(F.count(F.lit(1)).alias("_size"))
        before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = pieces.select("_piece", *keys,
                                F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
        return self._cut(local.join(offsets, ["_piece", *keys])
                         .withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
                         .drop("_piece", "_local", "_offset"))

    def totals(self, df: DataFrame, aggs: dict[str, Column]) -> DataFrame:
        per_group = df.groupBy(*self.keys).agg(*[agg.alias(name) for name, agg in aggs.items()])
        return self._cut(df.join(per_group, self.keys))
