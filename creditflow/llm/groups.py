"""Bring rows that share a key together without ever listing their pairs.

Nodes (64-bit numbers of texts or lines) with an equal key are linked to the
smallest of them. The connected components of these links are groups, and all
comparisons take place within a group: small ones in one task, large ones dealt
into parts of which every two meet in a task of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def links_by_key(rows: DataFrame) -> DataFrame:
    """Pairs ``node`` and ``other`` that connect all nodes with an equal key."""
    lead = F.first("node").over(Window.partitionBy("key").orderBy("node"))
    return rows.select("node", F.coalesce("other", lead).alias("other")).where("node != other").distinct()


class Sieve:
    """A bit table of fixed size (4 MB) that most numbers outside a set fail.

    Filtering by it before a join keeps rows without a partner out of the
    shuffle. It never turns a member away; with very many members it only lets
    more others through.
    """

    BITS = 1 << 25
    PART = 1 << 15  # bits of one row of bitmap_construct_agg

    def __init__(self, members: DataFrame):
        spot = F.pmod(F.col(members.columns[0]), F.lit(self.BITS)) + 1
        parts = members.select(spot.alias("spot")).groupBy(F.bitmap_bucket_number("spot").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("spot")).alias("bits")).collect()  # 1024 rows at most
        table = np.zeros((self.BITS // self.PART, self.PART // 8), np.uint8)
        for row in parts:
            table[row.part - 1] = np.frombuffer(row.bits, np.uint8)
        self.table = members.sparkSession.sparkContext.broadcast(table.reshape(-1))

    def passes(self, numbers: np.ndarray) -> np.ndarray:
        spot = numbers & (self.BITS - 1)
        return (self.table.value[spot >> 3] >> (spot & 7).astype(np.uint8)) & 1 > 0

    def column(self, name: str) -> Column:
        """Whether the numbers of a column pass; nulls don't."""
        def passing(numbers: pa.Array) -> pa.Array:
            return pa.array(self.passes(numbers.fill_null(0).to_numpy()) & numbers.is_valid().to_numpy(False))
        return F.arrow_udf(passing, "boolean")(name)


def with_roots(components: DataFrame) -> DataFrame:
    """``node`` and ``group`` of every node with a link, the smallest ones too."""
    return components.union(components.select("component", "component").distinct()).toDF("node", "group")


def deal_groups(members: DataFrame, weight: str, most_rows: int, most_weight: int) -> DataFrame:
    """Add ``tiles``: where each row of a ``group`` has to be compared.

    A group beyond ``most_rows`` or a total ``weight`` of ``most_weight`` falls
    into parts. A row goes to one tile for each part, with ``side`` 0 or 1; in a
    tile of two parts only pairs across the sides are new.
    """
    parts = F.greatest(F.ceil(F.count("*") / F.lit(most_rows)), F.ceil(F.sum(weight) / F.lit(most_weight)), F.lit(1))
    sized = members.join(members.groupBy("group").agg(parts.cast("int").alias("parts")), "group")
    tiles = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.xxhash64("group", F.least(other, F.col("own")), F.greatest(other, F.col("own"))).alias("tile"),
        (F.when(other < F.col("own"), 1).otherwise(0)).alias("side")))
    return sized.withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("tiles", tiles)


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal ``key``, across batches."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        values = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(values)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            if begin == end:
                continue
            if waiting and waiting[0].column(key)[0].as_py() != values[begin]:
                yield pa.Table.from_batches(waiting)
                waiting = []
            waiting.append(batch.slice(begin, end - begin))
    if waiting:
        yield pa.Table.from_batches(waiting)


def whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of all batches, cut only where ``key`` changes."""
    waiting: list[pa.RecordBatch] = []  # of one key
    for batch in batches:
        if not len(batch):
            continue
        values = batch.column(key).to_numpy()
        last = int(np.flatnonzero(values != values[-1]).max(initial=-1)) + 1
        if last or waiting and waiting[0].column(key)[0].as_py() != values[0]:
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)
