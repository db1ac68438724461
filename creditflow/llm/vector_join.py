"""Find near-duplicate vectors: an epsilon grid order join.

On unit vectors, a cosine of at least c is a distance of at most
sqrt(2 - 2c). The vectors are turned to their principal dimensions and sorted
by the cells of a grid of that width on the leading ones. The sequence is cut
into blocks, and blocks into intervals of the sequence; an interval's bounding
box tells which others are provably too far away. Intervals are joined
recursively, from a few long ones down to the pairs of blocks that may hold
near vectors, and only those are multiplied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from creditflow.llm.components import connected_components
from creditflow.session import new_work_dir

LEAST_COSINE = 0.9
BLOCK_ROWS = 4_096
GRID_DIMENSIONS = 4
BOX_DIMENSIONS = 16
FAN_OUT = 16
PCA_ROWS = 50_000
# Single precision finds the pairs; those closer to the limit than this are decided in double precision
MARGIN = 1e-4


def usable(vector: Column) -> Column:
    """Whether a vector has numbers only and is not zero."""
    clean = ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(clean & F.exists(vector, lambda x: x != 0), F.lit(False))


def _principal_axes(vectors: DataFrame) -> np.ndarray:
    """Leading axes as columns. They are fitted on about ``PCA_ROWS`` vectors;
    any axes give the same links, good ones skip more blocks."""
    count, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    wanted = min(BOX_DIMENSIONS, size)
    if count < 2:
        return np.eye(size, wanted)
    share = int(PCA_ROWS / max(count, PCA_ROWS) * 1_000_000)
    sample = vectors.where(F.abs(F.xxhash64("node", F.lit("axes"))) % 1_000_000 < share)
    return PCA(k=wanted, inputCol="x", outputCol="y").fit(
        sample.select(array_to_vector(F.col("vector").cast("array<double>")).alias("x"))).pc.toArray()


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    """The rows in double precision, scaled to length 1."""
    rows = rows.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps very small and very large vectors exact
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _blocks(vectors: DataFrame, axes: np.ndarray, width: float) -> DataFrame:
    """The vectors of one length in grid order, a row per block: nodes, copies,
    vectors as they came and the bounding box of their directions."""
    cells = [f"c{n}" for n in range(min(GRID_DIMENSIONS, axes.shape[1]))]

    def gridded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cell = np.floor(_unit(_matrix(batch)) @ axes[:, :len(cells)] / width).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, cell.T)],
                                                 names=["node", "copies", "vector", *cells])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                rows = _matrix(part)
                spot = _unit(rows) @ axes
                yield pa.RecordBatch.from_arrays(
                    [part.column(name).slice(0, 1) for name in cells]
                    + [pa.array([part.column(name).to_numpy().tobytes()], pa.binary()) for name in ("node", "copies")]
                    + [pa.array([rows.tobytes()], pa.binary()), pa.array([spot.min(axis=0).tolist()]),
                       pa.array([spot.max(axis=0).tolist()])],
                    names=[*cells, "nodes", "copies", "rows", "low", "high"])

    kinds = "".join(f", {name} int" for name in cells)
    placed = vectors.select("node", "copies", "vector").mapInArrow(
        gridded, f"node long, copies long, vector {vectors.schema['vector'].dataType.simpleString()}{kinds}")
    return placed.repartitionByRange(*cells, "node").sortWithinPartitions(*cells, "node").mapInArrow(
        packed, kinds[2:] + ", nodes binary, copies binary, rows binary, low array<double>, high array<double>")


def near_blocks(boxes: DataFrame, distance: float) -> DataFrame:
    """Pairs ``a`` <= ``b`` of blocks whose boxes are at most ``distance`` apart.

    ``boxes`` has ``block`` (numbered along the sequence), ``low`` and ``high``.
    Pairs of long intervals are tried first, and only near ones are divided.
    """
    last = boxes.agg(F.max("block")).first()[0]
    if last is None:
        return boxes.select(F.col("block").alias("a"), F.col("block").alias("b"))
    height = 0
    while last // FAN_OUT ** height >= FAN_OUT:
        height += 1
    extreme = lambda name, best: F.array(*(best(F.col(name)[n]) for n in range(len(boxes.first()[name]))))
    gap = F.aggregate(F.zip_with(
        F.zip_with("low_a", "high_b", lambda x, y: F.greatest(x - y, F.lit(0.0))),
        F.zip_with("low_b", "high_a", lambda x, y: F.greatest(x - y, F.lit(0.0))), lambda x, y: (x + y) * (x + y)),
        F.lit(0.0), lambda total, x: total + x)
    tops = F.sequence(F.lit(0), F.lit(last // FAN_OUT ** height))
    pairs = boxes.sparkSession.range(1).select(F.explode(tops).alias("a")).withColumn("b", F.explode(tops))
    for level in range(height, -1, -1):
        part = boxes.groupBy(F.floor(F.col("block") / FAN_OUT ** level).cast("int").alias("part")).agg(
            extreme("low", F.min).alias("low"), extreme("high", F.max).alias("high"))
        for side in "ab":
            pairs = pairs.join(part.toDF(side, f"low_{side}", f"high_{side}"), side)
        pairs = pairs.where((F.col("a") <= F.col("b")) & (gap <= distance ** 2 + 1e-9)).select("a", "b")
        if level:
            for side in "ab":
                pairs = pairs.withColumn(side, F.explode(F.sequence(
                    F.col(side) * FAN_OUT, F.col(side) * FAN_OUT + FAN_OUT - 1)))
    return pairs


def near_vectors(a: np.ndarray, b: np.ndarray, cosine: float) -> np.ndarray:
    """Which rows of a and b, unit vectors in double precision, have this cosine at least."""
    product = a.astype(np.float32) @ b.astype(np.float32).T
    near = product >= cosine
    row, column = np.nonzero(np.abs(product - np.float32(cosine)) < MARGIN)
    for at in range(0, len(row), 100_000):
        i, j = row[at:at + 100_000], column[at:at + 100_000]
        near[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    return near


def _links(left: dict, right: dict, same: bool, cosine: float) -> Iterator[tuple[np.ndarray, ...]]:
    """Of each linked node: its copies linked here, and a node that all nodes
    connected to it here share."""
    for at in range(0, len(left["nodes"]), 512):
        near = near_vectors(left["unit"][at:at + 512], right["unit"], cosine)
        rows = left["nodes"][at:at + 512]
        if same:
            near[np.arange(len(rows)), at + np.arange(len(rows))] = False
        if not near.any():
            continue
        top = np.iinfo(np.int64).max
        row_mark, column_mark = rows.copy(), right["nodes"].copy()
        while True:
            lowest = np.minimum(row_mark, np.where(near, column_mark, top).min(axis=1))
            below = np.minimum(column_mark, np.where(near, lowest[:, None], top).min(axis=0))
            if (lowest == row_mark).all() and (below == column_mark).all():
                break
            row_mark, column_mark = lowest, below
        linked = near.any(axis=1)
        yield rows[linked], near[linked] @ right["copies"], row_mark[linked]
        linked = near.any(axis=0)
        counts = np.zeros(int(linked.sum()), np.int64) if same else left["copies"][at:at + 512] @ near[:, linked]
        yield right["nodes"][linked], counts, column_mark[linked]


def _compared(table: pa.Table, cosine: float, kind: str) -> pa.Table:
    """Links between the two blocks of a pair, or within one."""
    table = table.combine_chunks().sort_by("block")
    read = lambda row: {name: np.frombuffer(row[name], np.int64) for name in ("nodes", "copies")} | {
        "unit": _unit(np.frombuffer(row["rows"], kind).reshape(len(row["nodes"]) // 8, -1))}
    sides = [read(row) for row in table.to_pylist()]
    parts = [(np.zeros(0, np.int64),) * 3, *_links(sides[0], sides[-1], len(sides) == 1, cosine)]
    return pa.table([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*parts)],
                    names=["node", "links", "other"])


def linked_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors are linked when their cosine in double precision is at least
    ``cosine``. ``n_links`` counts the other vectors linked directly, copies
    included; ``component_id`` is the smallest ``vec_id`` that links reach, and
    that row is kept. Vectors that are null, empty or zero or hold nulls or
    non-finite numbers stand alone, as do vectors without others of their
    length. Rows with the same ``vec_id`` and vector count as one.
    """
    spark = vectors.sparkSession
    folder, classes = new_work_dir(spark, "vectors"), new_work_dir(spark, "vector-classes")
    # equal vectors are one node
    node = F.when(usable(F.col("embedding")), F.xxhash64("embedding"))
    vectors.select("vec_id", node.alias("node"), F.col("embedding").alias("vector")).distinct().write.parquet(folder)
    rows = spark.read.parquet(folder)
    rows.where("node IS NOT NULL").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first"), F.first("vector").alias("vector")).write.parquet(classes)
    nodes, links = spark.read.parquet(classes), None
    for (size,) in nodes.select(F.size("vector")).distinct().collect():  # one as a rule
        found = _links_of_length(nodes.where(F.size("vector") == size), cosine)
        links = found if links is None else links.union(found)
    if links is None:
        links = spark.createDataFrame([], "node long, links long, other long")
    linked = new_work_dir(spark, "vector-links")
    links.groupBy("node", "other").agg(F.sum("links").alias("links")).write.parquet(linked)
    links = spark.read.parquet(linked)

    parts = connected_components(links.select("node", "other"))
    named = nodes.select("node", "copies", "first").join(parts, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    about = named.join(lowest, "component").join(counts, "node", "left").select(
        "node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.select("vec_id", "node").join(about, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def _links_of_length(nodes: DataFrame, cosine: float) -> DataFrame:
    """``node``, ``links`` and ``other`` for vectors of one length."""
    spark, distance = nodes.sparkSession, float(np.sqrt(max(2 - 2 * cosine, 0)))
    folder = new_work_dir(spark, "vector-blocks")
    _blocks(nodes, _principal_axes(nodes), max(distance, 1e-6)).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    cells = [name for name in blocks.columns if name[0] == "c" and name[1:].isdigit()]
    # the first node tells blocks with the same cell apart
    number = F.row_number().over(Window.orderBy(*cells, "key")) - 1
    keyed = blocks.withColumn("key", F.xxhash64("nodes"))
    boxes = keyed.select("key", *cells, "low", "high").withColumn("block", number)
    numbered = keyed.select("key", "nodes", "copies", "rows").join(boxes.select("key", "block"), "key").drop("key")
    pairs = near_blocks(boxes.select("block", "low", "high"), distance)
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    kind = "f4" if isinstance(nodes.schema["vector"].dataType.elementType, FloatType) else "f8"
    compare = lambda table: _compared(table, cosine, kind)
    return sides.join(numbered, "block").groupBy("a", "b").applyInArrow(compare, "node long, links long, other long")
