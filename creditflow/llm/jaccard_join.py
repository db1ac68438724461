"""Find documents whose word shingles overlap: a join on parity sketches.

A document is the set of its word shingles. Two sets that are similar enough
differ in few shingles, and the bound on their number follows from the size
of the smaller set. So sets are put into size bands; within a band each shingle
flips one bit of a sketch, and the Hamming distance of two sketches is at most
the number of shingles by which the sets differ. When a sketch is cut into more
blocks than that, similar sets have at least one equal block: the blocks'
values are the keys of the join. Sets with an equal block are compared by small
sketches first, so sets that have only a passage in common stay apart. What is
near enough is gathered into groups, and the exact comparison takes place inside
tasks, group by group, by the sets themselves.

Equal sets are one node throughout, so copies cost nothing after the first
step, and no list of pairs is ever written: a group yields at most one link for
each of its members.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import lgamma, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm import groups as G
from creditflow.llm import text_arrays as A
from creditflow.llm.components import connected_components
from creditflow.session import new_work_dir

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BAND_GROWTH = 1.5
# A part of a group holds about so many documents and shingles at most
PART_DOCUMENTS = 4_000
PART_SHINGLES = 2_000_000
SKETCH_BITS = 1 << 26
# Blocks that more documents share say little; they count only where a document has hardly others
MOST_SHARING = 32
BAND_BITS = 6  # the lowest bits of a key tell its band
PAIRS_AT_ONCE = 1 << 16


class Bands(NamedTuple):
    """Size bands: the first size of each, and for sets of which the smaller one
    lies in it, the blocks of a sketch and how many of them may be empty."""

    edges: np.ndarray
    blocks: np.ndarray
    slack: np.ndarray


def size_bands(percent: int, largest: int = 1 << 32) -> Bands:
    """Bands for links of at least ``percent`` per cent similarity.

    Blocks without shingles say nothing, so there are some more blocks than the
    bound asks for: enough that hardly any set has more empty ones.
    """
    edges, blocks, slack = [1], [], []
    while edges[-1] < largest:
        low, high = edges[-1], max(int(edges[-1] * BAND_GROWTH), edges[-1] + 1)
        differ = (100 - percent) * (high - 1) // percent
        best, extra, spare = None, 0, 0
        while differ and spare <= 2 * differ + 8:
            count, empty = differ + 1 + spare, spare + 1
            chance = lgamma(count + 1) - lgamma(empty + 1) - lgamma(count - empty + 1) + low * log(1 - empty / count)
            if best is None or chance < best:
                best, extra = chance, spare
            if chance < log(1e-5):
                break
            spare += 1 + spare // 20
        blocks.append(differ + 1 + extra if differ else 0)
        slack.append(extra)
        edges.append(high)
    return Bands(np.array(edges), np.array(blocks), np.array(slack))


def _block_keys(shingles: np.ndarray, first: np.ndarray, docs: np.ndarray, band: np.ndarray,
                bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of the blocks of some documents, each under a band, their documents, and
    how many more blocks each of these could do without."""
    counts = np.diff(first)[docs]
    begin = np.concatenate([[0], np.cumsum(counts)])
    owner = np.repeat(np.arange(len(docs)), counts)
    values = shingles[np.arange(begin[-1]) - np.repeat(begin[:-1] - first[docs], counts)]
    block = ((values >> np.uint64(18)) * bands.blocks[band][owner].astype(np.uint64)) >> np.uint64(32)
    if not len(values):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    # shingles are in order, so those of a block stand together
    start = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (owner[1:] != owner[:-1])]))
    flipped = np.bitwise_xor.reduceat(A.mix(values), start)
    label = (band[owner[start]].astype(np.uint64) << np.uint64(40)) | block[start]
    keys, holders = A.mix(flipped ^ A.mix(label + np.uint64(1))), owner[start]
    empty = bands.blocks[band] - np.bincount(holders, minlength=len(docs))
    more, filled = [(keys, holders)], block[start].astype(np.int64)
    for doc in np.flatnonzero(empty > bands.slack[band]):  # rare: its empty blocks count too
        at = slice(*np.searchsorted(holders, [doc, doc + 1]))
        missing = np.setdiff1d(np.arange(bands.blocks[band[doc]]), filled[at]).astype(np.uint64)
        label = (np.uint64(band[doc]) << np.uint64(40)) | missing
        more.append((A.mix(A.mix(label + np.uint64(1))), np.full(len(missing), doc)))
    keys, holders = (np.concatenate(column) for column in zip(*more))
    keys = keys >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | band[holders].astype(np.uint64)
    return keys, docs[holders], np.maximum(bands.slack[band] - empty, -1)[holders]


def sketch_keys(shingles: np.ndarray, first: np.ndarray, percent: int, bands: Bands) -> tuple[np.ndarray, ...]:
    """Join keys of every set, the number of the set each belongs to, and how many
    keys of that band the set can do without.

    A set takes part in its own band, and in lower ones if it can be the
    larger partner of a set there.
    """
    size = np.diff(first)
    own = np.searchsorted(bands.edges, size, side="right") - 1
    smallest = -(-size * percent // 100)  # size of the smallest partner
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for down in range(int(np.max(own, initial=0)) + 1):
        band = own - down
        part = np.flatnonzero((size > 0) & (band >= 0) & (smallest < bands.edges[band + 1]))
        if not len(part):
            break
        part = part[bands.blocks[band[part]] > 0]
        found.append(_block_keys(shingles, first, part, band[part], bands))
    return tuple(np.concatenate(column) for column in zip(*found))


def _nodes(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit number for each set, equal for equal sets."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(A.mix(shingles), out=total[1:], dtype=np.uint64)
    return A.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).astype(np.int64)


def small_sketches(shingles: np.ndarray, first: np.ndarray) -> list[bytes]:
    """A parity sketch of each set with at least as many bits as shingles.

    Half of a sketch XOR the other half is the sketch of half the width, so sets of
    different sizes can be compared.
    """
    size = np.diff(first)
    width = 1 << np.ceil(np.log2(np.maximum(size, 64))).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(width)])
    place = A.mix(shingles) & np.repeat(width - 1, size).astype(np.uint64)
    flags = np.bincount(place.astype(np.int64) + np.repeat(bounds[:-1], size), minlength=bounds[-1]) & 1
    data, ends = np.packbits(flags.astype(np.uint8)).tobytes(), (bounds // 8).tolist()
    return [data[begin:end] for begin, end in zip(ends[:-1], ends[1:])]


def shingle_counts(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``own`` (a hash of the text), ``node`` (null without shingles),
    ``n_shingles`` and ``sketch`` of every document."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sizes, sketches = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], []
            for text in A.text_slices(batch.column("text")):
                shingles, first = A.shingle_sets(text.data, text.bounds, words)
                nodes.append(_nodes(shingles, first))
                sizes.append(np.diff(first))
                sketches += small_sketches(shingles, first)
            sizes = np.concatenate(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("own"), pa.array(np.concatenate(nodes), mask=sizes == 0), pa.array(sizes),
                 pa.array(sketches, pa.binary())], names=["doc_id", "own", "node", "n_shingles", "sketch"])

    return documents.select("doc_id", F.xxhash64("text").alias("own"), "text").mapInArrow(
        counted, "doc_id long, own long, node long, n_shingles long, sketch binary")


def near_pairs(first: np.ndarray, size: np.ndarray, sketches: pa.Array, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within each team of sets that can be similar, going by size and sketch.

    ``first`` has the number of the first set of each team, and one more entry.
    """
    _, ends, data = sketches.buffers()
    ends = np.frombuffer(ends, np.int32)[sketches.offset:sketches.offset + len(sketches) + 1] // 8
    start, width, data = ends[:-1].astype(np.int64), np.diff(ends), np.frombuffer(data, np.uint64, ends[-1])
    before = np.arange(len(size)) - np.repeat(first[:-1], np.diff(first))  # earlier sets of the same team
    b = np.repeat(np.arange(len(size)), before)
    a = b - 1 - np.arange(len(b)) + np.repeat(np.cumsum(before) - before, before)
    fits = 100 * np.minimum(size[a], size[b]) >= percent * np.maximum(size[a], size[b])
    a, b = a[fits], b[fits]
    shared, near = np.minimum(width[a], width[b]), np.zeros(len(a), bool)

    def folded(sets: np.ndarray, words: int) -> np.ndarray:
        rows = data[start[sets][:, None] + np.arange(words)]
        for part in range(1, int(width[sets].max()) // words):
            wide = np.flatnonzero(width[sets] > part * words)
            rows[wide] ^= data[start[sets[wide]][:, None] + part * words + np.arange(words)]
        return rows

    for words in np.unique(shared).tolist():
        pairs, step = np.flatnonzero(shared == words), max(PAIRS_AT_ONCE // words, 1)
        for some in (pairs[at:at + step] for at in range(0, len(pairs), step)):
            apart = np.bitwise_count(folded(a[some], words) ^ folded(b[some], words)).sum(axis=1, dtype=np.int64)
            near[some] = apart * (100 + percent) <= (100 - percent) * (size[a[some]] + size[b[some]])
    return a[near], b[near]


def candidate_links(documents: DataFrame, sketches: DataFrame, words: int, percent: int) -> DataFrame:
    """Pairs of nodes that connect all sets which can be similar.

    ``sketches`` has ``node``, ``n_shingles`` and ``sketch``. Similar sets have more
    equal blocks than a set can do without. So blocks that very many sets share are
    left out like empty ones, except for sets that would have to do without too many;
    these are linked by such blocks unseen.
    """
    bands = size_bands(percent)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in A.text_slices(batch.column("text")):
                shingles, first = A.shingle_sets(text.data, text.bounds, words)
                node, (keys, docs, room) = _nodes(shingles, first), sketch_keys(shingles, first, percent, bands)
                lone = np.zeros(len(node), bool)
                lone[np.unique(node, return_index=True)[1]] = True
                own = lone[docs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[own].view(np.int64)), pa.array(node[docs[own]]), pa.array(room[own].astype(np.int32))],
                    names=["key", "node", "room"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            team = batch.column("sets")
            node, size, sketch = team.flatten().flatten()
            a, b = near_pairs(np.concatenate([[0], np.cumsum(team.value_lengths().to_numpy())]), size.to_numpy(), sketch.cast(pa.binary()), percent)
            yield pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], names=["node", "other"])

    spark, folder, key = documents.sparkSession, new_work_dir(documents.sparkSession, "blocks"), Window.partitionBy("key")
    rows = documents.select("text").mapInArrow(keyed, "key long, node long, room int")
    # blocks with the same sets are one team; if two others ever get the same number, they are only compared together
    rows.select("*", F.min("node").over(key).alias("least"), F.max("node").over(key).alias("most"),
                F.count("*").over(key).alias("sharing"), F.bit_xor("node").over(key).alias("all")).where("least != most").select(
        "key", "node", "room", (F.col("sharing") > MOST_SHARING).alias("common"),
        F.xxhash64("least", "most", "sharing", "all").alias("team")).write.parquet(folder)
    shared = spark.read.parquet(folder)

    teams = shared.where("NOT common").select("team", "node").distinct().join(sketches, "node").groupBy("team").agg(
        F.collect_list(F.struct("node", "n_shingles", "sketch")).alias("sets"))  # a few sets at most
    near = teams.select("sets").mapInArrow(compared, "node long, other long")
    band = F.col("key").bitwiseAND((1 << BAND_BITS) - 1).alias("band")
    common = shared.where("common").select("key", "node", "room", band).distinct()
    bound = common.groupBy("node", "band").agg(F.count("*").alias("blocks"), F.min("room").alias("least")).where("blocks > least")
    unseen = common.join(bound, ["node", "band"], "left_semi").select("key", "node", F.lit(None).cast("long").alias("other"))
    return near.union(G.links_by_key(unseen))


def _bit_sketches(shingles: np.ndarray, first: np.ndarray, bits: int) -> np.ndarray:
    """A row of ``bits`` parity bits for each set."""
    place = (A.mix(shingles) >> np.uint64(32)).astype(np.int64) * bits >> 32
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    spot, times = np.unique(owner * bits + place, return_counts=True)
    flags = np.zeros((len(first) - 1) * bits, np.uint8)
    flags[spot] = times & 1
    return np.packbits(flags.reshape(-1, bits), axis=1).view(np.uint64)


def links_within(shingles: np.ndarray, first: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among some sets.

    With two sides (0 and 1), only pairs across them are compared; sets of side
    2 are left out. Sets that are already connected are not compared again.
    """
    size = np.diff(first)
    # long sets need wide sketches, or unrelated ones would look alike
    wanted = 1 + 16 * (100 - percent) / percent * size.max()
    # narrower ones let more pairs through to the exact check, but bound the memory of many sets
    bits = 1 << int(max(6, min(np.ceil(np.log2(wanted)), np.log2(SKETCH_BITS / len(size)))))
    sketches = _bit_sketches(shingles, first, bits)
    order = np.argsort(size, kind="stable")
    sketches, ranked, side = sketches[order], size[order], side[order]
    across = 0 in side and 1 in side
    group, links = np.arange(len(size)), []
    for at in range(1, len(size)):
        low = int(np.searchsorted(ranked, -(-ranked[at] * percent // 100)))
        if low >= at or side[at] == 2:
            continue
        both = ranked[low:at] + ranked[at]
        open_ = group[low:at] != group[at]
        if across:
            open_ &= side[low:at] != side[at]
        open_ &= side[low:at] != 2
        near = np.flatnonzero(open_)
        if not len(near):
            continue
        apart = np.bitwise_count(sketches[low:at][near] ^ sketches[at]).sum(axis=1)
        near = near[apart * (100 + percent) <= (100 - percent) * both[near]] + low
        own = shingles[first[order[at]]:first[order[at] + 1]]
        while len(near):
            other = near[0]
            theirs = shingles[first[order[other]]:first[order[other] + 1]]
            spot = np.minimum(np.searchsorted(own, theirs), len(own) - 1)
            shared = int((own[spot] == theirs).sum())
            if 100 * shared >= percent * (len(own) + len(theirs) - shared):
                links.append((int(order[at]), int(order[other])))
                group[group == group[other]] = group[at]
                near = near[group[near] != group[at]]
            else:
                near = near[1:]
    return links


def exact_links(documents: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between the nodes of each group.

    ``members`` has ``doc_id``, ``node``, ``group`` and ``n_shingles``. A group
    with many documents is dealt into parts, and every two parts meet in a
    task of their own.
    """
    placed = G.deal_groups(members, "n_shingles", PART_DOCUMENTS, PART_SHINGLES).select("doc_id", "node", "tiles")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs: list[tuple[int, int]] = []
        for table in G.runs(batches, "tile"):
            table = table.combine_chunks()
            sets, offset, nodes = [], [0], []
            for text in A.text_slices(table.column("text").chunk(0)):
                shingles, first = A.shingle_sets(text.data, text.bounds, words)
                sets.append(shingles)
                offset.extend((first[1:] + offset[-1]).tolist())
                nodes.append(_nodes(shingles, first))
            node, side = np.concatenate(nodes), table.column("side").to_numpy()
            # where two texts share a doc_id, the one that is not meant stays apart
            side = np.where(table.column("node").to_numpy() == node, side, 2)
            found = links_within(np.concatenate(sets), np.array(offset), side, percent)
            pairs.extend((int(node[a]), int(node[b])) for a, b in found)
        a, b = (np.array(side, np.int64) for side in (zip(*pairs) if pairs else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["node", "other"])

    sieve = G.Sieve(members.select("doc_id"))
    texts = documents.select("doc_id", "text").where(sieve.column("doc_id")).join(placed, "doc_id").select(
        "text", "node", F.explode("tiles").alias("at")).select("text", "node", "at.tile", "at.side")
    return texts.repartition("tile").sortWithinPartitions("tile").mapInArrow(compared, "node long, other long")


def _linked_nodes(documents: DataFrame, words: int, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The rows of ``shingle_counts``, the distinct nodes, and the components of linked nodes."""
    spark = documents.sparkSession
    written = lambda frame, name: (frame.write.parquet(folder := new_work_dir(spark, name)), spark.read.parquet(folder))[1]
    counts = written(shingle_counts(documents, words), "shingles")
    nodes = counts.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))

    sketches = counts.where("node IS NOT NULL").select("node", "n_shingles", "sketch").dropDuplicates(["node"])
    groups = connected_components(candidate_links(documents, sketches, words, percent))
    links = connected_components(exact_links(documents, nodes.join(G.with_roots(groups), "node"), words, percent))
    return counts, nodes, links


def linked_documents(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the sets of their distinct ``words``-word
    shingles, A-Z in lower case, have at least ``percent`` per cent of their
    union in common; ``component_id`` is the smallest ``doc_id`` that links
    reach. A document with fewer words has its whole text as one shingle. Null
    texts and texts without words have no shingles and stand alone.
    """
    counts, nodes, links = _linked_nodes(documents, words, percent)
    named = nodes.join(links, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = named.where("component != node").select("node", "component").union(
        links.select("component", "component").distinct()).join(lowest, "component").select("node", "component_id")
    copies = nodes.select("node", F.col("doc_id").alias("_first"))
    return (counts.join(copies, "node", "left").join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "_first", "doc_id").alias("component_id")))


def one_of_each_group(documents: DataFrame, words: int = SHINGLE_WORDS, percent: int = LEAST_PERCENT) -> DataFrame:
    """The documents with the smallest ``doc_id`` of their group, as they are.

    Documents without words and rows without a ``doc_id`` stay. Rows with the same
    ``doc_id`` are one document only if their texts are equal.
    """
    counts, _, links = _linked_nodes(documents, words, percent)
    rows = counts.where("doc_id IS NOT NULL").join(links, "node", "left").select(
        F.struct("doc_id", "own").alias("row"), F.coalesce("component", "node").alias("group"))
    first = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("row").alias("row")).select("row.*").union(
        rows.where("group IS NULL").select("row.*")).toDF("_doc", "_own")
    own = F.xxhash64("text")
    kept = documents.join(first, (F.col("doc_id") == F.col("_doc")) & (own == F.col("_own")), "left_semi")
    return kept.withColumn("_own", own).dropDuplicates(["doc_id", "_own"]).drop("_own").union(documents.where("doc_id IS NULL"))
