"""Remove lines that repeat across documents, also with small differences.

Equal lines meet by their hash. Lines are also the same when few edits for their
length lie between them: words replaced, added and taken out anywhere. A line with
room for k edits is cut into k + 1 segments, of which one must be whole in every
partner, moved by no more words than there are edits on one side of it. So each line
looks up its own segments and those that a partner may have, at every such shift, and
no pair within the limit is missed.

Unrelated lines share segments by chance, the more the larger the input. Every segment
therefore carries a small sketch of all words of its line, and lines with an equal segment
are only linked if their sketches allow for it. What is linked is a group, and only
its lines are gathered and compared, by an edit distance in a band that keeps a column of
the band in two bit vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import groups as G
from creditflow.llm import text_arrays as A
from creditflow.llm.components import connected_components
from creditflow.session import new_work_dir

WORDS_PER_EDIT = 10
# Lines with fewer words repeat only if equal
LEAST_WORDS = 8
# From so many words on, the segments of a line and its partners have so many words
SEGMENTS = np.array([[0, 0], [8, 3], [9, 4], [13, 6], [40, 7], [80, 8]])
# Of a sketch; the others hold the number of words, up to MOST_COUNTED
SKETCH_BITS = np.uint64(48)
MOST_COUNTED = 65_535
COUNTED_WORDS = 64
# Shorter lines go only with the lines around them
LEAST_BYTES = 20
PART_LINES = 5_000
PART_BYTES = 4_000_000
# Small groups are compared together, about so many lines at a time
LINES_AT_ONCE = 1_000


def _lines(text: A.TextSlice) -> tuple[np.ndarray, ...]:
    """Document, number, start, end and hash of the lines that can be removed."""
    starts, ends, first = A.line_spans(text.data, text.bounds)
    doc = A.owners(first)
    number = np.arange(len(starts)) - first[doc]
    filled = A.sums_between(~A.SPACE[text.data], np.concatenate([[0], ends]))[:len(starts)] > 0
    long = np.flatnonzero((ends - starts >= LEAST_BYTES) & filled)
    return doc[long], number[long], starts[long], ends[long], A.span_hashes(
        text.data, starts[long], ends[long]).astype(np.int64)


def _passages(text: A.TextSlice) -> tuple[np.ndarray, ...]:
    """Document, number and hash of the lines that ``_lines`` leaves out, and the
    hashes of the removable lines before and after them.

    All such lines between two removable ones are one passage, and its whole text
    is part of the hash. At the edge of a document the passage stands in for the
    missing neighbour. Documents of white space have no passage.
    """
    starts, ends, first = A.line_spans(text.data, text.bounds)
    long_doc, long_number, long_starts, long_ends, node = _lines(text)
    removable = np.zeros(len(starts), bool)
    removable[first[long_doc] + long_number] = True
    rest, doc = np.flatnonzero(~removable), A.owners(first)
    after, doc = np.cumsum(removable)[rest], doc[rest]
    edge = lambda values, none: np.concatenate([values, [none]])  # also read at -1 and at the end
    follows, leads = edge(long_doc, -1)[after - 1] == doc, edge(long_doc, -1)[after] == doc
    begin = np.where(follows, edge(long_ends, 0)[after - 1] + 1, text.bounds[doc])
    end = np.where(leads, edge(long_starts, 0)[after] - 1, text.bounds[doc + 1])
    passage = A.span_hashes(text.data, begin, end)
    letters = np.concatenate([[0], np.cumsum(~A.SPACE[text.data])])
    kept = np.flatnonzero(follows | leads | (letters[end] > letters[begin]))
    own = A.mix(passage + (starts[rest] - begin).astype(np.uint64)).astype(np.int64)
    alone = A.mix(passage + np.uint64(1)).astype(np.int64)
    return tuple(column[kept] for column in (
        doc, rest - first[doc], own, np.where(follows, edge(node, 0)[after - 1], alone),
        np.where(leads, edge(node, 0)[after], alone)))


def allowed_edits(words: np.ndarray) -> np.ndarray:
    """Edits that a line of so many words may be away from one that isn't longer."""
    return np.where(words < LEAST_WORDS, 0, np.maximum(words // WORDS_PER_EDIT, 1))


def _segments(size: np.ndarray) -> tuple[np.ndarray, ...]:
    """Line, first word and kind (row of ``SEGMENTS``) of the segments that lines of so
    many words look up.

    The longer line of a pair sets the number and length of the segments. In the shorter line
    one half of them follow each other from its start, the others lead up to its end. One of them is
    whole in both lines with no more edits before it than segments, and no more after it.
    So counted from its own end of the line, segment i is moved by i words at most.
    """
    longest = np.where(size < LEAST_WORDS - 1, 0, np.maximum(size + 1, size * WORDS_PER_EDIT // (WORDS_PER_EDIT - 1)))
    own, granted = (np.searchsorted(SEGMENTS[:, 0], words, side="right") - 1 for words in (size, longest))
    found = []
    for kind, lines in ((own, np.flatnonzero(own)), (granted, np.flatnonzero(granted != own))):
        length = SEGMENTS[kind[lines], 1]
        count = size[lines] - length + 1
        line, length = np.repeat(lines, count), np.repeat(length, count)
        place = np.arange(len(line)) - np.repeat(np.cumsum(count) - count, count)
        back = size[line] - length - place
        most, fits = allowed_edits(longest)[line], np.zeros(len(line), bool)
        for words, last in ((place, most // 2), (back, (most + 1) // 2 - 1)):  # as the shorter line of a pair
            fits |= (words % length == 0) & (words // length <= last)
        if kind is own:  # also as the longer one
            most = allowed_edits(size)[line]
            for words, last in ((place, most // 2), (back, (most + 1) // 2 - 1)):
                piece = -(-words // (length + 1))  # the first segment that may be moved as far as this
                fits |= (piece <= last) & (piece * (length - 1) <= words)
        found.append((line[fits], place[fits], kind[line[fits]]))
    return tuple(np.concatenate(both) for both in zip(*found))


def segment_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of segments, of which lines within the allowed edits have one in common, and the line of each key.

    ``words`` are hashes, of which each line has those from its start to its end.
    """
    line, place, kind = _segments(ends - starts)
    begin = starts[line] + place
    return A.mix(A.run_hasher(words)(begin, begin + SEGMENTS[kind, 1]) ^ kind.astype(np.uint64)), line


def line_sketches(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two numbers for each line, whose words fall into classes by their hash.

    The upper 16 bits of the first tell how many words the line has, the others which of 48 classes
    have an odd number of them. Lines from ``COUNTED_WORDS`` on may repeat few words very often; they have the
    number of words in each of 14 classes, a byte each, six in the first number and eight in the second.
    """
    size, odd, counts = ends - starts, np.zeros(len(words) + 1, np.uint64), np.zeros((len(words) + 1, 16), np.uint8)
    odd[1:] = np.bitwise_xor.accumulate(np.uint64(1) << words % SKETCH_BITS)
    counts[np.arange(1, len(counts)), (words >> np.uint64(32)) % np.uint64(14)] = 1
    counts = np.cumsum(counts, axis=0, dtype=np.uint8)
    counts, counted = (counts[ends] - counts[starts]).view(np.uint64), size >= COUNTED_WORDS
    sketch = np.where(counted, counts[:, 1], odd[ends] ^ odd[starts])
    return (sketch | np.minimum(size, MOST_COUNTED).astype(np.uint64) << SKETCH_BITS).view(np.int64), (counts[:, 0] * counted).view(np.int64)


def sketch_links(key: np.ndarray, node: np.ndarray, sketch: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Pairs of nodes that connect all those with an equal key whose sketches allow for few edits.

    An added word changes one bit or count of a sketch, a replaced one two. Equal keys follow each other.
    """
    again = key[1:] == key[:-1]
    some = np.flatnonzero(np.append(again, False) | np.append(False, again)[:len(key)])
    some = some[np.lexsort((node[some], key[some]))]
    new = np.ones(len(some), bool)
    new[1:] = (key[some[1:]] != key[some[:-1]]) | (node[some[1:]] != node[some[:-1]])
    key, node, sketch, counts = (column[some[new]] for column in (key, node, sketch, counts))
    sketch = sketch.view(np.uint64)
    size, odd = (sketch >> SKETCH_BITS).astype(np.int64), sketch << np.uint64(64) - SKETCH_BITS
    counts = np.stack([odd, counts.view(np.uint64)], axis=1).view(np.uint8)
    most, root, links = allowed_edits(size), np.arange(len(key)), [np.zeros((0, 2), np.int64)]
    one, step = np.arange(len(key)), 0
    while len(one):
        step += 1
        one = one[:np.searchsorted(one, len(key) - step)]
        one = one[key[one] == key[one + step]]
        first = one[root[one] != root[one + step]]  # others are connected already
        other = first + step
        gap, edits = np.abs(size[first] - size[other]), np.maximum(most[first], most[other])
        near, less, more = gap <= edits, np.minimum(size[first], size[other]), np.maximum(size[first], size[other])
        near &= (more >= COUNTED_WORDS) | (np.bitwise_count(odd[first] ^ odd[other]) <= 2 * edits - gap)
        counted = np.flatnonzero(near & (less >= COUNTED_WORDS) & (more < MOST_COUNTED))
        apart = np.abs((counts[first[counted]] - counts[other[counted]]).view(np.int8).astype(np.int64)).sum(axis=1)
        near[counted] = apart <= 2 * edits[counted] - gap[counted]
        if near.any():
            first, other = first[near], other[near]
            links.append(np.stack([node[first], node[other]], axis=1))
            root[np.maximum(root[first], root[other])] = np.minimum(root[first], root[other])
            while (root[root] != root).any():
                root = root[root]
    return np.concatenate(links)


def _reaches(first: list[int], second: list[int], most: int) -> bool:
    """Whether ``most`` edits lead from some words to others that aren't more.

    The distance table is worked out word by word of ``second``, in a band of ``most``
    cells on either side of the diagonal. Bits tell where the distance rises or falls
    from one cell of a column to the next; the band moves down by a cell each time.
    """
    if most >= len(first):
        return True
    width, places = 2 * most + 1, {}
    band = (1 << width) - 1
    for at, word in enumerate(first):
        places[word] = places.get(word, 0) | 1 << at + most
    rises, falls, edits = band >> most << most, 0, most  # edits: at the lower edge of the band
    bottom = len(first) - most  # from here on the edge is the last row, which moves up in the band
    for at, word in enumerate(second):
        same = places.get(word, 0) >> at & band
        level = ((same & rises) + rises ^ rises | same | falls) & band
        more, less = falls | band & ~(level | rises), level & rises
        if at < bottom:
            edits += not level >> width - 1
            if edits > most + len(second) - bottom:  # the last row can't make up for it
                return False
        else:
            row = width - 2 - at + bottom
            edits += (more >> row & 1) - (less >> row & 1)
        level >>= 1
        rises, falls = less | band & ~(level | more), level & more
    return edits <= most


def within_edits(line: np.ndarray, others: np.ndarray, most: int) -> np.ndarray:
    """Which rows of ``others`` are at most ``most`` edits away from a line.

    Words are small numbers. The rows have as many as the line or fewer.
    """
    size = others.shape[1]
    near = np.zeros(len(others), bool)
    if len(line) - size > most:
        return near
    some = np.arange(len(others))
    if len(others) > 8:  # each word that the line lacks is an edit; for few rows this isn't worth a look
        some = np.flatnonzero((~np.isin(others, line, kind="table")).sum(axis=1) <= most)
    head, tail = np.ones((2, len(some), size + 1), bool)
    head[:, :size] = others[some] != line[:size]
    tail[:, :size] = (others[some] != line[len(line) - size:])[:, ::-1]
    head, tail = head.argmax(axis=1), tail.argmax(axis=1)  # equal words at the start and at the end
    for row, begin, end in zip(some.tolist(), head.tolist(), np.minimum(tail, size - head).tolist()):
        near[row] = _reaches(line[begin:len(line) - end].tolist(), others[row, begin:size - end].tolist(), most)
    return near


def _words(data: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all words, and the numbers of the first word of each line and of the one after it."""
    begin, end, _ = A.word_spans(data, bounds)
    return A.span_hashes(data, begin, end), np.searchsorted(begin, starts), np.searchsorted(begin, ends)


def _line_words(lines: list[bytes]) -> tuple[np.ndarray, ...]:
    """``_words`` of separate lines."""
    bounds = np.concatenate([[0], np.cumsum([len(line) for line in lines], dtype=np.int64)])
    return _words(np.frombuffer(b"".join(lines), np.uint8), bounds, bounds[:-1], bounds[1:])


def similar_lines(lines: list[bytes], side: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect whatever is connected among some lines; with two
    sides (0 and 1), only pairs across them are compared."""
    words, starts, ends = _line_words(lines)
    codes = np.unique(words, return_inverse=True)[1]
    by_size = np.argsort(ends - starts, kind="stable")  # lines are numbered in this order from here on
    starts, ends, side = starts[by_size], ends[by_size], side[by_size]
    size = ends - starts
    edits = allowed_edits(size)
    keys, owner = segment_keys(words, starts, ends)
    order = np.lexsort((owner, keys))
    keys, owner = keys[order], owner[order]
    start = np.searchsorted(keys, keys)  # where the lines with the same key begin
    by_line = np.argsort(owner, kind="stable")
    by_line = by_line[start[by_line] < by_line]
    first = np.searchsorted(owner[by_line], np.arange(len(lines) + 1))
    group, links, met = np.arange(len(lines)), [], np.zeros(len(lines), bool)
    across = bool(side.any() and not side.all())
    for line in np.flatnonzero(edits).tolist():
        for at in by_line[first[line]:first[line + 1]].tolist():
            met[owner[start[at]:at]] = True
        others = np.flatnonzero(met[:line])
        met[:line + 1] = False
        others = others[(size[others] >= size[line] - edits[line]) & (group[others] != group[line])]
        if across:
            others = others[side[others] != side[line]]
        for length in set(size[others].tolist()):
            some = others[(size[others] == length) & (group[others] != group[line])]
            near = some[within_edits(codes[starts[line]:ends[line]], codes[starts[some][:, None] + np.arange(length)], int(edits[line]))]
            for other in near[np.unique(group[near], return_index=True)[1]].tolist():
                if group[other] != group[line]:
                    links.append((int(by_size[other]), int(by_size[line])))
                    group[group == group[other]] = group[line]
    return links


def _pairs(nodes: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(nodes[:, 0]), pa.array(nodes[:, 1])], names=["node", "other"])


def _several(tiles: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Tiles of one side put together; they have no line in common. Others stay alone."""
    waiting, lines, size = [], 0, 0
    for tile in tiles:
        if tile.column("side").to_numpy().any():
            yield tile
            continue
        waiting.append(tile)
        lines, size = lines + len(tile), size + tile.nbytes
        if lines >= LINES_AT_ONCE or size >= PART_BYTES:
            yield pa.concat_tables(waiting)
            waiting, lines, size = [], 0, 0
    if waiting:
        yield pa.concat_tables(waiting)


def line_groups(documents: DataFrame) -> DataFrame:
    """``node`` and ``group`` of the lines that may be nearly equal to others;
    a node is the hash of a line. Unrelated lines with a passage in common have no group."""
    names = ["key", "node", "sketch", "counts"]

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in A.text_slices(batch.column("text")):
                _, _, starts, ends, node = _lines(text)
                node, once = np.unique(node, return_index=True)
                words = _words(text.data, text.bounds, starts[once], ends[once])
                key, line = segment_keys(*words)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *(
                    pa.array(column[line]) for column in (node, *line_sketches(*words)))], names=names)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in G.whole_runs(batches, "key"):
            yield _pairs(sketch_links(*(table.column(name).to_numpy() for name in names)))

    keys = documents.select("text").mapInArrow(keyed, ", ".join(f"{name} long" for name in names))
    return G.with_roots(connected_components(
        keys.repartition("key").sortWithinPartitions("key").mapInArrow(linked, "node long, other long")))


def near_lines(documents: DataFrame) -> DataFrame:
    """``node`` and ``component`` of the lines that are nearly equal to others."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in A.text_slices(batch.column("text")):
                _, _, starts, ends, node = _lines(text)
                long = np.flatnonzero(sieve.passes(node))
                long = long[np.unique(node[long], return_index=True)[1]]
                raw = text.data.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[long]), pa.array([raw[a:b] for a, b in zip(starts[long].tolist(), ends[long].tolist())],
                                                    pa.binary())], names=["node", "line"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _several(G.runs(batches, "tile")):
            node, lines, side = (table.column(name) for name in ("node", "line", "side"))
            found = similar_lines(lines.to_pylist(), side.to_numpy())
            yield _pairs(node.to_numpy()[np.array(found, np.int64).reshape(-1, 2)])

    spark, groups = documents.sparkSession, line_groups(documents)
    folder = new_work_dir(spark, "near-lines")
    sieve = G.Sieve(groups)
    documents.select("text").mapInArrow(texts, "node long, line binary").join(groups, "node").groupBy("node", "group").agg(
        F.first("line").alias("line")).withColumn("size", F.length("line")).write.parquet(folder)
    dealt = G.deal_groups(spark.read.parquet(folder), "size", PART_LINES, PART_BYTES)
    tiles = dealt.select("node", "line", F.explode("tiles").alias("at")).select("node", "line", "at.tile", "at.side")
    return connected_components(
        tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compared, "node long, other long"))


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without the lines that came before.

    Of equal lines, and of lines connected by few edits, the first stays (smallest
    ``doc_id``, then first in the text). One word in ten of the longer line, one at
    least, may be replaced, added or taken out; lines under eight words must be equal.
    Lines under 20 bytes and lines of white space go when they repeat together with the lines around them. ``text`` is
    replaced, and ``lines_dropped`` tells how many lines went. Null texts stay null; rows with the same ``doc_id`` are one document
    to this operator, so a repeated row keeps the same lines as the first.
    """
    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for text in A.text_slices(batch.column("text")):
                doc, number, _, _, node = _lines(text)
                more = _passages(text)
                doc, number, node = (np.concatenate(both) for both in zip((doc, number, node), more))
                own = np.arange(len(node)) < len(node) - len(more[0])
                around = [pa.array(np.concatenate([np.zeros(own.sum(), np.int64), side]), mask=own) for side in more[3:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text.first:text.last][doc]), pa.array(number.astype(np.int32)), pa.array(node), *around],
                    names=["doc_id", "line", "node", "before", "after"])

    spark = documents.sparkSession
    folder = new_work_dir(spark, "lines")
    documents.select("doc_id", "text").where("doc_id IS NOT NULL").mapInArrow(
        placed, "doc_id long, line int, node long, before long, after long").write.parquet(folder)
    near, found = near_lines(documents), spark.read.parquet(folder)
    same = lambda name: near.select(F.col("node").alias(name), F.col("component").alias(f"same_{name}"))
    around = [F.coalesce(f"same_{name}", name) for name in ("before", "after")]
    lines = found.where("before IS NULL").join(near, "node", "left").select(
        "doc_id", "line", F.coalesce("component", "node").alias("same")).union(
        found.where("before IS NOT NULL").join(same("before"), "before", "left").join(same("after"), "after", "left")
        .select("doc_id", "line", F.xxhash64("node", *around)))
    place = F.struct("doc_id", "line")
    firsts = lines.groupBy("same").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last")
    gone = lines.join(firsts, "same").where(place != F.col("first")).groupBy(F.col("doc_id").alias("_doc")).agg(
        F.collect_set("line").alias("_gone"))  # at most the lines of one document
    kept = F.filter(F.split("text", "\n", -1), lambda _, at: ~F.array_contains("_gone", at))
    return (documents.drop("lines_dropped", "_doc", "_gone").join(gone, F.col("doc_id") == F.col("_doc"), "left")
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .withColumn("lines_dropped", F.coalesce(F.size("_gone"), F.lit(0))).drop("_doc", "_gone"))
