"""Remove passages that earlier documents have: suffix trees split by prefix.

A passage repeats when a window of 50 words also starts in a document with a
smaller ``doc_id``. Of all suffixes of the texts, only those are used that begin
at a run of 8 words whose hash is the smallest within a window: equal windows hold
the same run at the same place. Neighbouring windows with the same run form a
stretch of text, about 70 words long, and the run is the prefix that splits the
stretches into groups. Equal stretches become one before anything is compared.

The stretches that differ though they share a run are resolved in suffix trees, one
for each group that fits into a task: the nodes at a depth of 50 words are the
windows, and those with leaves in several documents are repeats. A group with more
stretches than that is split by longer prefixes, the whole windows, and only the smallest
``doc_id`` of each is gathered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import groups as G
from creditflow.llm import text_arrays as A
from creditflow.session import new_work_dir

WINDOW_WORDS = 50
RUN_WORDS = 8
GROUP_STRETCHES = 20_000
TREE_WORDS = 1_000_000

STRETCH = "row long, doc_id long, start int, windows int, run long, stretch long"
CUT = "key long, doc_id long, stretch long, at int, words binary"


def _words(text: A.TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of each word, and the number of each document's first one."""
    starts, ends, first = A.word_spans(text.data, text.bounds)
    return starts, ends, A.span_hashes(text.data, starts, ends), first


def _run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start to each end."""
    return A.span_hasher(np.arange(len(words)), words)(starts, ends)


def stretches(words: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Document, first word, number of windows, run and hash of each stretch."""
    run = min(RUN_WORDS, window)
    at = np.arange(max(len(words) - run + 1, 0))
    low, width, runs = _run_hashes(words, at, at + run), 1, window - run + 1
    while width < runs:  # the smallest hash of 1, 2, 4, ... runs from each on
        step = min(width, runs - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    doc = A.owners(first)
    at = np.flatnonzero(np.repeat(first[1:], np.diff(first))[:len(low)] - np.arange(len(low)) >= window)
    begins = np.ones(len(at), bool)
    begins[1:] = (low[at[1:]] != low[at[:-1]]) | (doc[at[1:]] != doc[at[:-1]])
    begins = np.flatnonzero(begins)
    count, at = np.diff(np.append(begins, len(at))), at[begins]
    return doc[at], at - first[doc[at]], count, low[at], _run_hashes(words, at, at + count + window - 1)


def find_stretches(documents: DataFrame, window: int) -> DataFrame:
    """All stretches of the documents (``_row``, ``doc_id`` and ``text``)."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, ids = batch.column("_row").to_numpy(), batch.column("doc_id").to_numpy()
            for text in A.text_slices(batch.column("text")):
                _, _, words, first = _words(text)
                if len(words) < window:
                    continue
                doc, start, count, run, stretch = stretches(words, first, window)
                doc += text.first
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row[doc]), pa.array(ids[doc]), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)),
                     pa.array(run.astype(np.int64)), pa.array(stretch.astype(np.int64))],
                    names=["row", "doc_id", "start", "windows", "run", "stretch"])

    return documents.mapInArrow(found, STRETCH)


def nodes_at_depth(words: np.ndarray, depth: int) -> np.ndarray:
    """Number of the suffix tree's node that each suffix passes at ``depth`` words.

    Suffixes share a node when their first ``depth`` words are equal. The nodes
    at depth 1 are the words; a node further down is a pair of nodes above it.
    """
    node, reached = np.unique(words, return_inverse=True)[1], 1
    while reached < depth:
        step = min(reached, depth - reached)
        node = np.unique(node[:-step] * len(words) + node[step:], return_inverse=True)[1]
        reached += step
    return node


def repeats_in_group(words: np.ndarray, bounds: np.ndarray, doc_ids: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Stretch and place of each window that a smaller ``doc_id`` of the same group has too."""
    node = nodes_at_depth(words, window)
    windows = np.diff(bounds) - window + 1
    stretch = np.repeat(np.arange(len(windows)), windows)
    place = np.arange(len(stretch)) - np.repeat(np.cumsum(windows) - windows, windows)
    node, owner = node[bounds[stretch] + place], doc_ids[stretch]
    least = np.full(node.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(least, node, owner)
    again = owner > least[node]
    return stretch[again], place[again]


def _cut_stretches(documents: DataFrame, wanted: DataFrame, window: int) -> DataFrame:
    """Words of the ``wanted`` stretches (``row``, ``start``, ``windows``, ``run``,
    ``stretch``, ``crowded``). Crowded ones fall into windows, keyed by all of their words."""
    places = wanted.groupBy("row").agg(F.collect_list(F.struct("start", "windows", "run", "stretch", "crowded")).alias("places"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column("doc_id").to_numpy(), batch.column("places")
            for text in A.text_slices(batch.column("text")):
                _, _, words, first = _words(text)
                here = places.slice(text.first, text.last - text.first)
                start, windows, run, stretch, crowded = (c.to_numpy(zero_copy_only=False) for c in here.flatten().flatten())
                doc = np.repeat(np.arange(len(here)), here.value_lengths().to_numpy())
                start, size = first[doc] + start, windows + window - 1
                own = ids[text.first:text.last][doc]
                few = np.flatnonzero(~crowded)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run[few]), pa.array(own[few]), pa.array(stretch[few]), pa.nulls(len(few), pa.int32()),
                     pa.array([words[a:a + n].tobytes() for a, n in zip(start[few].tolist(), size[few].tolist())], pa.binary())],
                    names=["key", "doc_id", "stretch", "at", "words"])
                many = np.repeat(np.flatnonzero(crowded), windows[crowded])
                at = np.arange(len(many)) - np.searchsorted(many, many)
                keys = _run_hashes(words, start[many] + at, start[many] + at + window).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys), pa.array(own[many]), pa.array(stretch[many]), pa.array(at.astype(np.int32)),
                     pa.nulls(len(many), pa.binary())], names=["key", "doc_id", "stretch", "at", "words"])

    rows = G.Sieve(wanted.select("row")).column("_row")
    return documents.where(rows).join(places, F.col("_row") == F.col("row")).select("doc_id", "text", "places").mapInArrow(cut, CUT)


def _repeats_in_trees(cut: DataFrame, window: int) -> DataFrame:
    """``stretch`` and ``at`` of the repeated windows, from one suffix tree for several whole groups."""
    def resolved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            table = pa.concat_tables(waiting)
            words = table.column("words").to_pylist()
            bounds = np.concatenate([[0], np.cumsum([len(w) // 8 for w in words])])
            stretch, at = repeats_in_group(np.frombuffer(b"".join(words), np.uint64), bounds, table.column("doc_id").to_numpy(), window)
            return pa.RecordBatch.from_arrays([pa.array(table.column("stretch").to_numpy()[stretch]), pa.array(at.astype(np.int32))],
                                              names=["stretch", "at"])

        waiting, size = [], 0
        for group in G.runs(batches, "key"):
            waiting.append(group)
            size += group.nbytes
            if size > 8 * TREE_WORDS:
                yield flush()
                waiting, size = [], 0
        if waiting:
            yield flush()

    return cut.repartition("key").sortWithinPartitions("key").mapInArrow(resolved, "stretch long, at int")


def _written(frame: DataFrame) -> DataFrame:
    folder = new_work_dir(frame.sparkSession, "passages")
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``row`` and ``places``: the stretches of repeated windows of each document.

    A place has ``start`` (number of its first word), ``windows`` and ``at``: the
    numbers of those windows that repeat, null if all do.
    """
    found = _written(find_stretches(documents, window))
    kinds = _written(found.groupBy("run", "stretch").agg(F.min(F.struct("doc_id", "row", "start", "windows")).alias("first")))
    crowds = kinds.groupBy("run").agg(
        F.count("*").alias("kinds"), F.min("first.doc_id").alias("low"), F.max("first.doc_id").alias("high")).where("low < high")
    wanted = kinds.join(crowds, "run").select("first.*", "run", "stretch", (F.col("kinds") > GROUP_STRETCHES).alias("crowded"))
    cut = _written(_cut_stretches(documents, _written(wanted.drop("doc_id")), window))
    single = cut.where("words IS NULL").select("key", "doc_id", "stretch", "at")
    least = single.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    again = _repeats_in_trees(cut.where("words IS NOT NULL"), window).union(
        single.join(least, "key").where("doc_id > least").select("stretch", "at"))
    parts = again.groupBy("stretch").agg(F.collect_set("at").alias("at"))  # at most the windows of one stretch
    known = kinds.select("stretch", "run", F.col("first.doc_id").alias("least")).join(parts, "stretch", "left")
    return (found.join(known, ["run", "stretch"]).where("doc_id > least OR at IS NOT NULL")
            .select("row", F.struct("start", "windows", F.when(F.col("doc_id") == F.col("least"), F.col("at")).alias("at")).alias("place"))
            .groupBy("row").agg(F.collect_list("place").alias("places")))


def kept_words(text: A.TextSlice, places: pa.ListArray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and bounds of the texts without the words of repeated windows, the
    others joined by one space; words before, and words removed."""
    starts, ends, first = A.word_spans(text.data, text.bounds)
    start, windows, at = places.flatten().flatten()
    doc = np.repeat(np.arange(len(places)), places.value_lengths().fill_null(0).to_numpy())
    begin, whole = first[doc] + start.to_numpy(), at.is_null().to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(at)), at.value_lengths().fill_null(0).to_numpy())
    lone = begin[owner] + at.flatten().to_numpy()
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, np.concatenate([begin[whole], lone]), 1)
    np.add.at(edges, np.concatenate([begin[whole] + windows.to_numpy()[whole] - 1, lone]) + window, -1)
    kept = np.cumsum(edges[:-1]) == 0
    left = A.sums_between(kept, first)
    more = kept.copy()  # words with another one after them keep the white space behind them, as a space
    last = np.flatnonzero(kept)[np.cumsum(left)[left > 0] - 1]
    more[last] = False
    data = text.data.copy()
    data[ends[more]] = 32
    mask = np.zeros(len(data) + 1, np.int8)
    mask[starts[kept]] += 1
    np.add.at(mask, (ends + more)[kept], -1)
    mask = np.cumsum(mask[:-1], dtype=np.int8) > 0
    return data[mask], np.concatenate([[0], np.cumsum(A.sums_between(mask, text.bounds))]), np.diff(first), np.diff(first) - left


def drop_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without the passages that documents with a smaller ``doc_id`` have.

    A word goes when it lies in a run of ``window`` words that also occurs in a
    document with a smaller ``doc_id``, whatever is removed there. ``text``
    becomes the words left, joined by one space; ``n_words`` and ``n_removed``
    count the words before and those removed. Null texts stay null, with 0 words. Rows
    without a ``doc_id`` lose nothing, and nothing is removed because of them; rows that share a
    ``doc_id`` don't count as earlier than each other.
    """
    documents = documents.drop("n_words", "n_removed", "_row", "_places").withColumn("_row", F.xxhash64("doc_id", "text"))
    places = repeated_windows(documents.where("doc_id IS NOT NULL").select("_row", "doc_id", "text"), window)
    schema = documents.drop("_row").schema.add("n_words", "long").add("n_removed", "long")

    def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in A.text_slices(batch.column("text")):
                rows = batch.slice(text.first, text.last - text.first)
                data, bounds, words, removed = kept_words(text, rows.column("_places"), window)
                texts = pa.StringArray.from_buffers(len(rows), pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data))
                texts = pa.compute.if_else(rows.column("text").is_null(), None, texts)
                rows = rows.drop_columns(["_places"]).set_column(rows.schema.get_field_index("text"), "text", texts)
                yield rows.append_column("n_words", pa.array(words)).append_column("n_removed", pa.array(removed))

    places = places.withColumnRenamed("places", "_places")
    return documents.join(places, F.col("_row") == F.col("row"), "left").drop("_row", "row").mapInArrow(without, schema)
