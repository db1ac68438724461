"""Pack documents into fixed-length training sequences by best-two-fit.

Only the number of pieces of each length matters for where they go, and there
are at most as many lengths as tokens in a sequence. So Spark counts the
lengths, a small plan is made from the counts, and every piece finds its place
in the plan by its rank among the pieces of its length. The plan fills a
sequence greedily, then replaces its smallest piece by two others that fit the
gap more tightly.
"""

from __future__ import annotations

import ctypes
import os
import unicodedata
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditflow.session import new_work_dir

CAPACITY = 2048
END_OF_DOCUMENT = 0
# What a worker remembers between its tasks: chunks of usual length, about 200 bytes each, in two halves
MEMO_CHUNKS = 150_000
MEMO_CHUNK_LENGTH = 60
TEXTS_AT_ONCE = 10_000
RANK_BUCKETS = 256


class ChunkTokenizer:
    """Token ids of whole texts.

    The tokenizer drops white space and never looks across it, so a text is
    tokenized chunk by chunk and equal chunks only once. New words go through
    the tokenizer in long runs, which costs half as much as one by one; the
    tokens that end a word (``</w>``) tell them apart again.
    """

    RUN = 200

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith("</w>")]] = True
        self._marks = dict(zip(".,", self._encode([".", ","])))
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}  # what the memo held before it was full

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, chunks: set[str]) -> None:
        marked = {c: c[:-1] for c in chunks if c[-1:] in self._marks and _stays_letters(c[:-1])}
        words = [c for c in chunks.difference(marked).union(marked.values()) if c not in self._memo]
        letters, others = [c for c in words if c.isalpha()], [c for c in words if not c.isalpha()]
        runs = [letters[at:at + self.RUN] for at in range(0, len(letters), self.RUN)]
        for run, raw in zip(runs, self._encode([" ".join(run) for run in runs])):
            ends = (4 * np.flatnonzero(self._ends_word[np.frombuffer(raw, "<u4")]) + 4).tolist()
            if len(ends) == len(run):
                self._memo.update(zip(run, (raw[a:b] for a, b in zip([0, *ends], ends))))
            else:  # a letter whose lower case is more than a letter
                others += run
        self._memo.update(zip(others, self._encode(others)))
        self._memo.update((c, self._memo[word] + self._marks[c[-1]]) for c, word in marked.items())

    def _known(self, chunks: list[str]) -> list[bytes]:
        """Token ids of different chunks."""
        new = set(chunks).difference(self._memo)
        known = new.intersection(self._older)
        if len(self._memo) + len(new) > MEMO_CHUNKS:
            self._older, self._memo = self._memo, {}
            new = set(chunks)
            known = new.intersection(self._older)
        self._memo.update((chunk, self._older[chunk]) for chunk in known)
        self._learn(new - known)
        found = list(map(self._memo.__getitem__, chunks))
        for chunk in [c for c in new if len(c) > MEMO_CHUNK_LENGTH]:
            del self._memo[chunk]
        return found

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; Python only sees the different chunks."""
        chunks = pc.ascii_split_whitespace(texts.fill_null(""))
        found = chunks.flatten().dictionary_encode()
        parts = self._known(found.dictionary.to_numpy(zero_copy_only=False).tolist())
        which = found.indices.to_numpy()
        sizes = np.array([len(part) // 4 for part in parts], np.int64)
        begin = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[which])])
        place = np.arange(ends[-1]) + np.repeat(begin[which] - ends[:-1], sizes[which])
        return np.split(np.frombuffer(b"".join(parts), "<u4")[place], ends[chunks.offsets.to_numpy()[1:-1]])


def _stays_letters(word: str) -> bool:
    """Whether a word has only letters, also as the tokenizer normalizes it."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


_tokenizers: dict[int, ChunkTokenizer] = {}


def _tokenizer(definition: str) -> ChunkTokenizer:
    """The worker's tokenizer, made once and kept for its later tasks."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers[key] = ChunkTokenizer(definition)
    return _tokenizers[key]


def _release_memory() -> None:
    """Give freed memory back to the system: a worker lives on after its task."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize every document and cut those longer than ``capacity``.

    One row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (tokens of the
    document before it), ``length`` and ``ids_crc32`` of its token ids. Each
    document ends with id 0, so a null or empty text is a piece of length 1.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, step = _tokenizer(definition.value), np.array([END_OF_DOCUMENT], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, starts, lengths, sums = [], [], [], []
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for row, ids in enumerate(tokenizer.ids(batch.column("text").slice(first, TEXTS_AT_ONCE)), first):
                    ids = ids.tobytes() + end  # every document ends with this id
                    for at in range(0, len(ids), step):
                        part = ids[at:at + step]
                        rows.append(row)
                        starts.append(at // 4)
                        lengths.append(len(part) // 4)
                        sums.append(zlib.crc32(part))
            starts = np.array(starts, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array((starts // capacity).astype(np.int32)),
                 pa.array(starts), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "piece", "start", "length", "ids_crc32"])
        _release_memory()

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        pieces, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def fill(counts: np.ndarray, capacity: int) -> list[int]:
    """Lengths of one sequence, longest first, from the unpacked pieces.

    ``counts[n]`` is the number of unpacked pieces of length n. The greedy
    choice is always the longest piece that fits. Then the smallest piece goes
    back if two unpacked ones fill its place and the gap more tightly.
    """
    left, chosen, gap = counts.copy(), [], capacity
    while gap and (fitting := np.flatnonzero(left[:gap + 1])).size:
        chosen.append(int(fitting[-1]))
        left[chosen[-1]] -= 1
        gap -= chosen[-1]
    if gap and len(chosen) > 1:
        room = gap + chosen[-1]
        lengths = np.flatnonzero(left[:room])
        if lengths.size:
            partner = lengths[np.searchsorted(lengths, room - lengths, side="right") - 1]
            fits = (lengths + partner <= room) & ((lengths != partner) | (left[lengths] > 1))
            sums = np.where(fits, lengths + partner, 0)
            best = int(np.argmax(sums))
            if sums[best] > chosen[-1]:
                chosen[-1:] = sorted((int(lengths[best]), int(partner[best])), reverse=True)
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> Iterable[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go.

    Yields (length, first, last, together, sequence, offset): the pieces of
    this length ranked ``first`` up to, not including, ``last`` fill sequences
    from ``sequence`` on, ``together`` in each, from ``offset`` on. The same
    filling serves as many sequences as the counts allow, so the plan's size
    depends on the capacity alone.
    """
    left = np.zeros(capacity + 1, np.int64)
    left[list(counts)] = list(counts.values())
    ranked, sequence = np.zeros(capacity + 1, np.int64), 0
    while left.any():
        lengths, together = np.unique(fill(left, capacity), return_counts=True)
        times, offset = int((left[lengths] // together).min()), 0
        for length, each in zip(lengths.tolist(), together.tolist()):
            first = int(ranked[length])
            yield length, first, first + each * times, each, sequence, offset
            ranked[length] += each * times
            left[length] -= each * times
            offset += length * each
        sequence += times


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0) among the pieces of the same length, counted in
    hash buckets so that a frequent length is spread over many tasks."""
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_BUCKETS)).alias("_bucket")
    pieces = pieces.select("*", bucket)
    earlier = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (pieces.groupBy("length", "_bucket").agg(F.count("*").alias("_rows"))
              .select("length", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    return (pieces.join(before, ["length", "_bucket"])
            .withColumn("rank", F.col("_before") + F.row_number().over(order) - 1).drop("_bucket", "_before"))


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the
    method finds. Adds ``sequence_id`` and ``offset`` to the columns of
    ``token_pieces``; a sequence has no gap before its end. Repeated rows are
    packed as often as they come; without documents there are no rows.
    """
    spark = documents.sparkSession
    target = new_work_dir(spark, "pieces")
    token_pieces(documents, tokenizer_path, capacity).write.parquet(target)
    pieces = spark.read.parquet(target)
    counts = dict(pieces.groupBy("length").count().collect())  # at most one row per length
    plan = spark.createDataFrame(list(packing_plan(counts, capacity)) or [],
                                 "length long, _first long, _last long, _each long, _sequence long, _offset long")
    place = F.col("rank") - F.col("_first")
    return (ranked_by_length(pieces).join(F.broadcast(plan), "length")
            .where((F.col("rank") >= F.col("_first")) & (F.col("rank") < F.col("_last")))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("_sequence") + F.floor(place / F.col("_each"))).alias("sequence_id"),
                    (F.col("_offset") + place % F.col("_each") * F.col("length")).alias("offset")))
