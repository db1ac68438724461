"""Word-pair language models with modified Kneser-Ney smoothing, over whole corpora.

All models share one vocabulary, the 65,000 or so most frequent words of the texts
that train them; other words are one unknown word. So a word takes two bytes and a
pair four. Pairs and their counts lie in shards by hash and grow with the text. The
documents' pairs are packed into few rows, meet the counts in their shard, and
leave as one sum for each document. Frequent pairs, of which there can only be a few
thousand, are counted into the sums before that, so no shard has to hold them.

No document is scored by a model that has seen it: each model is trained twice, on
either half of its texts, and a document meets the half that it isn't in. Equal
texts are in the same half.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm import text_arrays as A
from creditflow.session import new_work_dir

VOCABULARY = 65_534
UNKNOWN, BEGINNING = 65_534, 65_535
WORDS = 1 << 16
SHARD_PAIRS = 8_000_000
MOST_FREQUENT = 4_096
COUNTS = "shard long, model int, steps binary, times binary"


def half_of(text: str = "text") -> Column:
    """Which half of the texts a document is in: 0 or 1."""
    return F.pmod(F.xxhash64(text), F.lit(2)).cast("int")


def _written(frame: DataFrame) -> DataFrame:
    folder = new_work_dir(frame.sparkSession, "word-model")
    frame.write.parquet(folder)
    return frame.sparkSession.read.parquet(folder)


def _hashes(text: A.TextSlice) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = A.word_spans(text.data, text.bounds)
    return A.span_hashes(text.data, starts, ends, A.LOWER_CODES).astype(np.int64), first


def _places(values: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each value among the ``known`` ones, which ascend, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values


def learn_vocabulary(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes, ascending, of the most frequent words (A-Z in lower case), and the number of all others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_hashes(text)[0] for text in A.text_slices(batch.column("text"))]
            if found:
                word, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(times)], names=["word", "times"])

    rows = _written(texts.select("text").mapInArrow(counted, "word long, times long").groupBy("word").agg(F.sum("times").alias("times")))
    known = np.sort(rows.orderBy(F.desc("times"), "word").limit(VOCABULARY).toArrow().column("word").to_numpy())
    return known, rows.count() - len(known)


def _pairs(text: A.TextSlice, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word with the one before it, as one number, and the first word of each document."""
    found, first = _hashes(text)
    at, known = _places(found, vocabulary)
    word = np.where(known, at, UNKNOWN).astype(np.uint32)
    before = np.concatenate([[BEGINNING], word])[:-1].astype(np.uint32)
    before[first[:-1][np.diff(first) > 0]] = BEGINNING
    return before << np.uint32(16) | word, first


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (A.mix(pairs) % np.uint64(shards)).astype(np.int64)


def count_pairs(texts: DataFrame, vocabulary: np.ndarray, shards: int) -> DataFrame:
    """One row for each shard and ``model`` of the texts: the pairs, ascending, as
    steps from one to the next, and how often each occurs."""
    words = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def packed(model: int, pairs: np.ndarray, times: np.ndarray, shard: int) -> tuple:
        return shard, model, np.diff(pairs, prepend=np.uint32(0)).astype(np.uint32).tobytes(), times.astype(np.uint32).tobytes()

    def rows(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (
            pa.int64(), pa.int32(), pa.binary(), pa.binary()))], names=["shard", "model", "steps", "times"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models, parts = batch.column("model").to_numpy(), []
            for text in A.text_slices(batch.column("text")):
                pairs, first = _pairs(text, words.value)
                parts.append((np.repeat(models[text.first:text.last], np.diff(first)), pairs))
            if not parts:
                continue
            owner, pairs = (np.concatenate(side) for side in zip(*parts))
            found = []
            for model in np.unique(owner).tolist():
                pair, times = np.unique(pairs[owner == model], return_counts=True)
                shard = _shard(pair, shards)
                found += [packed(model, pair[shard == n], times[shard == n], n) for n in np.unique(shard).tolist()]
            if found:
                yield rows(found)

    def merged(table: pa.Table) -> pa.Table:
        pairs, times = _unpacked(table)
        pair, at = np.unique(pairs, return_inverse=True)
        row = packed(table.column("model")[0].as_py(), pair, np.bincount(at, times), table.column("shard")[0].as_py())
        return pa.Table.from_batches([rows([row])])

    return _written(texts.select("text", "model").mapInArrow(counted, COUNTS).groupBy("shard", "model").applyInArrow(merged, COUNTS))


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    steps, times = ([np.frombuffer(cell.as_py(), np.uint32) for cell in table.column(name)] for name in ("steps", "times"))
    return np.concatenate([np.cumsum(s, dtype=np.uint32) for s in steps]), np.concatenate(times)


class Smoothing(NamedTuple):
    """What one model needs besides its pair counts: what counts of one, two and
    more give up, and for each word its uses as a first word, the share of the
    chances after it that is left for others, and its own chance without a context.
    An unknown word costs ``unknown_bits`` more, for it is one of many."""

    discounts: np.ndarray
    uses: np.ndarray
    spare: np.ndarray
    alone: np.ndarray
    unknown_bits: float


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What counts of 0, 1, 2 and more give up, from how many there are of 1 to 4."""
    one, two, three, four = (float(n) for n in seen)
    share = one / max(one + 2 * two, 1)
    return np.array([0.0, *(min(max(n - (n + 1) * share * more / max(less, 1), 0.05), 0.95 * n)
                            for n, less, more in ((1, one, two), (2, two, three), (3, three, four)))])


def fit_smoothing(counts: DataFrame, models: int, others: int = 0) -> list[Smoothing]:
    """Sum up the pair counts of each model by word; at most one row per word comes
    to the driver. ``others`` is the number of different words outside the vocabulary."""
    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(at, 1)])
                pairs, times = _unpacked(row)
                before, word = pairs >> np.uint32(16), pairs & np.uint32(WORDS - 1)
                few = [np.bincount(before[times == n], minlength=WORDS) for n in (1, 2)]
                all_, uses = np.bincount(before, minlength=WORDS), np.bincount(before, times, WORDS).astype(np.int64)
                kinds = np.bincount(word, minlength=WORDS)
                some = np.flatnonzero(all_ + kinds)
                rare = [np.bincount(before[times == n], minlength=WORDS)[some] for n in (3, 4)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(some), row.column("model")[0].as_py(), np.int32)), pa.array(some.astype(np.int32)),
                     *(pa.array(c.astype(np.int64)) for c in (uses[some], few[0][some], few[1][some], *rare, all_[some], kinds[some]))],
                    names=["model", "word", "uses", "n1", "n2", "n3", "n4", "pairs", "kinds"])

    columns = ["uses", "n1", "n2", "n3", "n4", "pairs", "kinds"]
    table = counts.mapInArrow(by_word, "model int, word int, " + ", ".join(f"{c} long" for c in columns)).groupBy(
        "model", "word").agg(*(F.sum(c).alias(c) for c in columns)).toArrow()
    found = []
    for model in range(models):
        own = table.filter(pa.compute.equal(table.column("model"), model))
        sums = {c: np.bincount(own.column("word").to_numpy(), own.column(c).to_numpy(), WORDS) for c in columns}
        cut = _discounts([sums[f"n{n}"].sum() for n in (1, 2, 3, 4)])
        spare = cut[1] * sums["n1"] + cut[2] * sums["n2"] + cut[3] * (sums["pairs"] - sums["n1"] - sums["n2"])
        kinds = sums["kinds"]
        given = _discounts([(kinds == n).sum() for n in (1, 2, 3, 4)])[np.minimum(kinds, 3).astype(int)]
        alone = (kinds - given + given.sum() / WORDS) / kinds.sum() if kinds.any() else np.full(WORDS, 1 / WORDS)
        found.append(Smoothing(cut, sums["uses"], spare, alone, float(np.log2(max(others, 1)))))
    return found


def pair_bits(pairs: np.ndarray, times: np.ndarray, model: Smoothing) -> np.ndarray:
    """Bits that the second word of each pair costs after the first, seen ``times`` times together."""
    before, word = pairs >> np.uint32(16), pairs & np.uint32(WORDS - 1)
    uses = model.uses[before]
    seen = times - model.discounts[np.minimum(times, 3)] + model.spare[before] * model.alone[word]
    return model.unknown_bits * (word == UNKNOWN) - np.log2(np.where(uses > 0, seen / np.maximum(uses, 1), model.alone[word]))


def _times_in(pairs: np.ndarray, table: pa.Table, model: int) -> np.ndarray:
    """How often a model has seen each pair; ``table`` has at most one row for the model."""
    own = table.filter(pa.compute.equal(table.column("model"), model))
    if not len(own):
        return np.zeros(len(pairs), np.int64)
    known, times = _unpacked(own)
    at, seen = _places(pairs, known)
    return np.where(seen, times[at], 0).astype(np.int64)


def _frequent(counts: DataFrame, total: int) -> np.ndarray:
    """Pairs with more than one in 4,096 of all counted uses."""
    least = max(total // MOST_FREQUENT, 100)

    def top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                pairs, times = _unpacked(pa.Table.from_batches([batch.slice(at, 1)]))
                yield pa.RecordBatch.from_arrays([pa.array(pairs[times > least].astype(np.int64))], names=["pair"])

    return np.unique(counts.mapInArrow(top, "pair long").toArrow().column("pair").to_numpy()).astype(np.uint32)


def mean_bits(documents: DataFrame, training: DataFrame, names: list[str]) -> DataFrame:
    """The documents without their text, with ``size`` (its bytes), ``words`` and, for
    each model of ``names``, the mean bits of a word (null for texts without words).

    ``training`` has ``text`` and ``name``, the number of the model that the text trains.
    """
    training = training.select("text", (2 * F.col("name") + half_of()).cast("int").alias("model"))
    (vocabulary, others), models = learn_vocabulary(training), 2 * len(names)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // 6 // SHARD_PAIRS  # a word has about six bytes
    counts = count_pairs(training, vocabulary, shards)
    smoothing = fit_smoothing(counts, models, others)
    often = _frequent(counts, int(sum(s.uses.sum() for s in smoothing)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = pa.Table.from_batches([batch.slice(at, 1)])
                pairs, times = _unpacked(row)
                keep = _places(pairs, often)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[keep].astype(np.int64)), pa.array(times[keep].astype(np.int64)),
                     pa.array(np.full(keep.sum(), row.column("model")[0].as_py(), np.int32))], names=["pair", "times", "model"])

    top, often_times = counts.mapInArrow(pick, "pair long, times long, model int").toArrow(), np.zeros((models, len(often)), np.int64)
    often_times[top.column("model").to_numpy(), np.searchsorted(often, top.column("pair").to_numpy())] = top.column("times").to_numpy()
    often_bits = np.array([pair_bits(often, t, s) for t, s in zip(often_times, smoothing)])
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, smoothing, often, often_bits))
    sums_type = "row long, words double, " + ", ".join(f"{name} double" for name in names)

    def summed(size: np.ndarray, half: np.ndarray, bits: list[np.ndarray]) -> bytes:
        """Words of each document and their bits under its models; ``bits`` are those of both halves."""
        bounds = np.concatenate([[0], np.cumsum(size)])
        sums = [A.sums_between(b, bounds) for b in bits]
        return np.stack([size, *(np.where(half == 0, sums[2 * n + 1], sums[2 * n]) for n in range(len(names)))]).astype(float).tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, _, often, often_bits = shared.value
        for batch in batches:
            row, half = batch.column("row").to_numpy(), batch.column("half").to_numpy()
            found = []
            for text in A.text_slices(batch.column("text")):
                pairs, first = _pairs(text, vocabulary)
                found.append((pairs, A.owners(first).astype(np.int64) + text.first))
            if not found:
                continue
            pairs, doc = (np.concatenate(side) for side in zip(*found))
            (place, known), out = _places(pairs, often), []
            shard = np.where(known, -1, _shard(pairs, shards))
            order = np.argsort(shard, kind="stable")
            cuts = np.searchsorted(shard[order], np.arange(-1, shards + 1))
            for n in np.flatnonzero(np.diff(cuts)).tolist():
                part = order[cuts[n]:cuts[n + 1]]
                docs, size = np.unique(doc[part], return_counts=True)  # the words of a document stand together
                if n == 0:  # frequent pairs are done here; their sums travel with any shard, without sizes
                    out.append((int(row[0] % shards), int(row[0]), row[docs].tobytes(), b"", b"",
                                summed(size, half[docs], [b[place[part]] for b in often_bits])))
                else:
                    out.append((n - 1, int(row[0]), row[docs].tobytes(), size.astype(np.int64).tobytes(),
                                half[docs].astype(np.int8).tobytes(), pairs[part].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 2 + [pa.binary()] * 4)],
                                             names=["shard", "batch", "row", "size", "half", "pair"])

    def looked_up(texts: pa.Table, table: pa.Table) -> pa.Table:
        """One row for each one of ``texts``, with the sums of its documents."""
        _, smoothing, _, _ = shared.value
        sums = []
        for size, half, pair in zip(*(texts.column(c) for c in ("size", "half", "pair"))):
            if not size.as_py():
                sums.append(pair.as_py())
                continue
            pairs = np.frombuffer(pair.as_py(), np.uint32)
            bits = [pair_bits(pairs, _times_in(pairs, table, m), s) for m, s in enumerate(smoothing)]
            sums.append(summed(np.frombuffer(size.as_py(), np.int64), np.frombuffer(half.as_py(), np.int8), bits))
        return texts.select(["batch", "row"]).append_column("sums", pa.array(sums, pa.binary()))

    def merged(table: pa.Table) -> pa.Table:
        """One row for each document of a batch."""
        row = np.concatenate([np.frombuffer(c.as_py(), np.int64) for c in table.column("row")])
        sums = np.concatenate([np.frombuffer(c.as_py()).reshape(1 + len(names), -1) for c in table.column("sums")], axis=1)
        row, at = np.unique(row, return_inverse=True)
        return pa.table([row, *(np.bincount(at, part, len(row)) for part in sums)], names=["row", "words", *names])

    row = F.xxhash64("doc_id", "text")  # equal rows add up to the same mean
    texts = documents.select(row.alias("row"), half_of().alias("half"), "text").mapInArrow(
        packed, "shard long, batch long, row binary, size binary, half binary, pair binary")
    found = texts.groupBy("shard").cogroup(counts.groupBy("shard")).applyInArrow(looked_up, "batch long, row binary, sums binary")
    sums = found.groupBy("batch").applyInArrow(merged, sums_type).groupBy("row").agg(
        F.sum("words").alias("_words"), *((F.sum(name) / F.sum("words")).alias(f"{name}_bits") for name in names))
    return (documents.withColumn("row", row).withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0))).drop("text")
            .join(sums, "row", "left").drop("row", "_words"))
