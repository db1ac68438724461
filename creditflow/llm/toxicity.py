"""Toxicity score: gradient-boosted trees over a few dense text features.

The features of a text are the densities of its words and word stems in a
lexicon, how close those hits stand to a second-person pronoun, and its rates
of capitals, exclamations, other punctuation and words that are obfuscated by
digits or signs. The lexicon is learned from labelled rows too: words and stems
that occur in toxic texts far more often than in others, in any language.
Isotonic regression turns the trees' margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import text_arrays as A
from creditflow.llm.calibration import Calibration, fit_calibration
from creditflow.llm.labels import SAMPLE_ROWS, labelled_sample

THRESHOLD = 0.3
STEM_BYTES = (4, 5, 6)
LEAST_TOXIC_TEXTS = 5
LEAST_LIFT = 8.0
NEAR_WORDS = 5

SECOND_PERSON = ("you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "usted", "ustedes", "ti", "tus")

FEATURES = ("word_density", "stem_density", "hits", "near_person", "capitals", "exclamations", "punctuation",
            "obfuscated", "length")

LETTER = np.zeros(256, bool)
LETTER[65:91] = LETTER[97:123] = LETTER[128:] = True
CAPITAL = np.zeros(256, bool)
CAPITAL[65:91] = True
DIGIT = np.zeros(256, bool)
DIGIT[48:58] = True
EXCLAMATION = np.zeros(256, bool)
EXCLAMATION[list(b"!?")] = True
PUNCTUATION = ~(LETTER | DIGIT | A.SPACE | EXCLAMATION)


def _terms(text: A.TextSlice) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]:
    """Start and end of each run of letters, its lower-case hashes (whole, then
    each stem, 0 where the word is no longer than the stem), and the number of
    the first run of each document."""
    data = text.data
    letters = np.where(LETTER[data], data, 32).astype(np.uint8)
    starts, ends, first = A.word_spans(letters, text.bounds)
    hasher = A.span_hasher(data, A.LOWER_CODES)
    hashes = [hasher(starts, ends)]
    for size in STEM_BYTES:
        cut = np.minimum(starts + size, ends)
        hashes.append(np.where(cut < ends, hasher(starts, cut) + np.uint64(size), np.uint64(0)))
    return starts, ends, hashes, first


def _hash_words(words: tuple[str, ...]) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    starts, ends, _ = A.word_spans(data, np.array([0, len(data)]))
    return A.span_hashes(data, starts, ends, A.LOWER_CODES)


class Lexicon:
    """A set of hashed terms with a quick test for most words that are not in it."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms.astype(np.uint64))
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.terms >> np.uint64(34)] = True

    def has(self, hashes: np.ndarray) -> np.ndarray:
        short = hashes >> A.HASH_SHIFT
        found = self.seen[short >> np.uint64(34)]
        at = np.flatnonzero(found)
        found[at] = np.isin(short[at], self.terms)
        return found


def learn_lexicon(rows: DataFrame) -> Lexicon:
    """Terms of ``text`` that at least 5 texts with ``label`` 1 hold and whose
    rate there is at least 8 times that in the others."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("label").to_numpy(zero_copy_only=False) > 0.5
            for text in A.text_slices(batch.column("text")):
                _, _, hashes, first = _terms(text)
                doc = A.owners(first)
                keys = np.concatenate([(doc.astype(np.uint64) << A.OWNER_SHIFT) | (h[h > 0] >> A.HASH_SHIFT)
                                       for h, doc in ((h, doc[h > 0]) for h in hashes)])
                keys = np.unique(keys)  # a text counts once for each of its terms
                terms = keys & np.uint64((1 << 50) - 1)
                found, where = np.unique(terms, return_inverse=True)
                bad = np.bincount(where, toxic[text.first:text.last][(keys >> A.OWNER_SHIFT).astype(int)],
                                  minlength=len(found)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64)), pa.array(bad), pa.array(np.bincount(where) - bad)],
                    names=["term", "toxic", "other"])

    bad, good = rows.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    terms = (rows.select("text", "label").mapInArrow(counted, "term long, toxic long, other long")
             .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
             .where((F.col("toxic") >= LEAST_TOXIC_TEXTS)
                    & (F.col("toxic") / F.lit(bad or 1.0) >= LEAST_LIFT * (F.col("other") + 0.5) / F.lit(good or 1.0))))
    return Lexicon(np.array([r.term for r in terms.select("term").collect()], np.int64))


def _features(text: A.TextSlice, lexicon: Lexicon, person: np.ndarray) -> list[np.ndarray]:
    """The columns of ``FEATURES`` for each document of a slice."""
    data, bounds = text.data, text.bounds
    starts, ends, hashes, first = _terms(text)
    count = np.maximum(np.diff(first), 1)
    word = lexicon.has(hashes[0])
    stem = np.zeros(len(word), bool)
    for h in hashes[1:]:
        stem |= lexicon.has(h)
    hit = word | stem

    place = np.flatnonzero(np.isin(hashes[0], person))
    near = np.zeros(len(hit), bool)
    if len(place):
        doc, at = A.owners(first), np.flatnonzero(hit)
        for side in (np.searchsorted(place, at) - 1, np.searchsorted(place, at)):
            other = place[np.clip(side, 0, len(place) - 1)]
            near[at] |= (np.abs(other - at) <= NEAR_WORDS) & (doc[other] == doc[at])

    # letters on both sides of a lone digit or sign
    inner = np.zeros(len(data), bool)
    if len(data) > 2:
        inner[1:-1] = LETTER[data[:-2]] & LETTER[data[2:]] & ~LETTER[data[1:-1]] & ~A.SPACE[data[1:-1]] \
            & (data[1:-1] != 39) & (data[1:-1] != 45)
    letters = np.maximum(A.sums_between(LETTER[data], bounds), 1)
    size = np.maximum(np.diff(bounds), 1)
    hits = A.sums_between(hit, first)
    return [A.sums_between(word, first) / count, A.sums_between(stem, first) / count, np.log1p(hits),
            A.sums_between(near, first) / np.maximum(hits, 1), A.sums_between(CAPITAL[data], bounds) / letters,
            A.sums_between(EXCLAMATION[data], bounds) / size, A.sums_between(PUNCTUATION[data], bounds) / size,
            A.sums_between(inner, bounds) / count, np.log1p(np.diff(first))]


def text_features(documents: DataFrame, lexicon: Lexicon, *keep: str) -> DataFrame:
    """The dense features of every text as vector ``features``, beside the
    columns to keep. Only the texts travel to Python."""
    person = _hash_words(SECOND_PERSON)

    def features(texts: pa.Array) -> pa.Array:
        parts = [np.stack(_features(text, lexicon, person), axis=1) for text in A.text_slices(texts)]
        values = np.concatenate([np.zeros((0, len(FEATURES))), *parts])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(FEATURES), pa.int32()),
                                        pa.array(values.reshape(-1)))

    found = F.arrow_udf(features, "array<double>")("text")
    return documents.select(*keep, found.alias("features")).withColumn("features", array_to_vector("features"))


class ToxicityModel(NamedTuple):
    lexicon: Lexicon
    trees: object | None
    calibration: Calibration


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Train on about ``rows`` labelled documents (label ``toxic``).

    The lexicon, the trees and the calibration are fitted on different rows, so
    none sees the other's optimism. Without both labels among the rows, every
    text scores the share of toxic rows, 0 if there are none.
    """
    sample = labelled_sample(documents.select("doc_id", "text"), labels, "toxic", rows).withColumn(
        "_part", F.abs(F.xxhash64("doc_id", F.lit("part"))) % 5).persist()
    try:
        lexicon = learn_lexicon(sample.where("_part < 2"))
        table = text_features(sample.where("_part >= 2"), lexicon, "label", "_part").persist()
        share = table.where("_part < 4").agg(F.avg("label")).first()[0] or 0.0
        if share in (0.0, 1.0):
            return ToxicityModel(lexicon, None, Calibration(np.zeros(1), np.full(1, share)))
        trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=7).fit(table.where("_part < 4"))
        held = trees.transform(table.where("_part = 4")).select(
            "label", vector_to_array("rawPrediction")[1].alias("margin"))
        calibration = fit_calibration(held)
        table.unpersist()
        return ToxicityModel(lexicon, trees, calibration)
    finally:
        sample.unpersist()


def _margins(documents: DataFrame, model: ToxicityModel, keep: str) -> DataFrame:
    """The column ``keep`` and the trees' ``margin`` of every text."""
    table = text_features(documents, model.lexicon, keep)
    if model.trees is None:
        return table.select(keep, F.lit(0.0).alias("margin"))
    return model.trees.transform(table).select(keep, vector_to_array("rawPrediction")[1].alias("margin"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    Every text gets a score, null and empty ones that of a text without words.
    Only the text counts.
    """
    calibration = model.calibration  # the trees live in the JVM and cannot travel to the workers

    @F.pandas_udf("double")
    def probability(margin: pd.Series) -> pd.Series:
        return pd.Series(calibration.probability(margin.to_numpy()))

    return _margins(documents, model, "doc_id").select("doc_id", probability("margin").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The documents, whole and with all their columns, that score below ``threshold``."""
    packed = documents.select(F.struct("*").alias("_document"), "text")
    limit = model.calibration.margin(threshold)
    return _margins(packed, model, "_document").where(F.col("margin") < limit).select("_document.*")
