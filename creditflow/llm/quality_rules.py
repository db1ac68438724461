"""Quality rules: plain text statistics plus a learned verdict.

The statistics of a text are counts of words, letters, symbols, repeated lines
and repeated word runs. The verdict comes from a logistic regression on hashed
word and character n-grams, trained on labelled rows and calibrated, scored in
Arrow batches and held against fixed thresholds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import hashed_classifier as H
from creditflow.llm import text_arrays as A
from creditflow.llm.labels import SAMPLE_ROWS, labelled_sample

FAMILIES = (("text", H.word_buckets(1)), ("text", H.word_buckets(2)),
            ("text", H.byte_buckets(3)), ("text", H.byte_buckets(4)))
SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
LEAST_PROBABILITY = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def text_counts(text: A.TextSlice) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each document of a slice."""
    data, bounds = text.data, text.bounds
    starts, ends, first = A.word_spans(data, bounds)
    letters = ~A.SPACE[data] & ((data & 0xC0) != 0x80)  # a code point has one byte that is no continuation

    line_start, line_end, first_line = A.line_spans(data, bounds)
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    doc = A.owners(first_line)
    again = np.zeros(len(filled), np.int64)
    again[filled] = A.repeats(A.span_hashes(data, line_start[filled], line_end[filled]), doc[filled])[0]

    at, runs = A.windows(A.span_hashes(data, starts, ends), first, 3)
    shared = at[A.repeats(runs, A.owners(first)[at])[1]]
    repeated = np.zeros(len(starts), bool)
    for step in range(3):
        repeated[shared + step] = True
    return [np.diff(first), A.sums_between(letters, bounds), A.sums_between(SYMBOLS[data], bounds),
            A.sums_between(again, first_line), A.sums_between(repeated, first)]


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> H.HashedModel:
    """Train the verdict on about ``rows`` labelled documents (label ``quality``)."""
    return H.fit(labelled_sample(documents.select("doc_id", "text"), labels, "quality", rows), FAMILIES)


def judge_quality(documents: DataFrame, model: H.HashedModel,
                  least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """One row per document: its counts, the probability that it is good text
    and whether it is kept.

    A document fails outright with fewer than 50 words, or with over half of
    its words in three-word runs that the text repeats. Null and empty texts
    have zero counts and so fail. Words are runs of characters other than
    ASCII white space; the text is used as it is, upper case included.
    """
    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            parts = [(text_counts(text), model.margins("text", text)) for text in A.text_slices(column)]
            if parts:
                counts = [np.concatenate(c).astype(np.int64) for c in zip(*(p[0] for p in parts))]
                margin = np.concatenate([p[1] for p in parts]) + model.intercept
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, counts),
                     pa.array(model.calibration.probability(margin))],
                    names=["doc_id", *COUNTS, "score"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, " + \
        ", ".join(f"{name} long" for name in COUNTS) + ", score double"
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (documents.select("doc_id", "text").mapInArrow(judged, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("score") >= least_probability))
            .select("doc_id", *COUNTS, "base_failed", "kept", "score"))
