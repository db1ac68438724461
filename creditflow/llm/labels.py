"""A bounded sample of labelled documents, to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 20_000
# So many labels, about 50 MB, go to every task; more meet the documents in a shuffle
MOST_BROADCAST = 2_000_000


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str,
                    rows: int = SAMPLE_ROWS, key: str = "doc_id") -> DataFrame:
    """About ``rows`` labelled documents, with the label as column ``label``
    (0.0 or 1.0), the same ones on every run.

    Rows are chosen by a hash of their key before they meet the documents, so
    the broadcast side is bounded by ``rows``. Labels other than 0 and 1 are
    left out; a key that is labelled twice counts as 1 if either row says so.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    share = rows / max(known.count(), rows)
    chosen = (known.where(F.abs(F.xxhash64(key, F.lit("sample"))) % 1_000_000 < int(share * 1_000_000))
              .groupBy(F.col(key).alias("_key")).agg(F.max(label).cast("double").alias("_label")))
    return (documents.drop("label", "_key", "_label")
            .join(F.broadcast(chosen), F.col(key) == F.col("_key"))
            .drop("_key").withColumnRenamed("_label", "label"))


def with_label(documents: DataFrame, labels: DataFrame, label: str, key: str = "doc_id") -> DataFrame:
    """The documents with their label as ``_label``, null where there is none. A
    key that is labelled twice counts as 1 if either row says so."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(
        F.max(label).alias("_label"))
    if known.count() <= MOST_BROADCAST:
        known = F.broadcast(known)
    return documents.drop("_key", "_label").join(known, F.col(key) == F.col("_key"), "left").drop("_key")
