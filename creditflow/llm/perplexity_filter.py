"""Keep texts that read like trusted text: a perplexity filter.

An interpolated modified Kneser-Ney model of word pairs is trained on all trusted
documents and gives every document its perplexity per word. Languages differ in that,
so each has its own threshold: a quantile of its trusted documents, each scored by
the model of those it isn't among.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import word_model
from creditflow.llm.labels import with_label
from creditflow.session import new_work_dir

KEPT_SHARE = 0.99
SHORT_BYTES = 200


def filter_by_perplexity(documents: DataFrame, labels: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept`` of every document.

    The documents with ``quality`` 1 train the model. A text is dropped when its
    perplexity lies above that of ``kept_share`` of its language's trusted documents.
    A short text says little: the logarithm of its perplexity is drawn towards the
    median of these by the factor length / (length + 200). Texts without words have no
    perplexity and are kept, as are those of a language without trusted
    documents; a null language is a language of its own.
    """
    spark = documents.sparkSession
    folder = new_work_dir(spark, "perplexity")
    marked = with_label(documents.select("doc_id", "lang", "text"), labels, "quality")
    word_model.mean_bits(marked, marked.where("_label = 1").select("text", F.lit(0).alias("name")), ["trusted"]).select(
        "doc_id", "lang", "size", "_label", F.col("trusted_bits").alias("bits")).write.parquet(folder)
    scores = spark.read.parquet(folder)
    trusted = scores.where("_label = 1 AND bits IS NOT NULL")
    middle = trusted.groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("bits", F.lit(0.5), F.lit(10_000)).alias("_middle"))
    weight = F.col("size") / (F.col("size") + SHORT_BYTES)
    drawn = F.col("_middle") + (F.col("bits") - F.col("_middle")) * weight
    same = F.col("lang").eqNullSafe(F.col("_lang"))
    limits = trusted.join(middle, same).groupBy("_lang").agg(
        F.percentile_approx(drawn, F.lit(kept_share), F.lit(10_000)).alias("_limit"), F.first("_middle").alias("_middle"))
    return scores.join(limits, same, "left").select(
        "doc_id", "lang", F.pow(F.lit(2.0), "bits").alias("perplexity"), F.pow(F.lit(2.0), "_limit").alias("threshold"),
        F.coalesce(drawn <= F.col("_limit"), F.lit(True)).alias("kept"))
