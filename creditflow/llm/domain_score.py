"""Score documents by how much more they read like wanted text than like the rest.

Two word-pair models share one vocabulary: the target model is trained on all
wanted documents, the background model on all others. The difference of
their losses on every word, averaged over a text, is its score; the lower, the
closer to the target. No document is scored by a model that has seen it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditflow.llm import word_model
from creditflow.llm.labels import with_label


def score_by_cross_entropy(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``target_bits``, ``background_bits`` and ``score``, their difference.

    The documents with ``quality`` 1 train the target model, all others the
    background. Bits are means per word; texts without words have null in all three
    columns.
    """
    marked = with_label(documents.select("doc_id", "text"), labels, "quality")
    training = marked.select("text", F.when(F.col("_label") == 1, 0).otherwise(1).alias("name"))
    return word_model.mean_bits(marked, training, ["target", "background"]).select(
        "doc_id", "target_bits", "background_bits", (F.col("target_bits") - F.col("background_bits")).alias("score"))
