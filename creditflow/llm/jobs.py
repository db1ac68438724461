"""One job per operator: takes a session and the folder holding the tables
(``documents``, ``labels``, ``pages``, ``embeddings`` as ``<name>.parquet``) and
returns a frame over the whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import creditflow
from creditflow.llm import (curriculum_mix, domain_score, fill_in_middle, jaccard_join, line_dedup, packing,
                            perplexity_filter, quality_rules, substring_dedup, toxicity, url_filter, vector_join, whitening)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    # Python workers import this package too; where it is not installed they find it here
    spark.sparkContext.environment["PYTHONPATH"] = os.path.dirname(os.path.dirname(creditflow.__file__))
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics, a learned quality score and a verdict for every document."""
    documents = read_table(spark, base_dir, "documents")
    model = quality_rules.fit_quality(documents, read_table(spark, base_dir, "labels"))
    return quality_rules.judge_quality(documents, model)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a curriculum over all sources takes of every document, in the
    order in which training first meets it (documents that are left out last)."""
    documents = read_table(spark, base_dir, "documents")
    mix = curriculum_mix.training_positions(documents, curriculum_mix.repeating_schedule(documents))
    first = F.coalesce(F.try_element_at("positions", F.lit(1)), F.lit(1.0))
    return (mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                       first.alias("position")).repartitionByRange("position", "doc_id").sortWithinPartitions("position", "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels;
    ``held_out`` marks the documents whose labels the model never sees."""
    documents = read_table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.fit_toxicity(documents, read_table(spark, base_dir, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer)


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return jaccard_join.linked_documents(read_table(spark, base_dir, "documents"), words=3, percent=90)


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its URL: by rule, else by what the URLs
    that rules judge have taught the model."""
    pages = read_table(spark, base_dir, "pages")
    return url_filter.judge_urls(pages, url_filter.fit_urls(url_filter.labelled_urls(pages)))


def trusted_like_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity of every document under a model of trusted text, and whether
    it stays within the usual range of its language."""
    return perplexity_filter.filter_by_perplexity(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def wanted_domain_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more every document reads like good text than like the corpus."""
    return domain_score.score_by_cross_entropy(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have already."""
    return line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents")).select("doc_id", "text", "lines_dropped")


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_join.linked_vectors(read_table(spark, base_dir, "embeddings"))


def middles_to_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """How every document is rearranged for filling in its middle, with digests
    of the result and of the text restored from it."""
    texts = fill_in_middle.fill_in_middle(read_table(spark, base_dir, "documents"))
    return texts.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                        F.sha2("text", 256).alias("output_sha256"),
                        F.sha2(fill_in_middle.restored("text", "form"), 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first 16 whitened components of every embedding, one row for each."""
    points = whitening.on_grid(read_table(spark, base_dir, "embeddings"))
    model = whitening.fit_whitening(points)
    explained = F.array(*map(F.lit, model.explained.tolist() if model else [0.0]))
    return whitening.whitened(points, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n if model else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(explained, "at").alias("explained"), F.lit(model.identity_error if model else 0.0).alias("identity_error"))


def documents_without_repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts of every document and the digest of its text without the
    passages of 50 words and more that earlier documents have."""
    left = substring_dedup.drop_repeated_passages(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
