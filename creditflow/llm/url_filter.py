"""Judge web pages by their URL: fixed rules first, a learned verdict for the rest.

A rule names a host and the beginning of a path and holds for the host's
subdomains too. The learned verdict is a logistic regression on hashed
character n-grams of host and path, trained from a small labelled URL table.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm import hashed_classifier as H

FAMILIES = (("host", H.byte_buckets(3)), ("host", H.byte_buckets(4)),
            ("path", H.byte_buckets(3)), ("path", H.byte_buckets(4)))
TRAINING_ROWS = 20_000
LEAST_PROBABILITY = 0.5

#: host, "/" and path prefix of each rule, and its verdict
RULES = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty for null and for text without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda group: F.coalesce(F.regexp_extract(url, pattern, group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> Column:
    """The longest rule that fits as a struct of ``rule`` and ``verdict``, or null."""
    def fits(rule: str) -> Column:
        name, _, start = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)

    longest_first = sorted(rules, key=lambda rule: -len(rule[0]))
    return F.coalesce(*(F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
                        for rule, verdict in longest_first))


def labelled_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` pages that a rule judges, as ``host``, ``path`` and
    ``label`` (1 for allow), the same ones on every run."""
    host, path = url_parts(F.col("url"))
    judged = (pages.select("page_id", host.alias("host"), path.alias("path"))
              .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).where("found IS NOT NULL"))
    share = rows / max(judged.count(), rows)
    return (judged.where(F.abs(F.xxhash64("page_id", F.lit("url"))) % 1_000_000 < int(share * 1_000_000))
            .select("host", "path", (F.col("found.verdict") == "allow").cast("double").alias("label")))


def fit_urls(labelled: DataFrame) -> H.HashedModel:
    """Train on a small table with ``host``, ``path`` and ``label`` (1 for allow)."""
    return H.fit(labelled, FAMILIES)


def judge_urls(pages: DataFrame, model: H.HashedModel, rules: Sequence[tuple[str, str]] = RULES,
               least_probability: float = LEAST_PROBABILITY) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (null without one), ``verdict``
    (``allow`` or ``block``) and ``score``, the learned probability of allow.

    Null and malformed URLs have an empty host and path and get the verdict
    that the model gives to those.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(model.calibration.probability(model.batch_margins(batch)))],
                names=[*batch.schema.names, "score"])

    host, path = url_parts(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    learned = F.when(F.col("score") >= least_probability, "allow").otherwise("block")
    return (pages.select("page_id", host.alias("host"), path.alias("path"))
            .mapInArrow(scored, f"page_id {kind}, host string, path string, score double")
            .withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", learned).alias("verdict"), "score"))
