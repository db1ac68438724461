"""Mix sources to target weights along a time-varying curriculum.

Every source has a weight that moves in a straight line from the start to the
end of training. The integral of that line is the source's share of the words
of the whole mix; no source gives more than a fixed number of times its own
size, and what it cannot give goes to the others by weight. Within a source,
the cumulative demand for words is inverted to give each use of a document its
position in training, between 0 and 1, and the mix is range-sorted by it.

Documents are never counted or ordered within a source as a whole: they fall
into hash buckets, and one row per source holds the running word count over
its buckets. A source of any size is thus read in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.session import new_work_dir

BUCKETS = 256
MOST_REPEATS = 3.0
WORD = r"[^\x20\x09-\x0D]+"

# Columns that the operator adds to those of the documents
ADDED = ("size", "source_size", "target", "copies", "positions")


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _bucket(key: Column) -> tuple[Column, Column]:
    """Bucket of a document, and its place between 0 and 1 inside it."""
    spot = F.pmod(F.xxhash64(key, F.lit("mix")), F.lit(BUCKETS * 1_000_000))
    return (spot / 1_000_000).cast("int"), (spot % 1_000_000) / 1_000_000.0


def source_curves(documents: DataFrame) -> DataFrame:
    """One row per source: its size in words, and the words of each bucket."""
    sizes = documents.select("source", word_count(F.col("text")).alias("size"),
                             _bucket(F.col("doc_id"))[0].alias("bucket"))
    per_bucket = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    found = F.map_from_entries(F.collect_list(F.struct("bucket", "words")))
    return (per_bucket.groupBy("source").agg(F.sum("words").alias("source_size"), found.alias("found"))
            .withColumn("words", F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
                                             lambda b: F.coalesce(F.col("found")[b], F.lit(0))))
            .drop("found"))


def reach_targets(sources: DataFrame, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most
    ``most_repeats`` times its size, the excess shared again by weight."""
    sources = sources.withColumn("limit", F.col("source_size") * F.lit(most_repeats))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    rate, capped = 0.0, -1
    while True:
        over = F.col("weight") * rate > F.col("limit")
        full, free, now = sources.agg(
            F.sum(F.when(over, F.col("limit")).otherwise(0.0)),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))), F.count_if(over)).first()
        if now == capped or not free:
            break
        rate, capped = (total - full) / free, now
    return sources.withColumn("target", F.least("limit", F.col("weight") * rate)).drop("limit")


def _copies(sources: DataFrame) -> DataFrame:
    """Whole passes over each source, and the buckets of one more pass that
    bring its words nearest to the target."""
    rest = F.col("target") - F.col("passes") * F.col("source_size")
    before = F.transform(F.sequence(F.lit(0), F.lit(BUCKETS - 1)),
                         lambda b: F.aggregate(F.slice("words", F.lit(1), b), F.lit(0).cast("long"),
                                               lambda total, n: total + n))
    return (sources.withColumn("passes", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
            .withColumn("before", before)
            .withColumn("extra", F.zip_with("before", "words", lambda b, n: b + n / 2.0 < rest))
            .withColumn("used", F.col("passes") * F.col("source_size") + F.aggregate(
                F.zip_with("extra", "words", lambda e, n: F.when(e, n).otherwise(0)),
                F.lit(0).cast("long"), lambda total, n: total + n)))


def _position(share: Column, start: Column, end: Column) -> Column:
    """When in training a source has given this share of its words: the inverse
    of the integral of a weight that runs from ``start`` to ``end``."""
    reached = share * (start + end)
    root = F.sqrt(F.greatest(start * start + (end - start) * reached, F.lit(0.0)))
    return F.coalesce(F.try_divide(reached, start + root), F.lit(0.0))


def training_positions(documents: DataFrame, schedule: DataFrame,
                       most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Every document with its part in the mix.

    ``schedule`` has a row per source (null is a source too): ``source``,
    ``start_weight`` and ``end_weight``, none below 0. Sources without a row
    are left out of the mix. Adds ``size`` (words), ``source_size``,
    ``target`` (words that its source should give), ``copies`` (how often the
    mix uses the document) and ``positions`` (when, each between 0 and 1);
    columns of these names that the documents have are replaced. Reruns agree.
    """
    spark = documents.sparkSession
    documents = documents.drop(*ADDED)
    weights = schedule.groupBy(F.col("source").alias("_source")).agg(
        F.avg("start_weight").alias("start"), F.avg("end_weight").alias("end"))
    sources = source_curves(documents).join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
    target = new_work_dir(spark, "mix-sources")
    (sources.drop("_source").na.fill(0.0, ["start", "end"])
     .withColumn("weight", (F.col("start") + F.col("end")) / 2).write.parquet(target))
    plan = _copies(reach_targets(spark.read.parquet(target), most_repeats)).select(F.struct(
        "source_size", "target", "start", "end", "passes", "before", "words", "extra", "used").alias("_plan"),
        F.col("source").alias("_source"))

    bucket, inside = _bucket(F.col("doc_id"))
    at = lambda name: F.col("_plan")[name]
    placed = (documents.withColumn("size", word_count(F.col("text")))
              .withColumn("_bucket", bucket)
              .join(plan, F.col("source").eqNullSafe(F.col("_source")), "left"))
    offset = at("before")[F.col("_bucket")] + at("words")[F.col("_bucket")] * inside
    copies = (at("passes") + at("extra")[F.col("_bucket")].cast("int")).cast("int")
    uses = F.when(copies > 0, F.sequence(F.lit(0), copies - 1)).otherwise(F.array().cast("array<int>"))
    share = lambda use: F.coalesce(F.try_divide(use * at("source_size") + offset, at("used")), F.lit(0.0))
    return (placed.withColumn("source_size", at("source_size")).withColumn("target", at("target"))
            .withColumn("copies", copies)
            .withColumn("positions", F.transform(uses, lambda use: _position(share(use), at("start"), at("end"))))
            .drop("_bucket", "_plan", "_source"))


def mixed_documents(documents: DataFrame, schedule: DataFrame,
                    most_repeats: float = MOST_REPEATS) -> DataFrame:
    """The mix itself: each document as often as it is used, with the columns
    it came with, in the order of training."""
    packed = documents.select("doc_id", "text", "source", F.struct("*").alias("_document"))
    return (training_positions(packed, schedule, most_repeats)
            .select("_document", F.explode("positions").alias("_position"))
            .repartitionByRange("_position").sortWithinPartitions("_position").select("_document.*"))


def repeating_schedule(documents: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Weights for the sources in code point order, null last, over and over.

    Every second source is phased out and the others are phased in: the weight
    moves between half and one and a half times its mean.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    mean = F.array(*map(F.lit, weights))[(F.col("number") % len(weights)).cast("int")]
    early = F.when(F.col("number") % 2 == 0, 1.5).otherwise(0.5)
    return (documents.select("source").distinct().withColumn("number", number)
            .select("source", (mean * early).alias("start_weight"), (mean * (2.0 - early)).alias("end_weight")))
