"""Attribution kept current while touchpoints and conversions stream in.

Both tables are read with ``readStream`` and unioned into one event stream.
Each micro-batch appends its rows to the job's copies of the two tables,
finds every conversion whose journey the batch can change (its own new
conversions, and conversions of a user with a new touch inside their
lookback window, however late the touch arrives) and replaces only those
journeys' result rows. The state needed for late touches is the stored
tables themselves; after both streams are consumed the result equals a full
attribution run over the complete tables.

Batches are idempotent: the last committed batch id is published with the
batch's writes, so a batch replayed after a restart is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.operators import journeys as J
from creditflow.plans.attribution import rescore
from creditflow.sources.store import TableStore, files_at_once
from creditflow.sources.tables import CONVERSIONS, TOUCHPOINTS

BATCH_META = "attribution_stream_batch"
# Each batch writes the results anew, so their number must not grow with the tables
MOST_BATCHES = 4


def table_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A stored table as a stream; without ``max_files``, what is there now comes in
    ``MOST_BATCHES`` batches at most."""
    path = f"{folder.rstrip('/')}/{name}*.parquet"
    schema = {"touchpoints": TOUCHPOINTS, "conversions": CONVERSIONS}[name]
    return (spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", max_files or files_at_once(spark, path, MOST_BATCHES)).parquet(path))


def event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Touches and conversions as one stream, tagged by ``kind``."""
    touches = table_stream(spark, folder, "touchpoints").select(
        F.lit("touch").alias("kind"), F.struct(*[F.col(f.name) for f in TOUCHPOINTS.fields])
        .alias("touch"), F.lit(None).cast(CONVERSIONS).alias("conversion"))
    conversions = table_stream(spark, folder, "conversions").select(
        F.lit("conversion").alias("kind"), F.lit(None).cast(TOUCHPOINTS).alias("touch"),
        F.struct(*[F.col(f.name) for f in CONVERSIONS.fields]).alias("conversion"))
    return touches.unionByName(conversions)


def process_batch(store: TableStore, batch: DataFrame, batch_id: int,
                  lookback_days: int = 30) -> None:
    if batch_id <= int(store.meta.get(BATCH_META, -1)):
        return
    with store.unit():
        batch = store.scratch("stream-events", batch)
        new_t = batch.where(F.col("kind") == "touch").select("touch.*")
        new_c = batch.where(F.col("kind") == "conversion").select("conversion.*")
        store.append("touchpoints", new_t)
        store.append("conversions", new_c)
        conversions = store.read("conversions")
        # journeys a new touch joins, found with the same skew-safe interval join
        near = J.journey_pairs(new_t, conversions, lookback_days).select("conversion_id")
        affected = new_c.select("conversion_id").unionByName(near).distinct()
        rescore(store, affected, lookback_days=lookback_days)
        store.meta[BATCH_META] = batch_id


def run_attribution_stream(store: TableStore, folder: str, checkpoint: str) -> None:
    """Consume everything currently in ``folder`` and stop (availableNow)."""
    query = (event_stream(store.spark, folder).writeStream
             .foreachBatch(lambda df, bid: process_batch(store, df, bid))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
