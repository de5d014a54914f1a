"""Per-user activity totals over a session log that arrives as files in a folder.

A Structured Streaming aggregation keyed by user_id keeps running totals in
the checkpointed state store; each micro-batch emits only the users it
changed (update mode) and ``foreachBatch`` upserts them into a versioned
table under the micro-batch id. Offsets, state and the sink are all tied to
that id, so stopping and restarting the job at any point neither loses nor
double-counts a row. No watermark: late rows are never dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.sources.tables import SESSIONS_SCHEMA
from wayfarer.streaming.buckets import BUCKET, BucketStore, upsert

TABLE = "totals"
STREAM_SUMMARY_SCHEMA = ("user_id string, action_count bigint, duration double, "
                         "max_duration double, min_duration double, "
                         "first_logged_at timestamp_ntz, last_logged_at timestamp_ntz")


def running_totals(stream: DataFrame) -> DataFrame:
    """The streaming aggregate: rows, duration sum, extremes and first/last time per user."""
    return (stream.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("action_count"),
        F.coalesce(F.sum("secs_elapsed"), F.lit(0.0)).alias("duration"),
        F.max("secs_elapsed").alias("max_duration"),
        F.min("secs_elapsed").alias("min_duration"),
        F.min("logged_at").alias("first_logged_at"),
        F.max("logged_at").alias("last_logged_at")))


def run_stream_summary(spark: SparkSession, source_dir: str, output: str, checkpoint: str,
                       max_bytes_per_trigger: int = 2**30, available_now: bool = True, buckets: int = 64):
    """Start (or resume) the streaming job; with ``available_now`` it stops when caught up.

    Each micro-batch rewrites the buckets of its users, so it takes as many files as have arrived, up to
    ``max_bytes_per_trigger``. Returns the ``StreamingQuery``.
    """
    stream = (spark.readStream.schema(SESSIONS_SCHEMA)
              .option("maxBytesPerTrigger", max_bytes_per_trigger).parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert(batch.sparkSession, output, TABLE, batch, "user_id", batch_id, buckets)
        finally:
            batch.unpersist()

    writer = (running_totals(stream).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="30 seconds")
    return writer.start()


def read_stream_summary(spark: SparkSession, output: str) -> DataFrame:
    schema = spark.createDataFrame([], STREAM_SUMMARY_SCHEMA).schema
    return BucketStore(spark, output).read(TABLE, schema).drop(BUCKET)
