"""Stream the report topic into bronze, with quarantine and a running count.

Each batch is read and decoded for bronze, and again for the quarantine
table, which is cheaper than keeping it.  Outputs go to one folder per batch
id, overwritten on replay, so a batch that is retried after a failure or a
restart is written exactly once; the checkpoint keeps the consumed offsets, so
a rerun only reads new messages.  No watermark is used: a late report is loaded
whatever its date.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.sources.topic import TopicSource, bronze_from_messages, decoded, malformed, read_topic, stream_topic

# Last offset that each run of a backfill took from a partition.
RANGES = "run bigint, topic string, partition int, last_offset bigint"


@dataclass
class IngestPaths:
    bronze: str
    quarantine: str
    checkpoint: str


def _batch_writer(paths: IngestPaths, number_default=0):
    def write(batch: DataFrame, batch_id: int) -> None:
        good = bronze_from_messages(batch, F.current_timestamp(), number_default)
        good.write.mode("overwrite").parquet(f"{paths.bronze}/batch_id={batch_id}")
        malformed(batch).write.mode("overwrite").parquet(f"{paths.quarantine}/batch_id={batch_id}")
    return write


def topic_to_bronze(spark: SparkSession, source: TopicSource, paths: IngestPaths,
                    max_per_trigger: int | None = None,
                    number_default=0, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the topic -> bronze stream.

    ``max_per_trigger`` bounds a batch.  Returns the finished (or running) query.
    """
    stream = stream_topic(spark, source, max_per_trigger)
    writer = (stream.writeStream.foreachBatch(_batch_writer(paths, number_default))
              .option("checkpointLocation", paths.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def backfill_topic(spark: SparkSession, source: TopicSource, paths: IngestPaths,
                   limit: int | None = None, number_default=0) -> int:
    """Load messages not yet consumed, at most ``limit`` of them, and stop; returns their number.

    A limit is turned into a last offset for each partition.  These are recorded
    under ``paths.checkpoint`` once the rows are written, so the next run goes on
    behind them; a run that failed before is repeated and overwrites its own rows.
    ``paths`` belong to the backfill alone, not also to a stream.
    """
    ledger = f"{paths.checkpoint}/ranges"
    spark.createDataFrame([], RANGES).write.mode("append").parquet(ledger)
    done = spark.read.schema(RANGES).parquet(ledger)
    run = (done.agg(F.max("run")).first()[0] or 0) + 1
    partition = ["topic", "partition"]
    seen = done.groupBy(*partition).agg(F.max("last_offset").alias("seen"))
    waiting = (read_topic(spark, source).join(F.broadcast(seen), partition, "left")
               .where("seen is null or offset > seen").drop("seen"))
    counts = waiting.groupBy(*partition).agg(F.count(F.lit(1)), F.max("offset")).orderBy(*partition)
    ranges, taken = [], 0
    for topic, number, count, last in counts.collect():
        left = count if limit is None else min(count, limit - taken)
        if left <= 0:
            break
        if left < count:
            own = waiting.where((F.col("topic") == topic) & (F.col("partition") == number))
            last = own.select("offset").orderBy("offset").limit(left).agg(F.max("offset")).first()[0]
        ranges.append((run, topic, number, last))
        taken += left
    if ranges or run == 1:
        chosen = spark.createDataFrame(ranges, RANGES)
        batch = waiting.join(F.broadcast(chosen.drop("run")), partition).where("offset <= last_offset")
        _batch_writer(paths, number_default)(batch.drop("last_offset"), run)
        chosen.write.mode("append").parquet(ledger)
    return taken


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table written one folder per batch, without the batch column."""
    return spark.read.parquet(path).drop("batch_id")


def running_counts(spark: SparkSession, source: TopicSource, out_path: str, checkpoint: str,
                   available_now: bool = True):
    """Keep (messages, ingested, quarantined) up to date as batches arrive.

    A streaming aggregate in complete mode; each batch overwrites the
    one-row result table at ``out_path``.
    """
    stream = decoded(stream_topic(spark, source))
    counts = stream.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("reason").isNull()).alias("ingested"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
