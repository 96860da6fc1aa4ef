"""Clean bronze rows continuously as they arrive.

The bronze table is read as a file stream; each row is cleaned by the
recomputed rules (a pure projection, no state, no watermark, so a late row
is cleaned whatever its date) and appended by Spark's file sink, whose
commit log makes the append exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from freshlane.operators.silver import RECOMPUTED, silver_from_bronze
from freshlane.schemas import BRONZE
from freshlane.sources.layers import MONTH, with_month


def bronze_stream_to_silver(spark: SparkSession, bronze_path: str, silver_path: str,
                            checkpoint: str, mode: str = RECOMPUTED,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True, by_month: bool = False):
    """Start (and, with ``available_now``, finish) the bronze -> silver stream.

    ``by_month`` writes the silver table partitioned by report month.
    """
    reader = spark.readStream.schema(BRONZE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    bronze = reader.parquet(bronze_path)
    cleaned = silver_from_bronze(bronze, mode)
    writer = cleaned.writeStream.format("parquet").outputMode("append")
    if by_month:
        writer = cleaned.transform(with_month).writeStream.format("parquet") \
            .outputMode("append").partitionBy(MONTH)
    writer = writer.option("checkpointLocation", checkpoint).option("path", silver_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def checked_stream_to_silver(spark: SparkSession, bronze_path: str, silver_path: str,
                             work: str, mode: str = RECOMPUTED, profile: str = "basic",
                             max_files_per_trigger: int | None = None,
                             available_now: bool = True):
    """Stream new bronze rows into silver with the profile checks and quarantine.

    Each micro-batch runs the batch increment: rows already in silver or in
    quarantine are skipped (so a replayed batch adds nothing), the rest are
    checked against ``profile`` with the stored silver keys and either
    appended to ``silver_path`` or written with their rule names to
    ``<work>/silver_quarantine``.  ``silver_path`` must already hold the
    silver table (possibly empty).
    """
    from freshlane.plans.incremental import QUARANTINE, ensure_quarantine, silver_increment

    quarantine = f"{work.rstrip('/')}/silver_quarantine"
    ensure_quarantine(spark, quarantine)

    def process(batch, batch_id: int) -> None:
        stored = spark.read.parquet(silver_path)
        quarantined = spark.read.parquet(quarantine)
        silver_increment(batch, stored, silver_path, f"{work}/staging", mode, profile,
                         QUARANTINE, quarantine, quarantined=quarantined)

    reader = spark.readStream.schema(BRONZE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(bronze_path).writeStream.foreachBatch(process)
              .option("checkpointLocation", f"{work.rstrip('/')}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
