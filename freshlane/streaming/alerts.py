"""Alerts for reports with high wastage, as they arrive on the topic.

A producer may send a message again at any time, so every alerted message is remembered
without a time limit: the state holds a 32-byte digest for each distinct alert, and no
watermark ever drops one or holds back a late report. Reports that raise no alert never
reach the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane import rules
from freshlane.operators.silver import RECOMPUTED, silver_from_bronze
from freshlane.sources.topic import TopicSource, bronze_from_messages, stream_topic

ALERT_VALUES = [
    "report_date", "vegetable", "top_district", "production_kg", "wasted_kg", "wastage_percent", "total_wastage_cost",
]


def high_wastage_alerts(messages: DataFrame, above=rules.HIGH_WASTAGE_PERCENT) -> DataFrame:
    """One alert for each distinct message whose report wasted more than ``above`` percent.

    ``value`` is the message text. Messages of equal bytes are one report; malformed ones
    raise no alert. Works on a batch of messages and on a stream alike.
    """
    bronze = bronze_from_messages(messages)
    # The message text is carried through the cleaning as the row's key.
    cleaned = silver_from_bronze(bronze.withColumn("id", F.col("raw")), RECOMPUTED, high_pct=above)
    alerts = cleaned.where("is_high_wastage").select(F.col("bronze_id").alias("value"), *ALERT_VALUES)
    return alerts.withColumn("digest", F.unhex(F.sha2("value", 256))).dropDuplicates(["digest"]).drop("digest")


def alerts_stream(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                  max_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream that appends alerts to ``path``.

    Each batch's alerts are written as it ends. The checkpoint holds the offsets and the
    remembered alerts, and the file sink's log lists complete batches only, so a restart
    repeats no alert and loses none.
    """
    alerts = high_wastage_alerts(stream_topic(spark, source, max_per_trigger))
    writer = alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start(path)
    if available_now:
        query.awaitTermination()
    return query


# Reference SQL (DuckDB) of the alerts over the whole topic.
def _alerts_sql() -> str:
    from freshlane.operators.silver import narrowed_sql, unnarrowed_sql
    from freshlane.sources.topic import TOPIC_TO_BRONZE_SQL

    bronze = f"(SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM ({TOPIC_TO_BRONZE_SQL}) AS m) AS d)"
    return (f"WITH b AS MATERIALIZED {bronze}\n"
            f"SELECT b.raw AS value, s.{', s.'.join(ALERT_VALUES)}\n"
            f"FROM ({narrowed_sql(unnarrowed_sql(RECOMPUTED, 'b'))}) AS s JOIN b ON b.id = s.bronze_id\n"
            "WHERE s.is_high_wastage")


WASTAGE_ALERTS_SQL = _alerts_sql()
