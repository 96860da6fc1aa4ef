"""A board of the latest prices per vegetable and district, kept up to date from the topic.

The stream's state is one report for each pair of names, the newest so far, and no watermark
ever drops it. Reports may therefore arrive in any order, late or more than once.
Each batch writes the pairs that it changed to a folder of its own, which a repeated batch
overwrites; the board takes each pair from the last batch that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshlane.operators.gold import PAIR
from freshlane.operators.silver import RECOMPUTED, silver_from_bronze
from freshlane.sources.topic import TopicSource, bronze_from_messages, stream_topic

PRICES = ["market_price", "buyer_price", "farmer_price"]
CHANGES = (
    "vegetable string, top_district string, report_date date, market_price decimal(8,2), buyer_price decimal(8,2), "
    "farmer_price decimal(8,2), batch_id long"
)


def latest_prices(messages: DataFrame) -> DataFrame:
    """Per vegetable and district, the cleaned prices of its newest report with a market price.

    The latest report date wins, then the latest send time in the message (as text; none is
    lowest), then the largest message text. A price of 0 stands for a missing one. Works on a
    batch of messages and on a stream alike.
    """
    bronze = bronze_from_messages(messages)
    # The message text is carried through the cleaning as the row's key.
    cleaned = silver_from_bronze(bronze.withColumn("id", F.col("raw")), RECOMPUTED).withColumn(
        "sent", F.from_json("bronze_id", "kafka_timestamp variant")["kafka_timestamp"]
    )
    sent = F.when(F.schema_of_variant("sent") == "STRING", F.try_variant_get("sent", "$", "string"))
    named = cleaned.where("report_date is not null and vegetable is not null and top_district is not null and market_price > 0")
    newest = named.groupBy(*PAIR).agg(F.max(F.struct("report_date", sent.alias("sent"), "bronze_id", *PRICES)).alias("newest"))
    prices = (F.when(F.col(f"newest.{price}") > 0, F.col(f"newest.{price}")).alias(price) for price in PRICES)
    return newest.select(*PAIR, "newest.report_date", *prices)


def prices_stream(spark: SparkSession, source: TopicSource, path: str, checkpoint: str,
                  max_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, finish) the stream that keeps the board at ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    # A board without reports can be read too.
    spark.createDataFrame([], CHANGES).drop("batch_id").write.mode("ignore").parquet(f"{path}/batch_id=-1")
    changes = latest_prices(stream_topic(spark, source, max_per_trigger))
    writer = changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def price_board(spark: SparkSession, path: str) -> DataFrame:
    """The board at ``path`` as the last finished batch left it."""
    latest = F.max_by(F.struct("report_date", *PRICES), "batch_id")
    return spark.read.schema(CHANGES).parquet(path).groupBy(*PAIR).agg(latest.alias("latest")).select(*PAIR, "latest.*")


def _prices_sql() -> str:
    from freshlane.operators.silver import silver_sql
    from freshlane.sources.topic import TOPIC_TO_BRONZE_SQL

    return f"""
WITH b AS MATERIALIZED (SELECT row_number() OVER () AS id, * FROM ({TOPIC_TO_BRONZE_SQL}) AS m)
SELECT s.vegetable, s.top_district, s.report_date, s.market_price,
       CASE WHEN s.buyer_price > 0 THEN s.buyer_price END AS buyer_price,
       CASE WHEN s.farmer_price > 0 THEN s.farmer_price END AS farmer_price
FROM ({silver_sql(RECOMPUTED, "b")}) AS s JOIN b ON b.id = s.bronze_id
WHERE s.report_date IS NOT NULL AND s.vegetable IS NOT NULL AND s.top_district IS NOT NULL AND s.market_price > 0
QUALIFY row_number() OVER (
  PARTITION BY s.vegetable, s.top_district
  ORDER BY s.report_date DESC,
           CASE WHEN json_type(b.raw, '$.kafka_timestamp') = 'VARCHAR' THEN json_extract_string(b.raw, '$.kafka_timestamp') END
             DESC NULLS LAST,
           b.raw DESC
) = 1
"""


# Reference SQL (DuckDB) of the board over the whole topic.
LATEST_PRICES_SQL = _prices_sql()
