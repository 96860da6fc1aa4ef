"""Replay report files onto the report topic as JSON messages.

Dates are rebased onto the last year and each message carries a live-feed
envelope: ``Streaming_Date``, ``Original_Date``, ``kafka_timestamp``,
``streaming_batch_id`` and ``is_simulated_live``.  Messages are written in
bulk (no pacing), each with acknowledgement from all replicas when the
sink is a broker.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from freshlane.functions.text import missing_to_null
from freshlane.operators.rebase import rebase_report_lines


def envelope(sent_at: datetime) -> dict[str, Column]:
    """The live-feed fields for a send time (ISO text without zone)."""
    iso = sent_at.isoformat()
    return {
        "kafka_timestamp": F.lit(iso),
        "streaming_batch_id": F.lit("batch_" + sent_at.strftime("%Y%m%d_%H%M%S")),
        "is_simulated_live": F.lit(True),
    }


def report_messages(cells: DataFrame, sent_at: datetime, end: date | str = "2025-01-01",
                    days: int = 365) -> DataFrame:
    """One message per line with a parsable date: source_file, line_number,
    report_date (rebased), original_date and the JSON ``value``."""
    header = [c for c in cells.columns if c not in ("source_file", "line_number")]
    lines = rebase_report_lines(cells, end, days)
    rebased_text = F.date_format(F.col("rebased_date"), "yyyy-MM-dd")
    fields = []
    for c in header:
        if c == "Report_Date":
            fields.append(rebased_text.alias(c))
        else:
            fields.append(missing_to_null(F.col(f"`{c}`")).alias(c))
    fields += [
        rebased_text.alias("Streaming_Date"),
        F.date_format(F.col("original_date"), "yyyy-MM-dd").alias("Original_Date"),
        *[col.alias(name) for name, col in envelope(sent_at).items()],
    ]
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return lines.select(
        "source_file", "line_number",
        F.col("rebased_date").alias("report_date"),
        F.col("original_date"),
        value.alias("value"),
    )


def publish(messages: DataFrame, sink: dict) -> int:
    """Write messages (a ``value`` column) to the topic; return the number sent.

    ``sink["kind"] == "kafka"`` writes keyless messages to
    ``sink["topic"]`` with ``acks=all`` and 3 retries; ``"files"`` writes
    JSON lines to ``sink["path"]`` for offline runs.
    """
    from pyspark.sql import Observation

    obs = Observation("published")
    out = messages.select("value").observe(obs, F.count(F.lit(1)).alias("sent"))
    if sink.get("kind") == "kafka":
        (out.write.format("kafka")
         .option("kafka.acks", "all").option("kafka.retries", "3")
         .option("topic", sink["topic"])
         .options(**sink.get("options", {}))
         .save())
    else:
        out.write.mode("append").text(sink["path"])
    return int(obs.get.get("sent", 0))
