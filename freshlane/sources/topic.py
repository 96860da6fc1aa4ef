"""The report topic: decode messages, split malformed ones, build bronze rows.

Messages are decoded and parsed with Spark's own JSON functions and an
explicit schema, in one projection, so the same code serves a batch read of
the topic and every micro-batch of a stream.  Field names are matched exactly (case counts).
Numbers are lenient: anything that is not a JSON number or decimal text
becomes 0, so a message never fails to load for a bad number.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freshlane.functions.dates import iso_date
from freshlane.functions.numbers import lenient_decimal
from freshlane.schemas import BRONZE_COLUMNS, MESSAGES, NUMBER_FIELDS, REPORT_FIELDS, TEXT_FIELDS, UNFILLED_BRONZE
from freshlane.sources.layers import FIRST_TOPIC_ID

INVALID_UTF8 = "invalid_utf8"
NOT_JSON_OBJECT = "not_json_object"

# The report fields of a message, each kept as a variant so that its JSON
# type and exact digits survive the parse.
REPORT_FIELDS_AS_VARIANTS = T.StructType(
    [T.StructField(f, T.VariantType()) for f in REPORT_FIELDS]
)


@dataclass
class TopicSource:
    """Where report messages come from.

    ``kind="kafka"`` reads a broker (``options`` holds at least
    ``kafka.bootstrap.servers`` and ``subscribe``); ``kind="files"`` reads
    Parquet files laid out like a topic read (topic, partition, offset,
    timestamp, timestamp_type, key, value) from ``path``.
    """

    kind: str = "files"
    path: str | None = None
    options: dict = field(default_factory=dict)


def read_topic(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Batch read of everything in the topic, from the earliest offset."""
    if source.kind == "kafka":
        return (spark.read.format("kafka").option("startingOffsets", "earliest")
                .options(**source.options).load())
    return spark.read.schema(MESSAGES).parquet(source.path)


def stream_topic(spark: SparkSession, source: TopicSource, max_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the topic from the earliest offset."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka").option("startingOffsets", "earliest")
                  .options(**source.options))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_per_trigger)
        return reader.load()
    reader = spark.readStream.schema(MESSAGES)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(source.path)


def is_json_object(text: Column) -> Column:
    """Whether text is exactly one well-formed JSON object.

    Spark's JSON functions stop at the end of the first value and accept single
    quotes.  As part of an array, text after the object (or a second object) shows
    as a wrong length or a parse error; the strict parse finds bad characters.
    """
    strict = F.from_json(text, "broken string", {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"})
    return (
        F.json_object_keys(text).isNotNull()
        & F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))).eqNullSafe(2)
        & F.json_array_length(F.concat(F.lit("[0,"), text, F.lit("]"))).eqNullSafe(2)
        & strict["broken"].isNull()
    )


def decoded(messages: DataFrame) -> DataFrame:
    """Messages plus ``text`` (value as UTF-8) and ``reason`` (null when usable).

    ``invalid_utf8`` when the bytes are not UTF-8; ``not_json_object`` when
    the text is not one complete JSON object (a null value included).
    """
    text = F.col("value").cast("string")
    reason = (
        F.when(F.col("value").isNull(), F.lit(NOT_JSON_OBJECT))
        .when(~F.is_valid_utf8(text), F.lit(INVALID_UTF8))
        .when(~is_json_object(text), F.lit(NOT_JSON_OBJECT))
    )
    return messages.withColumn("text", text).withColumn("reason", reason)


def malformed(messages: DataFrame) -> DataFrame:
    """Messages that cannot become bronze rows, with the reason and raw bytes."""
    return decoded(messages).where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "reason", "value")


def bronze_from_messages(messages: DataFrame, loaded_at: Column | None = None,
                         number_default=0) -> DataFrame:
    """Bronze rows for the usable messages (valid UTF-8 holding a JSON object).

    ``raw`` is the decoded text unchanged.  Text fields must be JSON strings;
    ``report_date`` must be a yyyy-MM-dd calendar date; numbers that are
    missing or unparsable become ``number_default`` (``None`` keeps null).
    Retried messages give separate rows.

    The value is parsed once, with an explicit schema of the eleven report
    fields typed as variants: each field keeps its JSON type (string,
    number, boolean, null) and numbers keep their exact digits.  Repeated
    keys resolve to the last value.
    """
    good = decoded(messages).where(F.col("reason").isNull())
    parsed = good.select("partition", "offset", "text",
                         F.from_json(F.col("text"), REPORT_FIELDS_AS_VARIANTS).alias("_j"))
    fields = []
    for name in REPORT_FIELDS:
        node = F.col("_j")[name]
        fields.append(F.schema_of_variant(node).alias(f"_t_{name}"))
        fields.append(F.try_variant_get(node, "$", "string").alias(f"_s_{name}"))
    extracted = parsed.select("partition", "offset", "text", *fields)

    def text_field(name: str) -> Column:
        # A JSON string unchanged; null for absent keys and other JSON types.
        return F.when(F.col(f"_t_{name}") == "STRING", F.col(f"_s_{name}"))

    stamp = loaded_at if loaded_at is not None else F.current_timestamp()
    values = {
        # A band for each partition: unique, the same after a replay, and above the ids of file loads.
        "id": ((F.col("partition").cast("long") + 1) * F.lit(FIRST_TOPIC_ID))
        + F.col("offset"),
        "raw": F.col("text"),
        "report_date": iso_date(text_field("Report_Date")),
        "ingested_at_utc": stamp.cast("timestamp"),
    }
    for fname, col in TEXT_FIELDS.items():
        values[col] = text_field(fname)
    for fname, col in NUMBER_FIELDS.items():
        # Numbers and number texts alike go through the decimal text rule;
        # booleans, nulls and other texts fall to the default.
        values[col] = lenient_decimal(F.col(f"_s_{fname}"), number_default)
    for name, dtype, _ in UNFILLED_BRONZE:
        values[name] = F.lit(None).cast(dtype)
    return extracted.select(*[values[c].alias(c) for c in BRONZE_COLUMNS])


# --- Reference SQL (DuckDB dialect) over ``report_messages`` -----------------

_DECODED = """
SELECT *, CASE WHEN value IS NULL THEN 'not_json_object'
               WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
               WHEN NOT coalesce(json_valid(decode(value)), false)
                    OR json_type(decode(value)) <> 'OBJECT' THEN 'not_json_object' END AS reason
FROM report_messages
"""

MALFORMED_MESSAGES_SQL = f"""
SELECT "topic", "partition", "offset", reason, value FROM ({_DECODED}) AS m WHERE reason IS NOT NULL
"""


def _messages_bronze_sql() -> str:
    def text(f):
        return (f"CASE WHEN json_type(t, '$.{f}') = 'VARCHAR' "
                f"THEN json_extract_string(t, '$.{f}') END")

    def number(f):
        s = (f"CASE WHEN json_type(t, '$.{f}') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE') "
             f"THEN json_extract_string(t, '$.{f}') END")
        return (f"coalesce(CASE WHEN regexp_full_match({s}, "
                f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
                f"THEN TRY_CAST({s} AS DECIMAL(18,6)) END, CAST(0 AS DECIMAL(18,6)))")

    date = text("Report_Date")
    cols = ["t AS raw",
            f"CASE WHEN regexp_full_match({date}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN TRY_CAST({date} AS DATE) END AS report_date"]
    cols += [f"{text(field)} AS {col}" for field, col in TEXT_FIELDS.items()]
    cols += [f"{number(field)} AS {col}" for field, col in NUMBER_FIELDS.items()]
    return ("SELECT " + ",\n       ".join(cols)
            + f"\nFROM (SELECT decode(value) AS t FROM ({_DECODED}) AS m WHERE reason IS NULL) AS g")


TOPIC_TO_BRONZE_SQL = _messages_bronze_sql()

INGEST_RUNNING_COUNT_SQL = f"""
SELECT count(*) AS messages, count(*) FILTER (WHERE reason IS NULL) AS ingested,
       count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined
FROM ({_DECODED}) AS m
"""
