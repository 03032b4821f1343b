"""Rating messages from the event topic.

A message value is ``uid|mid|score|timestamp`` (epoch seconds).  A message
is identified by its ``(kafka_partition, kafka_offset)``; a redelivery is an
identical copy, so every parse deduplicates on that pair.  The same
functions run on a batch DataFrame and on a streaming one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank import schemas
from filmrank.functions.text import decimal_value, field, integer_value, split_fields

MESSAGE_ID = ["kafka_partition", "kafka_offset"]


def read_rating_stream(spark: SparkSession, location: str, format: str = "parquet",
                       **options) -> DataFrame:
    """Subscribe to rating messages as a streaming DataFrame.

    ``format="kafka"`` with ``subscribe``/``kafka.bootstrap.servers`` options
    reads the topic itself (its columns are renamed to the message schema);
    a file source reads message files with the declared schema.  A single
    file is watched through a one-file glob, since file sources watch
    folders.
    """
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.col("topic"), F.col("partition").alias("kafka_partition"),
            F.col("offset").alias("kafka_offset"), F.col("key").cast("string").alias("msg_key"),
            F.col("value").cast("string").alias("msg_value"), F.col("timestamp").alias("kafka_timestamp"))
    path = location
    if path.endswith(".parquet") and "/" in path:
        head, tail = path.rsplit("/", 1)
        path = f"{head}/[{tail[0]}]{tail[1:]}"
    return spark.readStream.format(format).schema(schemas.RATING_MESSAGES).options(**options).load(path)


def _message_fields(messages: DataFrame) -> DataFrame:
    parts = split_fields(F.col("msg_value"), "|")
    return messages.select(
        "kafka_partition", "kafka_offset", "msg_value", "kafka_timestamp",
        F.size(parts).alias("_n"),
        integer_value(field(parts, 0)).alias("uid"),
        integer_value(field(parts, 1)).alias("mid"),
        decimal_value(field(parts, 2)).alias("score"),
        integer_value(field(parts, 3)).alias("timestamp"),
    )


def _message_reason() -> Column:
    return (F.when(F.col("msg_value").isNull(), "null value")
             .when(F.col("_n") < 4, "fewer than 4 fields")
             .when(F.col("uid").isNull(), "uid is not an integer")
             .when(F.col("mid").isNull(), "mid is not an integer")
             .when(F.col("score").isNull(), "score is not a decimal number")
             .when(F.col("timestamp").isNull(), "timestamp is not an integer"))


#: The last full second that fits a timestamp of microseconds.
LAST_SECOND = (2**63 - 1) // 1_000_000


def classify_messages(messages: DataFrame) -> DataFrame:
    """Parse every message once: typed fields plus ``reason`` (null when valid)."""
    return _message_fields(messages).withColumn("reason", _message_reason())


def parse_rating_events(messages: DataFrame, dedupe: bool = True, on_error: str = "drop") -> DataFrame:
    """Typed rating events of the valid messages, one per partition and offset.

    ``event_time`` is null for a second that no timestamp can hold.
    ``on_error="drop"`` (the default, as for streams) skips malformed
    messages -- list them with :func:`malformed_messages`;
    ``on_error="fail"`` raises on the first one (batch input only).
    """
    if on_error == "fail":
        bad = classify_messages(messages).where(F.col("reason").isNotNull()).limit(1).collect()
        if bad:
            raise ValueError(f"message {bad[0]['kafka_partition']}/{bad[0]['kafka_offset']}: "
                             f"{bad[0]['reason']}: {bad[0]['msg_value']!r}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    parsed = classify_messages(messages).where(F.col("reason").isNull()).select(
        "kafka_partition", "kafka_offset", "uid", "mid", "score", "timestamp",
        F.when(F.col("timestamp").between(-LAST_SECOND, LAST_SECOND), F.timestamp_seconds("timestamp")).alias("event_time"))
    return parsed.dropDuplicates(MESSAGE_ID) if dedupe else parsed


def malformed_messages(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Messages whose value is not a rating event, once per partition and offset."""
    bad = classify_messages(messages).where(F.col("reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "msg_value", "kafka_timestamp")
    return bad.dropDuplicates(MESSAGE_ID) if dedupe else bad
