"""Live event messages: the ``(topic, key, value)`` envelope on a message
bus or in files, and decoding values back into event rows.

Kafka is the intended transport (``format="kafka"`` with the usual
``kafka.bootstrap.servers`` option, which needs the Spark Kafka connector on
the classpath).  Files holding the same three columns serve where no broker
is available, with the same reading semantics: the stream's checkpoint is
the committed position, and a new reader starts from the earliest message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline.schemas import LIVE_EVENT, LIVE_EVENT_COLUMNS

TOPIC_PATTERN = ".*-pbp-live"
CORRUPT = "_corrupt_record"
MESSAGE_SCHEMA = StructType([
    StructField("topic", StringType()), StructField("key", StringType()), StructField("value", StringType()),
])
_PARSE_SCHEMA = StructType(LIVE_EVENT.fields + [StructField(CORRUPT, StringType())])


def decode_events(messages: DataFrame) -> DataFrame:
    """Message rows to event rows plus ``topic`` and an ``is_bad`` flag.

    A value that is not valid JSON gives a row whose event columns are all
    null, flagged bad.
    """
    parsed = F.from_json(F.col("value").cast("string"), _PARSE_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT})
    decoded = messages.select(F.col("topic"), parsed.alias("e"), F.col("value").cast("string").alias("_v"))
    bad = F.col(f"e.{CORRUPT}").isNotNull() | (F.col("_v").isNotNull() & F.col("e").isNull())
    return decoded.select(
        "topic",
        *[F.when(bad, F.lit(None).cast(f.dataType)).otherwise(F.col(f"e.{f.name}")).alias(f.name)
          for f in LIVE_EVENT.fields],
        bad.alias("is_bad"),
    )


def read_message_stream(spark: SparkSession, fmt: str, path_or_servers: str, **options) -> DataFrame:
    """A stream of messages from every per-game event topic.

    With ``fmt="kafka"`` the topics are subscribed by pattern from the
    earliest offset unless the checkpoint holds committed ones.  With a file
    format the folder the publisher writes is read in arrival order.
    """
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", path_or_servers)
                  .option("subscribePattern", TOPIC_PATTERN)
                  .option("startingOffsets", "earliest"))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load().select(F.col("topic"), F.col("key").cast("string").alias("key"),
                                    F.col("value").cast("string").alias("value"))
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path_or_servers).where(F.col("topic").rlike(TOPIC_PATTERN + "$"))


__all__ = ["LIVE_EVENT_COLUMNS", "MESSAGE_SCHEMA", "TOPIC_PATTERN", "decode_events", "read_message_stream"]
