"""Reading published live events back as a checkpointed stream."""

from __future__ import annotations

from pyspark.sql import SparkSession

from courtline.sources.messages import decode_events, read_message_stream


def start_event_reader(spark: SparkSession, source: str, sink_path: str | None, checkpoint: str,
                       fmt: str = "parquet", sink_format: str = "parquet", available_now: bool = True,
                       **source_options):
    """Decode every per-game topic into event rows.

    The checkpoint records the committed position: a restarted reader goes
    on from there, a new one starts at the earliest message.  Use
    ``sink_format="console"`` to print the rows instead of storing them.
    """
    decoded = decode_events(read_message_stream(spark, fmt, source, **source_options))
    writer = decoded.writeStream.format(sink_format).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start(sink_path) if sink_path and sink_format != "console" else writer.start()
