"""Continuous live events: repeated snapshots of many games in, one clean
stream of new, normalised events out, published per game.

One streaming query serves every polled game.  Snapshots are read as a
file stream with an explicit schema, and each micro-batch is handled by
``foreachBatch`` with the same distributed operators as the batch job.

Polls may land in any order.  The job keeps, per game, the actions it has
emitted and the poll each came from.  These are all that matters of a
game's past: an action that was dropped because of an earlier one stays
dropped whatever lands later, and the emitted numbers are the steps of the
running maximum over polls.  So the high-water mark over the emitted
actions and the new polls together gives what a batch run over all polls
would give, and the difference from what was emitted is published:

* a new action, or one that an earlier poll now shows first, is sent as an
  event; the last event sent for an action is the valid one;
* an action that no longer counts, as an earlier poll held a higher
  number, is withdrawn by a message that says so.

Polls that land in order never withdraw anything.

The emitted actions are stored in parts by game; a micro-batch reads and
replaces the parts of its own games only.  Every write of a micro-batch is
keyed by its batch id and skipped when a replay finds it finished, so a
restarted query never republishes a batch and removes nothing.
"""

from __future__ import annotations

import os
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.live import (
    POLL_BLOCK, TOPIC_SUFFIX, attach_home_team, contributing_polls, event_envelope, game_teams, keep_new_actions,
    normalize_live_actions, poll_maxima, prior_poll_maxima, scan_live_actions,
)
from courtline.schemas import LIVE_EVENT, LIVE_SNAPSHOTS
from courtline.sources.landed import BOX_SCORES, LIVE_SNAPSHOTS as SNAPSHOTS_TABLE
from courtline.sources.landed import read_table, stream_path
from courtline.sources.messages import decode_events
from courtline.storage import PartTable, finished_write, found_paths, hashed_part, write_once

BATCH = "batch_id"
EMITTED = "game_id string, poll_seq bigint, action_pos int, action_number int"
SENT = f"{EMITTED}, withdrawn boolean, topic string, key string, value string, {BATCH} bigint"


def live_snapshot_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of snapshots as they land, by name.  A micro-batch reads from them only the columns that each step needs."""
    reader = spark.readStream.schema(LIVE_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_path(data_dir, SNAPSHOTS_TABLE)).select("_metadata.file_path")


def landed_snapshots(files: DataFrame) -> DataFrame:
    """The snapshots in a micro-batch of files."""
    spark = files.sparkSession
    names = [unquote(r[0]) for r in files.distinct().collect()]
    if not names:
        return spark.createDataFrame([], LIVE_SNAPSHOTS)
    # A name may hold characters that would be read as a pattern.
    return spark.read.schema(LIVE_SNAPSHOTS).parquet(*(re.sub(r"([\\{}\[\]*?])", r"\\\1", n) for n in names))


def current_actions(snapshots: DataFrame, teams: DataFrame, emitted: DataFrame, block: int = POLL_BLOCK) -> DataFrame:
    """The actions that count once new polls have landed; ``old`` marks those of ``emitted``.

    ``emitted`` (``game_id``, ``poll_seq``, ``action_pos``, ``action_number``
    and any fields of live actions) holds the actions that counted so far for
    at least the games in ``snapshots``.  Games without a usable box score
    emit nothing and leave no trace.  Polls that were seen before, and polls
    with nothing above the earlier ones, are never exploded.
    """
    poll = ["game_id", "poll_seq"]
    maxima = poll_maxima(snapshots).join(teams.select("game_id"), "game_id", "left_semi").join(emitted.select(*poll).distinct(), poll, "left_anti")
    known = emitted.groupBy(*poll).agg(F.max("action_number").alias("poll_max"))
    prior = prior_poll_maxima(maxima.unionByName(known), block)
    new = attach_home_team(scan_live_actions(contributing_polls(snapshots, maxima, prior)), teams)
    return keep_new_actions(emitted.withColumn("old", F.lit(True)).unionByName(new.withColumn("old", F.lit(False)), allowMissingColumns=True), prior)


def event_changes(snapshots: DataFrame, teams: DataFrame, emitted: DataFrame, block: int = POLL_BLOCK) -> DataFrame:
    """Messages that bring the emitted actions up to date with new polls."""
    poll = ["game_id", "poll_seq"]
    kept = current_actions(snapshots, teams, emitted, block)
    events = event_envelope(normalize_live_actions(kept.where("not old")), keep=(*poll, "action_pos", "action_number"))
    withdrawn = emitted.join(kept.select("game_id", "action_number"), ["game_id", "action_number"], "left_anti")
    notice = F.to_json(F.struct("game_id", "action_number", F.lit(True).alias("withdrawn")))
    withdrawn = withdrawn.select("*", F.concat("game_id", F.lit(TOPIC_SUFFIX)).alias("topic"), F.col("game_id").alias("key"), notice.alias("value"))
    return events.withColumn("withdrawn", F.lit(False)).unionByName(withdrawn.withColumn("withdrawn", F.lit(True)))


def micro_batch_publisher(spark: SparkSession, teams: DataFrame, sink_path: str, emitted_path: str,
                          sink_format: str = "parquet", sink_options: dict | None = None, block: int = POLL_BLOCK):
    """The ``foreachBatch`` function: one micro-batch of snapshots to
    published messages and the next version of the emitted actions.

    The messages are always written to ``sink_path`` first; a message bus is
    sent what lies there, so a repeated batch sends the same messages.
    """
    table = PartTable(spark, emitted_path, EMITTED)

    def publish(snapshots: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id - 1 not in table.versions():
            raise RuntimeError(f"no emitted actions of micro-batch {batch_id - 1} under {emitted_path}")
        parts = [r[0] for r in snapshots.select(hashed_part("game_id")).distinct().collect()]
        emitted = table.read(parts, before=batch_id)
        changes = event_changes(snapshots, teams, emitted, block).withColumn(BATCH, F.lit(batch_id))
        sent = spark.read.schema(SENT).parquet(write_once(changes, os.path.join(sink_path, f"{BATCH}={batch_id}")))
        if sink_format != "parquet":
            sent.select("topic", "key", "value").write.format(sink_format).options(**(sink_options or {})).save()
        changed = emitted.join(sent, ["game_id", "action_number"], "left_anti")
        now = changed.unionByName(sent.where("not withdrawn").select(*emitted.columns))
        table.replace(now, hashed_part("game_id"), parts, version=batch_id)
    return publish


def published_events(spark: SparkSession, sink_path: str) -> DataFrame:
    """The valid events of all finished micro-batches: the last one sent for
    each action, unless it was withdrawn."""
    done = [d for batch in found_paths(spark, f"{sink_path}/{BATCH}=*") if (d := finished_write(spark, batch))]
    if not done:
        return spark.createDataFrame([], LIVE_EVENT)
    sent = spark.read.schema(SENT).parquet(*done)
    last = sent.groupBy("game_id", "action_number").agg(F.max_by(F.struct("topic", "value", "withdrawn"), BATCH).alias("m"))
    return decode_events(last.where("not m.withdrawn").select("m.topic", "m.value")).drop("topic", "is_bad")


def start_live_events(spark: SparkSession, data_dir: str, sink_path: str, checkpoint: str,
                      sink_format: str = "parquet", available_now: bool = True,
                      max_files_per_trigger: int | None = None, sink_options: dict | None = None,
                      block: int = POLL_BLOCK):
    """Start the live-event query; returns the ``StreamingQuery``.

    ``sink_path`` receives the messages (``topic``, ``key`` and ``value``, with
    the action each is about), one folder per micro-batch.
    ``sink_format="kafka"`` also publishes them to the per-game topics
    (at-least-once).  The emitted actions lie beside the checkpoint.
    """
    teams = game_teams(read_table(spark, data_dir, BOX_SCORES))
    publish = micro_batch_publisher(spark, teams, sink_path, os.path.join(checkpoint, "emitted"), sink_format, sink_options, block)
    writer = live_snapshot_stream(spark, data_dir, max_files_per_trigger).writeStream \
        .option("checkpointLocation", os.path.join(checkpoint, "stream")).foreachBatch(lambda files, batch_id: publish(landed_snapshots(files), batch_id))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
