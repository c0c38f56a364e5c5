"""Win probabilities after live clutch plays, kept current while games run.

Each micro-batch of polls brings the kept actions of its games up to date
and scores their clutch plays with a model that was fitted before.  Both
tables are stored in parts by game, and a version belongs to a micro-batch.
A restarted query goes on from the last one, and a repeated batch changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators.live import POLL_BLOCK, game_teams, live_clutch_plays
from courtline.operators.model import WinProbabilityModel
from courtline.sources.landed import BOX_SCORES, read_table
from courtline.storage import PartTable, hashed_part
from courtline.streaming.live_events import EMITTED, current_actions, landed_snapshots, live_snapshot_stream

KEPT = (f"{EMITTED}, clock string, period int, team_id bigint, action_type string, shot_result string, sub_type string, "
        "person_id bigint, score_home string, score_away string, home_team_id bigint")
ODDS = ("game_id string, action_number int, period int, pc_time int, score_margin int, possession_team int, "
        "event_label string, home_win_probability double")


def score_live_actions(actions: DataFrame, model: WinProbabilityModel) -> DataFrame:
    """The home side's win probability after each clutch play among kept live actions."""
    return model.score(live_clutch_plays(actions)).select(*(c.split()[0] for c in ODDS.split(", ")))


def live_odds(spark: SparkSession, checkpoint: str) -> DataFrame:
    """All plays scored so far."""
    return PartTable(spark, os.path.join(checkpoint, "odds"), ODDS).read()


def start_live_odds(spark: SparkSession, data_dir: str, model: WinProbabilityModel, checkpoint: str, available_now: bool = True,
                    max_files_per_trigger: int | None = None, block: int = POLL_BLOCK):
    """Start scoring landed polls; returns the ``StreamingQuery``.  ``live_odds`` reads the result."""
    teams = game_teams(read_table(spark, data_dir, BOX_SCORES))
    kept, odds = (PartTable(spark, os.path.join(checkpoint, name), schema) for name, schema in (("kept", KEPT), ("odds", ODDS)))

    def update(files: DataFrame, batch_id: int) -> None:
        snapshots = landed_snapshots(files)
        if batch_id and batch_id - 1 not in odds.versions():
            raise RuntimeError(f"no scored plays of micro-batch {batch_id - 1} under {checkpoint}")
        part = hashed_part("game_id")
        parts = [r[0] for r in snapshots.select(part).distinct().collect()]
        before = kept.read(parts, before=batch_id)
        kept.replace(current_actions(snapshots, teams, before, block).select(*before.columns), part, parts, version=batch_id)
        odds.replace(score_live_actions(kept.read(parts, before=batch_id + 1), model), part, parts, version=batch_id)

    writer = live_snapshot_stream(spark, data_dir, max_files_per_trigger).writeStream \
        .option("checkpointLocation", os.path.join(checkpoint, "stream")).foreachBatch(update)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
