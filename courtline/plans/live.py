"""Live feed jobs over landed snapshots and box scores."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import clock_seconds
from courtline.operators import live as ops
from courtline.operators.matching import match_feeds
from courtline.operators.plays import scan_game_actions
from courtline.session import new_run_dir
from courtline.sources.landed import read_box_scores, read_game_documents, read_live_snapshots
from courtline.storage import write_table
from courtline.plans.shared_sql import LIVE, LIVE_EVENT_COLUMNS, whole_number


def _actions(spark, data_dir):
    return ops.scan_live_actions(read_live_snapshots(spark, data_dir))


def _teams(spark, data_dir):
    return ops.game_teams(read_box_scores(spark, data_dir))


def scan_live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _actions(spark, data_dir)


SCAN_LIVE_ACTIONS_SQL = f"""{LIVE}
SELECT * FROM live_actions"""


def scan_game_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return _teams(spark, data_dir)


SCAN_GAME_TEAMS_SQL = f"""{LIVE}
SELECT game_id, home_team_id, away_team_id FROM game_teams"""


def attach_home_team(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = ops.attach_home_team(_actions(spark, data_dir), _teams(spark, data_dir))
    return joined.select("game_id", "poll_seq", "action_pos", "home_team_id")


ATTACH_HOME_TEAM_SQL = f"""{LIVE}
SELECT game_id, poll_seq, action_pos, home_team_id FROM with_home"""


def classify_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtline.functions import classify_live_event
    actions = _actions(spark, data_dir)
    return actions.select("game_id", "poll_seq", "action_pos",
                          classify_live_event(F.col("action_type"), F.col("shot_result")).alias("event_msg_type"))


CLASSIFY_LIVE_EVENTS_SQL = f"""{LIVE}
SELECT game_id, poll_seq, action_pos,
  CASE WHEN lower(action_type) IN ('2pt', '3pt') THEN
         CASE WHEN shot_result = 'Made' THEN 'Made Shot' ELSE 'Missed Shot' END
       WHEN lower(action_type) = 'freethrow' THEN
         CASE WHEN shot_result = 'Made' THEN 'Made Free Throw' ELSE 'Missed Free Throw' END
       WHEN lower(action_type) = 'rebound' THEN 'Rebound'
       WHEN lower(action_type) IN ('steal', 'turnover') THEN 'Turnover' END AS event_msg_type
FROM live_actions"""


def live_team_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = ops.attach_home_team(_actions(spark, data_dir), _teams(spark, data_dir))
    return joined.select(
        "game_id", "poll_seq", "action_pos",
        ops.live_event_team(F.col("team_id"), F.col("home_team_id")).alias("event_team"),
        ops.live_possession_team(F.col("team_id"), F.col("home_team_id"), F.col("possession")).alias("possession_team"))


LIVE_TEAM_SIDES_SQL = f"""{LIVE}
SELECT game_id, poll_seq, action_pos, event_team, possession_team FROM live_events_all"""


def live_score_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtline.functions import parse_score
    actions = _actions(spark, data_dir)
    home, away = parse_score(F.col("score_home")), parse_score(F.col("score_away"))
    return actions.select("game_id", "poll_seq", "action_pos", home.alias("score_home"),
                          away.alias("score_away"), ops.live_score_margin(home, away).alias("score_margin"))


LIVE_SCORE_MARGIN_SQL = f"""{LIVE}
SELECT game_id, poll_seq, action_pos, score_home, score_away,
  CAST(CASE WHEN score_home IS NOT NULL AND score_away IS NOT NULL AND score_home <> 0 AND score_away <> 0
       THEN score_home - score_away ELSE 0 END AS INTEGER) AS score_margin
FROM (SELECT game_id, poll_seq, action_pos, {whole_number('score_home')} AS score_home,
        {whole_number('score_away')} AS score_away FROM live_actions)"""


def normalize_live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    joined = ops.attach_home_team(_actions(spark, data_dir), _teams(spark, data_dir))
    return ops.normalize_live_actions(joined)


NORMALIZE_LIVE_ACTIONS_SQL = f"""{LIVE}
SELECT poll_seq, action_pos, {LIVE_EVENT_COLUMNS} FROM live_events_all"""


def kept_live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actions the high-water mark keeps, for games with a usable box score.

    The mark runs per game, so dropping games without a box score after it
    gives the same rows as before it, on far fewer rows.
    """
    kept = ops.new_live_actions(read_live_snapshots(spark, data_dir))
    return ops.attach_home_team(kept, _teams(spark, data_dir))


def new_live_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return kept_live_actions(spark, data_dir).select("game_id", "poll_seq", "action_pos", "action_number")


NEW_LIVE_ACTIONS_SQL = f"""{LIVE}
SELECT game_id, poll_seq, action_pos, action_number FROM kept"""


def batch_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """All emitted live events as one batch (the stream's final result)."""
    return ops.normalize_live_actions(kept_live_actions(spark, data_dir), keep=())


def live_lost_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = _teams(spark, data_dir)
    snapshots = read_live_snapshots(spark, data_dir)
    polls = ops.attach_home_team(ops.distinct_polls(snapshots), teams)
    kept = ops.attach_home_team(ops.new_live_actions(snapshots), teams)
    return ops.lost_live_actions(polls, kept)


LIVE_LOST_ACTIONS_SQL = f"""{LIVE}
SELECT game_id, action_number, min(poll_seq) AS first_poll_seq, count(DISTINCT poll_seq) AS polls_seen
FROM with_home WHERE action_number IS NOT NULL
  AND (game_id, action_number) NOT IN (SELECT (game_id, action_number) FROM kept)
GROUP BY game_id, action_number"""


def live_events(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming job over the landed snapshots until they are used up,
    then return the valid events decoded from the message files.

    The rows are the same whatever order the polls landed in.
    """
    from courtline.streaming.live_events import published_events, start_live_events

    out = out_dir or new_run_dir(spark, "live_events")
    query = start_live_events(spark, data_dir, os.path.join(out, "messages"),
                              os.path.join(out, "checkpoint"), available_now=True,
                              max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return published_events(spark, os.path.join(out, "messages"))


LIVE_EVENTS_SQL = f"""{LIVE}
SELECT {LIVE_EVENT_COLUMNS} FROM kept"""


def live_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.live_scoreboard(batch_live_events(spark, data_dir))


LIVE_SCOREBOARD_SQL = f"""{LIVE}
SELECT game_id, max(action_number) AS action_number, arg_max(period, action_number) AS period,
  arg_max(pc_time, action_number) AS pc_time, arg_max(score_home, action_number) AS score_home,
  arg_max(score_away, action_number) AS score_away, arg_max(score_margin, action_number) AS score_margin,
  count(*) AS events
FROM kept GROUP BY game_id"""


def live_clutch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emitted live events in clutch time: period 4 on, five minutes or less
    left and a margin of five or less, the bounds the archive extraction
    uses.  The margin is the real difference of both scores; the live event's
    own margin is 0 while a score is missing or zero and would make such
    plays look close.  A filter over the kept events; no shuffle beyond the
    high-water mark's."""
    from courtline.operators.plays import filter_clutch_plays
    events = batch_live_events(spark, data_dir).withColumn(
        "score_margin", F.try_subtract(F.col("score_home"), F.col("score_away")))
    clutch = filter_clutch_plays(events)
    return clutch.select("game_id", "action_number", "period", "pc_time", "score_home", "score_away",
                         "score_margin", "event_msg_type")


LIVE_CLUTCH_EVENTS_SQL = f"""{LIVE}
SELECT game_id, action_number, period, pc_time, score_home, score_away, score_home - score_away AS score_margin, event_msg_type
FROM kept WHERE period >= 4 AND pc_time <= 300 AND score_home - score_away BETWEEN -5 AND 5"""


def match_live_to_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live event beside the archived action it became, to see what live readers missed."""
    actions = scan_game_actions(read_game_documents(spark, data_dir), 1, fields=("period", "clock", "personId"), by_game=True)
    return match_feeds(batch_live_events(spark, data_dir), actions.withColumn("pc_time", clock_seconds(F.col("clock"))))


def publish_live_events(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Envelopes of every live event, written once to message files."""
    messages = ops.event_envelope(batch_live_events(spark, data_dir))
    out = out_dir or new_run_dir(spark, "publish_live_events")
    return write_table(messages.select("topic", "key", "value", "game_id", "action_number"),
                       os.path.join(out, "messages"))


def read_live_events(spark: SparkSession, messages_path: str, out_dir: str | None = None) -> DataFrame:
    """Read every per-game topic from the start and decode the messages.

    ``messages_path`` holds published ``(topic, key, value)`` messages.  The
    reader is itself a checkpointed stream, so a restart resumes at the
    committed position; decoded rows are written to a table and returned.
    Beside it, ``message_counts`` holds each topic's messages and how many of
    them could not be decoded.
    """
    from courtline.streaming.readers import start_event_reader

    out = out_dir or new_run_dir(spark, "read_live_events")
    query = start_event_reader(spark, messages_path, os.path.join(out, "decoded"),
                               os.path.join(out, "checkpoint"), available_now=True)
    query.awaitTermination()
    decoded = spark.read.parquet(os.path.join(out, "decoded"))
    counts = decoded.groupBy("topic").agg(F.count(F.lit(1)).alias("messages"), F.count_if("is_bad").alias("bad_messages"))
    write_table(counts, os.path.join(out, "message_counts"))
    return decoded.select("topic", "game_id", "action_number", "event_msg_type", "score_home",
                          "score_away", "score_margin")


def default_snapshot(snapshots: DataFrame) -> tuple[str, int] | None:
    """The latest poll of the first polled game (by id), as a default choice."""
    polled = ops.non_empty_polls(snapshots).select("game_id", "poll_seq")
    row = polled.groupBy("game_id").agg(F.max("poll_seq").alias("poll_seq")).orderBy("game_id").first()
    return (row["game_id"], int(row["poll_seq"])) if row else None


def backfill_live_events(spark: SparkSession, data_dir: str, game_id: str | None = None,
                         poll_seq: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Publish every action of one snapshot once, repeats included, and stop.

    Without a choice, the latest poll of the first polled game is used.
    """
    snapshots = read_live_snapshots(spark, data_dir)
    if game_id is None or poll_seq is None:
        chosen = default_snapshot(snapshots)
        if chosen is None:
            return spark.createDataFrame([], "action_pos int, topic string, key string, value string, "
                                             "game_id string, action_number int")
        game_id, poll_seq = chosen
    one = snapshots.where((F.col("game_id") == game_id) & (F.col("poll_seq") == poll_seq))
    actions = ops.explode_live_actions(ops.distinct_polls(one))
    events = ops.normalize_live_actions(ops.attach_home_team(actions, _teams(spark, data_dir)))
    messages = ops.event_envelope(events, keep=("action_pos", "game_id", "action_number"))
    out = out_dir or new_run_dir(spark, "backfill_live_events")
    return write_table(messages.select("action_pos", "topic", "key", "value", "game_id", "action_number"),
                       os.path.join(out, "messages"))
