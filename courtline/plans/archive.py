"""Jobs over archived game documents, each step of the clutch extraction
on its own so it can be inspected and checked."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import parse_score
from courtline.operators import listings as list_ops, momentum
from courtline.operators import plays as ops
from courtline.plans.listings import DEFAULT_SEASON, season_listing
from courtline.sources.landed import read_game_documents
from courtline.plans.shared_sql import ARCHIVE, CLUTCH, EVENT_TYPES, SCORE_SEASON, clock_seconds, whole_number


def actions_in_range(spark: SparkSession, data_dir: str, min_period: int = ops.MIN_PERIOD,
                     max_period: int = ops.MAX_PERIOD, fields=tuple(ops.ACTION_FIELDS),
                     listing: DataFrame | None = None) -> DataFrame:
    docs = read_game_documents(spark, data_dir)
    docs = docs if listing is None else ops.listed_documents(docs, listing)
    return ops.scan_game_actions(docs, min_period, max_period, fields)


def scan_game_actions(spark: SparkSession, data_dir: str, min_period: int = ops.MIN_PERIOD,
                      max_period: int = ops.MAX_PERIOD) -> DataFrame:
    return actions_in_range(spark, data_dir, min_period, max_period).select(
        "game_id", "action_pos", "action_number", "period", "clock", "team_id", "person_id",
        "player_name", "action_type", "sub_type", "description", "score_home", "score_away",
        "points_total")


SCAN_GAME_ACTIONS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, action_number, period, clock, team_id, person_id, player_name, action_type, sub_type,
  description, score_home, score_away, points_total FROM in_range"""


def season_actions(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    listing = season_listing(spark, data_dir, season_label)
    kept = actions_in_range(spark, data_dir, fields=("actionNumber", "period"), listing=listing)
    return kept.select("game_id", "action_pos", "action_number", "period")


SEASON_ACTIONS_SQL = f"""{CLUTCH}
SELECT game_id, action_pos, action_number, period FROM in_range
WHERE game_id IN (SELECT game_id FROM latest_listing WHERE season_label = '{SCORE_SEASON}')"""


def _plays(spark, data_dir, fields=ops.CLUTCH_FIELDS):
    return ops.normalize_actions(actions_in_range(spark, data_dir, fields=fields))


def normalize_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plays(spark, data_dir).select(
        "game_id", "action_pos", "season", "team_id", "player_id", "player_name", "period",
        "pc_time", "event_num", "event_msg_type", "event_msg_action_type", "away_score",
        "home_score", "total_score", "score_margin")


NORMALIZE_ACTIONS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, season, team_id, player_id, player_name, period, pc_time, event_num, event_msg_type,
  event_msg_action_type, away_score, home_score, total_score, CAST(home_score - away_score AS INTEGER) AS score_margin
FROM plays"""


def normalize_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtline.functions import clock_seconds
    actions = actions_in_range(spark, data_dir, fields=("period", "clock"))
    return actions.select("game_id", "action_pos", "clock", clock_seconds(F.col("clock")).alias("pc_time"))


NORMALIZE_CLOCKS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, clock, {clock_seconds('clock')} AS pc_time FROM in_range"""


def derive_season(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtline.functions import season_code
    ids = read_game_documents(spark, data_dir).select("game_id").distinct()
    return ids.select("game_id", season_code(F.col("game_id")).alias("season"))


DERIVE_SEASON_SQL = """SELECT DISTINCT game_id, substr(game_id, 4, 2) AS season FROM game_documents"""


def normalize_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = _plays(spark, data_dir)
    return plays.select("game_id", "action_pos", "home_score", "away_score", "total_score", "score_margin")


NORMALIZE_SCORES_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, home_score, away_score, total_score, CAST(home_score - away_score AS INTEGER) AS score_margin
FROM plays"""


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    from courtline.functions import classify_event
    actions = actions_in_range(spark, data_dir, fields=("period", "actionType"))
    return actions.select("game_id", "action_pos", "action_type",
                          classify_event(F.col("action_type")).alias("event_msg_type"))


CLASSIFY_EVENTS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, action_type,
  CASE WHEN action_type IN ({EVENT_TYPES}) THEN action_type ELSE 'Invalid' END AS event_msg_type
FROM in_range"""


def tag_descriptions(spark: SparkSession, data_dir: str, relabel: bool = False) -> DataFrame:
    plays = ops.normalize_actions(actions_in_range(spark, data_dir))
    tagged = ops.tag_descriptions(plays, relabel=relabel)
    return tagged.select("game_id", "action_pos", "is_assist", "is_block", "is_steal", "relabelled_type")


TAG_DESCRIPTIONS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos,
  CAST(event_msg_type = 'Made Shot' AND coalesce(contains(description, 'AST'), false) AS INTEGER) AS is_assist,
  CAST(event_msg_type = 'Invalid' AND coalesce(contains(description, 'BLK'), false) AS INTEGER) AS is_block,
  CAST(event_msg_type = 'Invalid' AND coalesce(contains(description, 'STL'), false)
       AND NOT coalesce(contains(description, 'BLK'), false) AS INTEGER) AS is_steal,
  CASE WHEN event_msg_type = 'Invalid' AND coalesce(contains(description, 'BLK'), false) THEN 'Block'
       WHEN event_msg_type = 'Invalid' AND coalesce(contains(description, 'STL'), false) THEN 'Steal'
       ELSE event_msg_type END AS relabelled_type
FROM plays"""


def fill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    plays = ops.fill_scores(_plays(spark, data_dir))
    return plays.select("game_id", "action_pos", "away_score", "home_score", "total_score", "score_margin")


FILL_SCORES_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, away_score, home_score, total_score, score_margin FROM filled_m"""


def previous_team(spark: SparkSession, data_dir: str) -> DataFrame:
    actions = ops.previous_team(actions_in_range(spark, data_dir, fields=("period", "teamId")))
    return actions.select("game_id", "action_pos", "has_prev", "prev_team_id")


PREVIOUS_TEAM_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, has_prev, prev_team_id FROM filled"""


def _filled(spark, data_dir):
    return ops.previous_team(ops.fill_scores(_plays(spark, data_dir)))


def filter_valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_valid_plays(_filled(spark, data_dir)).select(
        "game_id", "action_pos", "event_msg_type", "score_margin")


FILTER_VALID_PLAYS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, event_msg_type, score_margin FROM valid"""


def filter_clutch_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = ops.filter_clutch_plays(ops.filter_valid_plays(_filled(spark, data_dir)))
    return kept.select("game_id", "action_pos", "period", "pc_time", "score_margin")


FILTER_CLUTCH_PLAYS_SQL = f"""{ARCHIVE}
SELECT game_id, action_pos, period, pc_time, score_margin FROM clutch_candidates"""


def _with_context(spark, data_dir, season_label):
    listing = season_listing(spark, data_dir, season_label)
    outcomes = list_ops.team_game_outcomes(listing)
    actions = actions_in_range(spark, data_dir, fields=ops.CLUTCH_FIELDS, listing=listing)
    plays = ops.previous_team(ops.fill_scores(ops.normalize_actions(actions)))
    plays = ops.filter_clutch_plays(ops.filter_valid_plays(plays))
    return ops.attach_team_context(plays, outcomes)


def attach_team_context(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return _with_context(spark, data_dir, season_label).select(
        "game_id", "action_pos", "team_id", "event_team", "home_win")


ATTACH_TEAM_CONTEXT_SQL = f"""{CLUTCH}
SELECT game_id, action_pos, team_id, event_team, home_win FROM with_context WHERE season_label = '{SCORE_SEASON}'"""


def infer_possession(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    plays = ops.infer_possession(_with_context(spark, data_dir, season_label))
    return plays.select("game_id", "action_pos", "event_team", "possession_team")


INFER_POSSESSION_SQL = f"""{CLUTCH}
SELECT game_id, action_pos, event_team, possession_team FROM clutch_all WHERE season_label = '{SCORE_SEASON}'"""


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of unanswered points of every archived game, to see who had the momentum."""
    actions = ops.scan_game_actions(read_game_documents(spark, data_dir), 1, fields=("period", "scoreHome", "scoreAway"), by_game=True)
    scores = actions.select("game_id", "action_pos", parse_score(F.col("score_home")).alias("home_score"),
                            parse_score(F.col("score_away")).alias("away_score"), F.lit(None).cast("int").alias("total_score"))
    return momentum.scoring_runs(ops.fill_scores(scores))


SCORING_RUNS_SQL = f"""{ARCHIVE},
known AS (
  SELECT game_id, action_pos,
    coalesce(last_value({whole_number('score_home')} IGNORE NULLS) OVER game, 0) AS home,
    coalesce(last_value({whole_number('score_away')} IGNORE NULLS) OVER game, 0) AS away
  FROM actions WHERE period BETWEEN 1 AND 10 WINDOW game AS (PARTITION BY game_id ORDER BY action_pos)),
highest AS (
  SELECT game_id, action_pos, greatest(0, max(home) OVER game) AS home, greatest(0, max(away) OVER game) AS away
  FROM known WINDOW game AS (PARTITION BY game_id ORDER BY action_pos)),
gains AS (
  SELECT game_id, action_pos, home - lag(home, 1, 0) OVER game AS home, away - lag(away, 1, 0) OVER game AS away
  FROM highest WINDOW game AS (PARTITION BY game_id ORDER BY action_pos)),
sided AS (
  SELECT *, CASE WHEN away = 0 THEN 'home' WHEN home = 0 THEN 'away' ELSE 'both' END AS side FROM gains WHERE home > 0 OR away > 0),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY action_pos) - row_number() OVER (PARTITION BY game_id, side ORDER BY action_pos) AS island
  FROM sided)
SELECT game_id, min(action_pos) AS start_pos, max(action_pos) AS end_pos, side, CAST(sum(home) AS INTEGER) AS home_points,
  CAST(sum(away) AS INTEGER) AS away_points
FROM numbered GROUP BY game_id, side, island"""
