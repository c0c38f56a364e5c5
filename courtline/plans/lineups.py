"""Jobs on line-ups: who was on court, and how games move while they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import impact, lineups as ops
from courtline.operators.listings import team_game_outcomes
from courtline.operators.plays import game_order, listed_documents, scan_game_actions
from courtline.operators.regression import CONSTANT, ridge_ratings
from courtline.plans.listings import DEFAULT_SEASON, DEFAULT_TRAIN_SEASON, season_listing
from courtline.plans.ratings import fit_season
from courtline.plans.shared_sql import ARCHIVE, whole_number
from courtline.sources.landed import read_game_documents
from courtline.storage import output_dir


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay on court in every archived game, with the points both sides made meanwhile."""
    return ops.player_stints(scan_game_actions(read_game_documents(spark, data_dir), 1, fields=ops.STINT_FIELDS, by_game=True))


PLAYER_STINTS_SQL = f"""{ARCHIVE},
scored AS (
  SELECT game_id, action_pos, period, team_id, person_id,
    CASE WHEN lower(action_type) = 'substitution' AND lower(sub_type) IN ('in', 'out') THEN lower(sub_type) = 'in' END AS enters,
    coalesce(last_value({whole_number('score_home')} IGNORE NULLS) OVER game, 0) AS home,
    coalesce(last_value({whole_number('score_away')} IGNORE NULLS) OVER game, 0) AS away
  FROM actions WHERE period BETWEEN 1 AND 10
  WINDOW game AS (PARTITION BY game_id ORDER BY action_pos)),
placed AS (
  SELECT *, min(action_pos) OVER (PARTITION BY game_id, period) AS first_pos, max(action_pos) OVER (PARTITION BY game_id, period) AS last_pos
  FROM scored),
members AS (
  SELECT game_id, period, team_id, person_id, first_pos, last_pos, arg_min(enters, action_pos) FILTER (WHERE enters IS NOT NULL) AS first_move
  FROM placed WHERE team_id <> 0 AND person_id <> 0 GROUP BY ALL),
moves AS (
  SELECT game_id, period, team_id, person_id, action_pos, last_pos, enters FROM placed WHERE enters IS NOT NULL AND team_id <> 0 AND person_id <> 0
  UNION ALL
  SELECT game_id, period, team_id, person_id, first_pos - 0.5, last_pos, true FROM members WHERE first_move IS DISTINCT FROM true),
changes AS (
  SELECT * FROM moves
  QUALIFY enters IS DISTINCT FROM lag(enters) OVER (PARTITION BY game_id, period, team_id, person_id ORDER BY action_pos)),
stays AS (
  SELECT game_id, period, team_id, person_id AS player_id, enters, CAST(ceil(action_pos) AS INTEGER) AS start_pos,
    CAST(coalesce(lead(action_pos) OVER (PARTITION BY game_id, period, team_id, person_id ORDER BY action_pos), last_pos) AS INTEGER) AS end_pos
  FROM changes)
SELECT s.game_id, s.period, s.team_id, s.player_id, s.start_pos, s.end_pos,
  CAST(e.home - coalesce(b.home, 0) AS INTEGER) AS home_points, CAST(e.away - coalesce(b.away, 0) AS INTEGER) AS away_points
FROM stays s JOIN scored e ON e.game_id = s.game_id AND e.action_pos = s.end_pos
ASOF LEFT JOIN scored b ON b.game_id = s.game_id AND b.action_pos < s.start_pos
WHERE s.enters"""


def player_names(docs: DataFrame) -> DataFrame:
    """A name for each player that any document names."""
    who = F.explode(F.arrays_zip(F.col("game.actions.personId").alias("player_id"), F.col("game.actions.playerName").alias("name")))
    return docs.select(who.alias("who")).where("trim(who.name) <> ''").groupBy("who.player_id").agg(F.max("who.name").alias("player_name"))


ADJUSTED_SCHEMA = "player_id bigint, player_name string, plays bigint, adjusted_impact double"


def adjusted_player_impact(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                           score_season: str = DEFAULT_SEASON, penalty: float = 100.0) -> DataFrame:
    """How the home side's win probability moves with each player on court, whoever acts.

    Players who are always on court together share the credit; ``penalty``
    draws the ratings of rarely seen ones to 0.  A rating is in points of win
    probability per play, for the player's own side.  Without a model, as in
    ``season_ratings``, there are no rows.
    """
    fitted = fit_season(spark, data_dir, train_season, score_season, output_dir(spark, None, "adjusted_player_impact"))
    if fitted is None:
        return spark.createDataFrame([], ADJUSTED_SCHEMA)
    model, _, rows = fitted
    plays = impact.win_probability_changes(model.score(rows)).withColumn("seq", F.row_number().over(game_order())).where("seq > 1") \
        .select("game_id", "period", "action_pos", (F.col("delta_home_win_probability") * 100).alias("y"))
    listing, docs = season_listing(spark, data_dir, score_season), read_game_documents(spark, data_dir)
    stints = ops.player_stints(scan_game_actions(listed_documents(docs, listing), fields=ops.STINT_FIELDS))
    on_court = ops.players_on_court(plays, stints, team_game_outcomes(listing)).select(F.col("on_court").alias("members"), "y").checkpoint()
    ratings = [(player, rating) for player, rating in ridge_ratings(on_court, penalty).items() if player != CONSTANT]
    counts = on_court.select(F.explode(F.array_distinct("members.player_id")).alias("player_id")).groupBy("player_id").agg(F.count(F.lit(1)).alias("plays"))
    rated = spark.createDataFrame(ratings, "player_id bigint, adjusted_impact double").join(counts, "player_id")
    return rated.join(player_names(docs), "player_id", "left").select("player_id", "player_name", "plays", "adjusted_impact")
