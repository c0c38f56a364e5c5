"""Rating jobs: probability changes, event and player impact, leaderboards,
and the train-on-one-season, rate-the-next runs."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import impact as ops, momentum
from courtline.operators.bootstrap import rating_intervals
from courtline.operators.model import (
    TrainingDataError, WinProbabilityModel, fit_win_model, fit_win_models, model_accuracy, model_table,
    score_with_models,
)
from courtline.plans.listings import DEFAULT_SEASON, DEFAULT_TRAIN_SEASON
from courtline.plans.model import scored_with_given, season_tables
from courtline.storage import child, output_dir, write_table
from courtline.plans.shared_sql import RATING

log = logging.getLogger(__name__)

PLAYER_COLUMNS = ["season", "player_name", "games_played", "clutch_impact_rtg"]
TURNING_POINT_SCHEMA = ("game_id string, action_pos int, player_name string, event_msg_type string, period int, "
                        "pc_time int, swing double, home_win_probability double")
PLAYER_SCHEMA = "season string, player_name string, games_played bigint, clutch_impact_rtg double"


def _changes(spark, data_dir, season_label=DEFAULT_SEASON):
    return ops.win_probability_changes(scored_with_given(spark, data_dir, season_label))


def win_probability_changes(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return _changes(spark, data_dir, season_label).select(
        "game_id", "action_pos", "prior_home_win_probability", "delta_home_win_probability",
        "prior_away_win_probability", "delta_away_win_probability")


WIN_PROBABILITY_CHANGES_SQL = f"""{RATING}
SELECT game_id, action_pos, prior_home_win_probability, delta_home_win_probability, prior_away_win_probability,
  delta_away_win_probability FROM changes"""


def _impact(spark, data_dir, season_label=DEFAULT_SEASON, side="possession_team"):
    return ops.event_impact(_changes(spark, data_dir, season_label), side)


def event_impact(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return _impact(spark, data_dir, season_label).select(
        "game_id", "action_pos", "season", "player_name", "clutch_impact_rtg")


EVENT_IMPACT_SQL = f"""{RATING}
SELECT game_id, action_pos, season, player_name, clutch_impact_rtg FROM impact"""


def event_impact_acting_side(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return _impact(spark, data_dir, season_label, "event_team").select(
        "game_id", "action_pos", "season", "player_name", "clutch_impact_rtg")


EVENT_IMPACT_ACTING_SIDE_SQL = f"""{RATING}
SELECT game_id, action_pos, season, player_name, acting_rtg AS clutch_impact_rtg FROM impact"""


def player_impact(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return ops.player_impact(_impact(spark, data_dir, season_label))


PLAYER_IMPACT_SQL = f"""{RATING}
SELECT season, player_name, games_played, clutch_impact_rtg FROM players"""


def player_impact_without_openers(spark: SparkSession, data_dir: str,
                                  season_label: str = DEFAULT_SEASON) -> DataFrame:
    return ops.player_impact(ops.zero_openers(_impact(spark, data_dir, season_label)))


PLAYER_IMPACT_WITHOUT_OPENERS_SQL = f"""{RATING}
SELECT season, player_name, count(DISTINCT game_id) AS games_played,
  sum(CASE WHEN seq = 1 THEN 0 ELSE cents END) / 100.0 AS clutch_impact_rtg
FROM impact GROUP BY season, player_name"""


def team_clutch_impact(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return ops.team_clutch_impact(_impact(spark, data_dir, season_label))


TEAM_CLUTCH_IMPACT_SQL = f"""{RATING}
SELECT season, team_id, count(*) AS plays, count(DISTINCT game_id) AS games, sum(cents) / 100.0 AS clutch_impact_rtg
FROM impact GROUP BY season, team_id"""


def _players(spark, data_dir, season_labels):
    impacts = [_impact(spark, data_dir, label) for label in season_labels]
    return ops.player_impact(reduce(DataFrame.unionByName, impacts))


def player_leaderboard(spark: SparkSession, data_dir: str, season_labels=(DEFAULT_SEASON,)) -> DataFrame:
    """The players of all given scored seasons in one ranking."""
    return ops.player_leaderboard(_players(spark, data_dir, season_labels))


PLAYER_LEADERBOARD_SQL = f"""{RATING}
SELECT CAST(row_number() OVER (ORDER BY clutch_impact_rtg DESC, season, player_name) AS INTEGER) AS rank,
  season, player_name, games_played, clutch_impact_rtg
FROM players"""


def top_players(spark: SparkSession, data_dir: str, k: int = 5, season_labels=(DEFAULT_SEASON,)) -> DataFrame:
    return ops.top_players(_players(spark, data_dir, season_labels), k)


TOP_PLAYERS_SQL = f"""{RATING}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY clutch_impact_rtg DESC, season, player_name) AS INTEGER) AS rank,
    season, player_name, games_played, clutch_impact_rtg
  FROM players) WHERE rank <= 5"""


def _rate(model, rows: DataFrame) -> DataFrame:
    return ops.event_impact(ops.win_probability_changes(model.score(rows)))


def fit_season(spark, data_dir, train_season, score_season, out):
    """The fitted model with the plays of both seasons; None if there is nothing to fit or rate."""
    clutch = season_tables(spark, data_dir, [train_season, score_season], out)
    present = {r["season_label"]: r["n"] for r in
               clutch.groupBy("season_label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not present.get(train_season) or not present.get(score_season):
        log.warning("no clutch plays for %s or %s; nothing to rate", train_season, score_season)
        return None
    train = clutch.where(F.col("season_label") == train_season)
    try:
        return fit_win_model(train), train, clutch.where(F.col("season_label") == score_season)
    except TrainingDataError as err:
        log.warning("cannot train on %s (%s); nothing to rate", train_season, err)
        return None


def season_ratings(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                   score_season: str = DEFAULT_SEASON, out_dir: str | None = None) -> DataFrame:
    """Train on one season's clutch plays, rate the players of another.

    Writes the clutch tables, the model, the training accuracy, the scored
    plays and the player ratings under the output folder.  When either
    season has no clutch plays, or the training plays hold one outcome only
    (no two-class model can be fitted), the job stops cleanly with no rows.
    """
    out = output_dir(spark, out_dir, "season_ratings")
    fitted = fit_season(spark, data_dir, train_season, score_season, out)
    if fitted is None:
        return spark.createDataFrame([], PLAYER_SCHEMA)
    model, train, rows = fitted
    model.save(child(out, "model"), spark)
    accuracy = write_table(model_accuracy(model.score(train)).withColumn("season_label", F.lit(train_season)),
                           child(out, "training_accuracy")).first()
    log.info("training accuracy on %s: %s of %s plays", train_season, accuracy["accuracy"], accuracy["plays"])
    impact = write_table(_rate(model, rows),
                         child(out, "scored_plays"), ["season"])
    ratings = write_table(ops.player_impact(impact), child(out, "player_ratings"))
    return ratings.orderBy(*ops.leaderboard_order())


def game_turning_points(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                        score_season: str = DEFAULT_SEASON) -> DataFrame:
    """The play that moved the win probability most in each game of the scored season.

    A game's first scored play has no play to compare with and is left out.
    Without a model, as in ``season_ratings``, there are no rows.
    """
    fitted = fit_season(spark, data_dir, train_season, score_season, output_dir(spark, None, "game_turning_points"))
    if fitted is None:
        return spark.createDataFrame([], TURNING_POINT_SCHEMA)
    model, _, rows = fitted
    return ops.turning_points(ops.win_probability_changes(model.score(rows)))


def player_rating_intervals(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                            score_season: str = DEFAULT_SEASON) -> DataFrame:
    """The season ratings with the interval that they could lie in by the chance of the schedule.

    The games are redrawn, the model isn't fitted again.  An interval that
    holds 0 says that a player's rating is no sign of anything.
    """
    out = output_dir(spark, None, "player_rating_intervals")
    fitted = fit_season(spark, data_dir, train_season, score_season, out)
    if fitted is None:
        return spark.createDataFrame([], f"{PLAYER_SCHEMA}, low double, high double")
    model, _, rows = fitted
    impact = write_table(_rate(model, rows), child(out, "scored_plays"), ["season"])
    return ops.player_impact(impact).join(rating_intervals(impact), ["season", "player_name"])


def swing_patterns(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                   score_season: str = DEFAULT_SEASON) -> DataFrame:
    """Sequences of events that come before large swings more often than before other clutch plays."""
    fitted = fit_season(spark, data_dir, train_season, score_season, output_dir(spark, None, "swing_patterns"))
    if fitted is None:
        return spark.createDataFrame([], "pattern string, swings bigint, ordinary bigint, lift double")
    model, _, rows = fitted
    return momentum.swing_patterns(ops.win_probability_changes(model.score(rows)))


def next_season(label: str) -> str:
    """``2021-22`` gives ``2022-23``."""
    start = int(label[:4]) + 1
    return f"{start}-{(start + 1) % 100:02d}"


def rolling_season_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For each season whose next season also has clutch plays, train on it
    and rate the next one; all pairs in one table.

    Every season's clutch table comes from one scan and is stored once.
    All training seasons are fitted together (one grouped Newton solve, so
    each pass over the stored table advances every model), and every
    scoring season is scored in one plan: the models travel as a small
    table (one row per season) joined by broadcast, and the game windows
    are partitioned by season and game.
    """
    out = output_dir(spark, out_dir, "rolling_season_ratings")
    clutch = _all_seasons(spark, data_dir, out)
    seasons = sorted(r["season_label"] for r in
                     clutch.groupBy("season_label").agg(F.count(F.lit(1)).alias("n")).where("n > 0").collect())
    pairs = [(s, next_season(s)) for s in seasons if next_season(s) in set(seasons)]
    trains = [train for train, _ in pairs]
    models = fit_win_models(clutch.where(F.col("season_label").isin(trains)), "season_label") if trains else {}
    fitted = {}
    for train_season, score_season in pairs:
        model = models.get(train_season)
        if not isinstance(model, WinProbabilityModel):
            log.warning("skipping %s: %s", train_season, model)
            continue
        fitted[score_season] = (train_season, model)
    if not fitted:
        return spark.createDataFrame([], "train_season_label string, " + PLAYER_SCHEMA)
    # One row per scoring season: its training season's model.
    table = model_table(spark, {s: m for s, (_, m) in fitted.items()}, "season_label")
    labels = spark.createDataFrame([(s, t) for s, (t, _) in fitted.items()],
                                   "season_label string, train_season_label string")
    scored = score_with_models(clutch, table.join(labels, "season_label"), "season_label")
    impact = ops.event_impact(ops.win_probability_changes(scored, keys=("season_label",)))
    ratings = ops.player_impact(impact, keys=("train_season_label", "season", "player_name"))
    return write_table(ratings.select("train_season_label", *PLAYER_COLUMNS), child(out, "player_ratings"))


def _all_seasons(spark, data_dir, out):
    from courtline.plans.clutch import stored_clutch_by_season
    return stored_clutch_by_season(spark, data_dir, None, out)


def player_career_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player name's ratings summed over every scored season.

    Ratings are whole hundredths, so they are summed as integers and the
    total carries no floating-point drift.
    """
    rolling = rolling_season_ratings(spark, data_dir)
    return rolling.groupBy("player_name").agg(
        F.countDistinct("season").alias("seasons"),
        F.sum("games_played").alias("games_played"),
        (F.sum(F.rint(F.col("clutch_impact_rtg") * 100).cast("bigint")) / F.lit(100.0)).alias("clutch_impact_rtg"),
    )


def clutch_rating_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per player name, how steady the season ratings of the rolling ratings are.

    A player rated in several seasons gets the mean, population standard
    deviation, lowest and highest season rating, and the share of seasons
    with a positive rating; a large spread marks a one-season outlier
    rather than a steady clutch player.  One grouped aggregate over the
    rolling ratings (a few rows per player), partial per partition.
    """
    rolling = rolling_season_ratings(spark, data_dir)
    rating = F.col("clutch_impact_rtg")
    return rolling.groupBy("player_name").agg(
        F.count(F.lit(1)).alias("seasons"),
        F.avg(rating).alias("mean_rating"),
        F.stddev_pop(rating).alias("rating_spread"),
        F.min(rating).alias("lowest_rating"),
        F.max(rating).alias("highest_rating"),
        F.avg((rating > 0).cast("double")).alias("positive_share"),
    )
