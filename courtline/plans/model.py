"""Model jobs: preparation steps, the fit, and scoring.

The clutch tables of the training and scored seasons are built in one scan
of the documents and stored once; every later step reads that small stored
table instead of the raw feed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import model as ops
from courtline.plans.clutch import stored_clutch_by_season
from courtline.plans.listings import DEFAULT_SEASON, DEFAULT_TRAIN_SEASON
from courtline.storage import child, output_dir, write_table
from courtline.plans.shared_sql import CLUTCH, RATING, SCORE_SEASON, TRAIN_SEASON

log = logging.getLogger(__name__)


def season_tables(spark: SparkSession, data_dir: str, seasons, out_dir: str | None = None) -> DataFrame:
    return stored_clutch_by_season(spark, data_dir, list(dict.fromkeys(seasons)), out_dir)


def _season(clutch: DataFrame, season_label: str) -> DataFrame:
    return clutch.where(F.col("season_label") == season_label)


def preparation(train_rows: DataFrame, intercept: float = ops.EXAMPLE_INTERCEPT,
                coefficients: dict | None = None) -> ops.WinProbabilityModel:
    """Vocabulary and statistics of the training rows, with given terms."""
    labelled = ops.prepare_rows(train_rows)
    vocabulary = [r["event_label"] for r in ops.event_vocabulary(labelled).orderBy("code").collect()]
    encoded = ops.encode_events(labelled, vocabulary)
    stats = {r["feature"]: (float(r["mean"]), float(r["std"])) for r in ops.feature_statistics(encoded).collect()}
    return ops.WinProbabilityModel(vocabulary, stats, intercept, dict(coefficients or ops.EXAMPLE_COEFFICIENTS))


def given_model(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                score_season: str = DEFAULT_SEASON):
    clutch = season_tables(spark, data_dir, [train_season, score_season])
    return clutch, preparation(_season(clutch, train_season))


def clean_model_rows(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    rows = ops.clean_model_rows(season_tables(spark, data_dir, [season_label]))
    return rows.select("game_id", "action_pos", "event_msg_type", "event_msg_action_type", "possession_team")


CLEAN_MODEL_ROWS_SQL = f"""{CLUTCH}
SELECT game_id, action_pos, coalesce(event_msg_type, 'MISSING') AS event_msg_type,
  coalesce(event_msg_action_type, 'Unknown') AS event_msg_action_type, possession_team
FROM clutch_all WHERE season_label = '{SCORE_SEASON}' AND possession_team IS NOT NULL"""


def label_fouls(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return ops.prepare_rows(season_tables(spark, data_dir, [season_label])).select(
        "game_id", "action_pos", "event_label")


LABEL_FOULS_SQL = f"""{RATING}
SELECT game_id, action_pos, event_label FROM prepared WHERE season_label = '{SCORE_SEASON}'"""


def event_vocabulary(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON) -> DataFrame:
    return ops.event_vocabulary(ops.prepare_rows(season_tables(spark, data_dir, [train_season])))


EVENT_VOCABULARY_SQL = f"""{RATING}
SELECT event_label, code FROM vocab"""


def encode_events(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                  season_label: str = DEFAULT_SEASON) -> DataFrame:
    clutch, model = given_model(spark, data_dir, train_season, season_label)
    rows = ops.encode_events(ops.prepare_rows(_season(clutch, season_label)), model.vocabulary)
    return rows.select("game_id", "action_pos", "event_label", "event_code")


ENCODE_EVENTS_SQL = f"""{RATING}
SELECT game_id, action_pos, event_label, event_code FROM encoded WHERE season_label = '{SCORE_SEASON}'"""


def feature_statistics(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON) -> DataFrame:
    labelled = ops.prepare_rows(season_tables(spark, data_dir, [train_season]))
    vocabulary = [r["event_label"] for r in ops.event_vocabulary(labelled).orderBy("code").collect()]
    return ops.feature_statistics(ops.encode_events(labelled, vocabulary))


FEATURE_STATISTICS_SQL = f"""{RATING}
SELECT 'period' AS feature, m1 AS mean, s1 AS std FROM stats UNION ALL
SELECT 'pc_time', m2, s2 FROM stats UNION ALL
SELECT 'away_score', m3, s3 FROM stats UNION ALL
SELECT 'home_score', m4, s4 FROM stats UNION ALL
SELECT 'possession_team', m5, s5 FROM stats UNION ALL
SELECT 'event_team', m6, s6 FROM stats UNION ALL
SELECT 'event_code', m7, s7 FROM stats"""


def scale_features(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                   season_label: str = DEFAULT_SEASON) -> DataFrame:
    clutch, model = given_model(spark, data_dir, train_season, season_label)
    return model.prepare(_season(clutch, season_label)).select("game_id", "action_pos", *ops.SCALED)


SCALE_FEATURES_SQL = f"""{RATING}
SELECT game_id, action_pos, period_scaled, pc_time_scaled, away_score_scaled, home_score_scaled,
  possession_team_scaled, event_team_scaled, event_code_scaled
FROM scaled WHERE season_label = '{SCORE_SEASON}'"""


def class_weights(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON) -> DataFrame:
    return ops.class_weights(ops.prepare_rows(season_tables(spark, data_dir, [train_season])))


CLASS_WEIGHTS_SQL = f"""{RATING},
counts AS (SELECT home_win, count(*) AS rows FROM prepared WHERE season_label = '{TRAIN_SEASON}' GROUP BY home_win)
SELECT home_win, rows, CAST((SELECT sum(rows) FROM counts) AS DOUBLE) / (2.0 * rows) AS weight FROM counts"""


def fit_win_model(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                  out_dir: str | None = None) -> DataFrame:
    """Fit on the training season, save the model, return its terms."""
    out = output_dir(spark, out_dir, "fit_win_model")
    clutch = season_tables(spark, data_dir, [train_season], out)
    model = ops.fit_win_model(_season(clutch, train_season))
    model.save(child(out, "model"), spark)
    return model.terms(spark)


def scored_with_given(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON,
                      train_season: str = DEFAULT_TRAIN_SEASON) -> DataFrame:
    clutch, model = given_model(spark, data_dir, train_season, season_label)
    return model.score(_season(clutch, season_label))


def predict_win_probability(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return scored_with_given(spark, data_dir, season_label).select(
        "game_id", "action_pos", "event_code", "predicted_winner", "home_win_probability",
        "away_win_probability")


PREDICT_WIN_PROBABILITY_SQL = f"""{RATING}
SELECT game_id, action_pos, event_code, predicted_winner, home_win_probability, away_win_probability FROM scored"""


def model_accuracy(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_TRAIN_SEASON) -> DataFrame:
    return ops.model_accuracy(scored_with_given(spark, data_dir, season_label))


MODEL_ACCURACY_SQL = f"""{RATING}
SELECT count(*) AS plays, count(*) FILTER (WHERE predicted_winner = home_win) AS correct,
  CASE WHEN count(*) > 0 THEN CAST(count(*) FILTER (WHERE predicted_winner = home_win) AS DOUBLE) / count(*) END
    AS accuracy
FROM scored_all WHERE season_label = '{TRAIN_SEASON}'"""


def outcome_diagnostics(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return ops.outcome_diagnostics(scored_with_given(spark, data_dir, season_label))


OUTCOME_DIAGNOSTICS_SQL = f"""{RATING}
SELECT home_win, predicted_winner, count(*) AS plays, avg(home_win_probability) AS mean_home_win_probability
FROM scored GROUP BY home_win, predicted_winner"""


def holdout_accuracy(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                     score_season: str = DEFAULT_SEASON) -> DataFrame:
    """Accuracy of the model fitted on one season, on the next season."""
    clutch = season_tables(spark, data_dir, [train_season, score_season])
    model = ops.fit_win_model(_season(clutch, train_season))
    return ops.model_accuracy(model.score(_season(clutch, score_season))).select("plays", "accuracy")


def win_model_calibration(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                          score_season: str = DEFAULT_SEASON) -> DataFrame:
    """Whether predicted home wins come true on a season the model has not seen.

    Plays are grouped by tenths of their predicted probability; the last
    tenth includes 1.
    """
    clutch = season_tables(spark, data_dir, [train_season, score_season])
    scored = ops.fit_win_model(_season(clutch, train_season)).score(_season(clutch, score_season))
    tenth = F.least(F.floor(F.col("home_win_probability") * 10), F.lit(9)).cast("int")
    return scored.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("game_id").alias("games"),
        F.avg("home_win_probability").alias("mean_predicted"),
        F.avg((F.col(ops.LABEL) == 1).cast("double")).alias("home_win_share"),
    )


def log_loss(outcome: str, probability: str):
    """Mean logarithmic loss of a predicted probability; certain ones are taken as nearly certain."""
    p = F.least(F.greatest(F.col(probability), F.lit(1e-6)), F.lit(1 - 1e-6))
    return -F.avg(F.when(F.col(outcome) == 1, F.log(p)).otherwise(F.log(1 - p)))


def calibrated_win_probability(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON,
                               correct_season: str = DEFAULT_SEASON, apply_season: str = "2023-24",
                               out_dir: str | None = None) -> DataFrame:
    """Win probabilities of one season corrected by how often they came true in the one before.

    The model is trained on a third, earlier season.  The correction is the
    never-falling curve that fits the outcomes best.  ``log_loss`` beside the
    result says what it gained.  Without plays of both outcomes to train on,
    or plays to correct with, there are no rows.
    """
    out = output_dir(spark, out_dir, "calibrated_win_probability")
    clutch = season_tables(spark, data_dir, [train_season, correct_season, apply_season], out)
    columns = ["game_id", "action_pos", "home_win_probability", "calibrated_probability"]
    nothing = spark.createDataFrame([], "game_id string, action_pos int, home_win_probability double, calibrated_probability double")
    try:
        model = ops.fit_win_model(_season(clutch, train_season))
    except ops.TrainingDataError as err:
        log.warning("cannot train on %s (%s); nothing to correct", train_season, err)
        return nothing
    curve = ops.fit_correction(model.score(_season(clutch, correct_season)))
    if curve is None:
        log.warning("no plays of %s to correct with", correct_season)
        return nothing
    scored = curve.transform(model.score(_season(clutch, apply_season)))
    stored = write_table(scored.select(*columns, ops.LABEL), child(out, "calibrated"))
    losses = write_table(stored.agg(*(log_loss(ops.LABEL, c).alias(name) for name, c in (("before", columns[2]), ("after", columns[3])))), child(out, "log_loss")).first()
    log.info("log loss on %s: %s before the correction, %s after", apply_season, losses.before, losses.after)
    return stored.select(*columns)
