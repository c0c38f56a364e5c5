"""Whole jobs without reference SQL of their own, against values worked out another way."""

import datetime as dt
import json
import os

import pytest

from courtline import schemas
from courtline.plans import clutch, live, model, ratings
from courtline.plans.shared_sql import CLUTCH, RATING

from tests.comparison import compare, duckdb_rows


@pytest.fixture()
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_season_ratings_with_a_given_model(spark, folder, scratch_dir, monkeypatch):
    """With the fit replaced by given terms, the ratings have reference SQL."""
    monkeypatch.setattr(ratings, "fit_win_model", model.preparation)
    found = ratings.season_ratings(spark, folder, out_dir=scratch_dir)
    cols, rows = duckdb_rows(folder, ratings.PLAYER_IMPACT_SQL)
    found_rows = [tuple(r) for r in found.collect()]
    assert found_rows and compare(found.columns, found_rows, cols, rows) == []
    assert [r[3] for r in found_rows] == sorted((r[3] for r in found_rows), reverse=True)
    accuracy = spark.read.parquet(os.path.join(scratch_dir, "training_accuracy")).first()
    _, ((plays, correct, share),) = duckdb_rows(folder, model.MODEL_ACCURACY_SQL)
    assert (accuracy.plays, accuracy.correct, accuracy.accuracy) == (plays, correct, pytest.approx(share))


def test_holdout_accuracy_with_a_given_model(spark, folder, monkeypatch):
    monkeypatch.setattr(model.ops, "fit_win_model", model.preparation)
    _, ((plays, share),) = duckdb_rows(folder, f"{RATING} SELECT count(*), avg(CAST(predicted_winner = home_win AS DOUBLE)) FROM scored")
    assert tuple(model.holdout_accuracy(spark, folder).first()) == (plays, pytest.approx(share))


def test_career_impact_sums_seasons(spark, monkeypatch):
    rows = [("2012-13", "13", "Ames", 3, 1.1), ("2013-14", "14", "Ames", 2, -0.4), ("2013-14", "14", "Boyd", 1, 0.3)]
    rolling = spark.createDataFrame(rows, "train_season_label string, " + ratings.PLAYER_SCHEMA)
    monkeypatch.setattr(ratings, "rolling_season_ratings", lambda *_: rolling)
    assert sorted(map(tuple, ratings.player_career_impact(spark, "").collect())) == [("Ames", 2, 5, 0.7), ("Boyd", 1, 1, 0.3)]


def test_small_game_counts_are_exact(spark, folder):
    sql = f"{CLUTCH} SELECT season, coalesce(player_name, '0') AS player_name, count(DISTINCT game_id) AS approx_games FROM clutch_all WHERE possession_team IS NOT NULL GROUP BY ALL"
    cols, rows = duckdb_rows(folder, sql)
    found = clutch.player_games_approx(spark, folder)
    assert compare(found.columns, [tuple(r) for r in found.collect()], cols, rows) == []


def test_backfill_publishes_a_snapshot_as_it_is(spark, scratch_dir):
    """A made-up game: the chosen poll has a repeated, a late and an unnumbered action."""
    game = "0022200001"
    shot = {"actionNumber": 7, "clock": "PT05M00.00S", "period": 4, "teamId": 100, "possession": 100, "actionType": "2pt", "shotResult": "Made",
            "personId": 5, "pointsTotal": 2, "scoreHome": "90", "scoreAway": "88", "playerName": "Ames"}
    actions = [shot, shot, {"actionNumber": 3, "teamId": 101, "actionType": "Steal"}, {}]
    polls = [(game, 1, None, {"actions": [shot]}), (game, 2, None, {"actions": actions}), (game, 2, None, {"actions": actions}), (game, 3, None, None), ("0022200002", 9, None, {"actions": [shot]})]
    spark.createDataFrame(polls, schemas.LIVE_SNAPSHOTS).write.parquet(os.path.join(scratch_dir, "live_snapshots.parquet"))
    boxes = [(game, dt.datetime(2023, 1, 1), {"homeTeam": {"teamId": 100}, "awayTeam": {"teamId": 101}})]
    spark.createDataFrame(boxes, schemas.BOX_SCORES).write.parquet(os.path.join(scratch_dir, "box_scores.parquet"))
    rows = live.backfill_live_events(spark, scratch_dir, game, 2).orderBy("action_pos").collect()
    assert [(r.action_pos, r.action_number, r.topic, r.key, r.game_id) for r in rows] == [(i, n, f"{game}-pbp-live", game, game) for i, n in enumerate([7, 7, 3, None])]
    nothing = dict.fromkeys(schemas.LIVE_EVENT_COLUMNS) | {"game_id": game, "season": "22", "event_team": 0, "possession_team": 0, "score_margin": 0}
    made = {"action_number": 7, "pc_time": 300, "period": 4, "team_id": 100, "event_team": 1, "possession_team": 1, "event_msg_type": "Made Shot", "person_id": 5,
            "points_total": 2, "score_home": 90, "score_away": 88, "score_margin": 2, "player_name": "Ames"}
    steal = {"action_number": 3, "team_id": 101, "event_msg_type": "Turnover"}
    assert [json.loads(r.value) for r in rows] == [nothing | made, nothing | made, nothing | steal, nothing]
    # Without a choice the latest poll of the first game is taken; polls without actions and games without a box score give nothing.
    assert live.backfill_live_events(spark, scratch_dir).count() == 4
    assert live.backfill_live_events(spark, scratch_dir, game, 3).count() == live.backfill_live_events(spark, scratch_dir, "0022200002", 9).count() == 0
