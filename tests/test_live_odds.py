"""Win probabilities of live plays, on made-up polls."""

import os
from datetime import datetime

import pytest

from courtline import schemas
from courtline.operators.model import FEATURES, WinProbabilityModel
from courtline.plans import live as live_jobs
from courtline.plans import live_odds as odds_jobs
from courtline.streaming.live_odds import live_odds, score_live_actions, start_live_odds

MODEL = WinProbabilityModel(["Foul - Personal", "Free Throw", "Made Shot", "Rebound"], {f: (0.0, 1.0) for f in FEATURES}, 0.5,
                            {f: 0.01 * (i - 2) for i, f in enumerate(FEATURES)})
HOME, AWAY = 11, 12


def action(number, kind, team=HOME, home="100", away="98", **more):
    return {"actionNumber": number, "actionType": kind, "teamId": team, "personId": 7, "period": 4, "clock": "PT02M05.00S", "scoreHome": home, "scoreAway": away, **more}


ACTIONS = [
    action(1, "2PT", shotResult="Made"), action(2, "timeout", None), action(3, "rebound"), action(5, "freethrow", AWAY, shotResult="Missed"),
    action(6, "rebound", AWAY), action(7, "foul", AWAY, subType="Personal"), action(8, "3pt", home=""), action(9, "3pt", home="103"), action(10, "steal", AWAY, period=3),
]


def land(spark, folder, polls):
    rows = [(game, seq, None, {"actions": actions}) for game, seq, actions in polls]
    spark.createDataFrame(rows, schemas.LIVE_SNAPSHOTS).coalesce(1).write.mode("append").parquet(os.path.join(folder, "live_snapshots.parquet"))


@pytest.fixture
def feed(spark, scratch_dir):
    sides = {"homeTeam": {"teamId": HOME}, "awayTeam": {"teamId": AWAY}}
    spark.createDataFrame([(game, datetime(2024, 1, 1), sides) for game in "ab"], schemas.BOX_SCORES).write.parquet(os.path.join(scratch_dir, "box_scores.parquet"))
    return scratch_dir


def test_live_plays_in_the_terms_of_the_archive(spark, feed):
    land(spark, feed, [("a", 1, ACTIONS), ("no box score", 1, ACTIONS)])
    rows = score_live_actions(live_jobs.kept_live_actions(spark, feed), MODEL).orderBy("action_number").collect()
    # The rebound after the timeout follows an action without a team, so the other side had the ball.
    assert [(r.action_number, r.event_label, r.possession_team) for r in rows] == [
        (1, "Made Shot", 1), (3, "Rebound", 0), (5, "Free Throw", 0), (6, "Rebound", 0), (7, "Foul - Personal", 1), (9, "Missed Shot", 1)]
    assert all((r.game_id, r.period, r.pc_time) == ("a", 4, 125) for r in rows) and [r.score_margin for r in rows] == [2] * 5 + [5]


def test_scored_while_polls_land_in_any_order(spark, feed):
    polls = [("a", 1, ACTIONS[:2]), ("a", 2, ACTIONS[:5]), ("a", 3, ACTIONS), ("b", 1, ACTIONS[3:6]), ("b", 2, ACTIONS)]
    checkpoint = os.path.join(feed, "checkpoint")
    for landed in ([polls[1], polls[4]], [polls[2]], [polls[0], polls[3], polls[2]]):
        land(spark, feed, landed)
        start_live_odds(spark, feed, MODEL, checkpoint).awaitTermination()
    expected = score_live_actions(live_jobs.kept_live_actions(spark, feed), MODEL)
    assert sorted(map(tuple, live_odds(spark, checkpoint).collect())) == sorted(map(tuple, expected.collect()))
    assert expected.count() > 6


def test_a_second_run_uses_the_saved_model(spark, data_root, scratch_dir, monkeypatch):
    data = os.path.join(data_root, "sf0.01")
    first = sorted(map(tuple, odds_jobs.live_win_probability(spark, data, out_dir=scratch_dir).collect()))
    monkeypatch.setattr(odds_jobs, "fit_win_model", None)
    assert first and sorted(map(tuple, odds_jobs.live_win_probability(spark, data, out_dir=scratch_dir).collect())) == first
