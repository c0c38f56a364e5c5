"""One small game, worked out by hand, through the whole clutch extraction
and rating.  Team and player names are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import impact
from courtline.plans.clutch import build_clutch_events

GAME = "0022200001"


def _listing_row(team_id, matchup, wl):
    return ["22022", str(team_id), "AAA", "Team", GAME, "2022-10-20", matchup, wl] + ["1"] * 20


ACTIONS = [
    # number, clock, team, player, type, subtype, home, away
    (1, "PT05M01.00S", 100, "Ames", "Made Shot", "Jump Shot", "100", "98"),
    (2, "PT05M00.90S", 101, "Boyd", "Missed Shot", "Jump Shot", "", ""),
    (3, "PT04M58.00S", 100, "Ames", "Rebound", "Unknown", "", ""),
    (4, "PT04M40.00S", 101, "Boyd", "Foul", "Shooting", "", ""),
    (5, "PT04M40.00S", 100, "Ames", "Free Throw", "1 of 1", "101", "98"),
    (6, "PT04M30.00S", 0, "", "Timeout", "Regular", "", ""),
    (7, "PT04M20.00S", 100, "Cole", "Rebound", "Unknown", "", ""),
    (8, "PT04M10.00S", 100, "Ames", "Foul", "Other", "", ""),
    (9, "PT04M00.00S", 100, "Ames", "Made Shot", "Jump Shot", "104", "98"),
    (10, "PT03M50.00S", 101, "Boyd", "Free Throw", "1 of 1", "", "99"),
]


@pytest.fixture(scope="module")
def game_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("worked"))
    fetched = dt.datetime(2023, 4, 20)
    pages = [("2022-23", "Regular Season", fetched,
              [{"rowSet": [_listing_row(100, "AAA vs. BBB", "W"), _listing_row(101, "BBB @ AAA", "L")]}])]
    spark.createDataFrame(pages, schemas.SEASON_PAGES).write.parquet(os.path.join(root, "season_pages.parquet"))
    actions = [{"actionNumber": n, "period": "4", "clock": c, "teamId": t, "personId": 7 if t else 0,
                "playerName": p, "actionType": a, "subType": s, "description": "", "scoreHome": h,
                "scoreAway": w, "pointsTotal": ""} for n, c, t, p, a, s, h, w in ACTIONS]
    docs = [(GAME, "2022-23", fetched, {"gameId": GAME, "actions": actions}),
            # a copy landed twice counts once
            (GAME, "2022-23", fetched, {"gameId": GAME, "actions": actions})]
    spark.createDataFrame(docs, schemas.GAME_DOCUMENTS).write.parquet(os.path.join(root, "game_documents.parquet"))
    return root


def test_clutch_rows_of_the_worked_game(spark, game_dir):
    rows = {r.event_num: r for r in build_clutch_events(spark, game_dir, "2022-23").collect()}
    assert sorted(rows) == [2, 3, 4, 5, 7, 8, 10]
    assert {n: rows[n].possession_team for n in rows} == {2: 0, 3: 0, 4: 1, 5: 1, 7: 0, 8: None, 10: 0}
    assert {n: rows[n].score_margin for n in rows} == {2: 2, 3: 2, 4: 2, 5: 3, 7: 3, 8: 3, 10: 5}
    assert {n: rows[n].event_team for n in rows} == {2: 0, 3: 1, 4: 0, 5: 1, 7: 1, 8: 1, 10: 0}
    assert all(r.home_win == 1 and r.season == "22" for r in rows.values())
    assert rows[10].home_score == 104 and rows[10].away_score == 99


def test_ratings_of_the_worked_game(spark, game_dir):
    clutch = build_clutch_events(spark, game_dir, "2022-23").where(F.col("possession_team").isNotNull())
    given = spark.createDataFrame([(2, 0.60), (3, 0.65), (4, 0.70), (5, 0.75), (7, 0.72), (10, 0.80)],
                                  "event_num int, home_win_probability double")
    scored = clutch.join(given, "event_num").withColumn("away_win_probability", 1 - F.col("home_win_probability"))
    events = impact.event_impact(impact.win_probability_changes(scored))
    assert {r.event_num: r.clutch_impact_rtg for r in events.collect()} == \
        {2: 40.0, 3: -5.0, 4: 5.0, 5: 5.0, 7: 3.0, 10: -8.0}
    players = {r.player_name: (r.games_played, r.clutch_impact_rtg)
               for r in impact.player_impact(events).collect()}
    assert players == {"Boyd": (1, 37.0), "Cole": (1, 3.0), "Ames": (1, 0.0)}
    board = impact.player_leaderboard(impact.player_impact(events)).collect()
    assert [(r["rank"], r.player_name) for r in board] == [(1, "Boyd"), (2, "Cole"), (3, "Ames")]
    openers = {r.player_name: r.clutch_impact_rtg
               for r in impact.player_impact(impact.zero_openers(events)).collect()}
    assert openers == {"Boyd": -3.0, "Cole": 3.0, "Ames": 0.0}
