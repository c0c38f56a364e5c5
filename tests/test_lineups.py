"""Stays on court and ratings from them, on made-up games."""

import random

import numpy as np
import pytest

from courtline.operators import lineups, regression
from courtline.plans.lineups import player_names

ACTIONS = "game_id string, action_pos int, period int, team_id bigint, person_id bigint, action_type string, sub_type string, score_home string, score_away string"


def brute_force(rows):
    """Walk through every period with the players on court at hand."""
    stays, score = [], {-1: (0, 0)}
    now = (0, 0)
    for r in rows:
        now = tuple(int(s) if s else old for s, old in zip(r[7:], now))
        score[r[1]] = now
    before = lambda pos: score[max(p for p in score if p < pos)]
    for period in sorted({r[2] for r in rows}):
        part = [r for r in rows if r[2] == period]
        move = lambda r: r[6].lower() if r[5].lower() == "substitution" else None
        for player in {r[3:5] for r in part if all(r[3:5])}:
            moves = [(r[1], move(r)) for r in part if r[3:5] == player and move(r) in ("in", "out")]
            since = None if moves and moves[0][1] == "in" else part[0][1]
            for pos, kind in [*moves, (part[-1][1], "end")]:
                if kind == "in":
                    since = pos if since is None else since
                elif since is not None:
                    points = [a - b for a, b in zip(score[pos], before(since))]
                    stays.append((rows[0][0], period, *player, since, pos, *points))
                    since = None
    return stays


def test_stints_equal_a_walk_through_each_period(spark):
    draw = random.Random(8)
    games = []
    for game in range(12):
        home = away = 0
        rows, pos = [], 0
        for period in (1, 2, 5):
            for _ in range(draw.randint(1, 40)):
                pos += draw.choice([1, 1, 3])
                home, away = home + draw.choice([0, 0, 2]), away + draw.choice([0, 0, 3])
                team = draw.choice([0, None, 7, 8, 7, 8])
                shown = draw.random() < 0.5
                kind, sub = draw.choice([("Substitution", "In"), ("substitution", "OUT"), ("Substitution", "Out"), ("Substitution", "in"), ("Foul", "In"), ("Made Shot", "")])
                rows.append((f"g{game}", pos, period, team, draw.choice([0, 1, 2, 3, 4]), kind, sub, str(home) if shown else "", str(away) if shown else None))
        games.append(rows)
    found = lineups.player_stints(spark.createDataFrame([r for g in games for r in g], ACTIONS).repartition(4)).collect()
    assert sorted(map(tuple, found)) == sorted(s for g in games for s in brute_force(g))


def test_plays_list_the_players_on_court(spark):
    stints = spark.createDataFrame([("g", 4, 7, 1, 0, 5), ("g", 4, 7, 2, 5, 9), ("g", 4, 8, 3, 0, 9), ("g", 4, 9, 4, 0, 9), ("g", 5, 7, 1, 10, 12)],
                                   "game_id string, period int, team_id bigint, player_id bigint, start_pos int, end_pos int")
    outcomes = spark.createDataFrame([("g", 7, 1), ("g", 8, 0)], "game_id string, team_id bigint, is_home_team int")
    plays = spark.createDataFrame([("g", 4, 4), ("g", 4, 5), ("g", 5, 10), ("h", 4, 1)], "game_id string, period int, action_pos int")
    found = {(r.game_id, r.action_pos): [tuple(w) for w in r.on_court] for r in lineups.players_on_court(plays, stints, outcomes).collect()}
    assert found == {("g", 4): [(1, 1), (3, -1)], ("g", 5): [(1, 1), (2, 1), (3, -1)], ("g", 10): [(1, 1)], ("h", 1): []}


def test_ratings_equal_a_dense_solution(spark):
    draw = np.random.default_rng(1)
    players, plays = 40, 600
    x = np.zeros((plays, players))
    for row in x:
        on = draw.choice(players, 10, replace=False)
        row[on] = [1] * 5 + [-1] * 5
    x[:50] = x[0]  # one line-up plays on
    x[50:60] = 0  # nobody is known to be on court
    y = x @ draw.normal(0, 2, players) + 3 + draw.normal(0, 5, plays)
    rows = [([(int(i) + 11, int(row[i])) for i in np.flatnonzero(row)], float(v)) for row, v in zip(x, y)]
    frame = spark.createDataFrame(rows, "members array<struct<player_id: bigint, sign: int>>, y double").repartition(3)
    for penalty in (100.0, 0.5):
        full = np.column_stack([np.ones(plays), x])
        exact = np.linalg.solve(full.T @ full + np.diag([0.0] + [penalty] * players), full.T @ y)
        got = regression.ridge_ratings(frame, penalty)
        assert got.pop(regression.CONSTANT) == pytest.approx(exact[0], abs=1e-5)
        assert [got[i + 11] for i in range(players)] == pytest.approx(exact[1:].tolist(), abs=1e-5)
    assert regression.ridge_ratings(frame.limit(0), 1.0) == {}


def test_any_name_will_do(spark):
    actions = [[{"personId": 1, "playerName": ""}, {"personId": 2, "playerName": None}], [{"personId": 1, "playerName": "A. Ames"}], None]
    docs = spark.createDataFrame([({"actions": a},) for a in actions], "game struct<actions: array<struct<personId: bigint, playerName: string>>>")
    assert [tuple(r) for r in player_names(docs).collect()] == [(1, "A. Ames")]
