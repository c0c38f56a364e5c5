"""Runs, swings, matched feeds, the assist network, corrected probabilities and
rating intervals, on made-up games."""

import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtline.operators import bootstrap, matching, model, momentum, network
from courtline.plans import live, model as model_jobs


def test_runs_cover_every_point_once(spark):
    #        home, away: 2-0 run, both at once, a score taken back and shown again, an away run
    scores = [(None, None), (2, 0), (4, 0), (6, 3), (4, 3), (6, 3), (6, 5), (None, 8), (8, 8)]
    plays = spark.createDataFrame([("g", i * 2, h, a) for i, (h, a) in enumerate(scores)] + [("h", 0, 0, 0)],
                                  "game_id string, action_pos int, home_score int, away_score int")
    runs = momentum.scoring_runs(plays).orderBy("start_pos").collect()
    assert [tuple(r)[1:] for r in runs] == [(2, 4, "home", 4, 0), (6, 6, "both", 2, 3), (12, 14, "away", 0, 5), (16, 16, "home", 2, 0)]


def test_swing_patterns_equal_brute_force(spark):
    draw = random.Random(3)
    rows = [(f"g{g}", 4, 300 - i, i, i, draw.choice("ABCD"), draw.choice([-0.3, 0.1, 0.05, 0.0])) for g in range(20) for i in range(draw.randint(1, 20))]
    changes = spark.createDataFrame(rows, "game_id string, period int, pc_time int, event_num int, action_pos int, event_label string, delta_home_win_probability double")
    counts, totals = {}, [0, 0]
    for g in {r[0] for r in rows}:
        game = [r for r in rows if r[0] == g]
        for i in range(1, len(game)):
            kind = int(abs(game[i][6]) < 0.1)
            totals[kind] += 1
            labels = [r[5] for r in game[max(0, i - 5) : i]]
            for pattern in {" > ".join(c) for n in (1, 2, 3) for c in combinations(labels, n)}:
                counts.setdefault(pattern, [0, 0])[kind] += 1
    expected = {p: (s, o, s / totals[0] / (o / totals[1]) if o else None) for p, (s, o) in counts.items() if s >= 0.05 * totals[0]}
    got = {r.pattern: (r.swings, r.ordinary, r.lift) for r in momentum.swing_patterns(changes).collect()}
    assert set(got) == set(expected) and all(got[p] == pytest.approx(expected[p]) for p in got)
    assert momentum.swing_patterns(changes.limit(0)).count() == 0


def most_matches(a, b):
    best = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(max(new[-1], best[j + 1], best[j] + (x is not None and x == y)))
        best = new
    return best[-1]


def test_as_many_matches_as_possible():
    draw = random.Random(5)
    for _ in range(300):
        a, b = ([draw.choice([None, 1, 2, 3, 4][: draw.randint(1, 5)]) for _ in range(draw.randint(0, 12))] for _ in range(2))
        pairs = matching.longest_matching(a, b)
        assert len(pairs) == most_matches(a, b) and all(a[i] == b[j] is not None for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))


def test_feeds_match_after_edits(spark):
    """A copy of a game that lost, gained and changed some actions."""
    def frame(rows, number):
        return spark.createDataFrame(rows, f"game_id string, {number} int, period int, pc_time int, person_id bigint")

    actions = [("g", i, 1 + i // 10, 700 - i, i % 3) for i in range(20)]
    events = [("g", 10 * i, 1 + i // 10, 700 - i, i % 3) for i in range(20) if i not in (4, 11)]
    events[7] = (*events[7][:4], None)
    events += [("g", 999, 4, 1, 1), ("only live", 1, 1, 1, 1)]
    got = {tuple(r)[1:] for r in matching.match_feeds(frame(events, "action_number"), frame(actions + [("only archived", 1, 1, 1, 1)], "action_pos")).collect()}
    alone = {4, 8, 11}
    assert got == {(10 * i, i) for i in range(20) if i not in alone} | {(None, i) for i in alone} | {(80, None), (999, None)}


def test_matches_account_for_every_row(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    rows = live.match_live_to_archive(spark, folder).collect()
    both = {r.game_id for r in rows}
    events = live.batch_live_events(spark, folder).where(F.col("game_id").isin(*both)).count()
    assert sum(r.action_number is not None for r in rows) == events
    assert sum(r.action_number is not None and r.action_pos is not None for r in rows) > 0


def test_assist_network_equals_power_iteration(spark):
    # Descriptions and names made up for the test.
    shots = [("Al Ames", "Ames 3PT (7 PTS) (Boyd 2 AST)"), ("Cy Cole", "Cole Layup (Boyd 3 AST) (Ames 1 AST)"), (" Bo Boyd ", "(De Rosa 1 AST)"),
             ("De Rosa", "(Ames 4 AST)"), ("Ames", "( Boyd  9 AST)"), ("Al Ames", "no pass"), ("", "(Boyd 1 AST)"), ("Al Ames", None), (None, "(Boyd 1 AST)")]
    frame = spark.createDataFrame([("2022-23", *s) for s in shots], "season_label string, player_name string, description string")
    edges = {("Boyd", "Ames"): 2, ("Boyd", "Cole"): 1, ("De Rosa", "Boyd"): 1, ("Ames", "Rosa"): 1}
    names = sorted({n for e in edges for n in e})
    share = np.zeros((len(names), len(names)))
    for (passer, scorer), n in edges.items():
        share[names.index(passer), names.index(scorer)] = n
    share = np.where(share.sum(0) > 0, share / np.maximum(share.sum(0), 1), 1 / len(names))
    rank = np.full(len(names), 1 / len(names))
    for _ in range(200):
        rank = 0.15 / len(names) + 0.85 * share @ rank
    got = {r.surname: r for r in network.rank_passers(network.assisted_shots(frame)).collect()}
    assert [got[n].importance for n in names] == pytest.approx(rank.tolist()) and len(got) == len(names)
    assert (got["Boyd"].assists, got["Boyd"].assisted_shots, got["Ames"].assisted_shots) == (3, 1, 2)


def test_correction_never_falls_and_helps_on_a_third_season(spark):
    draw = np.random.default_rng(2)

    def season(n):
        # Predictions that are too sure of themselves.
        p = draw.random(n).round(3)
        return spark.createDataFrame([(float(x), int(w)) for x, w in zip(p, draw.random(n) < 0.3 + 0.4 * p)], f"home_win_probability double, {model.LABEL} int")

    curve = model.fit_correction(season(4000))
    scored = curve.transform(season(4000)).cache()
    losses = scored.agg(model_jobs.log_loss(model.LABEL, "home_win_probability"), model_jobs.log_loss(model.LABEL, "calibrated_probability")).first()
    assert losses[1] < losses[0] - 0.05
    values = [r.calibrated_probability for r in scored.orderBy("home_win_probability").collect()]
    assert values == sorted(values) and 0 <= values[0] and values[-1] <= 1
    assert model.fit_correction(season(10).limit(0)) is None


def test_intervals_hold_the_redrawn_ratings(spark):
    draw = np.random.default_rng(7)
    games = {f"p{p}": draw.normal(0.5, 3, n).round(2) for p, n in enumerate([1, 5, 40, 80, 80, 80])}
    rows = [("22", p, f"g{i}", int(round(100 * v / 2))) for p, values in games.items() for i, v in enumerate(values) for _ in range(2)]
    impact = spark.createDataFrame(rows, "season string, player_name string, game_id string, rating_cents bigint").repartition(7)
    found = {r.player_name: (r.low, r.high) for r in bootstrap.rating_intervals(impact).collect()}
    assert set(found) == set(games)
    for player, values in games.items():
        # The same redrawing once more, with other random numbers.
        redrawn = draw.poisson(1, (20_000, len(values))) @ values
        low, high = found[player]
        assert low <= high and (redrawn < low - 0.25).mean() <= 0.04 and (redrawn <= low + 0.25).mean() >= 0.01
        assert (redrawn > high + 0.25).mean() <= 0.04 and (redrawn >= high - 0.25).mean() >= 0.01


def test_most_intervals_hold_the_true_rating(spark):
    """Players of made-up seasons whose expected rating is known."""
    draw = np.random.default_rng(11)
    rows = [("22", f"p{p}", f"g{p}-{g}", int(v)) for p in range(200) for g, v in enumerate(draw.normal(100, 300, 60))]
    impact = spark.createDataFrame(rows, "season string, player_name string, game_id string, rating_cents bigint")
    found = bootstrap.rating_intervals(impact, draws=1000).collect()
    held = sum(r.low <= 60 <= r.high for r in found) / len(found)
    assert 0.88 <= held <= 1
