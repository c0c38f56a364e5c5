"""The win-probability model: preparation steps and the fit."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from courtline.operators import model as m
from courtline.plans.clutch import build_clutch_events


def test_class_weights(spark):
    rows = spark.createDataFrame([(1,), (1,), (1,), (0,)], "home_win int")
    got = {r.home_win: (r.rows, r.weight) for r in m.class_weights(rows).collect()}
    assert got == {1: (3, pytest.approx(2 / 3)), 0: (1, 2.0)}


def test_encode_with_training_vocabulary(spark):
    train = spark.createDataFrame([("Rebound",), ("Foul - Personal",), ("Made Shot",), ("Rebound",)], "event_label string")
    vocab = [r.event_label for r in m.event_vocabulary(train).orderBy("code").collect()]
    assert vocab == ["Foul - Personal", "Made Shot", "Rebound"]
    scored = spark.createDataFrame([(0, "Rebound"), (1, "Foul - Personal"), (2, "Made Shot"), (3, "Steal")],
                                   "i int, event_label string")
    got = [r.event_code for r in m.encode_events(scored, vocab).orderBy("i").collect()]
    assert got == [2, 0, 1, -1]


def test_scaling_uses_population_deviation(spark):
    rows = spark.createDataFrame([(float(v), 5.0) for v in (1, 2, 3)], "period double, other double")
    stats = {f: (0.0, 1.0) for f in m.FEATURES}
    stats["period"] = (2.0, float(np.std([1, 2, 3])))
    stats["pc_time"] = (5.0, 0.0)
    df = rows.withColumn("pc_time", F.col("other"))
    for f in m.FEATURES[2:]:
        df = df.withColumn(f, F.lit(0.0))
    out = m.scale_features(df, stats).orderBy("period").collect()
    assert [round(r.period_scaled, 4) for r in out] == [-1.2247, 0.0, 1.2247]
    assert [r.pc_time_scaled for r in out] == [0.0, 0.0, 0.0]


def test_foul_labels_and_cleaning(spark):
    plays = spark.createDataFrame(
        [(0, "Foul", "Personal", 1), (1, None, None, 0), (2, "Rebound", None, 1), (3, "Foul", "Shooting", None)],
        "i int, event_msg_type string, event_msg_action_type string, possession_team int")
    got = [(r.i, r.event_label) for r in m.prepare_rows(plays).orderBy("i").collect()]
    assert got == [(0, "Foul - Personal"), (1, "MISSING"), (2, "Rebound")]


def test_single_class_training_is_an_error(spark):
    plays = spark.createDataFrame([(4, 100, 90, 91, 1, 1, "Made Shot", "x", 1)] * 3,
                                  "period int, pc_time int, away_score int, home_score int, possession_team int, "
                                  "event_team int, event_msg_type string, event_msg_action_type string, home_win int")
    with pytest.raises(m.TrainingDataError):
        m.fit_win_model(plays)
    with pytest.raises(m.TrainingDataError):
        m.fit_win_model(plays.where("false"))


@pytest.fixture(scope="module")
def training(spark, data_root):
    return build_clutch_events(spark, os.path.join(data_root, "sf0.01"), "2021-22").persist()


def test_fit_reaches_the_exact_minimiser(spark, training):
    model = m.fit_win_model(training)
    prepared = model.prepare(training).select("home_win", *m.SCALED).toPandas()
    x = np.column_stack([np.ones(len(prepared))] + [prepared[c].to_numpy() for c in m.SCALED])
    y = prepared["home_win"].to_numpy(dtype=float)
    n, n1 = len(y), y.sum()
    s = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    beta = np.array([model.intercept] + [model.coefficients[f] for f in m.FEATURES])
    p = 1 / (1 + np.exp(-(x @ beta)))
    grad = x.T @ (s * (p - y))
    grad[1:] += beta[1:]
    assert np.max(np.abs(grad)) < 1e-6
    # Independent Newton solve of the same objective from zero.
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ b)))
        g = x.T @ (s * (p - y))
        g[1:] += b[1:]
        h = (x * (s * p * (1 - p))[:, None]).T @ x
        h[np.arange(1, len(b)), np.arange(1, len(b))] += 1.0
        b = b - np.linalg.solve(h, g)
    assert np.allclose(beta, b, rtol=1e-4, atol=1e-6)


def test_mllib_solver_agrees(spark, training):
    newton = m.fit_win_model(training)
    mllib = m.fit_win_model(training, solver="mllib")
    a = np.array([newton.intercept] + [newton.coefficients[f] for f in m.FEATURES])
    b = np.array([mllib.intercept] + [mllib.coefficients[f] for f in m.FEATURES])
    assert np.allclose(a, b, rtol=1e-4, atol=1e-6)


def test_grouped_fit_equals_separate_fits(spark, data_root):
    from courtline.plans.clutch import build_clutch_events_by_season
    rows = build_clutch_events_by_season(spark, os.path.join(data_root, "sf0.01"), ["2020-21", "2021-22"])
    together = m.fit_win_models(rows, "season_label")
    alone = m.fit_win_model(rows.where(F.col("season_label") == "2021-22"))
    assert together["2021-22"].coefficients == pytest.approx(alone.coefficients, rel=1e-8, abs=1e-10)
    assert together["2021-22"].vocabulary == alone.vocabulary


def test_saved_pipeline_scores_like_the_model(spark, training, scratch_dir):
    model = m.fit_win_model(training)
    path = os.path.join(scratch_dir, "model")
    model.save(path, spark)
    direct = {(r.game_id, r.action_pos): r.home_win_probability for r in model.score(training).collect()}
    loaded = PipelineModel.load(path + "/pipeline").transform(training)
    again = {(r.game_id, r.action_pos): r.home_win_probability for r in loaded.collect()}
    assert again.keys() == direct.keys()
    assert all(abs(again[k] - direct[k]) < 1e-12 for k in direct)
    restored = m.WinProbabilityModel.load(path, spark)
    assert restored.coefficients == model.coefficients and restored.vocabulary == model.vocabulary


def test_rolling_ratings_equal_one_model_at_a_time(spark, data_root):
    """Scoring every season in one plan gives the ratings of scoring each
    season with its own model separately."""
    from courtline.operators import impact
    from courtline.plans import ratings
    from courtline.plans.clutch import build_clutch_events_by_season

    data_dir = os.path.join(data_root, "sf0.01")
    together = sorted(map(tuple, ratings.rolling_season_ratings(spark, data_dir).collect()))
    clutch = build_clutch_events_by_season(spark, data_dir)
    seasons = sorted(r[0] for r in clutch.select("season_label").distinct().collect())
    pairs = [(s, ratings.next_season(s)) for s in seasons if ratings.next_season(s) in seasons]
    models = m.fit_win_models(clutch.where(F.col("season_label").isin([t for t, _ in pairs])), "season_label")
    separate = []
    for train, score in pairs:
        if not isinstance(models.get(train), m.WinProbabilityModel):
            continue
        scored = models[train].score(clutch.where(F.col("season_label") == score))
        rated = impact.player_impact(impact.event_impact(impact.win_probability_changes(scored)))
        separate += [(train, *r) for r in rated.select(*ratings.PLAYER_COLUMNS).collect()]
    assert together and together == sorted(separate)


def test_rating_stability_matches_a_direct_computation(spark, data_root):
    """The stability figures equal NumPy's over each player's season ratings."""
    from courtline.plans import ratings

    data_dir = os.path.join(data_root, "sf0.01")
    rolling = ratings.rolling_season_ratings(spark, data_dir).collect()
    per_player = {}
    for r in rolling:
        per_player.setdefault(r["player_name"], []).append(r["clutch_impact_rtg"])
    got = {r["player_name"]: r for r in ratings.clutch_rating_stability(spark, data_dir).collect()}
    assert set(got) == set(per_player)
    for name, values in per_player.items():
        v = np.array(values)
        row = got[name]
        assert row["seasons"] == len(v)
        assert row["mean_rating"] == pytest.approx(v.mean(), abs=1e-9)
        assert row["rating_spread"] == pytest.approx(v.std(), abs=1e-9)
        assert (row["lowest_rating"], row["highest_rating"]) == (v.min(), v.max())
        assert row["positive_share"] == pytest.approx((v > 0).mean(), abs=1e-12)


def test_ranks_are_complete_with_every_column(spark):
    from courtline.operators.impact import player_leaderboard

    players = spark.range(20_000).selectExpr("'22' as season", "concat('player ', id) as player_name", "id % 9 as games_played", "cast(pmod(hash(id), 500) as double) / 100 as clutch_impact_rtg")
    rows = player_leaderboard(players.repartition(16)).collect()
    assert [r["rank"] for r in rows] == list(range(1, 20_001))
    keys = [(-r["clutch_impact_rtg"], r["season"], r["player_name"]) for r in rows]
    assert keys == sorted(keys)


def test_a_fit_that_does_not_converge_is_an_error(spark, data_root):

    plays = build_clutch_events(spark, os.path.join(data_root, "sf0.01"), "2021-22")
    with pytest.raises(m.ConvergenceError):
        m.fit_win_model(plays, max_iter=1)
