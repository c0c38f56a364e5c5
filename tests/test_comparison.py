"""Comparison of win models on made-up seasons."""

import random

import numpy as np
import pytest

from courtline.operators import comparison, model

SCHEMA = ("season_label string, period int, pc_time int, away_score int, home_score int, possession_team int, event_team int, "
          "event_msg_type string, event_msg_action_type string, home_win int")


@pytest.fixture(scope="module")
def plays(spark):
    draw = random.Random(8)
    rows = []
    for season, labels in (("2018-19", ["Foul", "Rebound", "Steal", None]), ("2019-20", ["Foul", "Rebound", "Block"]), ("2020-21", ["Rebound"])):
        for _ in range(300):
            away, home, event = draw.randint(80, 110), draw.randint(80, 110), draw.choice(labels)
            won = int(home - away + draw.gauss(0, 15) + 12 * (event == "Rebound") > 0) if season != "2020-21" else 1
            rows.append((season, 4, draw.randint(0, 300), away, home, draw.choice([0, 1, 1, None]), draw.randint(0, 1), event, draw.choice(["Personal", "Shooting", None]), won))
    return spark.createDataFrame(rows, SCHEMA)


def test_model_of_all_features_is_the_win_model(plays):
    got = {(r.train_season_label, r.model): r for r in comparison.compare_models(plays, {"2018-19": "2019-20", "2019-20": "2020-21", "2020-21": "2021-22"}).collect()}
    assert set(got) == {(s, m) for s in ("2018-19", "2019-20") for m in comparison.MODELS}
    scored = model.fit_win_model(plays.where("season_label = '2018-19'")).score(plays.where("season_label = '2019-20'")).toPandas()
    chance = np.where(scored.home_win == 1, scored.home_win_probability, 1 - scored.home_win_probability)
    row = got["2018-19", "all"]
    assert (row.plays, row.accuracy) == (len(scored), pytest.approx((chance > 0.5).mean()))
    assert row.log_loss == pytest.approx(-np.log(chance).mean(), rel=1e-6)
    assert got["2018-19", "without home_score"].log_loss > row.log_loss > got["2018-19", "labels"].log_loss


def test_models_of_labels_are_at_the_least_loss(plays):
    season = plays.where("season_label = '2018-19'")
    rows = comparison.model_rows(season)
    encodings = comparison.season_encodings(rows)
    terms = comparison.fit_models(rows, encodings)["2018-19"]["labels"]
    data = model.prepare_rows(season).toPandas()
    x = np.column_stack([data[comparison.PLAIN], *(data.event_label == label for label in sorted(set(data.event_label)))]).astype(float)
    spread = x.std(axis=0)
    x = np.column_stack([np.ones(len(x)), (x - x.mean(axis=0)) / np.where(spread > 0, spread, 1)])
    y = data.home_win.to_numpy()
    weight = len(y) / 2 / np.where(y == 1, y.sum(), (1 - y).sum())
    slope = x.T @ (weight * (1 / (1 + np.exp(-x @ terms)) - y)) + np.r_[0, terms[1:]]
    assert len(terms) == x.shape[1] and np.abs(slope).max() < 1e-6


def test_no_plays_no_models(plays):
    assert comparison.compare_models(plays.limit(0), {}).count() == 0
    assert comparison.compare_models(plays.where("season_label = '2020-21'"), {"2020-21": "2021-22"}).count() == 0
