"""Win models with different features, fitted together and tested on other seasons."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.operators.model import FEATURES, LABEL, ConvergenceError, prepare_rows
from courtline.session import ensure_checkpoint_dir

PLAIN = [f for f in FEATURES if f != "event_code"]
MODELS = ["all", *(f"without {f}" for f in FEATURES), "labels"]


@dataclass
class Encoding:
    """How a training season turns plays into numbers.

    The columns are the plain features, the number of the event label, and a
    0/1 column for each label, all less their mean and over their deviation.
    """

    vocabulary: list[str]
    mean: np.ndarray
    deviation: np.ndarray
    weights: tuple[float, float]  # of plays that the home side lost and won

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        plain = [batch.column(f).to_numpy(zero_copy_only=False) for f in PLAIN]
        code = pc.index_in(batch.column("event_label"), value_set=pa.array(self.vocabulary)).fill_null(-1).to_numpy(zero_copy_only=False)
        return (np.column_stack([*plain, code, code[:, None] == np.arange(len(self.vocabulary))]) - self.mean) / self.deviation

    def columns(self, model: str) -> list[int]:
        if model == "labels":
            return [*range(len(PLAIN)), *range(len(FEATURES), len(self.mean))]
        return [i for i, f in enumerate([*PLAIN, "event_code"]) if model != f"without {f}"]


def model_rows(plays: DataFrame) -> DataFrame:
    """What the models read of each play, stored for many passes."""
    ensure_checkpoint_dir(plays.sparkSession)
    return prepare_rows(plays).select("season_label", F.col(LABEL).cast("double").alias("won"), "event_label",
                                      *(F.col(f).cast("double").alias(f) for f in PLAIN)).checkpoint()


def season_encodings(rows: DataFrame) -> dict[str, Encoding]:
    """Encodings of the seasons that have plays of both outcomes."""
    moments = [agg(f).alias(f"{f} {name}") for f in PLAIN for name, agg in (("mean", F.avg), ("deviation", F.stddev_pop))]
    seasons = rows.groupBy("season_label").agg(F.count("*").alias("n"), F.count_if(F.col("won") == 0).alias("lost"), F.count_if(F.col("won") == 1).alias("won"), *moments)
    labels: dict[str, list] = {}
    for r in rows.groupBy("season_label", "event_label").count().collect():
        labels.setdefault(r.season_label, []).append((r.event_label, r["count"]))
    found = {}
    for r in seasons.where("lost > 0 AND won > 0").collect():
        vocabulary, counts = zip(*sorted(labels[r.season_label]), strict=True)
        share, code = np.array(counts) / r.n, np.arange(len(counts))
        mean = np.array([*(r[f"{f} mean"] for f in PLAIN), share @ code, *share], float)
        deviation = np.array([*(r[f"{f} deviation"] for f in PLAIN), np.sqrt(share @ (code - share @ code) ** 2), *np.sqrt(share * (1 - share))], float)
        found[r.season_label] = Encoding(list(vocabulary), mean, np.where(deviation > 0, deviation, 1), (r.n / (2 * r.lost), r.n / (2 * r.won)))
    return found


def model_sums(rows: DataFrame, models: dict[str, tuple[Encoding, dict[str, np.ndarray]]]) -> dict[tuple[str, str], np.ndarray]:
    """One pass over the plays for all models of each season.

    Returns by season and model: number of plays, those whose winner is
    predicted, the weighted loss, its gradient and its second derivatives.
    Each task adds up its plays first, so little is shuffled.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            for season in set(batch.column("season_label").unique().to_pylist()) & set(models):
                encoding, terms = models[season]
                plays = batch.filter(pc.equal(batch.column("season_label"), season))
                x, won = encoding.matrix(plays), plays.column("won").to_numpy(zero_copy_only=False)
                for model, beta in terms.items():
                    chosen = np.column_stack([np.ones(len(x)), x[:, encoding.columns(model)]])
                    known = ~np.isnan(chosen @ beta + won)
                    a, y = chosen[known], won[known]
                    z, weight = a @ beta, np.where(y == 1, encoding.weights[1], encoding.weights[0])
                    chance = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                    new = np.concatenate([[len(x), ((z > 0) == y).sum(), weight @ (np.logaddexp(0, z) - y * z)],
                                          a.T @ (weight * (chance - y)), (a.T @ (a * (weight * chance * (1 - chance))[:, None])).ravel()])
                    sums[season, model] = sums.get((season, model), 0) + new
        yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in sums], pa.string()), pa.array([k[1] for k in sums], pa.string()),
                                          pa.array([v.tolist() for v in sums.values()], pa.list_(pa.float64()))], ["season", "model", "sums"])

    def total(parts: pa.Table) -> pa.Table:
        return parts.slice(0, 1).set_column(2, "sums", pa.array([np.sum(parts["sums"].to_pylist(), axis=0).tolist()]))

    schema = "season string, model string, sums array<double>"
    return {(r.season, r.model): np.array(r.sums) for r in rows.mapInArrow(add, schema).groupBy("season", "model").applyInArrow(total, schema).collect()}


def fit_models(rows: DataFrame, encodings: dict[str, Encoding], penalty: float = 1.0, max_iter: int = 100, tol: float = 1e-8) -> dict[str, dict[str, np.ndarray]]:
    """Intercept and coefficients of every model of ``MODELS`` for every season.

    Balanced logistic models with half of ``penalty`` times the squared
    coefficients added to the loss, solved by Newton's method.  A step that
    raises the loss is halved.  All models advance in the same pass; the driver only holds
    sums whose number depends on seasons and labels.
    """
    beta = {(s, m): np.zeros(1 + len(e.columns(m))) for s, e in encodings.items() for m in MODELS}
    before: dict[tuple[str, str], tuple[np.ndarray, float]] = {}
    active = set(beta)
    for _ in range(max_iter):
        if not active:
            return {s: {m: beta[s, m] for m in MODELS} for s in encodings}
        passing = {s: (encodings[s], {m: beta[s, m] for m in MODELS if (s, m) in active}) for s in {s for s, _ in active}}
        for key, sums in model_sums(rows, passing).items():
            b, k = beta[key], len(beta[key])
            loss = sums[2] + penalty * b[1:] @ b[1:] / 2
            if key in before and loss > before[key][1] * (1 + 1e-12) + 1e-12:
                beta[key] = (before[key][0] + b) / 2
                continue
            shrink = penalty * (np.arange(k) > 0)
            step = np.linalg.solve(sums[3 + k :].reshape(k, k) + np.diag(shrink), sums[3 : 3 + k] + shrink * b)
            before[key], beta[key] = (b, loss), b - step
            if np.abs(step).max() <= tol * max(1, np.abs(beta[key]).max()):
                active.discard(key)
    raise ConvergenceError(f"{len(active)} models did not converge within {max_iter} steps")


def compare_models(plays: DataFrame, following: dict[str, str]) -> DataFrame:
    """How well each model of a season predicts the plays of the season that follows it.

    ``following`` maps training seasons to test seasons.  Those without plays of
    both outcomes to train on, or without plays to test with, have no rows.
    """
    rows = model_rows(plays)
    encodings = season_encodings(rows.where(F.col("season_label").isin(list(following))))
    fitted = fit_models(rows, encodings)
    tested = {following[s]: (replace(encodings[s], weights=(1.0, 1.0)), terms) for s, terms in fitted.items()}
    trained_on = {test: train for train, test in following.items()}
    results = [(trained_on[s], m, int(v[0]), float(v[2] / v[0]), float(v[1] / v[0])) for (s, m), v in model_sums(rows, tested).items()] if tested else []
    return plays.sparkSession.createDataFrame(results, "train_season_label string, model string, plays bigint, log_loss double, accuracy double")
