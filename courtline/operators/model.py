"""Win-probability model: preparation, encoding, scaling, fitting, scoring.

Fitting is distributed: the event vocabulary, the feature statistics and
the class counts are aggregates that return a handful of values to the
driver, and the logistic-regression solve runs over distributed
aggregations (Newton's method by default, MLlib's optimiser on request).
Everything fitted is saved together as one ``PipelineModel`` of SQL stages
that re-apply the preparation and the scoring.
"""

from __future__ import annotations

import json
import logging
import math
import time
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtline.session import ensure_checkpoint_dir

log = logging.getLogger(__name__)

FEATURES = ["period", "pc_time", "away_score", "home_score", "possession_team",
            "event_team", "event_code"]
SCALED = [f"{f}_scaled" for f in FEATURES]
LABEL = "home_win"
WEIGHT = "class_weight"


def clean_model_rows(plays: DataFrame) -> DataFrame:
    """Drop plays of unknown possession; fill a missing class and subtype."""
    return (
        plays.where(F.col("possession_team").isNotNull())
        .withColumn("event_msg_type", F.coalesce("event_msg_type", F.lit("MISSING")))
        .withColumn("event_msg_action_type", F.coalesce("event_msg_action_type", F.lit("Unknown")))
    )


def foul_label(event_type: Column, sub_type: Column) -> Column:
    return F.when(event_type == "Foul", F.concat(event_type, F.lit(" - "), sub_type)).otherwise(event_type)


def label_fouls(rows: DataFrame) -> DataFrame:
    """``event_label``: fouls split by subtype; the label replaces the class."""
    label = foul_label(F.col("event_msg_type"), F.col("event_msg_action_type"))
    return rows.withColumn("event_label", label).withColumn("event_msg_type", F.col("event_label"))


def prepare_rows(plays: DataFrame) -> DataFrame:
    return label_fouls(clean_model_rows(plays))


def event_vocabulary(labelled: DataFrame) -> DataFrame:
    """Distinct labels in code-point order, numbered from 0.

    ``collect_set`` is combined per partition before the single final group,
    which holds only the distinct labels.
    """
    labels = labelled.agg(F.array_sort(F.collect_set("event_label")).alias("labels"))
    return labels.select(F.posexplode("labels").alias("code", "event_label")).select("event_label", "code")


def event_code(label: Column, vocabulary: list[str]) -> Column:
    """0-based position of the label in the vocabulary, -1 when unseen."""
    if not vocabulary:
        return F.lit(-1)
    arr = F.array(*[F.lit(v) for v in vocabulary])
    return F.coalesce(F.array_position(arr, label).cast("int") - 1, F.lit(-1))


def encode_events(labelled: DataFrame, vocabulary: list[str]) -> DataFrame:
    return labelled.withColumn("event_code", event_code(F.col("event_label"), vocabulary))


def feature_statistics(encoded: DataFrame) -> DataFrame:
    """Mean and population standard deviation of each feature, one row each."""
    aggs = []
    for f in FEATURES:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"),
                 F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__std")]
    wide = encoded.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__mean").alias("mean"),
                     F.col(f"{f}__std").alias("std")) for f in FEATURES]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def scaled_feature(x: Column, mean: float, std: float) -> Column:
    """(x - mean) / std, dividing by 1 when the feature is constant."""
    divisor = std if std and std > 0.0 else 1.0
    return (x.cast("double") - F.lit(float(mean))) / F.lit(float(divisor))


def scale_features(encoded: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    cols = [scaled_feature(F.col(f), *stats[f]).alias(f"{f}_scaled") for f in FEATURES]
    return encoded.select("*", *cols)


def class_weights(rows: DataFrame) -> DataFrame:
    """Balanced weights ``n / (2 * n_class)`` for each outcome present.

    One global aggregate counts both outcomes; the two counts are then
    turned into rows, so no second pass or join is needed.
    """
    label = F.col(LABEL)
    counts = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(label == 0, 1)).alias("n0"),
        F.count(F.when(label == 1, 1)).alias("n1"),
    )
    per_class = F.array(
        F.struct(F.lit(0).alias(LABEL), F.col("n0").alias("rows")),
        F.struct(F.lit(1).alias(LABEL), F.col("n1").alias("rows")),
    )
    return (
        counts.select("n", F.explode(per_class).alias("c"))
        .where(F.col("c.rows") > 0)
        .select(F.col(f"c.{LABEL}").alias(LABEL), F.col("c.rows").alias("rows"),
                (F.col("n").cast("double") / (F.lit(2.0) * F.col("c.rows"))).alias("weight"))
    )


def linear_score(coefficients: dict[str, float], intercept: float) -> Column:
    z = F.lit(float(intercept))
    for f in FEATURES:
        z = z + F.lit(float(coefficients[f])) * F.col(f"{f}_scaled")
    return z


def predict_win_probability(scaled: DataFrame, intercept: float, coefficients: dict[str, float]) -> DataFrame:
    """Home and away win probability and the predicted winner of each play."""
    home = F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_score(coefficients, intercept)))
    return (
        scaled.withColumn("home_win_probability", home)
        .withColumn("away_win_probability", F.lit(1.0) - F.col("home_win_probability"))
        .withColumn("predicted_winner", (F.col("home_win_probability") > 0.5).cast("int"))
    )


def model_table(spark, models: dict, key: str) -> DataFrame:
    """Many fitted models as one small table, one row per model.

    ``models`` maps a key value to a :class:`WinProbabilityModel`.  Columns:
    ``key``, the vocabulary, the intercept and coefficients (``_b0`` ..
    ``_b7``) and each feature's mean and divisor (``_m{i}``, ``_d{i}``).
    """
    rows = []
    for k, m in models.items():
        stats = []
        for f in FEATURES:
            mean, std = m.statistics[f]
            stats += [float(mean), float(std if std and std > 0.0 else 1.0)]
        rows.append((k, list(m.vocabulary), float(m.intercept),
                     *[float(m.coefficients[f]) for f in FEATURES], *stats))
    schema = (f"{key} string, _vocab array<string>, _b0 double, "
              + ", ".join(f"_b{i + 1} double" for i in range(len(FEATURES))) + ", "
              + ", ".join(f"_m{i} double, _d{i} double" for i in range(len(FEATURES))))
    return spark.createDataFrame(rows, schema)


def score_with_models(plays: DataFrame, models: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Prepare and score each play with the model of its ``on`` value.

    The same preparation and arithmetic as ``WinProbabilityModel.score``,
    with the terms read from ``models`` (see :func:`model_table`) instead of
    literals, so every model scores in one pass.  The model table has one
    row per model, a size bounded by the number of models, so it is joined
    by broadcast; plays without a model are dropped, or kept with null
    probabilities when ``how="left"``.  Model columns not starting with
    ``_`` (labels such as the training season) are kept.
    """
    rows = prepare_rows(plays).join(F.broadcast(models), on, how)
    rows = rows.withColumn(
        "event_code", F.coalesce(F.array_position("_vocab", F.col("event_label")).cast("int") - 1, F.lit(-1)))
    rows = rows.select("*", *[((F.col(f).cast("double") - F.col(f"_m{i}")) / F.col(f"_d{i}")).alias(f"{f}_scaled")
                              for i, f in enumerate(FEATURES)])
    z = F.col("_b0")
    for i, f in enumerate(FEATURES):
        z = z + F.col(f"_b{i + 1}") * F.col(f"{f}_scaled")
    home = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    terms = [c for c in models.columns if c.startswith("_")]
    return (
        rows.withColumn("home_win_probability", home)
        .withColumn("away_win_probability", F.lit(1.0) - F.col("home_win_probability"))
        .withColumn("predicted_winner", (F.col("home_win_probability") > 0.5).cast("int"))
        .drop(*terms)
    )


def model_accuracy(scored: DataFrame) -> DataFrame:
    """Unweighted share of plays whose predicted winner is the actual one."""
    return scored.agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("predicted_winner") == F.col(LABEL), 1)).alias("correct"),
    ).withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("plays")))


def outcome_diagnostics(scored: DataFrame) -> DataFrame:
    """Plays per actual result and predicted side, with mean home probability."""
    return scored.groupBy(LABEL, "predicted_winner").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg("home_win_probability").alias("mean_home_win_probability"),
    )


# Illustrative coefficients for scoring without a fit (intercept, then one
# weight per scaled feature in FEATURES order): a lead for the home side and
# home possession raise the home probability.
EXAMPLE_INTERCEPT = 0.1
EXAMPLE_COEFFICIENTS = {
    "period": 0.05, "pc_time": -0.1, "away_score": -0.8, "home_score": 0.8,
    "possession_team": 0.3, "event_team": 0.1, "event_code": 0.02,
}


class TrainingDataError(ValueError):
    """Raised when the training rows cannot support a two-class fit."""


class ConvergenceError(RuntimeError):
    """Raised when a fit on usable training rows does not converge."""


@dataclass
class WinProbabilityModel:
    """Everything fitted on the training season."""

    vocabulary: list[str]
    statistics: dict[str, tuple[float, float]]
    intercept: float
    coefficients: dict[str, float]
    weights: dict[int, float] = field(default_factory=dict)
    training_rows: int = 0
    iterations: int = 0

    def prepare(self, plays: DataFrame) -> DataFrame:
        """Clean, label, encode and scale plays of any season."""
        return scale_features(encode_events(prepare_rows(plays), self.vocabulary), self.statistics)

    def score(self, plays: DataFrame) -> DataFrame:
        return predict_win_probability(self.prepare(plays), self.intercept, self.coefficients)

    def terms(self, spark) -> DataFrame:
        rows = [("intercept", float(self.intercept))] + [(f, float(self.coefficients[f])) for f in FEATURES]
        return spark.createDataFrame(rows, "term string, coefficient double")

    def preparation_sql(self) -> str:
        """The preparation as one SQL statement over ``__THIS__``."""
        def lit(v: str) -> str:
            return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
        vocab = "array(" + ", ".join(lit(v) for v in self.vocabulary) + ")" if self.vocabulary else "array()"
        label = ("CASE WHEN coalesce(event_msg_type, 'MISSING') = 'Foul' THEN concat('Foul - ', "
                 "coalesce(event_msg_action_type, 'Unknown')) ELSE coalesce(event_msg_type, 'MISSING') END")
        code = f"coalesce(CAST(array_position({vocab}, {label}) AS INT) - 1, -1)"
        inner = f"SELECT *, {label} AS event_label, {code} AS event_code FROM __THIS__ WHERE possession_team IS NOT NULL"
        scaled = []
        for f in FEATURES:
            mean, std = self.statistics[f]
            std = std if std and std > 0.0 else 1.0
            scaled.append(f"(CAST({f} AS DOUBLE) - {mean!r}) / {std!r} AS {f}_scaled")
        return f"SELECT *, {', '.join(scaled)} FROM ({inner}) prepared"

    def scoring_sql(self) -> str:
        """Scoring of prepared rows as one SQL statement over ``__THIS__``."""
        z = repr(float(self.intercept))
        for f in FEATURES:
            z = f"({z} + {float(self.coefficients[f])!r} * {f}_scaled)"
        home = f"1.0 / (1.0 + exp(-{z}))"
        return (f"SELECT *, 1.0 - home_win_probability AS away_win_probability, "
                f"CAST(home_win_probability > 0.5 AS INT) AS predicted_winner "
                f"FROM (SELECT *, {home} AS home_win_probability FROM __THIS__) scored")

    def pipeline(self) -> PipelineModel:
        """The model as a ``PipelineModel`` of two SQL stages: preparation
        (clean, label, encode, scale) and scoring."""
        return PipelineModel([SQLTransformer(statement=self.preparation_sql()),
                              SQLTransformer(statement=self.scoring_sql())])

    def save(self, path: str, spark) -> None:
        """Save the pipeline and, beside it, the terms as JSON.

        ``PipelineModel.load(path + "/pipeline").transform(plays)`` scores
        clutch plays on its own; ``WinProbabilityModel.load`` restores this
        object from the terms.
        """
        meta = {"vocabulary": self.vocabulary, "statistics": self.statistics,
                "intercept": self.intercept, "coefficients": self.coefficients,
                "weights": {str(k): v for k, v in self.weights.items()},
                "training_rows": self.training_rows, "iterations": self.iterations}
        spark.createDataFrame([(json.dumps(meta),)], "model string").coalesce(1) \
            .write.mode("errorifexists").text(path + "/terms")
        self.pipeline().write().save(path + "/pipeline")

    @classmethod
    def load(cls, path: str, spark) -> "WinProbabilityModel":
        meta = json.loads(spark.read.text(path + "/terms").first()[0])
        return cls(
            vocabulary=meta["vocabulary"],
            statistics={k: tuple(v) for k, v in meta["statistics"].items()},
            intercept=meta["intercept"], coefficients=meta["coefficients"],
            weights={int(k): v for k, v in meta["weights"].items()},
            training_rows=meta["training_rows"], iterations=meta.get("iterations", 0),
        )


def fit_win_model_mllib(plays: DataFrame, max_iter: int = 1000, tol: float = 1e-10,
                        inverse_regularization: float = 1.0) -> WinProbabilityModel:
    """Fit the balanced, L2-regularised logistic model with MLlib.

    The objective is ``0.5 * |w|^2 + C * sum(weight * logloss)`` with an
    unpenalised intercept.  MLlib minimises the weighted mean loss plus
    ``regParam / 2 * |w|^2``; balanced weights sum to the row count ``n``,
    so ``regParam = 1 / (C * n)`` gives the same minimiser.  Features are
    already standardised, so MLlib's own standardisation is off.
    """
    labelled = prepare_rows(plays).persist()
    try:
        counts = {int(r[LABEL]): int(r["rows"]) for r in class_weights(labelled).collect()
                  if r[LABEL] is not None}
        n = sum(counts.values())
        if n == 0:
            raise TrainingDataError("no training rows")
        if len(counts) < 2:
            raise TrainingDataError(f"training rows hold one class only: {sorted(counts)}")
        weights = {k: n / (2.0 * v) for k, v in counts.items()}
        vocabulary = [r["event_label"] for r in event_vocabulary(labelled).orderBy("code").collect()]
        encoded = encode_events(labelled, vocabulary)
        stats = {r["feature"]: (float(r["mean"]), float(r["std"])) for r in feature_statistics(encoded).collect()}
        scaled = scale_features(encoded, stats)
        weight = F.when(F.col(LABEL) == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))
        train = VectorAssembler(inputCols=SCALED, outputCol="features").transform(
            scaled.select(F.col(LABEL).cast("double").alias(LABEL), weight.alias(WEIGHT), *SCALED))
        lr = LogisticRegression(
            featuresCol="features", labelCol=LABEL, weightCol=WEIGHT, family="binomial",
            regParam=1.0 / (inverse_regularization * n), elasticNetParam=0.0,
            standardization=False, fitIntercept=True, maxIter=max_iter, tol=tol,
        )
        fitted = lr.fit(train)
    finally:
        labelled.unpersist()
    coefs = fitted.coefficients.toArray()
    model = WinProbabilityModel(
        vocabulary=vocabulary, statistics=stats, intercept=float(fitted.intercept),
        coefficients={f: float(c) for f, c in zip(FEATURES, coefs)}, weights=weights,
        training_rows=n, iterations=int(fitted.summary.totalIterations),
    )
    if not all(math.isfinite(v) for v in model.coefficients.values()):
        raise ConvergenceError("the fit did not converge to finite coefficients")
    return model


def _softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


def fit_win_models(plays: DataFrame, group_col: str | None = None, inverse_regularization: float = 1.0,
                   max_iter: int = 100, tol: float = 1e-10) -> dict:
    """Fit one balanced, L2-regularised logistic model per group, all at once.

    Minimises ``0.5 * |w|^2 + C * sum(weight * logloss)`` (intercept not
    penalised) by Newton's method.  Each iteration is one pass over the
    training rows: a single grouped aggregate returns, per group, the loss,
    the 8 gradient sums and the 36 distinct Hessian sums, and the driver
    solves the 8 x 8 Newton system of each group.  A step that raises the
    loss is halved.  With seven features this converges in a handful of
    passes, far fewer than a quasi-Newton method needs, and every group's
    model advances in the same pass.

    Returns ``{group: WinProbabilityModel or TrainingDataError}``; without
    ``group_col`` the single key is ``None``.
    """
    import numpy as np

    spark = plays.sparkSession
    single = "*"
    key = F.col(group_col).cast("string") if group_col else F.lit(single)
    labelled = prepare_rows(plays).withColumn("_g", key).where(F.col("_g").isNotNull())
    y = F.col(LABEL)
    started = time.perf_counter()
    meta = labelled.groupBy("_g").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(y == 0, 1)).alias("n0"),
        F.count(F.when(y == 1, 1)).alias("n1"),
        F.array_sort(F.collect_set("event_label")).alias("vocabulary"),
    ).collect()
    log.debug("class counts and vocabularies took %.3f s", time.perf_counter() - started)
    results, usable = {}, {}
    if not group_col and not meta:
        return {None: TrainingDataError("no training rows")}
    for r in meta:
        if r["n0"] == 0 or r["n1"] == 0:
            results[r["_g"]] = TrainingDataError(
                f"training rows hold one class only ({r['n0']} home losses, {r['n1']} home wins)")
        else:
            usable[r["_g"]] = r
    if not usable:
        return {None: results[single]} if not group_col else results

    # Per-group vocabulary, weights and statistics travel as small tables
    # (one row per group) joined by broadcast: their size is bounded by the
    # number of groups, not by the data.
    groups = spark.createDataFrame(
        [(g, r["vocabulary"], r["n"] / (2.0 * r["n0"]), r["n"] / (2.0 * r["n1"])) for g, r in usable.items()],
        "_g string, _vocab array<string>, _w0 double, _w1 double")
    encoded = labelled.join(F.broadcast(groups), "_g").withColumn(
        "event_code", F.coalesce(F.array_position("_vocab", F.col("event_label")).cast("int") - 1, F.lit(-1)))
    stat_aggs = []
    for f in FEATURES:
        stat_aggs += [F.avg(F.col(f).cast("double")).alias(f"{f}__mean"),
                      F.stddev_pop(F.col(f).cast("double")).alias(f"{f}__std")]
    stats = {r["_g"]: {f: (float(r[f"{f}__mean"]), float(r[f"{f}__std"])) for f in FEATURES}
             for r in encoded.groupBy("_g").agg(*stat_aggs).collect()}
    log.debug("feature statistics ready after %.3f s", time.perf_counter() - started)
    stat_rows = [(g, *[v for f in FEATURES for v in (stats[g][f][0], stats[g][f][1] if stats[g][f][1] > 0 else 1.0)])
                 for g in usable]
    stat_df = spark.createDataFrame(
        stat_rows, "_g string, " + ", ".join(f"_m{i} double, _s{i} double" for i in range(len(FEATURES))))
    scaled = [((F.col(f).cast("double") - F.col(f"_m{i}")) / F.col(f"_s{i}")).alias(f"x{i + 1}")
              for i, f in enumerate(FEATURES)]
    weight = F.when(y == 1, F.col("_w1")).otherwise(F.col("_w0")).alias("_s")
    # The training rows are written once to the shared checkpoint folder:
    # every Newton pass then plans and reads a short, stored lineage instead
    # of re-deriving the rows, and a lost executor cannot force a rebuild.
    ensure_checkpoint_dir(spark)
    train = encoded.join(F.broadcast(stat_df), "_g").select(
        "_g", y.cast("double").alias("_y"), weight, *scaled).checkpoint(eager=True)
    # Kept in executor memory (spilling to disk) for the passes; the stored
    # checkpoint stays the recovery copy if cached blocks are lost.
    train.persist(StorageLevel.MEMORY_AND_DISK)

    log.debug("training rows stored after %.3f s", time.perf_counter() - started)
    k = len(FEATURES) + 1
    xs = [F.lit(1.0)] + [F.col(f"x{i}") for i in range(1, k)]
    pairs = [(a, b) for a in range(k) for b in range(a, k)]
    c = float(inverse_regularization)
    beta = {g: np.zeros(k) for g in usable}
    state = {g: {"prev_beta": None, "prev_f": None, "iterations": 0} for g in usable}
    active = set(usable)
    try:
        for _ in range(max_iter):
            if not active:
                break
            coef = spark.createDataFrame([(g, *map(float, beta[g])) for g in active],
                                         "_g string, " + ", ".join(f"_b{i} double" for i in range(k)))
            rows = train.join(F.broadcast(coef), "_g")
            z = F.col("_b0")
            for i in range(1, k):
                z = z + F.col(f"_b{i}") * xs[i]
            rows = rows.withColumn("_z", z).withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_z"))))
            resid = F.col("_s") * (F.col("_p") - F.col("_y"))
            curv = F.col("_s") * F.col("_p") * (F.lit(1.0) - F.col("_p"))
            aggs = [F.sum(F.col("_s") * (_softplus(F.col("_z")) - F.col("_y") * F.col("_z"))).alias("loss")]
            aggs += [F.sum(resid * xs[a]).alias(f"g{a}") for a in range(k)]
            aggs += [F.sum(curv * xs[a] * xs[b]).alias(f"h{a}_{b}") for a, b in pairs]
            started = time.perf_counter()
            sums = rows.groupBy("_g").agg(*aggs).collect()
            log.debug("Newton pass over %d groups took %.3f s", len(active), time.perf_counter() - started)
            for r in sums:
                g, st, b = r["_g"], state[r["_g"]], beta[r["_g"]]
                objective = c * r["loss"] + 0.5 * float(b[1:] @ b[1:])
                if st["prev_f"] is not None and objective > st["prev_f"] * (1 + 1e-12) + 1e-12:
                    beta[g] = st["prev_beta"] + 0.5 * (b - st["prev_beta"])
                    continue
                grad = c * np.array([r[f"g{a}"] for a in range(k)])
                grad[1:] += b[1:]
                hess = np.zeros((k, k))
                for a, bb in pairs:
                    hess[a, bb] = hess[bb, a] = c * r[f"h{a}_{bb}"]
                hess[np.arange(1, k), np.arange(1, k)] += 1.0
                step = np.linalg.solve(hess, grad)
                st["prev_beta"], st["prev_f"] = b, objective
                beta[g] = b - step
                st["iterations"] += 1
                if np.max(np.abs(step)) <= tol * max(1.0, float(np.max(np.abs(beta[g])))):
                    active.discard(g)
    finally:
        train.unpersist()
    for g, r in usable.items():
        b = beta[g]
        if g in active or not np.all(np.isfinite(b)):
            raise ConvergenceError(f"the fit of {g} did not converge within {max_iter} Newton steps")
        results[g] = WinProbabilityModel(
            vocabulary=list(r["vocabulary"]), statistics=stats[g], intercept=float(b[0]),
            coefficients={f: float(v) for f, v in zip(FEATURES, b[1:])},
            weights={0: r["n"] / (2.0 * r["n0"]), 1: r["n"] / (2.0 * r["n1"])},
            training_rows=int(r["n"]), iterations=state[g]["iterations"])
    if not group_col:
        return {None: results.get(single, TrainingDataError("no training rows"))}
    return results


def fit_win_model(plays: DataFrame, solver: str = "newton", **options) -> WinProbabilityModel:
    """Fit the win-probability model on one season's clutch plays.

    ``solver="newton"`` (the default) runs :func:`fit_win_models` with one
    group; ``solver="mllib"`` uses MLlib's logistic regression with the
    equivalent regularisation.  Both minimise the same objective; empty or
    single-class training data raises :class:`TrainingDataError`, a fit
    that does not converge :class:`ConvergenceError`.
    """
    if solver == "mllib":
        return fit_win_model_mllib(plays, **options)
    fitted = fit_win_models(plays, None, **options)
    if not fitted:
        raise TrainingDataError("no training rows")
    model = fitted[None]
    if isinstance(model, Exception):
        raise model
    return model


def fit_correction(scored: DataFrame):
    """The never-falling function of the home win probability that is closest to the outcomes.

    Plays of equal probability count as one with their share of home wins.
    Returns a model that adds ``calibrated_probability``, or None without plays.
    """
    points = scored.groupBy("home_win_probability").agg(
        F.avg((F.col(LABEL) == 1).cast("double")).alias("share"), F.count(F.lit(1)).cast("double").alias("plays"))
    if points.isEmpty():
        return None
    return IsotonicRegression(featuresCol="home_win_probability", labelCol="share", weightCol="plays",
                              predictionCol="calibrated_probability").fit(points)
