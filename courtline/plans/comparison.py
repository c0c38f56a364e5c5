"""Which features the win model needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.comparison import compare_models
from courtline.plans.clutch import stored_clutch_by_season
from courtline.plans.ratings import next_season


def compare_win_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Log loss and accuracy, on the season after, of models that lack a feature or number no labels.

    One row per training season and model: ``all`` has the seven features, ``without`` a feature
    shows what that one adds, and ``labels`` gives each event label a coefficient of its own instead
    of numbering the labels.
    """
    clutch = stored_clutch_by_season(spark, data_dir, None, out_dir)
    seasons = [r.season_label for r in clutch.select("season_label").distinct().collect()]
    return compare_models(clutch, {s: next_season(s) for s in seasons if next_season(s) in seasons})
