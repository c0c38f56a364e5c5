"""Win probabilities while games run."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from courtline.operators.model import TrainingDataError, WinProbabilityModel, fit_win_model
from courtline.plans.listings import DEFAULT_TRAIN_SEASON
from courtline.plans.model import season_tables
from courtline.storage import child, found_paths, output_dir
from courtline.streaming.live_odds import ODDS, live_odds, start_live_odds

log = logging.getLogger(__name__)


def live_win_probability(spark: SparkSession, data_dir: str, train_season: str = DEFAULT_TRAIN_SEASON, out_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """The home side's win probability after every live clutch play.

    The model is fitted on an archived season and saved under ``out_dir``; a
    later run with the same folder loads it and reads only polls that landed
    since.  Without plays of both outcomes to train on, there are no rows.
    """
    out = output_dir(spark, out_dir, "live_win_probability")
    saved = child(out, "model")
    if found_paths(spark, f"{saved}/pipeline/metadata/_SUCCESS"):
        model = WinProbabilityModel.load(saved, spark)
    else:
        try:
            model = fit_win_model(season_tables(spark, data_dir, [train_season]))
        except TrainingDataError as err:
            log.warning("cannot train on %s (%s); no live plays are scored", train_season, err)
            return spark.createDataFrame([], ODDS)
        model.save(saved, spark)
    start_live_odds(spark, data_dir, model, child(out, "checkpoint"), max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return live_odds(spark, child(out, "checkpoint"))
