"""Readers of the landed feed tables.

The four tables live side by side under one folder as
``{root}/{name}.parquet`` (a file or a folder of files).  Each reader applies
the table's explicit schema; Catalyst then prunes nested fields and pushes
filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline import schemas

SEASON_PAGES = "season_pages"
GAME_DOCUMENTS = "game_documents"
BOX_SCORES = "box_scores"
LIVE_SNAPSHOTS = "live_snapshots"

_SCHEMAS = {
    SEASON_PAGES: schemas.SEASON_PAGES,
    GAME_DOCUMENTS: schemas.GAME_DOCUMENTS,
    BOX_SCORES: schemas.BOX_SCORES,
    LIVE_SNAPSHOTS: schemas.LIVE_SNAPSHOTS,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its explicit schema."""
    return spark.read.schema(_SCHEMAS[name]).parquet(table_path(root, name))


def read_season_pages(spark: SparkSession, root: str, season_label: str | None = None) -> DataFrame:
    """Season listing pages, optionally pruned to one season label."""
    pages = read_table(spark, root, SEASON_PAGES)
    if season_label is not None:
        pages = pages.where(F.col("season_label") == season_label)
    return pages


def read_game_documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, GAME_DOCUMENTS)


def read_box_scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, BOX_SCORES)


def read_live_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LIVE_SNAPSHOTS)


def stream_path(root: str, name: str) -> str:
    """A file-stream source path for a landed table.

    A streaming file source lists a folder; a glob that matches the table's
    file (or folder) lets the same layout serve batch and stream reads.
    """
    return os.path.join(root, f"{name}.parque[t]")
