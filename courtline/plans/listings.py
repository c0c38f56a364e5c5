"""Season listing jobs: pages to typed team-games with home side and result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import listings as ops
from courtline.sources.landed import read_season_pages
from courtline.storage import child, output_dir, write_table
from courtline.plans.shared_sql import LISTING, SCORE_SEASON

DEFAULT_SEASON = "2022-23"
DEFAULT_TRAIN_SEASON = "2021-22"


def decoded_rows(spark: SparkSession, data_dir: str, season_label: str | None = None) -> DataFrame:
    return ops.decode_team_games(ops.scan_season_games(read_season_pages(spark, data_dir, season_label)))


def season_listing(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    """Latest listed row per game and team of one season."""
    return ops.latest_team_game(decoded_rows(spark, data_dir, season_label))


def all_listings(spark: SparkSession, data_dir: str, season_labels=None) -> DataFrame:
    """Latest listed row per season, game and team, for many seasons at once."""
    pages = read_season_pages(spark, data_dir)
    if season_labels is not None:
        pages = pages.where(F.col("season_label").isin(list(season_labels)))
    rows = ops.decode_team_games(ops.scan_season_games(pages))
    return ops.latest_team_game(rows, keys=("season_label", "game_id", "team_id"))


def scan_season_games(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    rows = ops.scan_season_games(read_season_pages(spark, data_dir, season_label))
    return rows.select("season_label", "fetched_at", "row_pos", "row")


SCAN_SEASON_GAMES_SQL = f"""{LISTING}
SELECT season_label, fetched_at, row_pos, row FROM listing_rows WHERE season_label = '{SCORE_SEASON}'"""


def decode_team_games(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return decoded_rows(spark, data_dir, season_label).select(
        "fetched_at", "row_pos", "season_id", "team_id", "game_id", "game_date", "matchup", "wl",
        "minutes", "points", "fg_pct", "plus_minus")


DECODE_TEAM_GAMES_SQL = f"""{LISTING}
SELECT fetched_at, row_pos, season_id, team_id, game_id, game_date, matchup, wl, minutes, points, fg_pct, plus_minus
FROM decoded WHERE season_label = '{SCORE_SEASON}'"""


def latest_team_game(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    return season_listing(spark, data_dir, season_label).select("game_id", "team_id", "matchup", "wl")


LATEST_TEAM_GAME_SQL = f"""{LISTING}
SELECT game_id, team_id, matchup, wl FROM latest_listing WHERE season_label = '{SCORE_SEASON}'"""


def team_game_outcomes(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    outcomes = ops.team_game_outcomes(season_listing(spark, data_dir, season_label))
    return outcomes.select("game_id", "team_id", "is_home_team", "is_home_win")


TEAM_GAME_OUTCOMES_SQL = f"""{LISTING}
SELECT game_id, team_id, is_home_team, is_home_win FROM outcomes WHERE season_label = '{SCORE_SEASON}'"""


def ingest_season_listings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every season's listing as one typed team-game table.

    Writes the table partitioned by ``season_label`` and the left-out rows
    (short rows, rows without a matchup) to a quarantine table beside it.
    """
    from courtline.plans.quality import listing_rejects

    out = output_dir(spark, out_dir, "season_listings")
    outcomes = ops.team_game_outcomes(all_listings(spark, data_dir))
    write_table(listing_rejects(spark, data_dir), child(out, "quarantine"))
    stored = write_table(outcomes, child(out, "team_games"), ["season_label"])
    return stored.select("season_label", "game_id", "team_id", "matchup", "wl", "points",
                         "is_home_team", "is_home_win")


INGEST_SEASON_LISTINGS_SQL = f"""{LISTING}
SELECT season_label, game_id, team_id, matchup, wl, points, is_home_team, is_home_win FROM outcomes"""
