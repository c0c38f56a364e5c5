"""Records the batch extraction leaves out, with the reason.

Bad input never fails a job: it is left out of the results and listed
here, so it can be written to a quarantine table and counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import listings as list_ops
from courtline.operators.plays import latest_documents
from courtline.sources.landed import read_game_documents, read_season_pages
from courtline.storage import child, output_dir, write_table
from courtline.plans.shared_sql import ARCHIVE_CTES, LISTING_CTES, with_ctes

COLUMNS = ["source", "game_id", "fetched_at", "record_pos", "reason"]


def _record(source: str, game_id, fetched_at, record_pos, reason: str):
    return [F.lit(source).alias("source"), game_id.cast("string").alias("game_id"),
            fetched_at.alias("fetched_at"), record_pos.cast("int").alias("record_pos"),
            F.lit(reason).alias("reason")]


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed pages, short rows and rows without a matchup, every season."""
    pages = read_season_pages(spark, data_dir)
    empty = pages.where(F.coalesce(F.size("resultSets"), F.lit(0)) == 0).select(
        *_record("season_pages", F.lit(None), F.col("fetched_at"), F.lit(None), "empty_result_sets"))
    rows = list_ops.scan_season_games(pages)
    width = F.coalesce(F.size("row"), F.lit(0))
    short = rows.where(width < list_ops.ROW_WIDTH).select(
        *_record("season_pages", F.get(F.col("row"), 4), F.col("fetched_at"), F.col("row_pos"), "short_row"))
    no_matchup = list_ops.decode_team_games(rows).where(F.col("matchup").isNull()).select(
        *_record("season_pages", F.col("game_id"), F.col("fetched_at"), F.col("row_pos"), "null_matchup"))
    return empty.unionByName(short).unionByName(no_matchup)


def document_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without a game or game id, and actions of used documents
    whose period is missing."""
    docs = read_game_documents(spark, data_dir)
    no_game = docs.where(F.col("game.gameId").isNull()).select(
        *_record("game_documents", F.col("game_id"), F.col("fetched_at"), F.lit(None), "null_game"))
    used = latest_documents(docs, fields=("period",))
    actions = used.select("game_id", "fetched_at", F.posexplode("actions").alias("action_pos", "a"))
    no_period = actions.where(F.col("a.period").isNull()).select(
        *_record("game_documents", F.col("game_id"), F.col("fetched_at"), F.col("action_pos"), "null_period"))
    return no_game.unionByName(no_period)


def malformed_records(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All left-out records, written to a quarantine table."""
    rejects = listing_rejects(spark, data_dir).unionByName(document_rejects(spark, data_dir))
    return write_table(rejects, child(output_dir(spark, out_dir, "malformed_records"), "quarantine"))


MALFORMED_RECORDS_SQL = f"""{with_ctes(LISTING_CTES, ARCHIVE_CTES)}
SELECT 'season_pages' AS source, CAST(NULL AS VARCHAR) AS game_id, fetched_at, CAST(NULL AS INTEGER) AS record_pos,
  'empty_result_sets' AS reason FROM season_pages WHERE coalesce(len(resultSets), 0) = 0
UNION ALL
SELECT 'season_pages', row[5], fetched_at, row_pos, 'short_row' FROM listing_rows WHERE coalesce(len(row), 0) < 28
UNION ALL
SELECT 'season_pages', game_id, fetched_at, row_pos, 'null_matchup' FROM decoded WHERE matchup IS NULL
UNION ALL
SELECT 'game_documents', game_id, fetched_at, NULL, 'null_game' FROM game_documents WHERE game.gameId IS NULL
UNION ALL
SELECT 'game_documents', game_id, fetched_at, action_pos, 'null_period' FROM raw_actions WHERE a.period IS NULL"""
