"""Season listings: positional team-game rows to typed, de-duplicated games."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.schemas import TEAM_GAME_COLUMNS

ROW_WIDTH = len(TEAM_GAME_COLUMNS)


def scan_season_games(pages: DataFrame) -> DataFrame:
    """One row per inner array of ``resultSets[0].rowSet`` of each page.

    ``row_pos`` is the 0-based position in that rowSet.  Failed fetches
    (null or empty ``resultSets``, or no rowSet) give no rows; other result
    sets are ignored and values stay text.
    """
    first = F.get(F.col("resultSets"), 0).getField("rowSet")
    return pages.select(
        "season_label", "fetched_at",
        F.posexplode(first).alias("row_pos", "row"),
    )


# Text accepted as a number once surrounding blanks are trimmed: an optional
# sign and digits; for decimal columns also a fraction and an exponent.
_WHOLE = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _typed(value, dtype: str):
    if dtype == "string":
        return value
    text = F.trim(value)
    if dtype != "double":
        return F.when(text.rlike(_WHOLE), text.try_cast(dtype))
    number = text.try_cast(dtype)
    return F.when(text.rlike(_DECIMAL) & (F.abs(number) < float("inf")), number)


def decode_team_games(rows: DataFrame) -> DataFrame:
    """Positional rows to the 28 named, typed columns.

    Numbers are read after trimming blanks and are null when the text is not
    a number of that type.  Rows with fewer than 28 values are left out (they
    are reported by ``malformed_records``); values beyond 28 are ignored.
    """
    keep = [c for c in rows.columns if c != "row"]
    decoded = [_typed(F.get(F.col("row"), i), dtype).alias(name)
               for i, (name, dtype) in enumerate(TEAM_GAME_COLUMNS)]
    return rows.where(F.size("row") >= ROW_WIDTH).select(*keep, *decoded)


def latest_team_game(team_games: DataFrame, keys: tuple[str, ...] = ("game_id", "team_id")) -> DataFrame:
    """One row per game and team: the last listed copy wins.

    Listing order is page ``fetched_at`` then ``row_pos``.  ``max_by`` is a
    partial aggregate, so repeated copies are combined before the shuffle and
    a heavily repeated key does not land whole on one task.
    """
    values = [c for c in team_games.columns if c not in keys]
    order = F.struct("fetched_at", "row_pos")
    latest = (
        team_games.where(F.col("game_id").isNotNull() & F.col("team_id").isNotNull())
        .groupBy(*keys)
        .agg(F.max_by(F.struct(*values), order).alias("_latest"))
    )
    return latest.select(*keys, "_latest.*")


def team_game_outcomes(latest: DataFrame) -> DataFrame:
    """Home side and home result of each listed team-game.

    ``is_home_team`` is 1 when the matchup holds the literal ``vs.``.
    ``is_home_win`` is 1 for a home ``W`` or an away ``L``; a null result
    counts as a home loss.  Rows without a matchup are left out.
    """
    home = F.col("matchup").contains("vs.")
    wl = F.col("wl")
    home_win = F.when(home, wl.eqNullSafe("W")).otherwise(wl.eqNullSafe("L"))
    return (
        latest.where(F.col("matchup").isNotNull())
        .withColumn("is_home_team", home.cast("int"))
        .withColumn("is_home_win", home_win.cast("int"))
    )
