"""Score text, score margin and the season code of a game id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A score is an optional sign and digits once surrounding blanks are removed.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"


def parse_score(text: Column) -> Column:
    """Score text as an integer; empty, ``104.0``, ``1_0`` or letters give null."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_WHOLE_NUMBER), trimmed.try_cast("int"))


def margin(home: Column, away: Column) -> Column:
    """Home minus away, null when either side is null."""
    return F.try_subtract(home, away)


def season_code(game_id: Column) -> Column:
    """Characters 4 and 5 of the game id: ``0022200401`` gives ``22``."""
    return F.substring(game_id, 4, 2)
