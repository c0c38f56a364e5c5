"""Event classes of archived and live actions, and description tags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The event classes an archived action type may carry; matching is exact.
ARCHIVE_EVENT_TYPES = [
    "Invalid", "Assist", "Block", "Made Shot", "Missed Shot", "Foul", "Free Throw",
    "Made Free Throw", "Missed Free Throw", "Rebound", "Steal", "Turnover", "Violation",
]
INVALID = "Invalid"


def classify_event(action_type: Column) -> Column:
    """The action type when it is exactly an event class, else ``Invalid``."""
    return F.when(action_type.isin(ARCHIVE_EVENT_TYPES), action_type).otherwise(F.lit(INVALID))


def classify_live_event(action_type: Column, shot_result: Column) -> Column:
    """Event class of a live action from its lower-cased type and shot result.

    Shots and free throws are made only when the result is exactly ``Made``;
    steals count as turnovers; other types give null.
    """
    kind = F.lower(action_type)
    made = shot_result == F.lit("Made")
    return (
        F.when(kind.isin("2pt", "3pt"), F.when(made, "Made Shot").otherwise("Missed Shot"))
        .when(kind == "freethrow", F.when(made, "Made Free Throw").otherwise("Missed Free Throw"))
        .when(kind == "rebound", F.lit("Rebound"))
        .when(kind.isin("steal", "turnover"), F.lit("Turnover"))
    )


def _has(description: Column, tag: str) -> Column:
    return F.coalesce(description.contains(tag), F.lit(False))


def _is(event_type: Column, value: str) -> Column:
    return F.coalesce(event_type == value, F.lit(False))


def is_assist(event_type: Column, description: Column) -> Column:
    return _is(event_type, "Made Shot") & _has(description, "AST")


def is_block(event_type: Column, description: Column) -> Column:
    return _is(event_type, INVALID) & _has(description, "BLK")


def is_steal(event_type: Column, description: Column) -> Column:
    return _is(event_type, INVALID) & _has(description, "STL") & ~_has(description, "BLK")


def relabel_untyped(event_type: Column, description: Column) -> Column:
    """Block or Steal for untyped actions tagged so; block wins over steal."""
    return (
        F.when(is_block(event_type, description), F.lit("Block"))
        .when(is_steal(event_type, description), F.lit("Steal"))
        .otherwise(event_type)
    )
