"""Game clock text to whole seconds left in the period."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 style duration as sent by the feed: PT{minutes}M{seconds}S, where
# the seconds may carry a fraction.
_ISO_CLOCK = r"^PT([0-9]+)M([0-9]+(\.[0-9]*)?)S\z"
# Scoreboard style: {minutes}:{seconds}, both whole numbers.
_COLON_CLOCK = r"^([0-9]+):([0-9]+)\z"


def _seconds(minutes: Column, seconds: Column) -> Column:
    total = F.try_add(F.try_multiply(minutes.try_cast("bigint"), F.lit(60)), seconds)
    return total.try_cast("int")


def clock_seconds(clock: Column) -> Column:
    """Seconds left: ``PT05M01.90S`` gives 301 and ``4:07`` gives 247.

    The fraction of a second is dropped (floor).  Any other text, such as
    ``PT30S``, ``4:07.5`` or ``1:02:03``, and null give null.
    """
    iso_min = F.regexp_extract(clock, _ISO_CLOCK, 1)
    iso_sec = F.floor(F.regexp_extract(clock, _ISO_CLOCK, 2).try_cast("double"))
    col_min = F.regexp_extract(clock, _COLON_CLOCK, 1)
    col_sec = F.regexp_extract(clock, _COLON_CLOCK, 2).try_cast("bigint")
    return (
        F.when(clock.rlike(_ISO_CLOCK), _seconds(iso_min, iso_sec))
        .when(clock.rlike(_COLON_CLOCK), _seconds(col_min, col_sec))
    )
