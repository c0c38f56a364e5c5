"""Column expressions shared by the batch and streaming jobs.

Every helper takes and returns a ``Column`` so the logic stays inside
Spark's generated code; none of them is a Python UDF.
"""

from courtline.functions.clock import clock_seconds
from courtline.functions.events import (
    ARCHIVE_EVENT_TYPES, classify_event, classify_live_event, is_assist, is_block,
    is_steal, relabel_untyped,
)
from courtline.functions.scores import margin, parse_score, season_code

__all__ = [
    "ARCHIVE_EVENT_TYPES", "classify_event", "classify_live_event", "clock_seconds",
    "is_assist", "is_block", "is_steal", "margin", "parse_score", "relabel_untyped",
    "season_code",
]
