"""Explicit schemas of the landed feed tables.

Every source is read with one of these, so a missing field is null and an
unknown one is ignored, and no job depends on schema inference.
"""

from pyspark.sql.types import (
    ArrayType, IntegerType, LongType, StringType, StructField, StructType,
    TimestampType,
)


def _fields(*pairs):
    return [StructField(name, dtype, True) for name, dtype in pairs]


# One page of a season's team-game listing; each inner array of
# resultSets[0].rowSet is one team in one game, 28 positional text values.
SEASON_PAGES = StructType(_fields(
    ("season_label", StringType()),
    ("season_type", StringType()),
    ("fetched_at", TimestampType()),
    ("resultSets", ArrayType(StructType(_fields(
        ("rowSet", ArrayType(ArrayType(StringType()))),
    )))),
))

ARCHIVE_ACTION = StructType(_fields(
    ("actionNumber", IntegerType()),
    ("period", StringType()),
    ("clock", StringType()),
    ("teamId", LongType()),
    ("personId", LongType()),
    ("playerName", StringType()),
    ("actionType", StringType()),
    ("subType", StringType()),
    ("description", StringType()),
    ("scoreHome", StringType()),
    ("scoreAway", StringType()),
    ("pointsTotal", StringType()),
))

# One landed archive document of one game; actions are in feed order.
GAME_DOCUMENTS = StructType(_fields(
    ("game_id", StringType()),
    ("season_label", StringType()),
    ("fetched_at", TimestampType()),
    ("game", StructType(_fields(
        ("gameId", StringType()),
        ("actions", ArrayType(ARCHIVE_ACTION)),
    ))),
))

_BOX_TEAM = StructType(_fields(("teamId", LongType()), ("teamTricode", StringType())))

# One fetched box score; only the two team ids are used.
BOX_SCORES = StructType(_fields(
    ("game_id", StringType()),
    ("fetched_at", TimestampType()),
    ("game", StructType(_fields(("homeTeam", _BOX_TEAM), ("awayTeam", _BOX_TEAM)))),
))

LIVE_ACTION = StructType(_fields(
    ("actionNumber", IntegerType()),
    ("clock", StringType()),
    ("period", IntegerType()),
    ("teamId", LongType()),
    ("possession", LongType()),
    ("actionType", StringType()),
    ("shotResult", StringType()),
    ("subType", StringType()),
    ("personId", LongType()),
    ("pointsTotal", IntegerType()),
    ("scoreHome", StringType()),
    ("scoreAway", StringType()),
    ("playerName", StringType()),
))

# One poll of a live game feed: the full action list as shown at that poll.
LIVE_SNAPSHOTS = StructType(_fields(
    ("game_id", StringType()),
    ("poll_seq", LongType()),
    ("polled_at", TimestampType()),
    ("game", StructType(_fields(("actions", ArrayType(LIVE_ACTION)),))),
))

TOPIC_MESSAGES = StructType(_fields(
    ("topic", StringType()),
    ("offset", LongType()),
    ("published_at", TimestampType()),
    ("key", StringType()),
    ("value", StringType()),
))

# The 16-column live event, in message order.
LIVE_EVENT = StructType(_fields(
    ("game_id", StringType()),
    ("season", StringType()),
    ("action_number", IntegerType()),
    ("pc_time", IntegerType()),
    ("period", IntegerType()),
    ("team_id", LongType()),
    ("event_team", IntegerType()),
    ("possession_team", IntegerType()),
    ("event_msg_type", StringType()),
    ("event_msg_action_type", StringType()),
    ("person_id", LongType()),
    ("points_total", IntegerType()),
    ("score_home", IntegerType()),
    ("score_away", IntegerType()),
    ("score_margin", IntegerType()),
    ("player_name", StringType()),
))

LIVE_EVENT_COLUMNS = [f.name for f in LIVE_EVENT.fields]

# Positional values of one season listing row, with their types.
TEAM_GAME_COLUMNS = [
    ("season_id", "string"), ("team_id", "bigint"), ("team_abbreviation", "string"),
    ("team_name", "string"), ("game_id", "string"), ("game_date", "string"),
    ("matchup", "string"), ("wl", "string"), ("minutes", "int"), ("points", "int"),
    ("fgm", "int"), ("fga", "int"), ("fg_pct", "double"), ("fg3m", "int"),
    ("fg3a", "int"), ("fg3_pct", "double"), ("ftm", "int"), ("fta", "int"),
    ("ft_pct", "double"), ("oreb", "int"), ("dreb", "int"), ("reb", "int"),
    ("ast", "int"), ("stl", "int"), ("blk", "int"), ("tov", "int"), ("pf", "int"),
    ("plus_minus", "double"),
]

# The clutch-play table, the model's input.
CLUTCH_COLUMNS = [
    "game_id", "action_pos", "season", "event_team", "possession_team", "home_win",
    "team_id", "player_id", "player_name", "period", "pc_time", "event_num",
    "event_msg_type", "event_msg_action_type", "away_score", "home_score",
    "total_score", "score_margin",
]
