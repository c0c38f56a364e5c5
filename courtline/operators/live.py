"""Live feed: snapshots to normalised live events and the per-game
high-water mark that keeps only new actions.

The same column expressions serve the batch jobs and the streaming job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import classify_live_event, clock_seconds, margin, parse_score, season_code
from courtline.operators.plays import filter_clutch_plays, filter_valid_plays, infer_possession
from courtline.schemas import LIVE_EVENT_COLUMNS
from courtline.sources.places import one_of_copies, with_number

TOPIC_SUFFIX = "-pbp-live"

# Output name of each live action field.
LIVE_FIELDS = {
    "actionNumber": "action_number", "clock": "clock", "period": "period", "teamId": "team_id",
    "possession": "possession", "actionType": "action_type", "shotResult": "shot_result",
    "subType": "sub_type", "personId": "person_id", "pointsTotal": "points_total",
    "scoreHome": "score_home", "scoreAway": "score_away", "playerName": "player_name",
}

# Polls per block of the two-level running maximum over a game's polls.
POLL_BLOCK = 1024


def game_teams(box_scores: DataFrame) -> DataFrame:
    """Home and away team of each game from its latest complete box score.

    Box scores missing either team id are not usable.  ``max_by`` combines
    repeated fetches per partition before the shuffle.
    """
    home, away = F.col("game.homeTeam.teamId"), F.col("game.awayTeam.teamId")
    latest = (
        box_scores.where(home.isNotNull() & away.isNotNull())
        .groupBy("game_id")
        .agg(F.max_by(F.struct(home.alias("home_team_id"), away.alias("away_team_id")), "fetched_at").alias("t"))
    )
    return latest.select("game_id", "t.home_team_id", "t.away_team_id")


def non_empty_polls(snapshots: DataFrame) -> DataFrame:
    """Polls with actions; only the actions' numbers are read to tell."""
    return snapshots.where(F.coalesce(F.size("game.actions.actionNumber"), F.lit(0)) > 0)


def distinct_polls(snapshots: DataFrame) -> DataFrame:
    """One row per non-empty poll; a poll landed twice counts once.

    Copies are found by key and place.  The action lists, which repeat a
    game's whole past in every poll, are neither sorted nor shuffled.
    """
    return one_of_copies(non_empty_polls(snapshots), ["game_id", "poll_seq"]).select("game_id", "poll_seq", "game")


def explode_live_actions(polls: DataFrame) -> DataFrame:
    """One row per action of each poll, with its 0-based list position."""
    exploded = polls.select("game_id", "poll_seq", F.posexplode("game.actions").alias("action_pos", "a"))
    return exploded.select("game_id", "poll_seq", "action_pos",
                           *[F.col(f"a.{src}").alias(dst) for src, dst in LIVE_FIELDS.items()])


def scan_live_actions(snapshots: DataFrame) -> DataFrame:
    return explode_live_actions(distinct_polls(snapshots))


def attach_home_team(actions: DataFrame, teams: DataFrame) -> DataFrame:
    """Each action with its game's home team; games without one are dropped.

    The teams, one short row per game, are broadcast: a game's polls hold
    thousands of actions.
    """
    return actions.join(F.broadcast(teams.select("game_id", "home_team_id")), "game_id", "inner")


def live_event_team(team_id: Column, home_team_id: Column) -> Column:
    return F.coalesce(team_id == home_team_id, F.lit(False)).cast("int")


def live_possession_team(team_id: Column, home_team_id: Column, possession: Column) -> Column:
    """1 only when the acting team is home and has the ball; so every away
    action has 0, as the live feed defines it."""
    return F.coalesce((team_id == home_team_id) & (home_team_id == possession), F.lit(False)).cast("int")


def live_score_margin(score_home: Column, score_away: Column) -> Column:
    """Home minus away, 0 when either score is missing or zero."""
    both = score_home.isNotNull() & score_away.isNotNull() & (score_home != 0) & (score_away != 0)
    return F.when(both, F.try_subtract(score_home, score_away)).otherwise(F.lit(0))


def normalize_live_actions(actions: DataFrame, keep=("poll_seq", "action_pos")) -> DataFrame:
    """Raw live actions with ``home_team_id`` to the 16-column live event."""
    home = parse_score(F.col("score_home"))
    away = parse_score(F.col("score_away"))
    cols = {
        "game_id": F.col("game_id"),
        "season": season_code(F.col("game_id")),
        "action_number": F.col("action_number"),
        "pc_time": clock_seconds(F.col("clock")),
        "period": F.col("period"),
        "team_id": F.col("team_id"),
        "event_team": live_event_team(F.col("team_id"), F.col("home_team_id")),
        "possession_team": live_possession_team(F.col("team_id"), F.col("home_team_id"), F.col("possession")),
        "event_msg_type": classify_live_event(F.col("action_type"), F.col("shot_result")),
        "event_msg_action_type": F.col("sub_type"),
        "person_id": F.col("person_id"),
        "points_total": F.col("points_total"),
        "score_home": home,
        "score_away": away,
        "score_margin": live_score_margin(home, away),
        "player_name": F.col("player_name"),
    }
    kept = [k for k in keep if k in actions.columns]
    return actions.select(*kept, *[cols[c].alias(c) for c in LIVE_EVENT_COLUMNS])


def live_clutch_plays(actions: DataFrame) -> DataFrame:
    """Kept live actions with ``home_team_id`` as clutch plays in the archive's terms.

    They carry what the win model reads.  Types that the archive has no event
    class for, such as timeouts, are left out, but count as the action before
    a rebound.  Without either score there is no margin, so no clutch play.
    """
    kind = F.lower("action_type")
    same_word = [t.lower() for t in ("Rebound", "Foul", "Turnover", "Steal", "Block", "Violation")]
    event = F.when(kind.isin("2pt", "3pt"), classify_live_event(F.col("action_type"), F.col("shot_result"))) \
        .when(kind == "freethrow", F.lit("Free Throw")).when(kind.isin(same_word), F.initcap(kind))
    home, away = parse_score(F.col("score_home")), parse_score(F.col("score_away"))
    before = Window.partitionBy("game_id").orderBy("action_number")
    plays = actions.select(
        "game_id", "action_number", "period", "team_id", F.col("person_id").alias("player_id"), clock_seconds(F.col("clock")).alias("pc_time"),
        event.alias("event_msg_type"), F.col("sub_type").alias("event_msg_action_type"), live_event_team(F.col("team_id"), F.col("home_team_id")).alias("event_team"),
        home.alias("home_score"), away.alias("away_score"), margin(home, away).alias("score_margin"),
        F.lag("team_id").over(before).alias("prev_team_id"), F.lag(F.lit(1), 1, 0).over(before).alias("has_prev"))
    return infer_possession(filter_clutch_plays(filter_valid_plays(plays)))


def poll_maxima(snapshots: DataFrame) -> DataFrame:
    """Largest action number of each distinct non-empty poll.

    Reads only ``game.actions.actionNumber`` (a single Parquet leaf) and
    never explodes: ``array_max`` works on the list, and copies of a poll
    collapse in a fixed-width partial aggregate.
    """
    numbers = F.col("game.actions.actionNumber")
    return (
        snapshots.where(F.coalesce(F.size(numbers), F.lit(0)) > 0)
        .select("game_id", "poll_seq", F.array_max(numbers).alias("poll_max"))
        .groupBy("game_id", "poll_seq").agg(F.max("poll_max").alias("poll_max"))
    )


def prior_poll_maxima(maxima: DataFrame, block: int = POLL_BLOCK) -> DataFrame:
    """Per poll, the largest action number of every earlier poll of its game.

    Two levels keep any one game's polls from landing on one task: a
    running maximum over polls within blocks of ``block`` polls, and one
    over the per-block maxima of the game.  The block number is never null,
    so both branches read the same input plan.
    """
    polls = maxima.withColumn(
        "block", F.coalesce(F.floor(F.col("poll_seq") / F.lit(block)), F.lit(0).cast("bigint")))
    earlier = Window.unboundedPreceding, -1
    in_block = Window.partitionBy("game_id", "block").orderBy("poll_seq").rowsBetween(*earlier)
    polls = polls.withColumn("in_block_prior", F.max("poll_max").over(in_block))
    blocks = polls.groupBy("game_id", "block").agg(F.max("poll_max").alias("block_max"))
    by_block = Window.partitionBy("game_id").orderBy("block").rowsBetween(*earlier)
    blocks = blocks.withColumn("block_prior", F.max("block_max").over(by_block)).drop("block_max")
    return polls.join(blocks, ["game_id", "block"]).select(
        "game_id", "poll_seq", F.greatest("in_block_prior", "block_prior").alias("prior_polls_max"))


def contributing_polls(snapshots: DataFrame, maxima: DataFrame, prior: DataFrame) -> DataFrame:
    """Only polls that show a number above all earlier ones, and in them only
    such actions.  The places of the others in the list stay, but are null."""
    before = F.col("prior_polls_max")
    polls = maxima.join(prior, ["game_id", "poll_seq"]).where(before.isNull() | (F.col("poll_max") > before))
    # The lowest number that is new; a larger poll maximum exists, so adding 1 can't overflow.
    lowest = polls.select("game_id", "poll_seq", F.coalesce(before + 1, F.lit(-2**31)).cast("int").alias("lowest_new"))
    new = F.transform("game.actions", lambda a: F.when(a["actionNumber"] >= F.col("lowest_new"), a))
    return with_number(snapshots, lowest, ["game_id", "poll_seq"], "lowest_new") \
        .withColumn("game", F.struct(new.alias("actions"))).drop("lowest_new")


def keep_new_actions(actions: DataFrame, prior: DataFrame) -> DataFrame:
    """Actions whose number exceeds every number before them in their game.

    ``prior`` holds each poll's maximum over earlier polls; the maximum
    over earlier actions of the same poll is a window per poll.
    The first row of a game (no earlier number) is always kept; actions
    without a number are dropped.
    """
    rows = actions.where(F.col("action_number").isNotNull())
    earlier = Window.partitionBy("game_id", "poll_seq").orderBy("action_pos") \
        .rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("in_poll_prior", F.max("action_number").over(earlier))
    rows = rows.join(prior, ["game_id", "poll_seq"], "left")
    before = F.greatest("in_poll_prior", "prior_polls_max")
    return rows.where(before.isNull() | (F.col("action_number") > before)) \
        .drop("in_poll_prior", "prior_polls_max")


def new_live_actions(snapshots: DataFrame, block: int = POLL_BLOCK) -> DataFrame:
    """Per-game high-water mark over polls, as a batch job over snapshots.

    An action is kept when it is its game's first numbered action or its
    number exceeds every number of all earlier rows in ``(poll_seq,
    action_pos)`` order; repeats, corrections and late lower numbers are
    dropped.  No window spans a whole game's rows: see
    :func:`prior_poll_maxima` and :func:`keep_new_actions`.
    """
    maxima = poll_maxima(snapshots)
    prior = prior_poll_maxima(maxima, block)
    return keep_new_actions(scan_live_actions(contributing_polls(snapshots, maxima, prior)), prior)


def lost_live_actions(polls: DataFrame, kept: DataFrame) -> DataFrame:
    """Action numbers seen in some poll but never kept, with first poll and
    number of polls holding them.

    ``polls`` has each poll once.  A number counts once in a poll, so plain
    counts, added up before the shuffle, give the number of polls.
    """
    numbers = polls.select("game_id", "poll_seq", F.explode(F.array_distinct("game.actions.actionNumber")).alias("action_number"))
    seen = numbers.where(F.col("action_number").isNotNull()).groupBy("game_id", "action_number").agg(
        F.min("poll_seq").alias("first_poll_seq"),
        F.count(F.lit(1)).alias("polls_seen"),
    )
    return seen.join(kept.select("game_id", "action_number"), ["game_id", "action_number"], "left_anti")


def live_scoreboard(events: DataFrame) -> DataFrame:
    """Latest state of each game: its highest emitted event, and the count."""
    state = F.struct("period", "pc_time", "score_home", "score_away", "score_margin")
    board = events.groupBy("game_id").agg(
        F.max("action_number").alias("action_number"),
        F.max_by(state, "action_number").alias("s"),
        F.count(F.lit(1)).alias("events"),
    )
    return board.select("game_id", "action_number", "s.*", "events")


def event_envelope(events: DataFrame, keep=("game_id", "action_number")) -> DataFrame:
    """Message of each event: topic per game, key the game id, JSON value.

    The value holds all 16 event fields, nulls written as null.
    """
    value = F.to_json(F.struct(*[F.col(c) for c in LIVE_EVENT_COLUMNS]), {"ignoreNullFields": "false"})
    return events.select(
        *[k for k in keep if k in events.columns and k not in LIVE_EVENT_COLUMNS],
        F.concat(F.col("game_id"), F.lit(TOPIC_SUFFIX)).alias("topic"),
        F.col("game_id").alias("key"),
        value.alias("value"),
        *[k for k in keep if k in LIVE_EVENT_COLUMNS],
    )
