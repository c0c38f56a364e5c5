"""Archived play-by-play: documents to the clutch-play table.

The order of steps matters and follows the feed's own logic: the period
range is applied first, scores are carried forward and the previous action
is found over every remaining action of the game, and only then are plays
filtered and joined to their team.  Probability changes later run over the
kept plays only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import classify_event, clock_seconds, margin, parse_score, season_code
from courtline.functions.events import relabel_untyped, is_assist, is_block, is_steal
from courtline.schemas import CLUTCH_COLUMNS
from courtline.sources.places import one_of_copies

# Output name of each archived action field.
ACTION_FIELDS = {
    "actionNumber": "action_number",
    "period": "period_text",
    "clock": "clock",
    "teamId": "team_id",
    "personId": "person_id",
    "playerName": "player_name",
    "actionType": "action_type",
    "subType": "sub_type",
    "description": "description",
    "scoreHome": "score_home",
    "scoreAway": "score_away",
    "pointsTotal": "points_total",
}
# The fields the clutch table needs; the long free-text description is not one.
CLUTCH_FIELDS = tuple(f for f in ACTION_FIELDS if f != "description")

MIN_PERIOD = 4
MAX_PERIOD = 10


def latest_documents(docs: DataFrame, fields=tuple(ACTION_FIELDS)) -> DataFrame:
    """Per game, the action list of the latest usable document.

    A document is usable when both ``game`` and ``game.gameId`` are present.
    Only the named action fields are read: each is taken as its own array,
    which Parquet reads as a separate leaf column, and the arrays are zipped
    back into one action list.  Older documents are left out by their place,
    so whole documents are neither sorted nor shuffled.
    """
    actions = F.arrays_zip(*[F.col(f"game.actions.{f}").alias(f) for f in fields])
    usable = docs.where(F.col("game.gameId").isNotNull()).select("game_id", "fetched_at", actions.alias("actions"))
    return one_of_copies(usable, ["game_id"], newest="fetched_at")


def explode_actions(latest: DataFrame, min_period: int = MIN_PERIOD,
                    max_period: int = MAX_PERIOD) -> DataFrame:
    """One row per action in feed order, inside the period range.

    ``action_pos`` counts over the whole list.  The period text is read as a
    whole number (optional sign and digits once blanks are trimmed); actions whose period is missing or not a number are left
    out, as are those outside the range.
    """
    fields = latest.schema["actions"].dataType.elementType.fieldNames()
    exploded = latest.select("game_id", F.posexplode("actions").alias("action_pos", "a"))
    cols = [F.col(f"a.{f}").alias(ACTION_FIELDS[f]) for f in fields if f != "period"]
    period = parse_score(F.col("a.period"))
    return (
        exploded.select("game_id", "action_pos", period.alias("period"), *cols)
        .where(F.col("period").between(min_period, max_period))
    )


def scan_game_actions(docs: DataFrame, min_period: int = MIN_PERIOD, max_period: int = MAX_PERIOD,
                      fields=tuple(ACTION_FIELDS), by_game: bool = False) -> DataFrame:
    """Archived actions of every game's latest document, periods in range.

    Actions stay where their document is read; per-game windows then shuffle
    only those in range.  ``by_game`` deals out whole documents by game first,
    which is less to shuffle if such windows need the actions of all periods.
    """
    latest = latest_documents(docs, fields)
    return explode_actions(latest.repartition("game_id") if by_game else latest, min_period, max_period)


def listed_documents(docs: DataFrame, listed_games: DataFrame) -> DataFrame:
    """Only the documents of listed games, before their action lists are
    de-duplicated and shuffled."""
    return docs.join(listed_games.select("game_id").distinct(), "game_id", "left_semi")


def season_actions(actions: DataFrame, listed_games: DataFrame) -> DataFrame:
    """Only the actions of games listed for the season (a left semi join)."""
    return actions.join(listed_games.select("game_id").distinct(), "game_id", "left_semi")


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Raw actions to typed plays: seconds left, season, integer scores, class."""
    away = parse_score(F.col("score_away"))
    home = parse_score(F.col("score_home"))
    extra = [c for c in ("description",) if c in actions.columns]
    return actions.select(
        "game_id", "action_pos",
        season_code(F.col("game_id")).alias("season"),
        "team_id",
        F.col("person_id").alias("player_id"),
        "player_name",
        F.coalesce(F.col("period"), F.lit(0)).alias("period"),
        clock_seconds(F.col("clock")).alias("pc_time"),
        F.col("action_number").alias("event_num"),
        classify_event(F.col("action_type")).alias("event_msg_type"),
        F.col("sub_type").alias("event_msg_action_type"),
        away.alias("away_score"),
        home.alias("home_score"),
        parse_score(F.col("points_total")).alias("total_score"),
        margin(home, away).alias("score_margin"),
        *extra,
    )


def feed_order() -> Window:
    return Window.partitionBy("game_id").orderBy("action_pos")


def fill_scores(plays: DataFrame) -> DataFrame:
    """Carry each score forward in feed order, then recompute the margin.

    Each of the three scores becomes the latest non-null value at or before
    the row; leading nulls stay null.
    """
    upto = feed_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = plays
    for c in ("away_score", "home_score", "total_score"):
        filled = filled.withColumn(c, F.last(c, ignorenulls=True).over(upto))
    return filled.withColumn("score_margin", margin(F.col("home_score"), F.col("away_score")))


def previous_team(actions: DataFrame) -> DataFrame:
    """Team of the preceding raw action in feed order, whatever it was.

    ``has_prev`` tells a game's first action (0) from a preceding action
    without a team (1 with a null ``prev_team_id``).
    """
    w = feed_order()
    return (
        actions.withColumn("prev_team_id", F.lag("team_id").over(w))
        .withColumn("has_prev", F.lag(F.lit(1), 1, 0).over(w))
    )


def filter_valid_plays(plays: DataFrame) -> DataFrame:
    """Plays with a player, team, period, clock, margin and a real class."""
    required = ["player_id", "team_id", "period", "pc_time", "score_margin"]
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return plays.where(cond & F.col("event_msg_type").isNotNull() & (F.col("event_msg_type") != "Invalid"))


def filter_clutch_plays(plays: DataFrame, min_period: int = 4, max_seconds: int = 300,
                        max_margin: int = 5) -> DataFrame:
    """Late, close plays: period, seconds left and margin bounds, inclusive."""
    return plays.where(
        (F.col("period") >= min_period)
        & (F.col("pc_time") <= max_seconds)
        & F.col("score_margin").between(-max_margin, max_margin)
    )


def attach_team_context(plays: DataFrame, outcomes: DataFrame, carry=()) -> DataFrame:
    """Side and home result of each play's team; unlisted teams are dropped.

    An inner join on game and team.  ``carry`` names further outcome
    columns to keep, such as the season label when the outcomes of several
    seasons are joined at once (a game listed in two seasons then yields a
    row for each).  The outcome table has two rows per game and season, so
    AQE broadcasts it when its measured size allows and keeps a sort-merge
    join otherwise.
    """
    context = outcomes.select(
        "game_id", "team_id", *carry,
        F.col("is_home_team").alias("event_team"),
        F.col("is_home_win").alias("home_win"),
    )
    return plays.join(context, ["game_id", "team_id"], "inner")


# Rule table for the side in possession.  "own" is the acting team's side.
OWN_BALL_EVENTS = ["Assist", "Made Shot", "Missed Shot", "Free Throw", "Turnover"]
DEFENSIVE_EVENTS = ["Block", "Steal"]
# Fouls committed by the team with the ball: exact subtypes, then fragments.
OFFENSIVE_FOUL_SUBTYPES = ["Away From Play", "Double Personal", "Loose Ball", "Transition Take"]
OFFENSIVE_FOUL_FRAGMENTS = ["Flagrant", "Offense", "Offensive", "Technical"]
# Fouls committed by the defending team: exact subtypes, then fragments.
DEFENSIVE_FOUL_SUBTYPES = ["Clear Path", "Personal", "Personal Take", "Shooting"]
DEFENSIVE_FOUL_FRAGMENTS = ["Defense", "Defensive"]


def _matches(sub: Column, exact, fragments) -> Column:
    cond = sub.isin(exact)
    for frag in fragments:
        cond = cond | sub.contains(frag)
    return cond


def possession_rules(event_type: Column, sub_type: Column, event_team: Column,
                     team_id: Column, prev_team_id: Column, has_prev: Column) -> list:
    """The possession rule table in order: ``(rule name, condition, side)``.

    A null subtype acts as empty text.  A rebound takes the acting side when
    the previous raw action is by the same team, the other side when that
    action is by another team or none, and null for a game's first action.
    """
    sub = F.coalesce(sub_type, F.lit(""))
    own = event_team
    other = F.lit(1) - event_team
    foul, rebound, violation = event_type == "Foul", event_type == "Rebound", event_type == "Violation"
    return [
        ("own-ball event", event_type.isin(OWN_BALL_EVENTS), own),
        ("defensive event", event_type.isin(DEFENSIVE_EVENTS), other),
        ("offensive foul", foul & _matches(sub, OFFENSIVE_FOUL_SUBTYPES, OFFENSIVE_FOUL_FRAGMENTS), own),
        ("defensive foul", foul & _matches(sub, DEFENSIVE_FOUL_SUBTYPES, DEFENSIVE_FOUL_FRAGMENTS), other),
        ("rebound, first action", rebound & (has_prev == 0), F.lit(None).cast("int")),
        ("rebound, same team", rebound & prev_team_id.eqNullSafe(team_id), own),
        ("rebound, other team", rebound, other),
        ("defensive violation", violation & sub.contains("Defensive"), other),
        ("violation", violation, own),
    ]


# Name of the rule outcome when no rule of the table applies.
NO_RULE = "no rule"


def _first_match(rules, pick, otherwise=None) -> Column:
    out = F.when(rules[0][1], pick(rules[0]))
    for rule in rules[1:]:
        out = out.when(rule[1], pick(rule))
    return out if otherwise is None else out.otherwise(otherwise)


def possession_side(event_type: Column, sub_type: Column, event_team: Column,
                    team_id: Column, prev_team_id: Column, has_prev: Column) -> Column:
    """Side in possession (1 home, 0 away) by the rule table; first match wins."""
    rules = possession_rules(event_type, sub_type, event_team, team_id, prev_team_id, has_prev)
    return _first_match(rules, lambda rule: rule[2])


def possession_rule(event_type: Column, sub_type: Column, event_team: Column,
                    team_id: Column, prev_team_id: Column, has_prev: Column) -> Column:
    """Name of the rule that decides the side in possession, or ``NO_RULE``."""
    rules = possession_rules(event_type, sub_type, event_team, team_id, prev_team_id, has_prev)
    return _first_match(rules, lambda rule: F.lit(rule[0]), F.lit(NO_RULE))


def infer_possession(plays: DataFrame) -> DataFrame:
    """Adds ``possession_team``: null where no rule applies."""
    side = possession_side(
        F.col("event_msg_type"), F.col("event_msg_action_type"), F.col("event_team"),
        F.col("team_id"), F.col("prev_team_id"), F.col("has_prev"),
    )
    return plays.withColumn("possession_team", side.cast("int"))


def possession_rule_of_plays(plays: DataFrame) -> DataFrame:
    """Adds ``possession_rule``: the rule that decided ``possession_team``."""
    rule = possession_rule(
        F.col("event_msg_type"), F.col("event_msg_action_type"), F.col("event_team"),
        F.col("team_id"), F.col("prev_team_id"), F.col("has_prev"),
    )
    return plays.withColumn("possession_rule", rule)


def clutch_plays(actions: DataFrame, outcomes: DataFrame, *, min_period: int = 4,
                 max_seconds: int = 300, max_margin: int = 5, carry=(),
                 with_rule: bool = False, extra=()) -> DataFrame:
    """Exploded actions (periods in range) to the clutch table.

    ``carry`` names outcome columns kept in front, for example
    ``season_label`` when several seasons are built in one run;
    ``with_rule`` appends the deciding possession rule of each play, and
    ``extra`` names action columns to append, such as the description.
    """
    plays = previous_team(fill_scores(normalize_actions(actions)))
    plays = filter_clutch_plays(filter_valid_plays(plays), min_period, max_seconds, max_margin)
    plays = infer_possession(attach_team_context(plays, outcomes, carry))
    if with_rule:
        return possession_rule_of_plays(plays).select(*carry, *CLUTCH_COLUMNS, *extra, "possession_rule")
    return plays.select(*carry, *CLUTCH_COLUMNS, *extra)


def game_order(partition: bool = True, keys=()) -> Window:
    """Game time order: period up, seconds left down, event number up.

    ``keys`` adds partition columns in front of ``game_id``, for tables
    that hold one game several times (once per model, for example).
    """
    w = Window.partitionBy(*keys, "game_id") if partition else Window
    return w.orderBy("period", F.desc("pc_time"), "event_num", "action_pos")


def game_timeline(plays: DataFrame) -> DataFrame:
    """Plays with ``seq``, their 1-based position in game order."""
    return plays.withColumn("seq", F.row_number().over(game_order())).orderBy("game_id", "seq")


def tag_descriptions(plays: DataFrame, relabel: bool = False) -> DataFrame:
    """Assist, block and steal flags from the description tags.

    ``relabelled_type`` is Block or Steal for untyped actions so tagged.
    With ``relabel`` the class itself is replaced; by default it is kept.
    """
    t, d = F.col("event_msg_type"), F.col("description")
    tagged = plays.select(
        "*",
        is_assist(t, d).cast("int").alias("is_assist"),
        is_block(t, d).cast("int").alias("is_block"),
        is_steal(t, d).cast("int").alias("is_steal"),
        relabel_untyped(t, d).alias("relabelled_type"),
    )
    if relabel:
        tagged = tagged.withColumn("event_msg_type", F.col("relabelled_type"))
    return tagged
