"""Who was on court: stays of players from their substitutions, and the plays
that fall into them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.functions import parse_score
from courtline.operators.plays import feed_order

# The action fields that stints need.
STINT_FIELDS = ("period", "teamId", "personId", "actionType", "subType", "scoreHome", "scoreAway")


def player_stints(actions: DataFrame) -> DataFrame:
    """Unbroken stays of each player on court, with the points both sides made.

    Line-ups change unrecorded between periods, so each period stands alone.
    A player with any action in it starts the period on court unless their
    first substitution there is an In.  In while on court and Out while off
    change nothing.  A stay lasts from its In, or the period's first action,
    to its Out, or the period's last action; points are the score at its end
    less the one before its start.  Team and game actions have no player.

    All windows run on the games' own partitioning, which the scan left.
    """
    upto = feed_order().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ("home", "away")
    rows = actions
    for side in sides:
        rows = rows.withColumn(side, F.coalesce(F.last(parse_score(F.col(f"score_{side}")), ignorenulls=True).over(upto), F.lit(0)))
    for side in sides:
        rows = rows.withColumn(f"{side}_before", F.lag(side, 1, 0).over(feed_order()))
    here = F.struct("action_pos", *sides, *(f"{side}_before" for side in sides)).alias("at")
    period = Window.partitionBy("game_id", "period")
    move = F.when(F.lower("action_type") == "substitution", F.lower("sub_type"))
    rows = rows.select("game_id", "period", "team_id", F.col("person_id").alias("player_id"), here,
                       F.when(move.isin("in", "out"), move == "in").alias("enters")) \
        .withColumn("first", F.min("at").over(period)).withColumn("last", F.max("at").over(period))
    players = rows.where("team_id <> 0 and player_id <> 0").groupBy("game_id", "period", "team_id", "player_id").agg(
        F.first("first").alias("first"), F.first("last").alias("last"),
        F.sort_array(F.collect_list(F.when(F.col("enters").isNotNull(), F.struct("at", "enters")))).alias("moves"))
    # Only moves that change something, from the start of a stay to its end and so on.
    moves = F.filter("moves", lambda m, i: (i == 0) | (m["enters"] != F.get("moves", i - 1)["enters"]))
    players = players.withColumn("turns", F.transform(moves, lambda m: m["at"]))
    starts_on = F.coalesce(~F.get("moves", F.lit(0))["enters"], F.lit(True))
    players = players.withColumn("turns", F.when(starts_on, F.concat(F.array("first"), "turns")).otherwise(F.col("turns")))
    players = players.withColumn("turns", F.when(F.size("turns") % 2 == 1, F.concat("turns", F.array("last"))).otherwise(F.col("turns")))
    stays = players.select("game_id", "period", "team_id", "player_id",
                           F.explode(F.filter(F.transform("turns", lambda t, i: F.when(i % 2 == 0, F.struct(t.alias("start"), F.get("turns", i + 1).alias("end")))), lambda s: s.isNotNull())).alias("s"))
    points = [(F.col(f"s.end.{side}") - F.col(f"s.start.{side}_before")).alias(f"{side}_points") for side in sides]
    return stays.select("game_id", "period", "team_id", "player_id", F.col("s.start.action_pos").alias("start_pos"),
                        F.col("s.end.action_pos").alias("end_pos"), *points)


def players_on_court(plays: DataFrame, stints: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each play with ``on_court``: its players, as ``player_id`` and ``sign``.

    The sign is 1 for the home team's players and -1 for the away team's;
    players of other teams don't count.  Plays and stints meet by game and
    period, which hold some dozen stays, before positions are compared.
    """
    sign = F.when(F.col("is_home_team") == 1, 1).otherwise(-1).alias("sign")
    stays = stints.join(outcomes.select("game_id", "team_id", sign), ["game_id", "team_id"]) \
        .select("game_id", "period", "start_pos", "end_pos", F.struct("player_id", "sign").alias("who"))
    found = plays.select("game_id", "period", "action_pos").join(stays, ["game_id", "period"]) \
        .where("action_pos between start_pos and end_pos") \
        .groupBy("game_id", "action_pos").agg(F.sort_array(F.collect_set("who")).alias("on_court"))
    return plays.join(found, ["game_id", "action_pos"], "left").withColumn("on_court", F.coalesce("on_court", F.array().cast(found.schema["on_court"].dataType)))
