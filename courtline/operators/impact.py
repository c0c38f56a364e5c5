"""Clutch impact: win-probability changes, event and player ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.plays import game_order
from courtline.session import ensure_checkpoint_dir


def win_probability_changes(scored: DataFrame, keys=()) -> DataFrame:
    """Prior probability and change since the game's previous scored play.

    The prior is 0 on a game's first row in game order, so that play earns
    the whole probability; gaps from dropped plays and period breaks are
    spanned.  ``keys`` separates copies of a game scored by different
    models.
    """
    w = game_order(keys=keys)
    out = scored
    for side in ("home", "away"):
        p = f"{side}_win_probability"
        out = out.withColumn(f"prior_{p}", F.coalesce(F.lag(p).over(w), F.lit(0.0)))
        out = out.withColumn(f"delta_{p}", F.col(p) - F.col(f"prior_{p}"))
    return out


def _rating_cents(delta_col: str, side_col: str) -> F.Column:
    """Rating in integer hundredths: round-half-even of 100 * 100 * delta."""
    x = F.when(F.coalesce(F.col(side_col), F.lit(0)) == 1,
               F.coalesce(F.col("delta_home_win_probability"), F.lit(0.0))) \
        .otherwise(F.coalesce(F.col("delta_away_win_probability"), F.lit(0.0))) * F.lit(100.0)
    return F.rint(x * F.lit(100.0)).cast("bigint")


def event_impact(changes: DataFrame, side_col: str = "possession_team") -> DataFrame:
    """``clutch_impact_rtg``: the side's probability change, in points.

    ``side_col`` picks the credited side: the side in possession by
    default, or ``event_team`` for the acting side.  Nulls count as 0 and a
    missing player name becomes ``"0"``.  The rating is kept exactly as
    integer hundredths (``rating_cents``) so sums do not drift.
    """
    cents = _rating_cents("delta", side_col)
    return (
        changes.withColumn("player_name", F.coalesce(F.col("player_name"), F.lit("0")))
        .withColumn("rating_cents", cents)
        .withColumn("clutch_impact_rtg", F.col("rating_cents") / F.lit(100.0))
    )


def zero_openers(impact: DataFrame) -> DataFrame:
    """Rate each game's first scored play 0, so a prior of 0 cannot dominate."""
    first = F.row_number().over(game_order()) == 1
    return (
        impact.withColumn("rating_cents", F.when(first, F.lit(0).cast("bigint")).otherwise(F.col("rating_cents")))
        .withColumn("clutch_impact_rtg", F.col("rating_cents") / F.lit(100.0))
    )


def player_impact(impact: DataFrame, keys=("season", "player_name")) -> DataFrame:
    """Per player name: games with a scored play and the summed rating."""
    return impact.groupBy(*keys).agg(
        F.countDistinct("game_id").alias("games_played"),
        (F.sum("rating_cents") / F.lit(100.0)).alias("clutch_impact_rtg"),
    )


def team_clutch_impact(impact: DataFrame) -> DataFrame:
    """Per season and team: plays, games and the summed rating."""
    return impact.groupBy("season", "team_id").agg(
        F.count(F.lit(1)).alias("plays"),
        F.countDistinct("game_id").alias("games"),
        (F.sum("rating_cents") / F.lit(100.0)).alias("clutch_impact_rtg"),
    )


def turning_points(changes: DataFrame) -> DataFrame:
    """Per game the play with the largest change, the first of equal ones; openers don't count."""
    play = ["action_pos", "player_name", "event_msg_type", "period", "pc_time", "swing", "home_win_probability"]
    plays = changes.withColumn("seq", F.row_number().over(game_order())).where("seq > 1") \
        .withColumn("swing", F.abs("delta_home_win_probability"))
    best = plays.groupBy("game_id").agg(F.max_by(F.struct(*play), F.struct("swing", -F.col("seq"))).alias("play"))
    return best.select("game_id", "play.*")


def leaderboard_order():
    """Rating highest first, then season and player name (a total order)."""
    return [F.desc("clutch_impact_rtg"), F.asc("season"), F.asc("player_name")]


def global_rank(df: DataFrame, order, rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """1-based position of each row in a total order, computed distributed.

    Rows are range-partitioned and sorted, each partition's row count is
    aggregated, and a row's rank is its partition's offset plus its place
    within the partition (read from ``monotonically_increasing_id``, whose
    low bits count rows within a partition).  The bounds of the ranges are
    sampled anew whenever they are planned, so the placed rows are
    checkpointed and counts and ranks both come from that copy.  No step
    moves all rows to one task; only one count per partition reaches a
    single group.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()) \
        .withColumn("_row", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)) \
        .checkpoint()
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(rank_col, (F.col("_offset") + F.col("_row") + 1).cast("int")).drop("_pid", "_row", "_offset")


def player_leaderboard(players: DataFrame) -> DataFrame:
    """Players by rating, highest first, across all seasons, with ``rank``."""
    ranked = global_rank(players, leaderboard_order())
    return ranked.select("rank", "season", "player_name", "games_played", "clutch_impact_rtg").orderBy("rank")


def top_players(players: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` rows of the leaderboard (a distributed top-k)."""
    top = players.orderBy(*leaderboard_order()).limit(k)
    rank = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*leaderboard_order()))
    return top.select(rank.alias("rank"), "season", "player_name", "games_played",
                      "clutch_impact_rtg").orderBy("rank")
