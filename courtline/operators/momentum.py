"""Runs of unanswered points, and what comes before large swings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtline.operators.plays import feed_order, game_order

# A play that moves the home side's win probability by so much is a swing.
SWING = 0.1
# Scored plays that lead up to a play, and the longest pattern looked for in them.
LEAD_UP, LONGEST = 5, 3


def scoring_runs(plays: DataFrame) -> DataFrame:
    """Unbroken series of points by one side, from plays with filled scores.

    A side gains what its score is above its highest so far, so a score that
    the feed takes back and shows again counts once.  Both sides can gain on
    one row, if a score in between was lost; such rows are a kind of their own.
    """
    earlier = feed_order().rowsBetween(Window.unboundedPreceding, -1)
    gained = plays.select("game_id", "action_pos", "home_score", "away_score")
    for side in ("home", "away"):
        score = F.coalesce(F.col(f"{side}_score"), F.lit(0))
        gained = gained.withColumn(side, F.greatest(score - F.greatest(F.coalesce(F.max(score).over(earlier), F.lit(0)), F.lit(0)), F.lit(0)))
    kind = F.when(F.col("away") == 0, "home").when(F.col("home") == 0, "away").otherwise("both")
    points = gained.where("home > 0 or away > 0").withColumn("side", kind)
    begins = F.coalesce(F.lag("side").over(feed_order()) != F.col("side"), F.lit(True)).cast("int")
    runs = points.withColumn("begins", begins).withColumn("run", F.sum("begins").over(feed_order()))
    return runs.groupBy("game_id", "run").agg(
        F.min("action_pos").alias("start_pos"), F.max("action_pos").alias("end_pos"), F.first("side").alias("side"),
        F.sum("home").cast("int").alias("home_points"), F.sum("away").cast("int").alias("away_points")).drop("run")


def ordered_patterns(labels: Column, longest: int = LONGEST) -> Column:
    """The distinct sequences of up to ``longest`` labels that occur in this order, gaps allowed."""
    found = F.transform(labels, lambda x, i: F.struct(i.alias("at"), x.alias("text")))
    every = [found]
    for _ in range(longest - 1):
        found = F.flatten(F.transform(found, lambda p: F.transform(
            F.slice(labels, p["at"] + 2, F.greatest(F.size(labels), F.lit(1))),
            lambda y, j: F.struct((p["at"] + 1 + j).alias("at"), F.concat(p["text"], F.lit(" > "), y).alias("text")))))
        every.append(found)
    return F.array_distinct(F.transform(F.concat(*every), lambda p: p["text"]))


def swing_patterns(changes: DataFrame, least_share: float = 0.05) -> DataFrame:
    """Patterns of event labels that lead up to at least ``least_share`` of the swings.

    ``changes`` are scored plays with ``event_label`` and the change in win
    probability.  A game's first play has none to compare with and is no
    swing, but leads up to later ones.  ``lift`` is a pattern's share of the
    swings over its share of all other plays, null where that is 0.
    """
    before = F.collect_list("event_label").over(game_order().rowsBetween(-LEAD_UP, -1))
    plays = changes.select((F.abs("delta_home_win_probability") >= SWING).alias("swing"), before.alias("lead_up")).where(F.size("lead_up") > 0)
    kinds = {"swings": F.count_if("swing"), "ordinary": F.count_if(~F.col("swing"))}
    total = plays.agg(*(count.alias(name) for name, count in kinds.items())).first()
    counted = plays.select("swing", F.explode(ordered_patterns(F.col("lead_up"))).alias("pattern")) \
        .groupBy("pattern").agg(*(count.alias(name) for name, count in kinds.items()))
    lift = F.try_divide(F.try_divide(F.col("swings"), F.lit(total.swings)), F.try_divide(F.col("ordinary"), F.lit(total.ordinary)))
    return counted.where(F.col("swings") >= max(1, least_share * total.swings)).withColumn("lift", lift)
