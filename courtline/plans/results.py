"""Final scores of each game as its three sources tell them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.functions import parse_score
from courtline.operators import listings as list_ops
from courtline.plans.archive import actions_in_range
from courtline.plans.listings import all_listings
from courtline.plans.shared_sql import ARCHIVE_CTES, LISTING_CTES, whole_number, with_ctes
from courtline.sources.landed import read_live_snapshots

SOURCES = ("listed", "archived", "live")


def listed_scores(listing: DataFrame) -> DataFrame:
    """Points of both sides of games that are listed with one home and one away row."""
    rows = list_ops.team_game_outcomes(listing)
    home = F.col("is_home_team") == 1
    return rows.groupBy("game_id").agg(
        F.max(F.when(home, F.col("points"))).alias("home"), F.max(F.when(~home, F.col("points"))).alias("away"),
        F.count_if(home).alias("home_rows"), F.count_if(~home).alias("away_rows"),
    ).where("home_rows = 1 and away_rows = 1").select("game_id", "home", "away")


def archived_scores(actions: DataFrame) -> DataFrame:
    """The last score of each side in feed order."""
    def last(text):
        score = parse_score(F.col(text))
        return F.max_by(score, F.when(score.isNotNull(), F.col("action_pos")))
    return actions.groupBy("game_id").agg(last("score_home").alias("home"), last("score_away").alias("away"))


def live_scores(snapshots: DataFrame) -> DataFrame:
    """The score at the highest action number of each game's last poll with numbered actions.

    The action is found inside each poll's list, so only one score per poll is grouped.
    """
    fields = F.arrays_zip(*[F.col(f"game.actions.{f}").alias(f) for f in ("actionNumber", "scoreHome", "scoreAway")])
    ranked = F.transform(fields, lambda a, i: F.struct(a["actionNumber"].alias("number"), i.alias("at"), a["scoreHome"].alias("home"), a["scoreAway"].alias("away")))
    polls = snapshots.select("game_id", "poll_seq", F.array_max(ranked).alias("a")).where("a.number is not null")
    last = polls.groupBy("game_id").agg(F.max_by("a", "poll_seq").alias("a"))
    return last.select("game_id", parse_score(F.col("a.home")).alias("home"), parse_score(F.col("a.away")).alias("away"))


def reconcile_final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each game's final score in the season listing, the archive and the live feed.

    A source counts if it has both sides' points.  ``verdict`` is ``single`` for one source,
    ``agree`` if all of them are equal, else ``conflict``: such a game may carry a wrong
    result into the training plays.
    """
    found = {
        "listed": listed_scores(all_listings(spark, data_dir)),
        "archived": archived_scores(actions_in_range(spark, data_dir, fields=("period", "scoreHome", "scoreAway"))),
        "live": live_scores(read_live_snapshots(spark, data_dir)),
    }
    rows = [df.where("home is not null and away is not null").select("game_id", F.lit(name).alias("source"), "home", "away")
            for name, df in found.items()]
    sides = [F.max(F.when(F.col("source") == s, F.col(side))).alias(f"{s}_{side}") for s in SOURCES for side in ("home", "away")]
    games = reduce(DataFrame.unionByName, rows).groupBy("game_id").agg(
        *sides, F.count(F.lit(1)).cast("int").alias("sources"),
        ((F.min("home") == F.max("home")) & (F.min("away") == F.max("away"))).alias("equal"))
    verdict = F.when(F.col("sources") == 1, "single").when(F.col("equal"), "agree").otherwise("conflict")
    return games.withColumn("verdict", verdict).drop("equal")


RECONCILE_FINAL_SCORES_SQL = f"""{with_ctes(LISTING_CTES, ARCHIVE_CTES)},
listed_games AS (
  SELECT game_id, max(points) FILTER (WHERE is_home_team = 1) AS h, max(points) FILTER (WHERE is_home_team = 0) AS a
  FROM outcomes GROUP BY game_id
  HAVING count(*) FILTER (WHERE is_home_team = 1) = 1 AND count(*) FILTER (WHERE is_home_team = 0) = 1),
archived_last AS (
  SELECT game_id, home_score AS h, away_score AS a FROM filled_m
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY action_pos DESC) = 1),
live_rows AS (
  SELECT game_id, poll_seq, generate_subscripts(game.actions, 1) AS i, unnest(game.actions) AS x FROM live_snapshots),
live_last AS (
  SELECT game_id, {whole_number('x.scoreHome')} AS h, {whole_number('x.scoreAway')} AS a FROM live_rows
  WHERE x.actionNumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY poll_seq DESC, x.actionNumber DESC, i DESC) = 1),
joined AS (
  SELECT game_id, l.h AS listed_home, l.a AS listed_away, r.h AS archived_home, r.a AS archived_away, v.h AS live_home, v.a AS live_away
  FROM (SELECT * FROM listed_games WHERE h + a IS NOT NULL) l
  FULL JOIN (SELECT * FROM archived_last WHERE h + a IS NOT NULL) r USING (game_id)
  FULL JOIN (SELECT * FROM live_last WHERE h + a IS NOT NULL) v USING (game_id)),
counted AS (
  SELECT *, CAST((listed_home IS NOT NULL) AS INTEGER) + CAST((archived_home IS NOT NULL) AS INTEGER)
    + CAST((live_home IS NOT NULL) AS INTEGER) AS sources FROM joined)
SELECT *, CASE WHEN sources = 1 THEN 'single'
  WHEN greatest(listed_home, archived_home, live_home) = least(listed_home, archived_home, live_home)
   AND greatest(listed_away, archived_away, live_away) = least(listed_away, archived_away, live_away) THEN 'agree'
  ELSE 'conflict' END AS verdict
FROM counted"""
