"""The clutch-play table and the jobs built directly on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.operators import listings as list_ops
from courtline.operators import plays as ops
from courtline.operators.model import prepare_rows
from courtline.operators.network import assisted_shots, rank_passers
from courtline.plans.listings import DEFAULT_SEASON, DEFAULT_TRAIN_SEASON, all_listings, season_listing
from courtline.schemas import CLUTCH_COLUMNS
from courtline.sources.landed import (
    read_box_scores, read_game_documents, read_live_snapshots, read_season_pages,
)
from courtline.storage import PartTable, child, output_dir, write_table
from courtline.plans.shared_sql import (
    CLUTCH, LISTING_CTES, ARCHIVE_CTES, POSSESSION_SIDE, RATING, SCORE_SEASON, TRAIN_SEASON, with_ctes,
)


# The stored clutch table of all seasons.
CLUTCH_TABLE = (
    "season_label string, game_id string, action_pos int, season string, event_team int, possession_team int, "
    "home_win int, team_id bigint, player_id bigint, player_name string, period int, pc_time int, event_num int, "
    "event_msg_type string, event_msg_action_type string, away_score int, home_score int, total_score int, score_margin int")


def build_clutch_events(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON,
                        docs: DataFrame | None = None, **thresholds) -> DataFrame:
    """The clutch table of one season, as a lazy plan.

    Games are those listed for the season; per game the latest landed
    document is used.  Malformed records are left out without failing.
    """
    listing = season_listing(spark, data_dir, season_label)
    outcomes = list_ops.team_game_outcomes(listing)
    docs = docs if docs is not None else read_game_documents(spark, data_dir)
    actions = ops.scan_game_actions(ops.listed_documents(docs, listing), fields=ops.CLUTCH_FIELDS)
    return ops.clutch_plays(actions, outcomes, **thresholds)


def build_clutch_events_by_season(spark: SparkSession, data_dir: str, season_labels=None,
                                  with_rule: bool = False, docs: DataFrame | None = None, **thresholds) -> DataFrame:
    """The clutch tables of many seasons in one plan, keyed by ``season_label``.

    The documents are scanned, de-duplicated and windowed once; each play
    then joins the listing of every season that lists its team and game.
    """
    listing = all_listings(spark, data_dir, season_labels)
    outcomes = list_ops.team_game_outcomes(listing)
    docs = docs if docs is not None else read_game_documents(spark, data_dir)
    actions = ops.scan_game_actions(ops.listed_documents(docs, listing), fields=ops.CLUTCH_FIELDS)
    return ops.clutch_plays(actions, outcomes, carry=("season_label",), with_rule=with_rule, **thresholds)


def clutch_events(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON,
                  out_dir: str | None = None) -> DataFrame:
    """A season's clutch table, written partitioned by ``season``."""
    clutch = build_clutch_events(spark, data_dir, season_label)
    return write_table(clutch, child(output_dir(spark, out_dir, "clutch_events"), "clutch"), ["season"])


CLUTCH_EVENTS_SQL = f"""{CLUTCH}
SELECT * EXCLUDE (season_label) FROM clutch_all WHERE season_label = '{SCORE_SEASON}'"""


def stored_clutch_by_season(spark: SparkSession, data_dir: str, season_labels=None,
                            out_dir: str | None = None) -> DataFrame:
    clutch = build_clutch_events_by_season(spark, data_dir, season_labels)
    return write_table(clutch, child(output_dir(spark, out_dir, "clutch_events"), "clutch_by_season"),
                       ["season_label"])


def clutch_events_all_seasons(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every listed season's clutch table in one run, partitioned by season."""
    stored = stored_clutch_by_season(spark, data_dir, None, out_dir)
    return stored.select("season_label", "game_id", "action_pos", "season", "event_team",
                         "possession_team", "home_win", "player_name", "pc_time", "score_margin")


CLUTCH_EVENTS_ALL_SEASONS_SQL = f"""{CLUTCH}
SELECT season_label, game_id, action_pos, season, event_team, possession_team, home_win, player_name, pc_time,
  score_margin FROM clutch_all"""


def append_plays(spark: SparkSession, data_dir: str,
                 season_labels=(DEFAULT_TRAIN_SEASON, DEFAULT_SEASON)) -> DataFrame:
    """Clutch tables of separate loads appended by column name.

    Each season is a separate load here; duplicates stay and an empty load
    adds nothing.
    """
    loads = [build_clutch_events(spark, data_dir, s) for s in season_labels]
    out = loads[0]
    for load in loads[1:]:
        out = out.unionByName(load, allowMissingColumns=True)
    return out.select("game_id", "action_pos", "season", "player_name", "score_margin")


APPEND_PLAYS_SQL = f"""{CLUTCH}
SELECT game_id, action_pos, season, player_name, score_margin FROM clutch_all
WHERE season_label IN ('{TRAIN_SEASON}', '{SCORE_SEASON}')"""


def game_timeline(spark: SparkSession, data_dir: str, season_label: str = DEFAULT_SEASON) -> DataFrame:
    timeline = ops.game_timeline(build_clutch_events(spark, data_dir, season_label))
    return timeline.select("game_id", "action_pos", "seq", "period", "pc_time", "event_num")


GAME_TIMELINE_SQL = f"""{CLUTCH}
SELECT game_id, action_pos,
  CAST(row_number() OVER (PARTITION BY game_id ORDER BY period, pc_time DESC, event_num, action_pos) AS INTEGER) AS seq,
  period, pc_time, event_num
FROM clutch_all WHERE season_label = '{SCORE_SEASON}'"""


def season_clutch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team: clutch plays, clutch games, own and unknown possession."""
    clutch = build_clutch_events_by_season(spark, data_dir)
    return clutch.groupBy("season_label", "team_id").agg(
        F.count(F.lit(1)).alias("clutch_plays"),
        F.countDistinct("game_id").alias("clutch_games"),
        F.count(F.when(F.col("possession_team") == F.col("event_team"), 1)).alias("own_possession_plays"),
        F.count(F.when(F.col("possession_team").isNull(), 1)).alias("unknown_possession_plays"),
    )


SEASON_CLUTCH_SUMMARY_SQL = f"""{CLUTCH}
SELECT season_label, team_id, count(*) AS clutch_plays, count(DISTINCT game_id) AS clutch_games,
  count(*) FILTER (WHERE possession_team = event_team) AS own_possession_plays,
  count(*) FILTER (WHERE possession_team IS NULL) AS unknown_possession_plays
FROM clutch_all GROUP BY season_label, team_id"""


def possession_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, event class and possession rule: how many clutch plays the
    rule decided, and for how many the side stayed unknown or was home.

    An audit of the possession rule table over every listed season: a rule
    that decides few plays, or event classes that mostly end with no rule,
    show where the model's possession feature is thin.  One grouped
    aggregate (partial per partition) over the clutch table of all seasons.
    """
    clutch = build_clutch_events_by_season(spark, data_dir, with_rule=True)
    return clutch.groupBy("season_label", "event_msg_type", "possession_rule").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count(F.when(F.col("possession_team").isNull(), 1)).alias("unknown_possession_plays"),
        F.count(F.when(F.col("possession_team") == 1, 1)).alias("home_possession_plays"),
    )


POSSESSION_RULE_COVERAGE_SQL = f"""{with_ctes(LISTING_CTES, ARCHIVE_CTES)}
SELECT season_label, event_msg_type,
  CASE
    WHEN event_msg_type IN ('Assist', 'Made Shot', 'Missed Shot', 'Free Throw', 'Turnover') THEN 'own-ball event'
    WHEN event_msg_type IN ('Block', 'Steal') THEN 'defensive event'
    WHEN event_msg_type = 'Foul' AND (sub IN ('Away From Play', 'Double Personal', 'Loose Ball', 'Transition Take')
         OR contains(sub, 'Flagrant') OR contains(sub, 'Offense') OR contains(sub, 'Offensive')
         OR contains(sub, 'Technical')) THEN 'offensive foul'
    WHEN event_msg_type = 'Foul' AND (sub IN ('Clear Path', 'Personal', 'Personal Take', 'Shooting')
         OR contains(sub, 'Defense') OR contains(sub, 'Defensive')) THEN 'defensive foul'
    WHEN event_msg_type = 'Rebound' AND has_prev = 0 THEN 'rebound, first action'
    WHEN event_msg_type = 'Rebound' AND prev_team_id IS NOT DISTINCT FROM team_id THEN 'rebound, same team'
    WHEN event_msg_type = 'Rebound' THEN 'rebound, other team'
    WHEN event_msg_type = 'Violation' AND contains(sub, 'Defensive') THEN 'defensive violation'
    WHEN event_msg_type = 'Violation' THEN 'violation'
    ELSE 'no rule' END AS possession_rule,
  count(*) AS plays,
  count(*) FILTER (WHERE possession_team IS NULL) AS unknown_possession_plays,
  count(*) FILTER (WHERE possession_team = 1) AS home_possession_plays
FROM (SELECT *, CAST({POSSESSION_SIDE} AS INTEGER) AS possession_team FROM with_context)
GROUP BY ALL"""


def clutch_event_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-input profile per season and event label."""
    rows = prepare_rows(build_clutch_events_by_season(spark, data_dir))
    return rows.groupBy("season_label", "event_label").agg(
        F.count(F.lit(1)).alias("plays"),
        F.avg((F.col("possession_team") == 1).cast("double")).alias("home_possession_share"),
        F.avg((F.col("home_win") == 1).cast("double")).alias("home_win_share"),
    )


CLUTCH_EVENT_MIX_SQL = f"""{RATING}
SELECT season_label, event_label, count(*) AS plays,
  avg(CAST(possession_team = 1 AS DOUBLE)) AS home_possession_share,
  avg(CAST(home_win = 1 AS DOUBLE)) AS home_win_share
FROM prepared GROUP BY season_label, event_label"""


def player_games_approx(spark: SparkSession, data_dir: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct games with a clutch play, per season and player.

    An HLL sketch per group (DataSketches, ``lg_config_k`` 14: about 0.8 %
    standard error) is merged across partitions instead of shipping game ids;
    small groups are held as exact coupon lists, so counts up to a few
    hundred are exact in practice.
    """
    rows = prepare_rows(build_clutch_events_by_season(spark, data_dir))
    rows = rows.withColumn("player_name", F.coalesce("player_name", F.lit("0")))
    sketch = F.hll_sketch_agg("game_id", lg_config_k)
    return rows.groupBy("season", "player_name").agg(
        F.hll_sketch_estimate(sketch).alias("approx_games"))


def season_game_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: listed games and how many the other feeds cover."""
    from courtline.operators.live import game_teams

    listed = all_listings(spark, data_dir).select("season_label", "game_id").distinct()
    docs = read_game_documents(spark, data_dir)
    with_doc = docs.where(F.col("game.gameId").isNotNull()).select("game_id").distinct() \
        .withColumn("has_document", F.lit(1))
    with_box = game_teams(read_box_scores(spark, data_dir)).select("game_id").withColumn("has_box", F.lit(1))
    with_live = read_live_snapshots(spark, data_dir).where(F.coalesce(F.size("game.actions"), F.lit(0)) > 0) \
        .select("game_id").distinct().withColumn("has_live", F.lit(1))
    flags = (listed.join(with_doc, "game_id", "left").join(with_box, "game_id", "left")
             .join(with_live, "game_id", "left"))
    per_season = flags.groupBy("season_label").agg(
        F.count(F.lit(1)).alias("listed_games"),
        F.count("has_document").alias("with_document"),
        F.count("has_box").alias("with_box_score"),
        F.count("has_live").alias("with_live"),
    )
    unlisted = docs.select("season_label", "game_id").distinct() \
        .join(listed, ["season_label", "game_id"], "left_anti") \
        .groupBy("season_label").agg(F.count(F.lit(1)).alias("unlisted_documents"))
    seasons = read_season_pages(spark, data_dir).select("season_label").distinct()
    out = seasons.join(per_season, "season_label", "left").join(unlisted, "season_label", "left")
    counts = ["listed_games", "with_document", "with_box_score", "with_live", "unlisted_documents"]
    return out.select("season_label", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


SEASON_GAME_COVERAGE_SQL = f"""{with_ctes(LISTING_CTES)},
listed AS (SELECT DISTINCT season_label, game_id FROM latest_listing),
docs AS (SELECT DISTINCT game_id FROM game_documents WHERE game.gameId IS NOT NULL),
boxes AS (
  SELECT DISTINCT game_id FROM box_scores
  WHERE game.homeTeam.teamId IS NOT NULL AND game.awayTeam.teamId IS NOT NULL),
lives AS (SELECT DISTINCT game_id FROM live_snapshots WHERE len(game.actions) > 0),
per_season AS (
  SELECT season_label, count(*) AS listed_games,
    count(*) FILTER (WHERE game_id IN (SELECT game_id FROM docs)) AS with_document,
    count(*) FILTER (WHERE game_id IN (SELECT game_id FROM boxes)) AS with_box_score,
    count(*) FILTER (WHERE game_id IN (SELECT game_id FROM lives)) AS with_live
  FROM listed GROUP BY season_label),
unlisted AS (
  SELECT season_label, count(*) AS unlisted_documents FROM (
    SELECT DISTINCT season_label, game_id FROM game_documents d
    WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.season_label = d.season_label AND l.game_id = d.game_id))
  GROUP BY season_label)
SELECT s.season_label, coalesce(listed_games, 0) AS listed_games, coalesce(with_document, 0) AS with_document,
  coalesce(with_box_score, 0) AS with_box_score, coalesce(with_live, 0) AS with_live,
  coalesce(unlisted_documents, 0) AS unlisted_documents
FROM (SELECT DISTINCT season_label FROM season_pages) s
LEFT JOIN per_season USING (season_label) LEFT JOIN unlisted USING (season_label)"""


def clutch_box_scores(spark: SparkSession, data_dir: str, season_labels=None) -> DataFrame:
    """What each player did in clutch time per season, to read beside the ratings.

    Players are told apart by id.  The descriptions, which say whether a shot
    was a three and a free throw went in, are read for this job alone.
    """
    listing = all_listings(spark, data_dir, season_labels)
    docs = ops.listed_documents(read_game_documents(spark, data_dir), listing)
    plays = ops.clutch_plays(ops.scan_game_actions(docs), list_ops.team_game_outcomes(listing),
                             carry=("season_label",), extra=("description",))
    kind, text = F.col("event_msg_type"), F.col("description")
    made = kind == "Made Shot"
    counts = {
        "field_goals_made": made,
        "field_goals_attempted": kind.isin("Made Shot", "Missed Shot"),
        "threes_made": made & text.contains("3PT"),
        "free_throws_made": (kind == "Made Free Throw") | ((kind == "Free Throw") & ~text.startswith("MISS")),
        "free_throws_attempted": kind.isin("Free Throw", "Made Free Throw", "Missed Free Throw"),
        "rebounds": kind == "Rebound", "turnovers": kind == "Turnover", "steals": kind == "Steal",
        "blocks": kind == "Block", "fouls": kind == "Foul",
    }
    players = plays.where("player_id <> 0").groupBy("season_label", "player_id").agg(
        F.max("player_name").alias("player_name"), F.countDistinct("game_id").alias("games"),
        *[F.count_if(what).alias(name) for name, what in counts.items()])
    points = F.expr("2 * field_goals_made + threes_made + free_throws_made")
    return players.select("season_label", "player_id", "player_name", "games", points.alias("points"), *counts)


CLUTCH_BOX_SCORES_SQL = f"""{CLUTCH},
described AS (
  SELECT c.*, r.description AS d FROM clutch_all c JOIN in_range r USING (game_id, action_pos) WHERE c.player_id <> 0),
counted AS (
  SELECT season_label, player_id, max(player_name) AS player_name, count(DISTINCT game_id) AS games,
    count(*) FILTER (WHERE event_msg_type = 'Made Shot') AS field_goals_made,
    count(*) FILTER (WHERE event_msg_type IN ('Made Shot', 'Missed Shot')) AS field_goals_attempted,
    count(*) FILTER (WHERE event_msg_type = 'Made Shot' AND contains(d, '3PT')) AS threes_made,
    count(*) FILTER (WHERE event_msg_type = 'Made Free Throw' OR event_msg_type = 'Free Throw' AND d NOT LIKE 'MISS%') AS free_throws_made,
    count(*) FILTER (WHERE event_msg_type LIKE '%Free Throw') AS free_throws_attempted,
    count(*) FILTER (WHERE event_msg_type = 'Rebound') AS rebounds, count(*) FILTER (WHERE event_msg_type = 'Turnover') AS turnovers,
    count(*) FILTER (WHERE event_msg_type = 'Steal') AS steals, count(*) FILTER (WHERE event_msg_type = 'Block') AS blocks,
    count(*) FILTER (WHERE event_msg_type = 'Foul') AS fouls
  FROM described GROUP BY season_label, player_id)
SELECT season_label, player_id, player_name, games, 2 * field_goals_made + threes_made + free_throws_made AS points,
  * EXCLUDE (season_label, player_id, player_name, games) FROM counted"""


def assist_network(spark: SparkSession, data_dir: str, season_labels=None) -> DataFrame:
    """Passers and scorers of clutch time, ranked by whom they feed.

    A pass counts for more if its scorer is an important passer too.
    """
    listing = all_listings(spark, data_dir, season_labels)
    docs = ops.listed_documents(read_game_documents(spark, data_dir), listing)
    plays = ops.clutch_plays(ops.scan_game_actions(docs), list_ops.team_game_outcomes(listing),
                             carry=("season_label",), extra=("description",))
    return rank_passers(assisted_shots(plays.where("event_msg_type = 'Made Shot'")))


def stored_clutch_table(spark: SparkSession, path: str) -> PartTable:
    """The clutch plays of all seasons under ``path``, in parts by season label."""
    return PartTable(spark, path, CLUTCH_TABLE)


def load_clutch_table(spark: SparkSession, data_dir: str, path: str, docs: DataFrame | None = None) -> PartTable:
    """Store the clutch plays of all listed seasons, from ``docs`` or all landed documents."""
    stored, clutch = stored_clutch_table(spark, path), build_clutch_events_by_season(spark, data_dir, docs=docs)
    labels = [r[0] for r in read_season_pages(spark, data_dir).select("season_label").distinct().collect()]
    stored.replace(clutch.select(*stored.read([]).columns), F.col("season_label"), labels)
    return stored


def refresh_clutch_events(spark: SparkSession, data_dir: str, path: str, since) -> DataFrame:
    """Bring the stored clutch table under ``path`` up to date with documents landed after ``since``.

    The games that any later document touches are rebuilt from all their
    documents (the latest wins) and replace those games' rows as a whole.
    Only the seasons that list such a game are read and written again; the
    files of other seasons stay as they are.  Applying the same documents
    again changes no row.  Returns the plays of all seasons.
    """
    stored = stored_clutch_table(spark, path)
    docs = read_game_documents(spark, data_dir)
    touched = docs.where((F.col("fetched_at") > F.lit(since)) & F.col("game.gameId").isNotNull()).select("game_id").distinct()
    listed = all_listings(spark, data_dir).join(touched, "game_id", "left_semi")
    labels = [r[0] for r in listed.select("season_label").distinct().collect()]
    if labels:
        rebuilt = build_clutch_events_by_season(spark, data_dir, labels, docs=docs.join(touched, "game_id", "left_semi"))
        kept = stored.read(labels).join(touched, "game_id", "left_anti")
        stored.replace(kept.unionByName(rebuilt), F.col("season_label"), labels)
    return stored.read()


__all__ = [
    "CLUTCH_COLUMNS", "append_plays", "build_clutch_events", "build_clutch_events_by_season",
    "clutch_event_mix", "clutch_events", "clutch_events_all_seasons", "game_timeline",
    "load_clutch_table", "player_games_approx", "possession_rule_coverage", "refresh_clutch_events",
    "season_clutch_summary", "season_game_coverage", "stored_clutch_table",
]
