"""Live event topics landed as tables that are kept current while games run.

A checkpointed stream decodes every message once.  What matters of a game's messages is
stored per action: the first and the last one sent, and the offsets of all.  Each
micro-batch merges its messages into these rows and works out the scoring windows and
message counts anew, but only in the parts of the tables that hold its games; all other
files stay as they are and aren't read.  First and last go by offset, so the tables are the
same however messages were split into micro-batches, in what order they arrived, and how
often they were delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtline.operators.live import TOPIC_SUFFIX
from courtline.schemas import LIVE_EVENT, LIVE_EVENT_COLUMNS, TOPIC_MESSAGES
from courtline.sources.landed import stream_path
from courtline.storage import PartTable, child, hashed_part, output_dir, write_once

_EVENT = LIVE_EVENT.simpleString()
# The tables under the output folder, all in parts by topic.
TABLES = {
    "actions": f"topic string, action_number int, first struct<offset:bigint,published_at:timestamp,event:{_EVENT}>, "
               f"last struct<offset:bigint,event:{_EVENT}>, offsets array<bigint>",
    "quarantine": "topic string, offset bigint, value string",
    "message_counts": "topic string, messages bigint, bad_messages bigint",
    "windows": "topic string, game_id string, window_start timestamp, events bigint, score_home int, score_away int, "
               "home_points int, away_points int",
}
DECODED = f"topic string, offset bigint, published_at timestamp, event {_EVENT}, bad_value string"


def topic_tables(spark: SparkSession, out: str) -> dict[str, PartTable]:
    return {name: PartTable(spark, child(out, name), schema) for name, schema in TABLES.items()}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Each message of a per-game topic with its ``event``; null if it is not good.

    A good value is a JSON object that names the topic's game and a whole action number.
    Text that is no JSON, such as a value that was cut off, is not good.
    """
    game = F.expr(f"left(topic, length(topic) - {len(TOPIC_SUFFIX)})")
    number = F.expr("try_variant_get(body, '$.action_number', 'double')")
    kind = F.expr("schema_of_variant(try_variant_get(body, '$.action_number', 'variant'))")
    event = F.struct(*[F.expr(f"try_variant_get(body, '$.{f.name}', '{f.dataType.simpleString()}')").alias(f.name)
                       for f in LIVE_EVENT.fields])
    good = (event["game_id"] == game) & kind.rlike("^(BIGINT|DECIMAL|DOUBLE)") & (number == F.floor(number)) \
        & event["action_number"].isNotNull()
    return (
        messages.where(F.col("topic").endswith(TOPIC_SUFFIX))
        .withColumn("body", F.expr("try_parse_json(value)"))
        .select("topic", "offset", "published_at", F.when(good, event).alias("event"),
                F.when(~F.coalesce(good, F.lit(False)), F.col("value")).alias("bad_value"))
    )


def merge_actions(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Stored actions with new good messages merged in; repeated ones change nothing."""
    new = messages.where("event is not null").select(
        "topic", "event.action_number", F.struct("offset", "published_at", "event").alias("first"),
        F.struct("offset", "event").alias("last"), F.array("offset").alias("offsets"))
    return stored.unionByName(new).groupBy("topic", "action_number").agg(
        F.min_by("first", "first.offset").alias("first"), F.max_by("last", "last.offset").alias("last"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("offsets")))).alias("offsets"))


def count_messages(actions: DataFrame, quarantine: DataFrame) -> DataFrame:
    good = actions.select("topic", F.size("offsets").alias("messages"), F.lit(0).alias("bad"))
    bad = quarantine.select("topic", F.lit(1).alias("messages"), F.lit(1).alias("bad"))
    return good.unionByName(bad).groupBy("topic").agg(F.sum("messages").alias("messages"), F.sum("bad").alias("bad_messages"))


def scoring_windows(actions: DataFrame, length: str = "5 minutes") -> DataFrame:
    """Events, scores and points of both sides per game and window of publishing time.

    An event counts once, when it was first sent.  Only a game's windows, not its events,
    are put in order in one task.
    """
    home, away = F.col("first.event.score_home"), F.col("first.event.score_away")
    windows = actions.groupBy("topic", F.col("first.event.game_id").alias("game_id"), F.window("first.published_at", length).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        F.max_by(F.struct(home.alias("score_home"), away.alias("score_away")), F.when(home.isNotNull() & away.isNotNull(), F.col("action_number"))).alias("last"),
    ).select("topic", "game_id", F.col("w.start").alias("window_start"), "events", "last.score_home", "last.score_away")
    earlier = Window.partitionBy("game_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    points = [(F.col(f"score_{side}") - F.coalesce(F.last(f"score_{side}", ignorenulls=True).over(earlier), F.lit(0))).alias(f"{side}_points")
              for side in ("home", "away")]
    return windows.select("*", *points)


def update_tables(tables: dict[str, PartTable], messages: DataFrame, version: int) -> None:
    """Merge decoded messages into the tables' parts that hold their topics.

    A version that was written to its end stays, so a repeated micro-batch changes nothing.
    """
    part = hashed_part("topic")
    parts = [r[0] for r in messages.select(part).distinct().collect()]

    def replace(name: str, rows: DataFrame) -> DataFrame:
        tables[name].replace(rows, part, parts, version)
        return tables[name].read(parts, before=version + 1)

    bad = messages.where("event is null").select("topic", "offset", F.col("bad_value").alias("value"))
    actions = replace("actions", merge_actions(tables["actions"].read(parts, before=version), messages))
    quarantine = replace("quarantine", tables["quarantine"].read(parts, before=version).unionByName(bad).dropDuplicates(["topic", "offset"]))
    replace("message_counts", count_messages(actions, quarantine))
    replace("windows", scoring_windows(actions))


def start_topic_tables(spark: SparkSession, data_dir: str, out: str, available_now: bool = True, max_files_per_trigger: int | None = None):
    """Start the query that keeps the tables under ``out`` current; returns the ``StreamingQuery``.

    The checkpoint beside them holds what was read, so a stopped query goes on where it was.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    tables = topic_tables(spark, out)

    def update(messages: DataFrame, batch_id: int) -> None:
        decoded = write_once(decode_messages(messages), child(out, f"decoded/batch_id={batch_id}"))
        update_tables(tables, spark.read.schema(DECODED).parquet(decoded), batch_id)

    writer = reader.parquet(stream_path(data_dir, "topic_messages")).writeStream.foreachBatch(update).option("checkpointLocation", child(out, "checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")).start()


def land_live_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land all live topics as one table of current events.

    Messages that could not be decoded are in ``quarantine`` and their number per topic in
    ``message_counts`` beside it.  Give the same ``out_dir`` to go on from an earlier run, which
    then reads new messages and the stored rows of their games only.
    """
    out = output_dir(spark, out_dir, "live_topics")
    start_topic_tables(spark, data_dir, out).awaitTermination()
    return topic_tables(spark, out)["actions"].read().select(
        *[f"last.event.{c}" for c in LIVE_EVENT_COLUMNS], F.col("first.published_at").alias("first_published_at"),
        F.size("offsets").cast("bigint").alias("sends"))


def live_scoring_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The flow of each live game in windows of five minutes.

    Shares its tables with ``land_live_topics``; while ``start_topic_tables`` runs, the stored
    windows can be read at any time and are as current as its last micro-batch.
    """
    out = output_dir(spark, out_dir, "live_topics")
    start_topic_tables(spark, data_dir, out).awaitTermination()
    return topic_tables(spark, out)["windows"].read().drop("topic")


_GOOD_MESSAGES = """
WITH parsed AS (
  SELECT DISTINCT topic, "offset", published_at, CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM topic_messages WHERE topic LIKE '%-pbp-live'),
good AS (
  SELECT *, j->>'game_id' AS game_id, CAST(j->>'action_number' AS INTEGER) AS action_number FROM parsed
  WHERE json_type(j) = 'OBJECT' AND (j->>'game_id') || '-pbp-live' = topic
    AND json_type(j, '$.action_number') IN ('UBIGINT', 'BIGINT'))"""

_EVENT_FIELDS = ", ".join(f"CAST(j->>'{f.name}' AS {f.dataType.simpleString()}) AS {f.name}" for f in LIVE_EVENT.fields)

LAND_LIVE_TOPICS_SQL = f"""{_GOOD_MESSAGES},
ordered AS (
  SELECT j, row_number() OVER (action ORDER BY "offset" DESC) AS age, count(*) OVER action AS sends,
    first_value(published_at) OVER (action ORDER BY "offset") AS first_published_at
  FROM good WINDOW action AS (PARTITION BY game_id, action_number))
SELECT {_EVENT_FIELDS}, first_published_at, sends FROM ordered WHERE age = 1"""

LIVE_SCORING_WINDOWS_SQL = f"""{_GOOD_MESSAGES},
firsts AS (
  SELECT game_id, action_number, published_at, CAST(j->>'score_home' AS INTEGER) AS h, CAST(j->>'score_away' AS INTEGER) AS a
  FROM good QUALIFY row_number() OVER (PARTITION BY game_id, action_number ORDER BY "offset") = 1),
windows AS (
  SELECT game_id, time_bucket(INTERVAL 5 minutes, published_at) AS window_start, count(*) AS events,
    arg_max(h, action_number) FILTER (WHERE h IS NOT NULL AND a IS NOT NULL) AS score_home,
    arg_max(a, action_number) FILTER (WHERE h IS NOT NULL AND a IS NOT NULL) AS score_away
  FROM firsts GROUP BY ALL)
SELECT *,
  score_home - coalesce(last_value(score_home IGNORE NULLS) OVER earlier, 0) AS home_points,
  score_away - coalesce(last_value(score_away IGNORE NULLS) OVER earlier, 0) AS away_points
FROM windows
WINDOW earlier AS (PARTITION BY game_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
