"""Wide rows stay where they are read: the right ones are found by place, and none is shuffled or sorted."""

import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from courtline.operators import live as ops, plays
from courtline.plans import archive, live, lineups
from courtline.schemas import GAME_DOCUMENTS, LIVE_SNAPSHOTS
from courtline.sources.places import has_places, one_of_copies, with_number
from courtline.streaming.live_events import EMITTED, event_changes, landed_snapshots
from courtline.streaming.live_odds import KEPT, current_actions
from tests.test_live import _brute_force, _snapshots


def moved(df, *nodes):
    """Schemas of the rows that pass through operators of these names."""
    plan = df._jdf.queryExecution().executedPlan()
    found, left = [], [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while left:
        node = left.pop()
        if node.nodeName() in nodes:
            found.append(node.schema().simpleString())
        children = node.children()
        left += [children.apply(i) for i in range(children.size())]
    assert found
    return found


def test_one_row_of_each_key_by_place(spark, scratch_dir):
    rows = spark.range(0, 80_000, 1, 2).select((F.col("id") % 79_000).alias("k"), F.col("id").alias("at"), F.lit("x").alias("text"))
    rows.write.parquet(f"{scratch_dir}/rows")
    stored = spark.read.parquet(f"{scratch_dir}/rows")
    assert has_places(stored) and not has_places(rows.groupBy("k").count())
    any_row = one_of_copies(stored, ["k"])
    assert any_row.agg(F.count("*"), F.countDistinct("k")).first()[:] == (79_000, 79_000)
    newest = one_of_copies(stored, ["k"], newest="at")
    assert newest.agg(F.count("*"), F.min("at"), F.max("at")).first()[:] == (79_000, 1_000, 79_999)
    numbers = spark.range(5, 79_000, 7).select(F.col("id").alias("k"), (F.col("id") * 2).cast("int").alias("n"))
    found = with_number(stored, numbers, ["k"], "n")
    assert found.where("n <> 2 * k").isEmpty()
    assert found.count() == stored.where("k % 7 = 5").count()


def test_high_water_mark_over_files(spark, scratch_dir):
    draw = random.Random(5)
    polls = [(g, s, [draw.choice([None, *range(4 * s + 6)]) for _ in range(draw.randrange(12))]) for g in "abc" for s in range(40)]
    landed = polls + draw.sample(polls, 30)
    draw.shuffle(landed)
    _snapshots(spark, landed).repartition(3).write.parquet(f"{scratch_dir}/polls")
    kept = ops.new_live_actions(spark.read.schema(LIVE_SNAPSHOTS).parquet(f"{scratch_dir}/polls"), 4)
    assert sorted((r.game_id, r.poll_seq, r.action_number) for r in kept.collect()) == sorted(_brute_force(polls))
    lists = {(g, s): numbers for g, s, numbers in polls}
    assert all(lists[r.game_id, r.poll_seq][r.action_pos] == r.action_number for r in kept.collect())


def test_file_names_are_no_patterns(spark, scratch_dir):
    folder = Path(scratch_dir) / "a b{1}[2]"
    _snapshots(spark, [("g", 1, [1])]).write.parquet(str(folder))
    files = spark.createDataFrame([(f.as_uri(),) for f in folder.glob("*.parquet")], "file_path string")
    assert landed_snapshots(files).count() == 1


@pytest.mark.parametrize("job", [
    live.live_lost_actions,
    live.attach_home_team,
    live.classify_live_events,
    live.live_score_margin,
    live.live_team_sides,
    live.normalize_live_actions,
    live.scan_live_actions,
])
def test_polls_are_not_shuffled(spark, data_root, job):
    """Every poll repeats its game's past, so shuffled polls are many times the size of the files."""
    assert not [s for s in moved(job(spark, f"{data_root}/sf0.001"), "Exchange", "Sort") if "shotResult" in s]


def test_new_polls_are_not_shuffled(spark, data_root):
    polls, teams = live.read_live_snapshots(spark, f"{data_root}/sf0.001"), live._teams(spark, f"{data_root}/sf0.001")
    changes = event_changes(polls, teams, spark.createDataFrame([], EMITTED))
    assert not [s for s in moved(changes, "Exchange", "Sort") if "shotResult" in s]


def test_new_polls_are_not_shuffled_to_be_scored(spark, data_root):
    polls, teams = live.read_live_snapshots(spark, f"{data_root}/sf0.001"), live._teams(spark, f"{data_root}/sf0.001")
    kept = current_actions(polls, teams, spark.createDataFrame([], KEPT))
    assert not [s for s in moved(kept, "Exchange", "Sort") if "shotResult" in s]


def test_documents_are_not_sorted(spark, data_root):
    """A task would hold the action lists of all documents that it reads."""
    assert not [s for s in moved(lineups.player_stints(spark, f"{data_root}/sf0.001"), "Sort") if "array<struct" in s]


@pytest.mark.parametrize("job", [archive.scan_game_actions, archive.tag_descriptions])
def test_documents_are_not_shuffled(spark, data_root, job):
    """Each action can be read where its document lies; only keys and places have to meet."""
    assert not [s for s in moved(job(spark, f"{data_root}/sf0.001"), "Exchange", "Sort") if "actionType" in s or "description" in s]


@pytest.mark.parametrize("by_game", [False, True])
def test_actions_of_odd_documents(spark, scratch_dir, by_game):
    """Copies count once, older documents and unusable newer ones not at all, and games without actions give no rows."""
    def document(game_id, day, periods, usable=True):
        actions = periods and [(i, p, *[None] * 10) for i, p in enumerate(periods)]
        return game_id, "2022-23", datetime(2023, 1, day), (game_id if usable else None, actions)

    docs = [document("a", 1, ["4", "4", "4"]), document("a", 2, ["3", "4", None, " 5 ", "x"]), document("a", 2, ["3", "4", None, " 5 ", "x"]),
            document("a", 3, ["6"], usable=False), document("b", 1, []), document("c", 1, None), document("d", 1, ["10", "11"]),
            ("e", "2022-23", datetime(2023, 1, 1), None)]
    spark.createDataFrame(docs, GAME_DOCUMENTS).repartition(3).write.parquet(f"{scratch_dir}/documents")
    stored = spark.read.schema(GAME_DOCUMENTS).parquet(f"{scratch_dir}/documents")
    rows = plays.scan_game_actions(stored, by_game=by_game).collect()
    assert sorted((r.game_id, r.action_pos, r.period) for r in rows) == [("a", 1, 4), ("a", 3, 5), ("d", 0, 10)]
