"""Turning points, calibration and landed topics on small cases worked by hand."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from courtline.operators.impact import turning_points, win_probability_changes
from courtline.plans import clutch, model, ratings, topics
from courtline.schemas import TOPIC_MESSAGES
from courtline.sources.landed import read_game_documents


def test_turning_point_is_the_largest_change_after_the_opener(spark):
    rows = [("a", i, f"p{i}", "Made Shot", 4, 300 - i, i, p) for i, p in enumerate([0.9, 0.5, 0.75, 0.25])]
    rows += [("b", 0, "only", "Made Shot", 4, 10, 1, 0.8)]
    plays = spark.createDataFrame(rows, "game_id string, action_pos int, player_name string, event_msg_type string, "
                                        "period int, pc_time int, event_num int, home_win_probability double")
    plays = plays.selectExpr("*", "1 - home_win_probability as away_win_probability")
    found = turning_points(win_probability_changes(plays)).collect()
    assert [(r.game_id, r.action_pos, r.swing, r.home_win_probability) for r in found] == [("a", 3, 0.5, 0.25)]


def test_calibration_covers_every_held_out_play(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    tenths = model.win_model_calibration(spark, folder).collect()
    assert sum(r.plays for r in tenths) == model.holdout_accuracy(spark, folder).first().plays
    assert all(r.tenth / 10 <= r.mean_predicted <= (r.tenth + 1) / 10 and 0 <= r.home_win_share <= 1 for r in tenths)


def test_turning_points_name_each_game_once(spark, data_root):
    found = ratings.game_turning_points(spark, os.path.join(data_root, "sf0.01")).collect()
    assert found and len({r.game_id for r in found}) == len(found)


@pytest.fixture()
def sent():
    """Messages made up for the test: a correction, a repeat, a cut-off value and a foreign topic."""
    def message(offset, value, topic="g1-pbp-live"):
        return topic, offset, dt.datetime(2023, 5, 1, 20, 0) + dt.timedelta(minutes=offset), None, value
    return [
        message(1, '{"game_id": "g1", "action_number": 1, "score_home": 2, "score_away": 0}'),
        message(2, '{"game_id": "g1", "action_number": 2, "sco'),
        message(6, '{"score_away":3,"action_number":2,"score_home":2,"game_id":"g1"}'),
        message(7, '{"game_id": "g1", "action_number": 1, "score_home": 3, "score_away": 0, "player_name": "Jos\\u00e9"}'),
        message(8, '{"game_id": "g2", "action_number": 1}'),
        message(9, '{"game_id": "g1", "action_number": 1.5}'),
        message(1, '{"game_id": "g1", "action_number": 1}', "g1-other"),
    ]


def test_topics_land_once_over_stops_and_restarts(spark, scratch_dir, sent):
    folder, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    table = os.path.join(folder, "topic_messages.parquet")
    for part in (sent[2:5], sent[:3], sent[3:]):  # out of order, with messages read twice
        spark.createDataFrame(part, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(table)
        events = topics.land_live_topics(spark, folder, out)
    found = {r.action_number: (r.score_home, r.player_name, r.sends, r.first_published_at.minute) for r in events.collect()}
    assert found == {1: (3, "José", 2, 1), 2: (2, None, 1, 6)}
    tables = topics.topic_tables(spark, out)
    assert sorted(r.offset for r in tables["quarantine"].read().collect()) == [2, 8, 9]
    assert [tuple(r) for r in tables["message_counts"].read().collect()] == [("g1-pbp-live", 6, 3)]
    windows = topics.live_scoring_windows(spark, folder, out).orderBy("window_start").collect()
    assert [(r.events, r.score_home, r.score_away, r.home_points, r.away_points) for r in windows] == [(1, 2, 0, 2, 0), (1, 2, 3, 0, 3)]


def test_windows_follow_a_running_game(spark, scratch_dir):
    """Windows change while the stream runs; the tables' files of other games stay and aren't opened."""
    folder, out = os.path.join(scratch_dir, "feed"), os.path.join(scratch_dir, "out")
    table = os.path.join(folder, "topic_messages.parquet")

    def land(game, number, score, minute):
        # A message made up for the test.
        value = json.dumps({"game_id": game, "action_number": number, "score_home": score, "score_away": 0})
        row = (f"{game}-pbp-live", number, dt.datetime(2023, 5, 1, 20, minute), None, value)
        spark.createDataFrame([row], TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(table)

    land("g1", 1, 2, 0)
    land("g2", 1, 3, 0)
    query = topics.start_topic_tables(spark, folder, out, available_now=False)
    try:
        query.processAllAvailable()
        windows = topics.topic_tables(spark, out)["windows"]
        before, parts = {r.game_id: (r.events, r.home_points) for r in windows.read().collect()}, windows.parts()
        land("g1", 2, 5, 4)
        query.processAllAvailable()
        assert before == {"g1": (1, 2), "g2": (1, 3)}
        assert {r.game_id: (r.events, r.home_points) for r in windows.read().collect()} == {"g1": (2, 5), "g2": (1, 3)}
    finally:
        query.stop()
    changed = {part for part, at in windows.parts().items() if parts[part] != at}
    assert len(parts) == 2 and len(changed) == 1
    # The next run works without the files of the game that has no new messages.
    (idle,) = set(parts) - changed
    for name in topics.TABLES:
        at = topics.topic_tables(spark, out)[name].parts().get(idle)
        if at:
            os.rename(at.removeprefix("file:"), f"{at.removeprefix('file:')}-away")
    land("g1", 3, 7, 9)
    topics.start_topic_tables(spark, folder, out).awaitTermination()
    assert [(r.events, r.home_points) for r in windows.read(changed).orderBy("window_start").collect()] == [(2, 5), (1, 2)]


def test_refresh_rewrites_only_touched_seasons(spark, data_root, scratch_dir):
    folder, path = os.path.join(data_root, "sf0.01"), os.path.join(scratch_dir, "clutch")
    docs = read_game_documents(spark, folder).where("game.gameId is not null")
    # All documents but the last one of the scored season are landed at first.
    last = docs.where("season_label = '2022-23'").agg(F.max("fetched_at")).first()[0]
    late = docs.where(F.col("fetched_at") == F.lit(last)).select("game_id", "season_label").distinct()
    stored = clutch.load_clutch_table(spark, folder, path, docs.join(late, "game_id", "left_anti"))
    before = stored.parts()
    since = last - dt.timedelta(microseconds=1)
    everything = sorted(map(tuple, clutch.build_clutch_events_by_season(spark, folder).select(*stored.read([]).columns).collect()), key=str)
    for _ in range(2):  # applying the same documents again changes no row
        current = clutch.refresh_clutch_events(spark, folder, path, since)
        assert sorted(map(tuple, current.collect()), key=str) == everything
    landed_later = {r.season_label for r in docs.where(F.col("fetched_at") > F.lit(since)).select("season_label").distinct().collect()}
    after = stored.parts()
    assert {s for s in after if after[s] != before.get(s)} <= landed_later and set(before) - landed_later
