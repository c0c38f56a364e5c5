"""Live feed: the high-water mark, the stream against the batch form, and
the message round trip."""

import glob
import os
import shutil

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtline import schemas
from courtline.operators import live
from courtline.plans import live as live_jobs
from courtline.sources.messages import decode_events
from courtline.storage import finished_write
from courtline.streaming.live_events import EMITTED, event_changes, micro_batch_publisher, published_events, start_live_events


def _snapshots(spark, polls):
    """polls: list of (game_id, poll_seq, [action numbers]) -> snapshot rows."""
    rows = [(g, seq, None, {"actions": [{"actionNumber": n, "period": 4, "teamId": 1} for n in nums]})
            for g, seq, nums in polls]
    return spark.createDataFrame(rows, schemas.LIVE_SNAPSHOTS)


def _kept(spark, polls, block=live.POLL_BLOCK):
    return sorted((r.game_id, r.poll_seq, r.action_number)
                  for r in live.new_live_actions(_snapshots(spark, polls), block).collect())


def _brute_force(polls):
    seen = {}
    for g, seq, nums in sorted({(g, s): (g, s, n) for g, s, n in polls}.values(), key=lambda p: (p[0], p[1])):
        for n in nums:
            if n is None:
                continue
            if g not in seen or n > seen[g]:
                yield (g, seq, n)
            seen[g] = n if g not in seen else max(seen[g], n)


def test_high_water_mark_example(spark):
    polls = [("g", 1, [1, 2, 4]), ("g", 2, [1, 2, 3, 4, 6, 5]), ("g", 3, [1, 2, 3, 4, 6, 5, 7])]
    expected = [("g", 1, 1), ("g", 1, 2), ("g", 1, 4), ("g", 2, 6), ("g", 3, 7)]
    assert _kept(spark, polls) == expected
    assert _kept(spark, polls, block=1) == expected
    # A poll landed twice and an empty poll change nothing.
    assert _kept(spark, polls + [("g", 2, [1, 2, 3, 4, 6, 5]), ("g", 4, [])]) == expected


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 6),
                          st.lists(st.one_of(st.none(), st.integers(0, 12)), max_size=6)), max_size=10),
       st.sampled_from([1, 2, 1024]))
def test_high_water_mark_matches_brute_force(spark, polls, block):
    polls = list({(g, s): (g, s, n) for g, s, n in polls}.values())
    assert _kept(spark, polls, block) == sorted(_brute_force(polls))


@pytest.fixture()
def split_feed(spark, data_root, scratch_dir):
    """The smallest live tables, with snapshots split into three files in poll order."""
    src = os.path.join(data_root, "sf0.001")
    snaps = spark.read.parquet(os.path.join(src, "live_snapshots.parquet"))
    bounds = [r[0] for r in snaps.selectExpr("percentile_approx(poll_seq, array(0.33, 0.66))").collect()][0]
    parts = [snaps.where(F.col("poll_seq") <= bounds[0]),
             snaps.where((F.col("poll_seq") > bounds[0]) & (F.col("poll_seq") <= bounds[1])),
             snaps.where(F.col("poll_seq") > bounds[1])]
    staged = []
    for i, part in enumerate(parts):
        out = os.path.join(scratch_dir, f"part{i}")
        part.coalesce(1).write.parquet(out)
        staged.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(os.path.join(feed, "live_snapshots.parquet"))
    shutil.copy(os.path.join(src, "box_scores.parquet"), os.path.join(feed, "box_scores.parquet"))
    return src, feed, staged


def _stream_rows(spark, out):
    return sorted(tuple(r) for r in published_events(spark, out).collect())


def test_stream_equals_batch_in_any_landing_order(spark, split_feed, scratch_dir):
    """The last polls land first, the first ones after a restart."""
    src, feed, staged = split_feed
    batch = sorted(tuple(r) for r in live_jobs.batch_live_events(spark, src).collect())
    out, ck = os.path.join(scratch_dir, "messages"), os.path.join(scratch_dir, "checkpoint")
    target = os.path.join(feed, "live_snapshots.parquet")
    shutil.copy(staged[2], os.path.join(target, "a.parquet"))
    start_live_events(spark, feed, out, ck, max_files_per_trigger=1).awaitTermination()
    assert 0 < len(_stream_rows(spark, out)) and _stream_rows(spark, out) != batch
    for i, name in enumerate(("b.parquet", "c.parquet")):
        shutil.copy(staged[i], os.path.join(target, name))
    start_live_events(spark, feed, out, ck, max_files_per_trigger=1).awaitTermination()
    assert _stream_rows(spark, out) == batch
    # Running again over the same files publishes nothing new.
    sent = len(glob.glob(os.path.join(out, "*")))
    start_live_events(spark, feed, out, ck).awaitTermination()
    assert _stream_rows(spark, out) == batch and len(glob.glob(os.path.join(out, "*"))) == sent


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 5),
                          st.lists(st.one_of(st.none(), st.integers(0, 9)), max_size=6)), min_size=3, max_size=9),
       st.randoms(use_true_random=False))
def test_late_polls_correct_what_was_emitted(spark, polls, draw):
    """Made-up polls land one after another in random order, some twice."""
    polls = list({(g, s): (g, s, n) for g, s, n in polls}.values())
    landing = polls + draw.choices(polls, k=2)
    draw.shuffle(landing)
    teams = spark.createDataFrame([("a", 1, 2), ("b", 1, 2)], "game_id string, home_team_id bigint, away_team_id bigint")
    emitted = spark.createDataFrame([], EMITTED)
    for at in range(0, len(landing), 3):
        changes = event_changes(_snapshots(spark, landing[at:at + 3]), teams, emitted, block=2).collect()
        gone = {(c.game_id, c.action_number) for c in changes}
        now = [tuple(r) for r in emitted.collect() if (r.game_id, r.action_number) not in gone]
        now += [(c.game_id, c.poll_seq, c.action_pos, c.action_number) for c in changes if not c.withdrawn]
        emitted = spark.createDataFrame(now, EMITTED)
    assert sorted((r.game_id, r.poll_seq, r.action_number) for r in emitted.collect()) == sorted(_brute_force(polls))


def test_message_round_trip(spark, data_root):
    events = live_jobs.batch_live_events(spark, os.path.join(data_root, "sf0.001"))
    messages = live.event_envelope(events)
    assert messages.where(F.col("topic") != F.concat("key", F.lit("-pbp-live"))).count() == 0
    decoded = decode_events(messages).drop("topic", "is_bad")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, events.collect()))
    nulls = messages.where(F.col("value").contains("null")).count()
    assert nulls > 0  # null fields are written, not dropped


def test_bad_message_is_flagged(spark):
    # A made-up, deliberately broken message value.
    msgs = spark.createDataFrame([("0022200001-pbp-live", "0022200001", "{not json")], "topic string, key string, value string")
    row = decode_events(msgs).collect()[0]
    assert row.is_bad and row.game_id is None and row.action_number is None


def test_replayed_micro_batch_publishes_once(spark, data_root, scratch_dir):
    """A micro-batch run again under the same batch id (as after a restart
    between its write and its commit) adds nothing; the next batch goes on
    from the stored marks."""
    from courtline.operators.live import game_teams
    from courtline.sources.landed import BOX_SCORES, read_table
    src = os.path.join(data_root, "sf0.001")
    snaps = spark.read.schema(schemas.LIVE_SNAPSHOTS).parquet(os.path.join(src, "live_snapshots.parquet"))
    middle = snaps.selectExpr("percentile_approx(poll_seq, 0.5)").first()[0]
    first, second = snaps.where(F.col("poll_seq") <= middle), snaps.where(F.col("poll_seq") > middle)
    out, marks = os.path.join(scratch_dir, "messages"), os.path.join(scratch_dir, "marks")
    teams = game_teams(read_table(spark, src, BOX_SCORES))
    publish = micro_batch_publisher(spark, teams, out, marks)
    publish(first, 0)
    once = _stream_rows(spark, out)
    publish(first, 0)
    assert _stream_rows(spark, out) == once
    publish(second, 1)
    batch = sorted(tuple(r) for r in live_jobs.batch_live_events(spark, src).collect())
    assert _stream_rows(spark, out) == batch


def test_late_box_score_loses_no_events(spark, scratch_dir):
    """Polls before a game's box score neither emit nor advance its mark."""
    def polls(upto, seq):
        # Invented polls: each shows all actions so far.
        actions = [{"actionNumber": n} for n in range(1, upto + 1)]
        return spark.createDataFrame([{"game_id": "0022200001", "poll_seq": seq, "game": {"actions": actions}}], schemas.LIVE_SNAPSHOTS)

    out, marks = os.path.join(scratch_dir, "late"), os.path.join(scratch_dir, "late-marks")
    none = spark.createDataFrame([], "game_id string, home_team_id bigint, away_team_id bigint")
    teams = spark.createDataFrame([("0022200001", 1, 2)], none.schema)
    micro_batch_publisher(spark, none, out, marks)(polls(3, 1), 0)
    # A crash left a write of the next batch unfinished.
    os.makedirs(os.path.join(out, "batch_id=1", "attempt=0"))
    publish = micro_batch_publisher(spark, teams, out, marks)
    publish(polls(4, 2), 1)
    assert finished_write(spark, os.path.join(out, "batch_id=1")) is not None
    assert [r[2] for r in _stream_rows(spark, out)] == [1, 2, 3, 4]
    with pytest.raises(RuntimeError):
        publish(polls(5, 3), 7)


def test_undecodable_messages_are_counted(spark, scratch_dir):
    # Made-up messages, one of them deliberately broken.
    rows = [("0022200001-pbp-live", "0022200001", v) for v in ('{"action_number": 1}', "{not json")]
    spark.createDataFrame(rows, "topic string, key string, value string").write.parquet(os.path.join(scratch_dir, "in"))
    live_jobs.read_live_events(spark, os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "read"))
    counts = spark.read.parquet(os.path.join(scratch_dir, "read", "message_counts")).collect()
    assert [(r.messages, r.bad_messages) for r in counts] == [(2, 1)]
