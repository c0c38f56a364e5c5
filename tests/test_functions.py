"""Hand-worked cases for the column expressions and small operators."""

from pyspark.sql import functions as F

from courtline.functions import (
    classify_event, classify_live_event, clock_seconds, parse_score, relabel_untyped, season_code,
)
from courtline.functions.events import is_assist, is_block, is_steal
from courtline.operators import listings, live, plays
from courtline.schemas import TEAM_GAME_COLUMNS


def _one(spark, values, dtype, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_clock_seconds(spark):
    good = ["PT05M00.00S", "PT05M00.90S", "PT05M01.00S", "PT00M00.40S", "PT4M7S", "4:07"]
    assert _one(spark, good, "string", clock_seconds) == [300, 300, 301, 0, 247, 247]
    bad = ["PT30S", "4:07.5", "1:02:03", "PTxxMyyS", "", None, "PT-1M05S", " 4:07", "4 :07", "4:07\n", "PT05M01.00S\n"]
    assert _one(spark, bad, "string", clock_seconds) == [None] * len(bad)


def test_clock_seconds_overflow_is_null(spark):
    assert _one(spark, ["PT99999999999999999999M00S", "PT1M1e400S"], "string", clock_seconds) == [None, None]


def test_parse_score(spark):
    assert _one(spark, ["0", " 7 ", "7.0", "abc", "", None, "+3", "-2", "1_0", "104.0"], "string",
                parse_score) == [0, 7, None, None, None, None, 3, -2, None, None]
    assert _one(spark, ["7\n", "\n7", "99999999999"], "string", parse_score) == [None] * 3


def test_listing_numbers(spark):
    """Decimal columns take numbers as JSON writes them; whole columns only a sign and digits."""
    texts = {"1.5e-1": (0.15, None), "2E2": (200.0, None), " +0.5 ": (0.5, None), "7": (7.0, 7), "-3": (-3.0, -3), "12345678901": (12345678901.0, None)}
    texts |= dict.fromkeys([".5", "5.", "1e", "e5", "1e999", "NaN", "Infinity", "1_0", "7\n", "", None], (None, None))
    at = [name for name, _ in TEAM_GAME_COLUMNS].index
    rows = []
    for i, text in enumerate(texts):
        row = [None] * len(TEAM_GAME_COLUMNS)
        row[at("fg_pct")] = row[at("points")] = text
        rows.append((i, row))
    rows.append((99, ["short"]))
    decoded = listings.decode_team_games(spark.createDataFrame(rows, "i int, row array<string>")).orderBy("i").collect()
    assert [(r.fg_pct, r.points) for r in decoded] == list(texts.values())


def test_season_code(spark):
    assert _one(spark, ["0042200401", "0022", "00", ""], "string", season_code) == ["22", "2", "", ""]


def test_classify_event(spark):
    assert _one(spark, ["Made Shot", "made shot", "Timeout", None, "Steal", "Made Shot "], "string",
                classify_event) == ["Made Shot", "Invalid", "Invalid", "Invalid", "Steal", "Invalid"]


def test_classify_live_event(spark):
    df = spark.createDataFrame(
        [(0, "3PT", "Made"), (1, "2pt", None), (2, "freethrow", "made"), (3, "steal", None), (4, "foul", None),
         (5, "FreeThrow", "Made"), (6, "rebound", "Made"), (7, None, "Made"), (8, "", None), (9, "turnover", None)],
        "i int, t string, r string")
    got = [r[0] for r in df.orderBy("i").select(classify_live_event(F.col("t"), F.col("r"))).collect()]
    assert got == ["Made Shot", "Missed Shot", "Missed Free Throw", "Turnover", None, "Made Free Throw",
                   "Rebound", None, None, "Turnover"]


def test_description_tags(spark):
    df = spark.createDataFrame(
        [(0, "Invalid", "BLK"), (1, "Invalid", "STL"), (2, "Invalid", "BLK STL"), (3, "Made Shot", "x (AST)"),
         (4, "Made Shot", None), (5, "Rebound", "BLK"), (6, "Invalid", "blk")],
        "i int, t string, d string")
    t, d = F.col("t"), F.col("d")
    rows = df.orderBy("i").select(is_assist(t, d).cast("int"), is_block(t, d).cast("int"),
                                  is_steal(t, d).cast("int"), relabel_untyped(t, d)).collect()
    assert [tuple(r) for r in rows] == [
        (0, 1, 0, "Block"), (0, 0, 1, "Steal"), (0, 1, 0, "Block"), (1, 0, 0, "Made Shot"),
        (0, 0, 0, "Made Shot"), (0, 0, 0, "Rebound"), (0, 0, 0, "Invalid")]


def test_team_game_outcomes(spark):
    rows = spark.createDataFrame(
        [("g", 1, "BBB @ AAA", "L"), ("g", 2, "BBB @ AAA", "W"), ("h", 3, "AAA vs. BBB", None),
         ("h", 4, "AAA vs. BBB", "W"), ("k", 5, None, "W"), ("k", 6, "AAA VS. BBB", "W")],
        "game_id string, team_id bigint, matchup string, wl string")
    got = {r.team_id: (r.is_home_team, r.is_home_win)
           for r in listings.team_game_outcomes(rows).collect()}
    assert got == {1: (0, 1), 2: (0, 0), 3: (1, 0), 4: (1, 1), 6: (0, 0)}


def test_latest_team_game_last_row_wins(spark):
    import datetime as dt
    t0, t1 = dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 2)
    rows = spark.createDataFrame(
        [(t0, 0, "g", 1, "A vs. B", "W"), (t0, 5, "g", 1, "A vs. B", "L"), (t1, 0, "g", 1, "A vs. B", None),
         (t0, 1, None, 1, "A vs. B", "W"), (t0, 2, "g", None, "A vs. B", "W")],
        "fetched_at timestamp, row_pos int, game_id string, team_id bigint, matchup string, wl string")
    got = [tuple(r) for r in listings.latest_team_game(rows).select("game_id", "team_id", "wl").collect()]
    assert got == [("g", 1, None)]


def test_filter_clutch_plays(spark):
    df = spark.createDataFrame([(4, 300, -5), (5, 0, 5), (3, 10, 0), (4, 301, 0), (4, 10, 6)],
                               "period int, pc_time int, score_margin int")
    kept = [tuple(r) for r in plays.filter_clutch_plays(df).collect()]
    assert sorted(kept) == [(4, 300, -5), (5, 0, 5)]


def _possession(spark, rows):
    df = spark.createDataFrame(rows, "i int, t string, sub string, event_team int, team_id bigint, "
                                     "prev_team_id bigint, has_prev int")
    expr = plays.possession_side(F.col("t"), F.col("sub"), F.col("event_team"), F.col("team_id"),
                                 F.col("prev_team_id"), F.col("has_prev"))
    return [r[0] for r in df.orderBy("i").select(expr).collect()]


def test_possession_fouls_and_violations(spark):
    rows = [(0, "Foul", "Offensive Charge", 1, 100, 100, 1), (1, "Foul", "Personal", 1, 100, 100, 1),
            (2, "Foul", "Defensive Technical", 1, 100, 100, 1), (3, "Foul", "Other", 1, 100, 100, 1),
            (4, "Violation", "Defensive Goaltending", 1, 100, 100, 1),
            (5, "Violation", "Defense 3 Second", 1, 100, 100, 1), (6, "Violation", None, 1, 100, 100, 1),
            (7, "Steal", None, 1, 100, 100, 1), (8, "Made Free Throw", None, 1, 100, 100, 1),
            (9, "Foul", None, 1, 100, 100, 1), (10, "Made Shot", None, 0, 101, 100, 1)]
    assert _possession(spark, rows) == [1, 0, 1, None, 0, 1, 1, 0, None, None, 0]


def test_possession_rebounds(spark):
    rows = [(0, "Rebound", "", 1, 100, 100, 1), (1, "Rebound", "", 1, 100, 101, 1),
            (2, "Rebound", "", 1, 100, None, 1), (3, "Rebound", "", 1, 100, None, 0)]
    assert _possession(spark, rows) == [1, 0, 0, None]


def test_live_sides_and_margin(spark):
    df = spark.createDataFrame([(0, 100, 100), (1, 101, 100), (2, 100, 101), (3, None, 100)],
                               "i int, team bigint, poss bigint")
    home = F.lit(100).cast("bigint")
    got = [tuple(r) for r in df.orderBy("i").select(
        live.live_event_team(F.col("team"), home), live.live_possession_team(F.col("team"), home, F.col("poss"))
    ).collect()]
    assert got == [(1, 1), (0, 0), (1, 0), (0, 0)]
    sc = spark.createDataFrame([(0, 5, 0), (1, 5, 2), (2, None, 2)], "i int, h int, a int")
    assert [r[0] for r in sc.orderBy("i").select(live.live_score_margin(F.col("h"), F.col("a"))).collect()] \
        == [0, 3, 0]


def test_possession_rule_names_the_deciding_rule(spark):
    rows = [(0, "Foul", "Offensive Charge", 1, 100, 100, 1), (1, "Foul", "Personal", 1, 100, 100, 1),
            (2, "Foul", "Other", 1, 100, 100, 1), (3, "Violation", "Defensive Goaltending", 1, 100, 100, 1),
            (4, "Violation", None, 1, 100, 100, 1), (5, "Steal", None, 1, 100, 100, 1),
            (6, "Made Free Throw", None, 1, 100, 100, 1), (7, "Made Shot", None, 0, 101, 100, 1),
            (8, "Rebound", "", 1, 100, 100, 1), (9, "Rebound", "", 1, 100, 101, 1),
            (10, "Rebound", "", 1, 100, None, 0), (11, None, None, 1, 100, 100, 1)]
    df = spark.createDataFrame(rows, "i int, t string, sub string, event_team int, team_id bigint, "
                                     "prev_team_id bigint, has_prev int")
    cols = [F.col(c) for c in ("t", "sub", "event_team", "team_id", "prev_team_id", "has_prev")]
    got = [(r[0], r[1]) for r in df.orderBy("i").select(plays.possession_rule(*cols),
                                                         plays.possession_side(*cols)).collect()]
    assert got == [("offensive foul", 1), ("defensive foul", 0), ("no rule", None),
                   ("defensive violation", 0), ("violation", 1), ("defensive event", 0),
                   ("no rule", None), ("own-ball event", 0), ("rebound, same team", 1),
                   ("rebound, other team", 0), ("rebound, first action", None), ("no rule", None)]
