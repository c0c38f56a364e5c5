"""Building blocks of the reference SQL (DuckDB dialect).

Every job with an exact result carries a reference statement beside its
code, named ``<JOB>_SQL``.  Each statement reads the landed tables as views
under their table names (``season_pages``, ``game_documents``,
``box_scores``, ``live_snapshots``) and returns the same columns as its job,
with the same default parameters.  The statements are written for clarity,
not speed: they are a second, independent statement of each job's result,
and the tests compare the Spark jobs with them.  Jobs whose result depends
on a fitted model, on an estimate, or on JSON text layout have none.
"""

from __future__ import annotations

SCORE_SEASON = "2022-23"
TRAIN_SEASON = "2021-22"


def whole_number(x: str, dtype: str = "INTEGER") -> str:
    """Text read as a whole number: optional sign and digits after trimming."""
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS {dtype}) END)"


def decimal_number(x: str) -> str:
    """Text read as a decimal number: optional sign, digits, fraction and exponent; null if infinite."""
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST(trim({x}) AS DOUBLE)) THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def clock_seconds(x: str) -> str:
    iso = "PT([0-9]+)M([0-9]+(\\.[0-9]*)?)S"
    colon = "([0-9]+):([0-9]+)"
    return (
        f"(CASE WHEN regexp_full_match({x}, '{iso}') THEN TRY_CAST("
        f"TRY_CAST(regexp_extract({x}, '{iso}', 1) AS BIGINT) * 60 "
        f"+ CAST(floor(CAST(regexp_extract({x}, '{iso}', 2) AS DOUBLE)) AS BIGINT) AS INTEGER) "
        f"WHEN regexp_full_match({x}, '{colon}') THEN TRY_CAST("
        f"TRY_CAST(regexp_extract({x}, '{colon}', 1) AS BIGINT) * 60 "
        f"+ TRY_CAST(regexp_extract({x}, '{colon}', 2) AS BIGINT) AS INTEGER) END)"
    )


_TEAM_GAME_TYPES = [
    ("season_id", "s"), ("team_id", "b"), ("team_abbreviation", "s"), ("team_name", "s"),
    ("game_id", "s"), ("game_date", "s"), ("matchup", "s"), ("wl", "s"), ("minutes", "i"),
    ("points", "i"), ("fgm", "i"), ("fga", "i"), ("fg_pct", "d"), ("fg3m", "i"), ("fg3a", "i"),
    ("fg3_pct", "d"), ("ftm", "i"), ("fta", "i"), ("ft_pct", "d"), ("oreb", "i"), ("dreb", "i"),
    ("reb", "i"), ("ast", "i"), ("stl", "i"), ("blk", "i"), ("tov", "i"), ("pf", "i"),
    ("plus_minus", "d"),
]


def _decoded_value(i: int, name: str, kind: str) -> str:
    v = f"row[{i + 1}]"
    if kind == "s":
        return f"{v} AS {name}"
    if kind == "d":
        return f"{decimal_number(v)} AS {name}"
    return f"{whole_number(v, 'BIGINT' if kind == 'b' else 'INTEGER')} AS {name}"


_DECODED_COLUMNS = ",\n    ".join(_decoded_value(i, n, k) for i, (n, k) in enumerate(_TEAM_GAME_TYPES))

# Event classes an archived action type may carry (exact match).
EVENT_TYPES = ("'Invalid', 'Assist', 'Block', 'Made Shot', 'Missed Shot', 'Foul', 'Free Throw', "
                "'Made Free Throw', 'Missed Free Throw', 'Rebound', 'Steal', 'Turnover', 'Violation'")

# Side in possession by the rule table (first match wins), over the
# with_context columns.
POSSESSION_SIDE = """CASE
      WHEN event_msg_type IN ('Assist', 'Made Shot', 'Missed Shot', 'Free Throw', 'Turnover') THEN event_team
      WHEN event_msg_type IN ('Block', 'Steal') THEN 1 - event_team
      WHEN event_msg_type = 'Foul' AND (sub IN ('Away From Play', 'Double Personal', 'Loose Ball', 'Transition Take')
           OR contains(sub, 'Flagrant') OR contains(sub, 'Offense') OR contains(sub, 'Offensive')
           OR contains(sub, 'Technical')) THEN event_team
      WHEN event_msg_type = 'Foul' AND (sub IN ('Clear Path', 'Personal', 'Personal Take', 'Shooting')
           OR contains(sub, 'Defense') OR contains(sub, 'Defensive')) THEN 1 - event_team
      WHEN event_msg_type = 'Rebound' AND has_prev = 0 THEN NULL
      WHEN event_msg_type = 'Rebound' AND prev_team_id IS NOT DISTINCT FROM team_id THEN event_team
      WHEN event_msg_type = 'Rebound' THEN 1 - event_team
      WHEN event_msg_type = 'Violation' AND contains(sub, 'Defensive') THEN 1 - event_team
      WHEN event_msg_type = 'Violation' THEN event_team
    END"""

# Listings: pages -> positional rows -> typed rows -> latest row per
# season, game and team -> home side and home result.
LISTING_CTES = f"""
listing_rows AS (
  SELECT season_label, fetched_at,
    CAST(generate_subscripts(resultSets[1].rowSet, 1) - 1 AS INTEGER) AS row_pos,
    unnest(resultSets[1].rowSet) AS row
  FROM season_pages
),
decoded AS (
  SELECT season_label, fetched_at, row_pos,
    {_DECODED_COLUMNS}
  FROM listing_rows WHERE len(row) >= 28
),
latest_listing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY season_label, game_id, team_id
                                 ORDER BY fetched_at DESC, row_pos DESC) AS rn
    FROM decoded WHERE game_id IS NOT NULL AND team_id IS NOT NULL) WHERE rn = 1
),
outcomes AS (
  SELECT *,
    CAST(contains(matchup, 'vs.') AS INTEGER) AS is_home_team,
    CAST(CASE WHEN contains(matchup, 'vs.') THEN coalesce(wl = 'W', false)
              ELSE coalesce(wl = 'L', false) END AS INTEGER) AS is_home_win
  FROM latest_listing WHERE matchup IS NOT NULL
)"""

# Archived actions: latest usable document per game, actions in feed
# order, period range, typed plays, scores filled forward, previous team.
ARCHIVE_CTES = f"""
latest_docs AS (
  SELECT game_id, max(fetched_at) AS fetched_at, arg_max(game, fetched_at) AS game
  FROM game_documents WHERE game.gameId IS NOT NULL GROUP BY game_id
),
raw_actions AS (
  SELECT game_id, fetched_at,
    CAST(generate_subscripts(game.actions, 1) - 1 AS INTEGER) AS action_pos,
    unnest(game.actions) AS a
  FROM latest_docs
),
actions AS (
  SELECT game_id, action_pos, a.actionNumber AS action_number, {whole_number('a.period')} AS period,
    a.clock AS clock, a.teamId AS team_id, a.personId AS person_id, a.playerName AS player_name,
    a.actionType AS action_type, a.subType AS sub_type, a.description AS description,
    a.scoreHome AS score_home, a.scoreAway AS score_away, a.pointsTotal AS points_total
  FROM raw_actions
),
in_range AS (SELECT * FROM actions WHERE period BETWEEN 4 AND 10),
plays AS (
  SELECT game_id, action_pos, substr(game_id, 4, 2) AS season, team_id, person_id AS player_id,
    player_name, coalesce(period, 0) AS period, {clock_seconds('clock')} AS pc_time,
    action_number AS event_num,
    CASE WHEN action_type IN ({EVENT_TYPES}) THEN action_type ELSE 'Invalid' END AS event_msg_type,
    sub_type AS event_msg_action_type, description,
    {whole_number('score_away')} AS away_score, {whole_number('score_home')} AS home_score,
    {whole_number('points_total')} AS total_score
  FROM in_range
),
filled AS (
  SELECT game_id, action_pos, season, team_id, player_id, player_name, period, pc_time, event_num,
    event_msg_type, event_msg_action_type,
    last_value(away_score IGNORE NULLS) OVER wf AS away_score,
    last_value(home_score IGNORE NULLS) OVER wf AS home_score,
    last_value(total_score IGNORE NULLS) OVER wf AS total_score,
    lag(team_id) OVER wo AS prev_team_id,
    CASE WHEN row_number() OVER wo > 1 THEN 1 ELSE 0 END AS has_prev
  FROM plays
  WINDOW wf AS (PARTITION BY game_id ORDER BY action_pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wo AS (PARTITION BY game_id ORDER BY action_pos)
),
filled_m AS (SELECT *, CAST(home_score - away_score AS INTEGER) AS score_margin FROM filled),
valid AS (
  SELECT * FROM filled_m
  WHERE player_id IS NOT NULL AND team_id IS NOT NULL AND period IS NOT NULL AND pc_time IS NOT NULL
    AND score_margin IS NOT NULL AND event_msg_type IS NOT NULL AND event_msg_type <> 'Invalid'
),
clutch_candidates AS (
  SELECT * FROM valid WHERE period >= 4 AND pc_time <= 300 AND score_margin BETWEEN -5 AND 5
),
with_context AS (
  SELECT o.season_label, c.*, o.is_home_team AS event_team, o.is_home_win AS home_win,
    coalesce(c.event_msg_action_type, '') AS sub
  FROM clutch_candidates c JOIN outcomes o ON c.game_id = o.game_id AND c.team_id = o.team_id
),
clutch_all AS (
  SELECT season_label, game_id, action_pos, season, event_team,
    CAST({POSSESSION_SIDE} AS INTEGER) AS possession_team,
    home_win, team_id, player_id, player_name, period, pc_time, event_num, event_msg_type,
    event_msg_action_type, away_score, home_score, total_score, score_margin
  FROM with_context
)"""

# Model preparation with the training season's vocabulary and statistics,
# then scoring with the illustrative coefficients the jobs use by default.
MODEL_CTES = f"""
prepared AS (
  SELECT * EXCLUDE (t, st) REPLACE (event_label AS event_msg_type), event_label FROM (
    SELECT *, CASE WHEN t = 'Foul' THEN 'Foul - ' || st ELSE t END AS event_label FROM (
      SELECT *, coalesce(event_msg_type, 'MISSING') AS t,
        coalesce(event_msg_action_type, 'Unknown') AS st
      FROM clutch_all WHERE possession_team IS NOT NULL))
),
vocab AS (
  SELECT event_label, CAST(row_number() OVER (ORDER BY event_label) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT event_label FROM prepared WHERE season_label = '{TRAIN_SEASON}')
),
encoded AS (
  SELECT p.*, coalesce(v.code, -1) AS event_code FROM prepared p LEFT JOIN vocab v USING (event_label)
),
stats AS (
  SELECT
    avg(period) AS m1, stddev_pop(period) AS s1, avg(pc_time) AS m2, stddev_pop(pc_time) AS s2,
    avg(away_score) AS m3, stddev_pop(away_score) AS s3, avg(home_score) AS m4, stddev_pop(home_score) AS s4,
    avg(possession_team) AS m5, stddev_pop(possession_team) AS s5,
    avg(event_team) AS m6, stddev_pop(event_team) AS s6, avg(event_code) AS m7, stddev_pop(event_code) AS s7
  FROM encoded WHERE season_label = '{TRAIN_SEASON}'
),
scaled AS (
  SELECT e.*,
    (CAST(period AS DOUBLE) - m1) / (CASE WHEN s1 > 0 THEN s1 ELSE 1.0 END) AS period_scaled,
    (CAST(pc_time AS DOUBLE) - m2) / (CASE WHEN s2 > 0 THEN s2 ELSE 1.0 END) AS pc_time_scaled,
    (CAST(away_score AS DOUBLE) - m3) / (CASE WHEN s3 > 0 THEN s3 ELSE 1.0 END) AS away_score_scaled,
    (CAST(home_score AS DOUBLE) - m4) / (CASE WHEN s4 > 0 THEN s4 ELSE 1.0 END) AS home_score_scaled,
    (CAST(possession_team AS DOUBLE) - m5) / (CASE WHEN s5 > 0 THEN s5 ELSE 1.0 END) AS possession_team_scaled,
    (CAST(event_team AS DOUBLE) - m6) / (CASE WHEN s6 > 0 THEN s6 ELSE 1.0 END) AS event_team_scaled,
    (CAST(event_code AS DOUBLE) - m7) / (CASE WHEN s7 > 0 THEN s7 ELSE 1.0 END) AS event_code_scaled
  FROM encoded e, stats
),
scored_all AS (
  SELECT *, 1.0 - home_win_probability AS away_win_probability,
    CAST(home_win_probability > 0.5 AS INTEGER) AS predicted_winner
  FROM (
    SELECT *, 1.0 / (1.0 + exp(-(0.1 + 0.05 * period_scaled + -0.1 * pc_time_scaled
      + -0.8 * away_score_scaled + 0.8 * home_score_scaled + 0.3 * possession_team_scaled
      + 0.1 * event_team_scaled + 0.02 * event_code_scaled))) AS home_win_probability
    FROM scaled)
),
scored AS (SELECT * FROM scored_all WHERE season_label = '{SCORE_SEASON}'),
changes AS (
  SELECT *, home_win_probability - prior_home_win_probability AS delta_home_win_probability,
    away_win_probability - prior_away_win_probability AS delta_away_win_probability,
    row_number() OVER wg AS seq
  FROM (
    SELECT *, coalesce(lag(home_win_probability) OVER wg, 0.0) AS prior_home_win_probability,
      coalesce(lag(away_win_probability) OVER wg, 0.0) AS prior_away_win_probability
    FROM scored
    WINDOW wg AS (PARTITION BY game_id ORDER BY period, pc_time DESC, event_num, action_pos))
  WINDOW wg AS (PARTITION BY game_id ORDER BY period, pc_time DESC, event_num, action_pos)
),
impact AS (
  SELECT *, cents / 100.0 AS clutch_impact_rtg, acting_cents / 100.0 AS acting_rtg FROM (
    SELECT * REPLACE (coalesce(player_name, '0') AS player_name),
      CAST(round_even(100.0 * (CASE WHEN coalesce(possession_team, 0) = 1
        THEN coalesce(delta_home_win_probability, 0.0) ELSE coalesce(delta_away_win_probability, 0.0) END
        * 100.0), 0) AS BIGINT) AS cents,
      CAST(round_even(100.0 * (CASE WHEN coalesce(event_team, 0) = 1
        THEN coalesce(delta_home_win_probability, 0.0) ELSE coalesce(delta_away_win_probability, 0.0) END
        * 100.0), 0) AS BIGINT) AS acting_cents
    FROM changes)
),
players AS (
  SELECT season, player_name, count(DISTINCT game_id) AS games_played, sum(cents) / 100.0 AS clutch_impact_rtg
  FROM impact GROUP BY season, player_name
)"""

# Live feed: distinct non-empty polls, actions, home team, high-water mark
# (a plain running maximum over each game's rows in poll and list order).
LIVE_CTES = f"""
polls AS (
  SELECT game_id, poll_seq, any_value(game) AS game FROM live_snapshots
  WHERE len(game.actions) > 0 GROUP BY game_id, poll_seq
),
live_raw AS (
  SELECT game_id, poll_seq, CAST(generate_subscripts(game.actions, 1) - 1 AS INTEGER) AS action_pos,
    unnest(game.actions) AS a
  FROM polls
),
live_actions AS (
  SELECT game_id, poll_seq, action_pos, a.actionNumber AS action_number, a.clock AS clock,
    a.period AS period, a.teamId AS team_id, a.possession AS possession, a.actionType AS action_type,
    a.shotResult AS shot_result, a.subType AS sub_type, a.personId AS person_id,
    a.pointsTotal AS points_total, a.scoreHome AS score_home, a.scoreAway AS score_away,
    a.playerName AS player_name
  FROM live_raw
),
game_teams AS (
  SELECT game_id, arg_max(game.homeTeam.teamId, fetched_at) AS home_team_id,
    arg_max(game.awayTeam.teamId, fetched_at) AS away_team_id
  FROM box_scores WHERE game.homeTeam.teamId IS NOT NULL AND game.awayTeam.teamId IS NOT NULL
  GROUP BY game_id
),
with_home AS (SELECT l.*, g.home_team_id FROM live_actions l JOIN game_teams g USING (game_id)),
live_normal AS (
  SELECT game_id, poll_seq, action_pos, substr(game_id, 4, 2) AS season, action_number,
    {clock_seconds('clock')} AS pc_time, period, team_id,
    CAST(coalesce(team_id = home_team_id, false) AS INTEGER) AS event_team,
    CAST(coalesce(team_id = home_team_id AND home_team_id = possession, false) AS INTEGER) AS possession_team,
    CASE WHEN lower(action_type) IN ('2pt', '3pt') THEN
           CASE WHEN shot_result = 'Made' THEN 'Made Shot' ELSE 'Missed Shot' END
         WHEN lower(action_type) = 'freethrow' THEN
           CASE WHEN shot_result = 'Made' THEN 'Made Free Throw' ELSE 'Missed Free Throw' END
         WHEN lower(action_type) = 'rebound' THEN 'Rebound'
         WHEN lower(action_type) IN ('steal', 'turnover') THEN 'Turnover' END AS event_msg_type,
    sub_type AS event_msg_action_type, person_id, points_total,
    {whole_number('score_home')} AS score_home, {whole_number('score_away')} AS score_away, player_name
  FROM with_home
),
live_events_all AS (
  SELECT * EXCLUDE (player_name),
    CAST(CASE WHEN score_home IS NOT NULL AND score_away IS NOT NULL AND score_home <> 0 AND score_away <> 0
         THEN score_home - score_away ELSE 0 END AS INTEGER) AS score_margin,
    player_name
  FROM live_normal
),
marked AS (
  SELECT *, max(action_number) OVER (PARTITION BY game_id ORDER BY poll_seq, action_pos
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM live_events_all WHERE action_number IS NOT NULL
),
kept AS (SELECT * EXCLUDE (prior_max) FROM marked WHERE prior_max IS NULL OR action_number > prior_max)"""

LIVE_EVENT_COLUMNS = ("game_id, season, action_number, pc_time, period, team_id, event_team, possession_team, "
                       "event_msg_type, event_msg_action_type, person_id, points_total, score_home, score_away, "
                       "score_margin, player_name")


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


LISTING = with_ctes(LISTING_CTES)
CLUTCH = with_ctes(LISTING_CTES, ARCHIVE_CTES)
RATING = with_ctes(LISTING_CTES, ARCHIVE_CTES, MODEL_CTES)
ARCHIVE = with_ctes(ARCHIVE_CTES)
LIVE = with_ctes(LIVE_CTES)
