"""Compare a Spark job's rows with its reference SQL run on DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("season_pages", "game_documents", "box_scores", "live_snapshots", "topic_messages")


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return "∅"
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return f"{round(v, 9) + 0.0:.9f}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(_norm(x) for x in v) + "]"
    if isinstance(v, bool):
        return str(int(v))
    return str(v)


def normalised(rows):
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def compare(spark_cols, spark_rows, sql_cols, sql_rows, limit: int = 5):
    """Return a list of differences (empty when equal as multisets)."""
    problems = []
    if list(spark_cols) != list(sql_cols):
        problems.append(f"columns differ: {list(spark_cols)} vs {list(sql_cols)}")
        return problems
    a, b = normalised(spark_rows), normalised(sql_rows)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    if only_a or only_b or (a != b and not problems):
        problems.append(f"only in spark: {only_a}\nonly in sql: {only_b}")
    return problems
