"""Every job that has reference SQL returns the same rows as DuckDB running it."""

import os

import pytest

from courtline.plans import archive, clutch, lineups, listings, live, model, quality, ratings, results, topics

from tests.comparison import compare, duckdb_rows

MODULES = (lineups, listings, quality, archive, clutch, model, ratings, live, results, topics)


def _statements():
    """(job name, job, statement) for every ``<JOB>_SQL`` beside its job."""
    found = []
    for module in MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and attr.isupper() and isinstance(value, str):
                name = attr[:-4].lower()
                found.append((name, getattr(module, name), value))
    return sorted(found, key=lambda item: item[0])


STATEMENTS = {name: (job, sql) for name, job, sql in _statements()}


def test_every_statement_has_its_job():
    assert len(STATEMENTS) >= 50
    assert all(callable(job) for job, _ in STATEMENTS.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    job, sql = STATEMENTS[name]
    df = job(spark, data_dir)
    cols, rows = duckdb_rows(data_dir, sql)
    problems = compare(df.columns, [tuple(r) for r in df.collect()], cols, rows)
    assert not problems, "\n".join(problems)
