"""Archives with empty parts, odd payloads and very large ids, on made-up pages."""

import hashlib

import pytest
from pyspark.sql import functions as F

from courtline.llm import archives, queries

PAGES = "page_id long, url string, html string"


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from courtline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)


def expected(rows):
    first = {}
    for page_id, _, html in sorted(rows):
        first.setdefault(html or "", page_id)
    out = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        again = len(payload) >= 100 and first[html] != page_id
        out[page_id] = (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", first[html] if again else None)
    return out


def test_every_page_comes_back(spark, scratch_dir):
    big = 2**63 - 1
    rows = [(5, "http://a/1", "x" * 100), (3, None, "x" * 100), (big, "http://b/", "é" * 60 + "\r\n\r\nWARC/1.1\r\n"), (-7, "http://a/2", "x" * 99), (8, "http://a/3", "x" * 99),
            (9, "no url \n", None), (10, "http://a/1", ""), (11, "http://c/", "\r\n\r\n"), (big - 1, "http://b/", "é" * 60 + "\r\n\r\nWARC/1.1\r\n")]
    pages = spark.createDataFrame(rows, PAGES)
    # The first task has no page, so it writes an archive without records.
    empty_first = spark.createDataFrame([], PAGES).union(pages.repartition(2)).union(pages.limit(0))
    empty_first.write.parquet(f"{scratch_dir}/pages.parquet")
    got = queries.capture_history(spark, scratch_dir).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(rows) and len(got) == len(rows)


def test_no_pages(spark, scratch_dir):
    spark.createDataFrame([], PAGES).write.parquet(f"{scratch_dir}/pages.parquet")
    assert queries.capture_history(spark, scratch_dir).count() == 0


def test_empty_archive_beside_a_full_one(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "http://a/", "text")], PAGES)
    for i, part in enumerate((pages.limit(0), pages)):
        archives.write_archives(part, f"{scratch_dir}/w/{i}", F.timestamp_seconds(F.lit(0)))
    assert [r.id for r in archives.read_history(spark, f"{scratch_dir}/w/*").collect()] == ["1"]
