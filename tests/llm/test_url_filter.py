"""URL rules against a check of every rule for every URL, on made-up URLs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm import url_filter

RULES = "host string, path string, verdict string"


@pytest.fixture(scope="module", autouse=True)
def checkpoints(spark):
    from courtline.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)


def parts(url):
    if "://" not in (url or ""):
        return "", ""
    rest = url.split("://", 1)[1]
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    path = rest[end:].split("?")[0].split("#")[0]
    return "".join(c.lower() if c.isascii() else c for c in rest[:end]), path


def expected(url, rules):
    host, path = parts(url)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_rules_equal_brute_force(spark, monkeypatch):
    draw = random.Random(2)
    host = lambda: ".".join(draw.choices(["a", "b", "example", "É", "x-y"], k=draw.randint(1, 4)))
    path = lambda: "".join(draw.choices(["/", "a", "b/", "//"], k=draw.randint(0, 5)))
    rules = list({(h, "/" + p if p else ""): (h, "/" + p if p else "", draw.choice(["allow", "block"])) for h, p in ((host(), path()) for _ in range(60))}.values())
    urls = [f"{draw.choice(['http', 'HTTPS'])}://{host().upper() if draw.random() < 0.2 else host()}/{path()}{draw.choice(['', '?a=/b', '#/a'])}".replace("É", "É") for _ in range(300)]
    urls += [None, "", "no host", "http://", "http://a", "http://a?x/b", "x://a/\nb", "http://a/http://b/", "http://" + "a." * 50 + "b/" + "a" * 50_000] + urls[:3]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "id int, URL string, Rule string").repartition(3)
    for size in (url_filter.FILE_RULES, 25):  # in one file and in several
        monkeypatch.setattr(url_filter, "FILE_RULES", size)
        got = url_filter.filter_urls(pages, spark.createDataFrame(rules + rules[:5] + [(None, "/", "block"), ("a", "/", None)], RULES), "URL")
        assert got.columns == ["id", "URL", "host", "path", "rule", "verdict"]
        assert {r.id: tuple(r)[2:] for r in got.collect()} == {i: expected(u, rules) for i, u in enumerate(urls)}


def test_without_rules_or_pages(spark):
    none = spark.createDataFrame([], RULES)
    pages = spark.createDataFrame([("http://a/b",)], "url string")
    assert [tuple(r) for r in url_filter.filter_urls(pages, none, otherwise="block").collect()] == [("http://a/b", "a", "/b", None, "block")]
    assert url_filter.filter_urls(pages, spark.createDataFrame([("a", None, "block")], RULES)).first().rule == "a"
    assert url_filter.filter_urls(pages.limit(0), spark.createDataFrame([("a", None, "block")], RULES)).count() == 0


def test_rules_with_one_hash_are_told_apart():
    rules = pa.RecordBatch.from_pydict({"key": [3, 7, 7, 7], "host": ["c", "a", "b", "a"], "path": ["", "/", "/", "/x"], "verdict": ["allow", "allow", "block", "block"]})
    assert [x.tolist() for x in url_filter.equal_keys(np.array([3, 7, 7, 7]), np.array([7, 5, 3]))] == [[0, 0, 0, 2], [1, 2, 3, 0]]
    keys = pa.array([[7], [7, 5], [5], []], pa.list_(pa.int64()))
    found = url_filter.longest_rules([rules], keys, pa.array(["b", "a", "a", "c"]), pa.array(["/x", "/x", "/x", ""]))
    assert found == [("b", "/", "block"), ("a", "/x", "block"), None, None]
