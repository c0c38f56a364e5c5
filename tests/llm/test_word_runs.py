"""Repeated passages against a search of every period at every word, on made-up texts."""

import random

import numpy as np
import pytest

from courtline.llm import word_runs


def brute_force(words):
    runs = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(24, 3 * period) and end > start:
                runs.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in runs.items()), key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    found = []
    for _ in range(400):
        letters = "abcdef"[: draw.randint(1, 6)]
        words = []
        while len(words) < draw.randint(0, 300):
            passage = [draw.choice(letters) + "é" for _ in range(draw.choice([1, 2, 3, 5, 8, 9, 13, 17, 33, 40]))]
            words += (passage * draw.randint(1, 12))[: draw.randint(1, 200)]
        found.append(words)
    fibonacci = ["a", "b"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    thue_morse = ["ab"[bin(i).count("1") % 2] for i in range(2048)]
    return [*found, list(fibonacci[-1]), thue_morse, ["x"] * 3000, thue_morse * 4, [str(i % 700) for i in range(2100)], [str(i % 700) for i in range(2099)]]


def test_runs_equal_brute_force(spark, texts):
    rows = [(i, "\n \t".join(words) + " " * (i % 2), "mine") for i, words in enumerate(texts)] + [(-1, None, "x"), (-2, " \n", "x"), (-3, "", "x")]
    docs = spark.createDataFrame(rows, "id int, text string, Runs string").repartition(3)
    got = word_runs.collapse_runs(docs)
    assert got.columns == ["id", "text", "n_words", "runs", "collapsed"]
    for row in got.collect():
        words = texts[row.id] if row.id >= 0 else []
        runs = brute_force(words)
        assert [tuple(r) for r in row.runs] == runs, row.id
        assert (row.n_words, row.collapsed) == (len(words), collapse(words, runs))
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def test_transform_gives_exact_products():
    draw = np.random.default_rng(3)
    for size in (4, 64, 1024):
        a, b = draw.integers(0, word_runs.PRIME, (2, 3, size), np.uint64)
        got = word_runs.inverse(word_runs.transform(a) * word_runs.transform(b) % word_runs.PRIME)
        for x, y, z in zip(a.tolist(), b.tolist(), got.tolist()):
            at = 5 % size
            assert z[at] == sum(x[i] * y[(at - i) % size] for i in range(size)) % word_runs.PRIME
