"""Decide which texts are worth keeping by labelling their lines as content or boilerplate.

A linear-chain conditional random field reads the shape of each line and its neighbours; Viterbi
decoding marks every line.  A text is kept if at least half of its words are in content lines and
it passes two plain rules: it is not too short, and it does not mostly repeat itself.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.crf import Dense, LinearChain, fit
from courtline.llm.text import STEP, Words, add_columns, find_words, mix, space_separated, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = {"n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long"}
WINDOW = 8


def bytes_that(test: Callable[[int], bool]) -> np.ndarray:
    return np.array([test(b) for b in range(256)])


IS_SYMBOL = bytes_that(lambda b: b in SYMBOLS)
BEGINS_CHARACTER = bytes_that(lambda b: b & 0xC0 != 0x80)
IS_UPPER = bytes_that(lambda b: 0x41 <= b <= 0x5A)
IS_LOWER = bytes_that(lambda b: 0x61 <= b <= 0x7A)
IS_DIGIT = bytes_that(lambda b: 0x30 <= b <= 0x39)
IS_MARK = bytes_that(lambda b: 0x21 <= b <= 0x7E and not chr(b).isalnum() and b not in b".,")


class Lines:
    """The lines with words of some texts: where they are, repeats and shape."""

    def __init__(self, column: pa.Array):
        self.words = words = find_words(column, space_separated(), lower=False)
        self.texts = len(column)
        self.repeated = repeated_words(words)
        breaks = np.flatnonzero(words.data == 0x0A)
        begin = np.union1d(words.bounds[:-1], breaks + 1)
        begin = begin[begin < len(words.data)]
        end = np.concatenate([begin[1:], [len(words.data)]])[: len(begin)]
        end = end - (words.data[end - 1] == 0x0A) if len(end) else end
        first = np.searchsorted(words.start, begin)
        n = np.searchsorted(words.start, end) - first
        self.begin, self.end, self.n = begin[n > 0], end[n > 0], n[n > 0]
        self.first = first[n > 0]
        self.text = words.text[self.first]
        self.limits = np.flatnonzero(np.concatenate([[True], self.text[1:] != self.text[:-1], [True]])) if len(self.text) else np.zeros(1, np.int64)
        name = mix(words.span_hash(self.begin, self.end) + self.text.astype(np.uint64) * np.uint64(STEP))
        self.stutter = np.concatenate([[False], (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])])[: len(words.hash)]
        self.copy = np.ones(len(name), bool)
        self.copy[np.unique(name, return_index=True)[1]] = False

    def count(self, what: np.ndarray, begin: np.ndarray | None = None, end: np.ndarray | None = None) -> np.ndarray:
        """Bytes of a kind in each line, or in other spans."""
        total = np.concatenate([[0], np.cumsum(what[self.words.data])])
        return total[self.end if end is None else end] - total[self.begin if begin is None else begin]

    def features(self) -> Dense:
        n = self.n
        chars = np.maximum(self.count(BEGINS_CHARACTER), 1)
        lower, upper = self.count(IS_LOWER), self.count(IS_UPPER)
        again, twice = (np.concatenate([[0], np.cumsum(x)]) for x in (self.repeated, self.stutter))
        share = [self.count(IS_SYMBOL) / n, self.count(IS_MARK) / n, upper / np.maximum(upper + lower, 1), self.count(IS_DIGIT) / chars, *((x[self.first + n] - x[self.first]) / n for x in (again, twice))]
        ends = np.isin(self.words.data[self.end - 1], list(b".!?")) if len(n) else np.zeros(0, bool)
        steps = [np.minimum(x, 1) for x in share] + [x > limit for x in share for limit in (0.1, 0.3, 0.6)]
        size = [n < 3, n < 8, chars / n > 12, chars / n < 3.5, ends]
        return Dense(np.stack([np.ones(len(n)), *steps, *size], 1).astype(float))


def repeated_words(words: Words) -> np.ndarray:
    """True for words in a window of eight that is found more than once in their text."""
    name, at = windows(words, WINDOW)
    name = mix(name + words.text[at].astype(np.uint64) * np.uint64(STEP))
    order = np.argsort(name)
    same = name[order][1:] == name[order][:-1]
    twice = np.zeros(len(name), bool)
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    edge = np.zeros(len(words.hash) + WINDOW, np.int64)
    edge[at[twice]] += 1
    edge[at[twice] + WINDOW] -= 1
    return np.cumsum(edge)[: len(words.hash)] > 0


def line_features(column: pa.Array) -> list[pa.Array]:
    """Each text's line features, row by row, as bytes."""
    lines = Lines(column)
    values = lines.features().values
    cuts = np.searchsorted(lines.text, np.arange(lines.texts + 1))
    return [pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())]


def fit_lines(features: list[bytes], good: list[int]) -> LinearChain | None:
    """Learn line labels from whole texts that people rated; None without texts of both kinds."""
    width = Lines(pa.array([], pa.large_string())).features().values.shape[1]
    values = np.frombuffer(b"".join(features)).reshape(-1, width)
    size = np.array([len(f) for f in features], np.int64) // (8 * width)
    label = np.repeat(np.array(good, np.int64), size)
    if len(np.unique(label)) < 2:
        return None
    return fit(Dense(values), np.arange(len(label)), label, np.concatenate([[0], np.cumsum(size[size > 0])]), 2, passes=150)


def text_judge(model: LinearChain | None, least_words: int = 20, most_repeated: int = 30, content: float = 0.5):
    def judge(column: pa.Array) -> list[pa.Array]:
        lines = Lines(column)
        words, total = lines.words, lambda x, at: np.bincount(at, x, lines.texts).astype(np.int64)
        n = words.per_text()
        kinds = [lines.count(IS_SYMBOL, words.bounds[:-1], words.bounds[1:]), total(lines.copy, lines.text), total(lines.repeated, words.text)]
        chars = total(lines.count(BEGINS_CHARACTER, words.start, words.end), words.text)
        failed = (n < least_words) | (100 * kinds[2] > most_repeated * n)
        found = np.ones(len(lines.n), np.int8) if model is None else model.best_labels(lines.features().dot(model.emission), lines.limits)
        share = total(found * lines.n, lines.text) / np.maximum(n, 1)
        return [*map(pa.array, (n, chars, *kinds)), pa.array(failed), pa.array(~failed & (share >= content)), pa.array(share)]

    return judge


def judge_texts(docs: DataFrame, ratings: DataFrame, text: str = "text", id: str = "doc_id", keep: list[str] | None = None, sample: int = 3000) -> DataFrame:
    """Rows of ``docs`` (columns ``keep``, all by default) with counts and a verdict on their text.

    New columns: ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept``
    and ``content_share``, the share of words in content lines.  ``ratings`` has an id and
    ``quality`` 0 or 1; the model is fitted on the ``sample`` rated texts with the smallest id
    hashes.  Without ratings of both kinds only the plain rules decide.  A null text has no words.
    """
    name = F.col(f"`{id}`")
    chosen = (
        ratings.where(name.isNotNull() & F.col("quality").isin(0, 1))
        .select(name.alias("rated"), F.col("quality").cast("int").alias("quality"))
        .orderBy(F.xxhash64("rated"), "rated", "quality")
        .limit(sample)
    )
    # At most ``sample`` ids, so they fit any executor.
    rated = docs.select(name.alias("rated"), F.col(f"`{text}`").alias("text")).join(F.broadcast(chosen), "rated").where("text is not null")
    # Only the numbers that describe the lines leave the tasks, not the texts.
    sampled = add_columns(rated, "text", line_features, {"lines": "binary"}, keep=["rated", "quality"])
    rows = sampled.orderBy(F.xxhash64("rated"), "lines", "quality").limit(sample).select("lines", "quality").collect()
    model = fit_lines([r["lines"] for r in rows], [r["quality"] for r in rows]) if rows else None
    fields = COUNTS | {"base_failed": "boolean", "kept": "boolean", "content_share": "double"}
    return add_columns(docs, text, text_judge(model), fields, keep)
