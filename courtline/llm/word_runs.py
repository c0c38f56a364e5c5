"""Find stretches of a text that repeat one passage over and over, and keep the passage once.

A run with period q holds a block of about q words that comes again q words later.  At block sizes 8,
16, 32, ... every block of the texts is compared with all positions of the window that follows it, by
convolution: the sum of squared differences between the numbers of their words is 0 where the block
comes again.  A number-theoretic transform gives these sums exactly.  Each distance found is a seed,
from which the stretch with that period is extended word by word to both sides.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from courtline.llm.text import STEP, Words, add_columns, find_words, mix, space_separated

#: The transform counts modulo 15 * 2**27 + 1, of which 31 is a primitive root.
PRIME, ROOT = 15 * 2**27 + 1, 31
#: The smallest block; it also finds the periods up to its own size.
BLOCK = 8
#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Numbers that are transformed at once.
BATCH = 1 << 20
SPACE = 0x20


@lru_cache(maxsize=None)
def root_powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(ROOT, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    table = np.ones(size // 2, np.uint64)
    done = 1
    while done < len(table):
        table[done : 2 * done] = table[:done] * np.uint64(pow(root, done, PRIME)) % PRIME
        done *= 2
    return table


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each row; the result is in bit-reversed order."""
    count, half = rows.shape[0], rows.shape[1] // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME * root_powers(2 * half, False) % PRIME], 2)
        half //= 2
    return rows.reshape(count, -1)


def inverse(rows: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    count, size, half = *rows.shape, 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * root_powers(2 * half, True) % PRIME
        rows = np.stack([(a + b) % PRIME, (a + (PRIME - b)) % PRIME], 2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % PRIME


def occurrences(key: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words from ``starts`` and the distances, up to twice the size, at which they come again.

    Words are numbered with few enough numbers that the sums stay under the prime.  Different words
    can then share a number, so a distance may also be given for a block that is only nearly equal.
    """
    number = (key % np.uint64(math.isqrt((PRIME - 1) // size))).astype(np.int64)
    number = np.concatenate([number, np.zeros(3 * size, np.int64)])
    found = [(starts[:0], starts[:0])]
    step = max(1, BATCH // (4 * size))
    for a in range(0, len(starts), step):
        some = starts[a : a + step]
        block = number[some[:, None] + np.arange(size)]
        window = number[some[:, None] + np.arange(1, 3 * size)]
        both = np.zeros((2, len(some), 4 * size), np.uint64)
        both[0, :, :size], both[1, :, : 3 * size - 1] = block[:, ::-1], window
        product = inverse(transform(both[0]) * transform(both[1]) % PRIME)[:, size - 1 : 3 * size - 1].astype(np.int64)
        squares = np.pad(np.cumsum(window**2, 1), ((0, 0), (1, 0)))
        differences = (block**2).sum(1)[:, None] + squares[:, size:] - squares[:, :-size] - 2 * product
        row, distance = np.nonzero(differences == 0)
        found.append((some[row], distance + 1))
    start, distance = (np.concatenate(part) for part in zip(*found, strict=True))
    inside = start + distance + size <= len(key)
    return start[inside], distance[inside]


def extend(key: np.ndarray, at: int, distance: int) -> tuple[int, int]:
    """The largest range around ``at`` whose words all come again after ``distance`` words."""
    low = high = at
    step = 64
    while high + distance < len(key):
        end = min(high + step, len(key) - distance)
        other = np.flatnonzero(key[high:end] != key[high + distance : end + distance])
        if len(other):
            high += int(other[0])
            break
        high, step = end, 2 * step
    step = 64
    while low and high > at:
        start = max(0, low - step)
        other = np.flatnonzero(key[start:low] != key[start + distance : low + distance])
        if len(other):
            low = start + int(other[-1]) + 1
            break
        low, step = start, 2 * step
    return low, high


def next_same(key: np.ndarray) -> np.ndarray:
    """How many words further each word comes again; a large number if it doesn't."""
    order = np.argsort(key, kind="stable")
    same = key[order[1:]] == key[order[:-1]]
    ahead = np.full(len(key), np.iinfo(np.int64).max)
    ahead[order[:-1][same]] = (order[1:] - order[:-1])[same]
    return ahead


def find_runs(key: np.ndarray, longest: int) -> np.ndarray:
    """Start, length and smallest period of all runs in ``key``, by start, then period.

    Words of different texts have different keys, so that no run goes from one text to the next;
    ``longest`` is the number of words of the longest text.
    """
    ahead = next_same(key)
    found: list[tuple[int, int, int]] = []
    reach = np.zeros(len(key), np.int64)  # up to where a known stretch goes that begins at or before a word
    size = BLOCK

    def note(new: list[tuple[int, int, int]]) -> None:
        for start, length, _ in new:
            reach[start] = max(reach[start], start + length)
        if new:
            np.maximum.accumulate(reach, out=reach)
            found.extend(new)

    # A run of LEAST_PERIODS periods has a whole block, and that block again, whatever its offset.
    while LEAST_PERIODS * (size + 1 if size > BLOCK else 1) <= longest and len(key) > size:
        starts = np.arange(0, len(key) - size, size)
        # A block can only come again if each of its words does.
        starts = starts[np.maximum.reduceat(ahead, np.arange(0, len(key), size))[: len(starts)] <= 2 * size]
        # What lies in a stretch with a smaller period can't begin a run with a larger one.
        starts = starts[reach[starts] < np.minimum(starts + 3 * size, len(key))]
        start, distance = occurrences(key, starts, size)
        if size > BLOCK:
            start, distance = start[distance > size], distance[distance > size]
        order = np.lexsort((start, distance))
        start, distance = start[order], distance[order]
        periods, first = np.unique(distance, return_index=True)
        later = []
        for period, at in zip(periods.tolist(), np.split(start, first[1:]), strict=False):
            new = []
            at = at[reach[at] < at + period + size]
            while len(at):
                low, high = extend(key, int(at[0]), period)
                new.append((low, high - low + period, period))
                at = at[at > max(int(at[0]), high - 1)]
            new = [stretch for stretch in new if stretch[1] > period]
            if period <= size:
                note(new)
            else:
                later += new
        note(later)
        size *= 2
    runs = np.array(found, np.int64).reshape(-1, 3)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    # A stretch with period q also has period 2q; its smallest one counts.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def without_words(words: Words, kept: np.ndarray) -> pa.Array:
    """Each text's ``kept`` words, joined by one space."""
    texts = len(words.bounds) - 1
    start, end, text = words.start[kept], words.end[kept].copy(), words.text[kept]
    more = np.zeros(len(text), bool)
    more[:-1] = text[1:] == text[:-1]
    data = words.data.copy()
    data[end[more]] = SPACE  # the byte after a word that another one follows is white space
    end[more] += 1
    change = np.zeros(len(data) + 1, np.int8)
    change[start] += 1
    change[end] -= 1
    data = data[np.cumsum(change[:-1], dtype=np.int8) > 0]
    bounds = np.concatenate([[0], np.cumsum(np.bincount(text, end - start, texts))]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), texts, [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(pa.string())


def collapse_runs(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``docs`` with ``n_words``, the ``runs`` of their text and the ``collapsed`` text.

    Words are separated by white space and numbered from 0.  A run is a stretch of at least 24 words
    and three periods in which every word equals the one a period earlier, and which no word beside
    it extends; ``runs`` lists start, length and smallest period, by start, then period.  The
    collapsed text has each run's first period only, and one space between words.  A text that is
    null or has no word has no runs and an empty collapsed text.  Repeated rows stay; columns that
    are named like a new one give way to it.
    """

    def work(column: pa.Array) -> list[pa.Array]:
        words = find_words(column, space_separated(), lower=False)
        first, count = words.offsets(), words.per_text()
        runs = find_runs(mix(words.hash + (words.text + 1).astype(np.uint64) * np.uint64(STEP)), int(count.max(initial=0)))
        start, length, period = runs.T
        change = np.zeros(len(words.hash) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        of = words.text[start]
        listed = pa.StructArray.from_arrays([pa.array(start - first[of]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        bounds = pa.array(np.searchsorted(of, np.arange(len(column) + 1)), pa.int32())
        return [pa.array(count), pa.ListArray.from_arrays(bounds, listed), without_words(words, np.cumsum(change[:-1]) == 0)]

    fields = {"n_words": "long", "runs": "array<struct<start: long, length: long, period: long>>", "collapsed": "string"}
    return add_columns(docs, text, work, fields, keep)
