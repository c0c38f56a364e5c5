"""Count the tokens of texts under a byte-pair vocabulary without making the tokens.

A piece of text starts as a linked list of its bytes; a heap holds the adjacent pairs that may
merge, lowest rank first.  Every merge removes one symbol, so the count is the number of bytes
minus the number of merges.
"""

from __future__ import annotations

import json
import re
from heapq import heapify, heappop, heappush
from uuid import uuid4

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from courtline.llm.text import add_columns

#: How byte-level vocabularies split text before merging.
PIECES = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
#: A blank before more white space: only the whole run tells where its pieces end.
BLANKS = re.compile(r" \s")
#: Distinct pieces whose counts a task remembers.
REMEMBERED = 600_000


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def read_merges(path: str) -> tuple[dict[tuple[str, str], int], list[str]]:
    """Ranks of the merges of a tokenizer file, and the special strings that are one token each."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    pairs = (tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"])
    return {pair: rank for rank, pair in enumerate(pairs)}, [t["content"] for t in stored.get("added_tokens", [])]


def symbols_left(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols after all merges, lowest rank first and leftmost of equals."""
    n = left = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    rank_of = ranks.get
    # An entry is rank * n + position: one number orders by both.
    heap = [rank * n + i for i, rank in enumerate(map(rank_of, zip(symbols, symbols[1:], strict=False))) if rank is not None]
    heapify(heap)
    while heap:
        rank, i = divmod(heappop(heap), n)
        j = after[i]
        if j >= n or rank_of((symbols[i], symbols[j])) != rank:
            continue  # a neighbour merged meanwhile
        merged = symbols[i] = symbols[i] + symbols[j]
        symbols[j] = ""
        k = after[i] = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (rank := rank_of((merged, symbols[k]))) is not None:
                heappush(heap, rank * n + i)
        h = before[i]
        if h >= 0 and (rank := rank_of((symbols[h], merged))) is not None:
            heappush(heap, rank * n + h)
    return left


class Counts(dict):
    """Token counts of pieces; a piece is worked out when it is first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]):
        self.ranks, self.letters = ranks, byte_letters()

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = symbols_left(list(piece.encode().decode("latin-1").translate(self.letters)), self.ranks)
        if len(piece) < 40:
            self[piece] = n
        return n


class Stretches(dict):
    """Token counts of what lies between single blanks; the blank before it belongs to it."""

    def __init__(self, pieces: Counts):
        self.pieces, self.find = pieces, regex.compile(PIECES).findall

    def __missing__(self, stretch: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        n = sum(map(self.pieces.__getitem__, self.find(" " + stretch)))
        if len(stretch) < 20:
            self[stretch] = n
        return n


class TokenCounter:
    def __init__(self, ranks: dict[tuple[str, str], int], special: list[str]):
        self.pieces = Counts(ranks)
        self.stretches = Stretches(self.pieces)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def count(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(map(self.count_part, parts))

    def count_part(self, text: str) -> int:
        if BLANKS.search(text):
            return sum(map(self.pieces.__getitem__, self.stretches.find(text)))
        # Every other blank begins a piece, so what lies between blanks can be counted alone.
        head, *rest = text.split(" ")
        return sum(map(self.pieces.__getitem__, self.stretches.find(head))) + sum(map(self.stretches.__getitem__, rest))


_counters: dict[str, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", keep: list[str] | None = None, limit: int = 1024) -> DataFrame:
    """Rows of ``docs`` with ``n_bytes, n_tokens`` of their text and ``over_limit``.

    ``vocabulary`` is the path of a byte-level tokenizer file, read on the driver; its merges,
    bounded by the vocabulary, go to all executors.  Special strings inside a text are one token
    each.  A null text has none.
    """
    shared, name = docs.sparkSession.sparkContext.broadcast(read_merges(vocabulary)), uuid4().hex

    def count(column: pa.Array) -> list[pa.Array]:
        counter = _counters.get(name)  # kept for the later tasks of this process
        if counter is None:
            _counters.clear()
            counter = _counters[name] = TokenCounter(*shared.value)
        tokens = pa.array([counter.count(t) if t else 0 for t in column.to_pylist()], pa.int64())
        size = pa.compute.binary_length(column).cast(pa.int64()).fill_null(0)
        return [size, tokens, pa.compute.greater(tokens, limit)]

    return add_columns(docs, text, count, {"n_bytes": "long", "n_tokens": "long", "over_limit": "boolean"}, keep)
