"""Find passages of benchmark items in training texts, and cut them out.

The runs of ten words of all items are looked up in every text.  The items travel to the executors
as a hash table; a table beyond a size bound is dealt into blocks, which are looked up one after
another, so nothing broadcast grows past the bound.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.text import Words, add_columns, find_words, letters_and_digits, mix, windows

WINDOW = 10
#: Bytes of item texts in one broadcast table.
BLOCK_BYTES = 8_000_000
SLOTS = 1 << 20


class Passages:
    """All windows of some items: by length, their hashes, words and items."""

    def __init__(self, texts: list[str | None], items: list[str | None], window: int = WINDOW):
        words = find_words(pa.array(texts, pa.large_string()), letters_and_digits())
        size = words.per_text()
        self.items, self.by_length = items, {}
        for n in sorted({*np.minimum(size, window).tolist()} - {0}):
            hashed, at = windows(words, int(n))
            of = words.text[at]
            right = (size[of] == n) | (n == window)  # a shorter item is one window
            hashed, at, of = hashed[right], at[right], of[right]
            order = np.argsort(hashed, kind="stable")
            hashed, at = hashed[order], at[order]
            some = np.zeros(SLOTS, bool)
            some[hashed % np.uint64(SLOTS)] = True
            self.by_length[int(n)] = (some, hashed, words.hash[at[:, None] + np.arange(n)], of[order])

    def find(self, words: Words) -> tuple[np.ndarray, list[set[int]]]:
        """True for each word in an occurrence, and the items found in each text."""
        edge = np.zeros(len(words.hash) + WINDOW + 1, np.int64)
        found: list[set[int]] = [set() for _ in range(len(words.bounds) - 1)]
        for n, (some, known, spelled, of) in self.by_length.items():
            hashed, at = windows(words, n)
            maybe = np.flatnonzero(some[hashed % np.uint64(SLOTS)])
            first = np.searchsorted(known, hashed[maybe])
            last = np.searchsorted(known, hashed[maybe], "right")
            for i, a, b in zip(at[maybe[last > first]], first[last > first], last[last > first], strict=True):
                same = np.flatnonzero((spelled[a:b] == words.hash[i : i + n]).all(1))
                if len(same):
                    edge[i] += 1
                    edge[i + n] -= 1
                    found[words.text[i]].update(of[a + same].tolist())
        return np.cumsum(edge)[: len(words.hash)] > 0, found


def looked_up(passages: Callable[[], Passages]) -> Callable[[pa.Array], list[pa.Array]]:
    def look(column: pa.Array) -> list[pa.Array]:
        table = passages()
        words = find_words(column, letters_and_digits())
        hit, found = table.find(words)
        begin = np.flatnonzero(hit & np.concatenate([[True], ~hit[:-1] | (words.text[1:] != words.text[:-1])])[: len(hit)])
        end = np.flatnonzero(hit & np.concatenate([~hit[1:] | (words.text[1:] != words.text[:-1]), [True]])[: len(hit)])
        first = words.offsets()
        bounds = np.searchsorted(begin, first)
        base, start = first[words.text[begin]], words.bounds[words.text[begin]]
        spans = pa.StructArray.from_arrays(
            [pa.array(x.astype(np.int32)) for x in (begin - base, end - base + 1, words.start[begin] - start, words.end[end] - start)], ["first", "last", "begin", "end"]
        )
        items = [sorted({table.items[i] for i in f} - {None}) for f in found]
        return [pa.array(words.per_text()), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans), pa.array(items, pa.list_(pa.string()))]

    return look


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_text: str = "text", item_id: str = "item_id", keep: list[str] | None = None) -> DataFrame:
    """Rows of ``docs`` with what they share with ``items``.

    New columns: ``n_words``; ``spans``, the stretches of words inside occurrences (first and last
    word, begin and end in UTF-8 bytes); and ``items``, the ids of the items found, as strings.
    Words are runs of ASCII letters and digits, lower-cased, and other scripts' characters.  An
    item with fewer than ten words must occur whole; one without words never does.  An item with a
    null id counts in the spans but has no id to name.
    """
    spark = docs.sparkSession
    rows = items.select(F.col(f"`{item_id}`").cast("string").alias("item"), F.col(f"`{item_text}`").alias("text")).where("text is not null")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    out, kept = docs, docs.columns if keep is None else keep
    for k in range(blocks):
        block = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        shared = spark.sparkContext.broadcast(Passages([r["text"] for r in block], [r["item"] for r in block]))
        fields = {"n_words": "long", f"spans in {k}": SPANS, f"items in {k}": "array<string>"}
        need = [*dict.fromkeys([*kept, *([text] if k < blocks - 1 else []), *(f"{w} in {i}" for i in range(k) for w in ("spans", "items"))])]
        out = add_columns(out, text, looked_up(lambda shared=shared: shared.value), fields, need)
    both = [F.flatten(F.array(*(F.col(f"`{w} in {k}`") for k in range(blocks)))).alias(w) for w in ("spans", "items")]
    return out.select(*(F.col(f"`{c}`") for c in kept if c.lower() not in ("n_words", "spans", "items")), "n_words", both[0], F.array_sort(F.array_distinct(both[1])).alias("items"))


SPANS = "array<struct<`first`:int,`last`:int,`begin`:int,`end`:int>>"
#: Distinct words in the spans, which may overlap where items came in several blocks.
N_HIT = "cast(size(array_distinct(flatten(transform(spans, s -> sequence(s.first, s.last - 1))))) as long)"


def without_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the occurrences cut out of their texts; a text of nothing else is dropped.

    Texts without an occurrence stay as they are.
    """
    found = find_passages(docs, items, text)
    # What lies between the spans, in bytes, put together from the first to the last.
    cut = f"""decode(aggregate(array_sort(spans), struct(0 as at, cast('' as binary) as done),
        (x, s) -> struct(greatest(x.at, s.end) as at, concat(x.done, substring(cast(`{text}` as binary), x.at + 1, greatest(s.begin - x.at, 0))) as done),
        x -> concat(x.done, substring(cast(`{text}` as binary), x.at + 1))), 'UTF-8')"""
    new = F.when(F.size("spans") > 0, F.expr(cut)).otherwise(F.col(f"`{text}`"))
    return found.where(f"size(spans) = 0 or {N_HIT} < n_words").select(*(new.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns))
