"""Score texts with a hierarchical Pitman-Yor model of words in context.

Every context is a restaurant: its customers are the words seen there, and each of its tables sends
one customer to the parent restaurant, which all contexts share.  A context is the word before.
Seatings are drawn by Gibbs sampling and predictions are averaged over draws.  A step of the sampler
takes all customers of one word out of one restaurant and seats them again, given everybody else.
Only the number of their tables matters to others, so that number is what is drawn and kept.

Tokens are dealt to tasks by word, so a task holds all counts of its words.  Tasks seat their words
at the same time, with the totals of the sweep before.  The restaurants' totals are added up by
context in other tasks, and each task gets back those of the contexts that it holds.  Very frequent
words are dealt by word and context; their totals, of which there are few, go to all tasks.

Tokens and names of contexts are shuffled once.  All steps split their rows alike, so later ones read
those same shuffle files in place.  A sweep moves only numbers of tables that can change: a word seen
once in a context always has one table there.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.llm.text import TEXT, chunks, find_words, mix, space_separated

#: Texts that are dealt together at most, and about how many bytes of them.
MOST_TEXTS, DEALT_BYTES = 1 << 16, 12_000_000
#: Bytes of text whose words are looked for at once, which takes some 40 times as much memory.
READ_BYTES = 1_000_000
#: A word with more than this share of all tokens is dealt to many tasks; there are at most 1,000.
FREQUENT = 0.001
SLICES = 64
TASK_TOKENS = 1_500_000
START, END = np.uint64(1), np.uint64(2)
#: The parent restaurant's strength and discount, and the strength of the contexts'.
PARENT_STRENGTH, PARENT_DISCOUNT, STRENGTH = 1.0, 0.6, 1.0
#: Parts of a text's score are sent as multiples of this.
UNIT = 2.0**-32
#: Up to so many customers of a word, the number of their tables is drawn from its exact distribution.
EXACT = 200


def pack(values: np.ndarray, kind: type) -> bytes:
    """Compressed bytes of an array; equal places of all values lie together."""
    return zstandard.compress(values.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes(), 1)


def unpack(packed: list[bytes], kind: type) -> list[np.ndarray]:
    size = np.dtype(kind).itemsize
    return [np.ascontiguousarray(np.frombuffer(zstandard.decompress(p), np.uint8).reshape(size, -1).T).view(kind).ravel() for p in packed]


def to_bytes(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def from_bytes(data: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(data).read_next_batch()


@dataclass
class Tokens:
    """Words of some texts with an end after each text, and the contexts they stand in."""

    word: np.ndarray
    context: np.ndarray
    text: np.ndarray
    name: np.ndarray  # hash of each text's bytes
    size: np.ndarray


def read_tokens(column: pa.Array) -> Tokens:
    found = [read_some(p.column(0)) for p in chunks(pa.RecordBatch.from_arrays([column], [TEXT]), TEXT, READ_BYTES)]
    begins = np.cumsum([0, *(len(t.size) for t in found)])
    text = [t.text + begin for t, begin in zip(found, begins, strict=False)]
    return Tokens(*map(np.concatenate, ([t.word for t in found], [t.context for t in found], text, [t.name for t in found], [t.size for t in found])))


def read_some(column: pa.Array) -> Tokens:
    words = find_words(column, space_separated())
    size = words.per_text() + 1
    last = np.cumsum(size) - 1
    word = np.full(int(size.sum()), END)
    inside = np.ones(len(word), bool)
    inside[last] = False
    word[inside] = words.hash
    before = np.concatenate([[START], word[:-1]])
    before[last - size + 1] = START
    name = words.span_hash(words.bounds[:-1], words.bounds[1:])
    return Tokens(word, mix(before), np.repeat(np.arange(len(size)), size), name, size)


@dataclass
class Totals:
    """What all tasks know of the whole corpus; contexts' own totals are not here."""

    tokens: float = 0
    words: float = 0
    tables: float = 0
    parent_tables: float = 0
    once: float = 0
    twice: float = 0
    frequent: dict[int, tuple[float, float]] = field(default_factory=dict)  # word: count, tables

    @property
    def discount(self) -> float:
        return min(0.95, max(0.05, self.once / max(1.0, self.once + 2 * self.twice)))


@lru_cache(4)
def log_seatings(discount: float) -> np.ndarray:
    """Logarithm of the summed weights of all ways to seat n customers at t tables, at [n, t].

    A table of k customers weighs (1 - discount) (2 - discount) .. (k - 1 - discount).
    """
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0
    tables = np.arange(EXACT + 1)
    for n in range(1, EXACT):
        joined = ways[n, 1:] + np.log(np.maximum(n - discount * tables[1:], 1e-300))
        ways[n + 1, 1:] = np.logaddexp(ways[n, :-1], joined)
    return ways


def many_tables(count: np.ndarray, weight: np.ndarray, discount: float, draw: np.random.Generator) -> np.ndarray:
    """Tables of many customers, from a distribution with nearly the mean and variance of the exact one.

    Given their number, tables are a Poisson number of independent sizes whose sum is ``count``.  The
    rate at which this sum is expected gives both moments.
    """
    ratio = count / weight
    rate = np.log1p(ratio) / np.where(ratio > 1, 1 - discount, 1)
    for _ in range(50):  # Newton's method for ratio = (1 - exp(-rate)) exp(rate (1 - discount))
        grown = np.expm1(rate)
        rate = np.maximum(rate - (np.log(grown) - discount * rate - np.log(ratio)) / ((grown + 1) / grown - discount), rate / 8)
    tables = weight / discount * -np.expm1(-discount * rate)
    spread = count + weight * (1 - discount) * np.expm1(-rate) ** 2 * np.exp(rate * (2 - discount))
    variance = np.maximum(tables - count * (count / spread), 0)
    # The first table is always there; the others follow a binomial distribution.
    more = np.clip(tables - tables / count, 1e-12, count - 1)
    trials = np.maximum(np.rint(more / np.clip(1 - variance / more, 1e-6, 1)), np.ceil(more))
    return np.minimum(1 + draw.binomial(trials.astype(np.int64), more / trials), count)


def draw_tables(count: np.ndarray, now: np.ndarray, weight: Callable[[np.ndarray, np.ndarray], np.ndarray], discount: float, draw: np.random.Generator) -> np.ndarray:
    """New numbers of tables for the ``count`` customers of each word, who sit at ``now`` tables.

    ``weight(i, k)`` is the weight of a further table for word i when its customers have k tables.
    """
    tables = np.minimum(count, 1).astype(float)
    order = np.argsort(count, kind="stable")
    sizes, begins = np.unique(count[order], return_index=True)
    for n, begin, end in zip(sizes.astype(np.int64), begins, [*begins[1:], len(order)], strict=True):
        if n > EXACT:
            rest = order[begin:]
            tables[rest] = many_tables(count[rest].astype(float), weight(rest, now[rest]), discount, draw)
            break
        if n > 1:
            these = order[begin:end]
            chance = np.cumsum(np.log(weight(these[:, None], np.arange(n))), axis=1) + log_seatings(discount)[n, 1 : n + 1]
            chance = np.cumsum(np.exp(chance - chance.max(axis=1, keepdims=True)), axis=1)
            tables[these] = 1 + (chance < draw.random((len(these), 1)) * chance[:, -1:]).sum(axis=1)
    return tables


def add_up(pieces: pa.Table) -> pa.Table:
    """Totals of a group of contexts, for each shard in the order in which it sent its contexts.

    Rows without names of contexts stay as they are.
    """
    sent = pa.compute.and_(pa.compute.greater_equal(pieces["shard"], 0), pa.compute.greater(pa.compute.binary_length(pieces["names"]), 0))
    own = pieces.filter(sent)
    contexts, customers, tables = (unpack(own[c].to_pylist(), np.uint64) for c in ("names", "x", "y"))
    if not contexts:
        return pieces
    _, at = np.unique(np.concatenate(contexts), return_inverse=True)
    cuts = np.cumsum([len(c) for c in contexts])[:-1]
    sums = ([pack(v, np.uint64) for v in np.split(np.bincount(at, np.concatenate(values))[at], cuts)] for values in (customers, tables))
    new = pa.table([own["shard"], own["part"], pa.nulls(len(own), pa.binary()), *(pa.array(v, pa.binary()) for v in sums)], names=own.column_names)
    return pa.concat_tables([new, pieces.filter(pa.compute.invert(sent))])


class Shard:
    """All tokens of some words: their counts by context, and the texts they are in."""

    def __init__(self, pieces: list[tuple], shards: int):
        part = lambda k, kind: unpack([p[k] for p in pieces], kind)
        self.texts = np.cumsum([0, *map(len, part(5, np.uint16))])
        self.text = np.concatenate([t + b for t, b in zip(part(4, np.uint16), self.texts, strict=False)])
        trained = np.concatenate(part(6, np.uint32))
        word, repeat = np.concatenate(part(0, np.uint64)), np.concatenate(part(1, np.uint32))
        names = part(2, np.uint64)
        self.word, number = np.unique(word, return_inverse=True)
        contexts, place = np.unique(np.concatenate(names), return_inverse=True)
        context = np.concatenate([p[at] for p, at in zip(np.split(place, np.cumsum([len(c) for c in names])[:-1]), part(3, np.uint32), strict=True)])
        cell, self.cell = np.unique(np.repeat(number, repeat) * len(contexts) + context, return_inverse=True)
        self.of, context = np.divmod(cell, len(contexts))
        self.count = np.bincount(self.cell, trained[self.text], len(cell))
        # Totals are added up in as many groups of contexts as there are shards; a group's contexts lie together.
        group = (contexts % np.uint64(shards)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        self.contexts, self.cuts = contexts[order], np.searchsorted(group[order], np.arange(shards + 1))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.context = place[context]

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, values, len(self.word))

    def seats(self, frequent: np.ndarray) -> Seats:
        moving, count = self.count > 1, self.per_word(self.count)
        many = np.flatnonzero(np.isin(self.word, frequent))
        known = [self.count.sum(), (count > 0).sum() - (count[many] > 0).sum(), (self.count == 1).sum(), (self.count == 2).sum()]
        return Seats(np.array(known, float), self.word[:1], many, self.word[many], count[many], self.per_word(self.count == 1), self.of[moving], self.context[moving], self.count[moving], self.cuts)


@dataclass
class Seats:
    """What a sweep needs of a shard: the cells (a word in a context) with several customers."""

    known: np.ndarray  # tokens, words that aren't frequent, cells with one customer and with two
    first: np.ndarray  # the smallest word
    many: np.ndarray  # places of frequent words, the words, and their customers
    names: np.ndarray
    many_count: np.ndarray
    alone: np.ndarray  # each word's cells with one customer
    of: np.ndarray  # each cell's word, context and customers
    context: np.ndarray
    count: np.ndarray
    cuts: np.ndarray  # where each group of contexts begins

    KINDS = (float, np.uint64, np.uint32, np.uint64, np.uint64, np.uint32, np.uint32, np.uint32, np.uint32, np.uint32)

    def packed(self) -> tuple[bytes, ...]:
        return tuple(pack(v, k) for v, k in zip(vars(self).values(), self.KINDS, strict=True))

    @classmethod
    def unpacked(cls, packed: tuple[bytes, ...]) -> Seats:
        found = (unpack([p], k)[0] for p, k in zip(packed, cls.KINDS, strict=True))
        return cls(*(v.astype(np.int64) if v.dtype == np.uint32 else v for v in found))

    def at_start(self) -> tuple[np.ndarray, np.ndarray]:
        """Before the first sweep all customers of a word share a table."""
        return np.ones(len(self.of)), np.minimum(self.per_word(self.count) + self.alone, 1)

    def per_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.of, values, len(self.alone))

    def summary(self, tables: np.ndarray, parent: np.ndarray) -> tuple[np.ndarray, list[tuple[int, float, float]]]:
        """What all tasks must know of this shard: sums, and customers and tables of frequent words."""
        sent = self.per_word(tables) + self.alone
        tokens, words, once, twice = self.known
        sums = np.array([tokens, words, sent.sum(), parent.sum() - parent[self.many].sum(), once, twice])
        return sums, list(zip(self.names.tolist(), self.many_count.tolist(), sent[self.many].tolist(), strict=True))

    def seatings(self, tables: np.ndarray, parent: np.ndarray, at: np.ndarray, totals: Totals, draws: int, seed: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of each cell, tables of each word in the parent, and its chances there.

        ``at`` has the tables of each context in the whole corpus.
        """
        draw = np.random.default_rng([seed, int(self.first[0])])
        d, base, guests = totals.discount, 1 / (totals.words + 1), PARENT_STRENGTH + totals.tables
        fresh = (PARENT_STRENGTH + PARENT_DISCOUNT * totals.parent_tables) * base
        # Without this word's tables.
        elsewhere = np.maximum(at[self.context] - tables, 0)
        for _ in range(draws):
            customers = self.per_word(tables) + self.alone
            # Frequent words are in many tasks.
            customers[self.many] = [totals.frequent[w][1] for w in self.names.tolist()]
            others = totals.parent_tables - parent
            parent = draw_tables(customers, parent, lambda i, k: (PARENT_STRENGTH + PARENT_DISCOUNT * np.maximum(others[i] + k, 0)) * base, PARENT_DISCOUNT, draw)
            chance = (np.maximum(customers - PARENT_DISCOUNT * parent, 0) + fresh) / guests
            # Without the customers that this word's tables sent to the parent.
            sent = customers[self.of] - tables
            known = np.maximum(sent - PARENT_DISCOUNT * np.minimum(parent[self.of], sent), 0) + fresh
            tables = draw_tables(self.count, tables, lambda i, k: (STRENGTH + d * (elsewhere[i] + k)) * (known[i] + k) / guests, d, draw)
            yield tables, parent, chance


def by_kind(rows: Iterable[tuple]) -> dict[str, list[tuple]]:
    """The rows of a partition, which are pairs of its number and (kind, values..), by their kind."""
    out = defaultdict(list)
    for _, (kind, *values) in rows:
        out[kind].append(tuple(values))
    return out


def in_order(sums: list[tuple], k: int) -> np.ndarray:
    """Totals of a shard's contexts, which come as a row for each group."""
    return np.concatenate(unpack([r[k] for r in sorted(sums, key=lambda r: r[0])], np.uint64)).astype(float)


def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least ``DEALT_BYTES``, but for the last."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= DEALT_BYTES:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def score_texts(docs: DataFrame, held_out: Column, text: str = "text", id: str = "doc_id", settled: float = 0.01, draws: int = 4, seed: int = 0) -> DataFrame:
    """Log10 probabilities of all texts under a model of those that are not held out.

    Returns ``id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``.  A
    text's tokens are its words (lower-cased A-Z, separated by white space) and an end; a null text
    has only the end.  ``n_known`` counts tokens seen in training, ``base_score`` is the score of
    single words with half a count added to each.  All unseen words are one outcome.  Seatings are
    swept until the numbers of tables change by no more than the share ``settled`` or turn back.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{text}`").alias(TEXT), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(f"`{id}`").alias("id"))

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, TEXT):
                word, count = np.unique(read_tokens(part.column(0)).word, return_counts=True)
                most = count > FREQUENT / 2 * count.sum()
                yield pa.RecordBatch.from_arrays([pa.array([*word[most].view(np.int64), None]), pa.array([*count[most], count.sum()])], ["word", "n"])

    counts = {r["word"]: r["n"] for r in rows.select(TEXT).mapInArrow(often, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    total = counts.pop(None, 0)
    frequent = np.sort(np.array([w for w, n in counts.items() if n > FREQUENT * total], np.int64).view(np.uint64))
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // TASK_TOKENS + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number = TaskContext.get().partitionId(), 0
        for batch in gathered(batches):
            for begin in range(0, batch.num_rows, MOST_TEXTS):
                for part in chunks(batch.slice(begin, MOST_TEXTS), TEXT, DEALT_BYTES):
                    tokens = read_tokens(part.column(0))
                    trains = ~part.column(1).to_numpy(zero_copy_only=False)
                    # Copies of a text score the same: one stands for all that are here.
                    names, first, copy = np.unique(tokens.name, return_index=True, return_inverse=True)
                    trained = np.bincount(copy, trains, len(names)).astype(np.uint32)
                    chosen = np.zeros(len(tokens.size), bool)
                    chosen[first] = True
                    here = chosen[tokens.text]
                    word, context, text = tokens.word[here], tokens.context[here], copy[tokens.text[here]]
                    shard = word.copy()
                    many = np.isin(word, frequent)
                    shard[many] = mix(word[many] + context[many] % np.uint64(SLICES))
                    shard = (shard % np.uint64(shards)).astype(np.int64)
                    order = np.lexsort((context, word, shard))
                    shard, word, context, text = shard[order], word[order], context[order], text[order]
                    cuts = np.searchsorted(shard, np.arange(shards + 1))
                    # The texts' ids wait for the scores.
                    ids = pa.RecordBatch.from_arrays([part.column(2), part.column(1), pa.array(tokens.size), pa.array(copy)], ["id", "held_out", "n_tokens", "copy"])
                    out: list[tuple] = [((task + number) % shards, task, number, to_bytes(ids), *[None] * 6)]
                    for s in np.flatnonzero(np.diff(cuts)):
                        span = slice(cuts[s], cuts[s + 1])
                        new = np.flatnonzero(np.concatenate([[True], word[span][1:] != word[span][:-1]]))
                        used, at = np.unique(text[span], return_inverse=True)
                        contexts, place = np.unique(context[span], return_inverse=True)
                        repeats = np.diff([*new, cuts[s + 1] - cuts[s]])
                        arrays = (word[span][new], np.uint64), (repeats, np.uint32), (contexts, np.uint64), (place, np.uint32), (at, np.uint16), (used, np.uint16), (trained[used], np.uint32)
                        out.append((int(s), task, number, *(pack(*a) for a in arrays)))
                    number += 1
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), [*[pa.int32()] * 3, *[pa.binary()] * 7], strict=True)], ["shard", "task", "number", *"abcdefg"])

    def spread(found: RDD) -> RDD:
        return found.partitionBy(shards, int)

    dealt = spread(
        rows.mapInArrow(deal, "shard int, task int, number int, a binary, b binary, c binary, d binary, e binary, f binary, g binary")
        .rdd.map(lambda r: (r[0], ("ids" if r[4] is None else "piece", (r[1], r[2]), *map(bytes, r[3 : 4 if r[4] is None else 10]))))
    )

    def count_cells(number: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        """A shard's seats, and its contexts with their customers and tables for each group."""
        pieces = by_kind(rows)["piece"]
        if pieces:
            shard = Shard([p[1:] for p in pieces], shards)
            seats = shard.seats(frequent)
            yield number, ("seats", *seats.packed())
            yield number, ("corpus", *seats.summary(*seats.at_start()))
            customers, tables = (np.bincount(shard.context, v, len(shard.contexts)) for v in (shard.count, np.minimum(shard.count, 1)))
            for g in np.flatnonzero(np.diff(shard.cuts)).tolist():
                yield g, ("contexts", number, *(pack(v[shard.cuts[g] : shard.cuts[g + 1]], np.uint64) for v in (shard.contexts, customers, tables)))

    def sum_contexts(number: int, rows: Iterator[tuple]) -> Iterator[tuple]:
        """Totals of a group's contexts for each shard: customers and tables, or tables added by sweeps."""
        found = by_kind(rows)
        added = dict(found["added"])
        sent = [(s, number, names, x, added.get(s, y)) for s, names, x, y in found["contexts"]]
        if sent:
            kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 3]
            sums = add_up(pa.table([pa.array(c, k) for c, k in zip(zip(*sent, strict=True), kinds, strict=True)], names=["shard", "part", "names", "x", "y"]))
            for r in sums.to_pylist():
                yield r["shard"], ("sums added", number, r["y"]) if added else ("sums", number, r["x"], r["y"])

    def last_seating(found: dict[str, list[tuple]]) -> tuple[Seats, np.ndarray, np.ndarray, np.ndarray]:
        """A shard's seats, its tables now, and the tables of its contexts in the whole corpus."""
        seats, at = Seats.unpacked(found["seats"][0]), in_order(found["sums"], 2)
        if not found["seated"]:
            return seats, *seats.at_start(), at
        tables, parent = (v.astype(float) for v in unpack(found["seated"][0], np.uint64))
        return seats, tables, parent, at + in_order(found["sums added"], 1)

    def sweep(totals: Totals, turn: int) -> Callable[[int, Iterator[tuple]], Iterator[tuple]]:
        def seat(number: int, rows: Iterator[tuple]) -> Iterator[tuple]:
            found = by_kind(rows)
            if found["seats"]:
                seats, tables, parent, at = last_seating(found)
                for tables, parent, _ in seats.seatings(tables, parent, at, totals, 2, seed + turn):
                    pass
                yield number, ("seated", pack(tables, np.uint64), pack(parent, np.uint64))
                yield number, ("corpus", *seats.summary(tables, parent))
                added = np.bincount(seats.context, tables - 1, len(at))
                for g in np.flatnonzero(np.diff(seats.cuts)).tolist():
                    yield g, ("added", number, pack(added[seats.cuts[g] : seats.cuts[g + 1]], np.uint64))

        return seat

    def corpus(sent: RDD) -> Totals:
        few, words = np.zeros(6), {}
        for sums, many in sent.filter(lambda r: r[1][0] == "corpus").map(lambda r: r[1][1:]).collect():
            few += sums
            for w, n, t in many:
                words[w] = (words.get(w, (0, 0))[0] + n, words.get(w, (0, 0))[1] + t)
        seen = sum(n > 0 for n, _ in words.values())
        tokens, alone, tables, parents, once, twice = few.tolist()
        return Totals(tokens, alone + seen, tables, parents + seen, once, twice, words)

    counted = spread(dealt.mapPartitionsWithIndex(count_cells))
    totals = corpus(counted)
    known = fixed = counted.union(spread(counted.mapPartitionsWithIndex(sum_contexts)))
    turn, moved, moving = 0, np.zeros(2), True
    while moving:
        turn += 1
        seated = spread(known.mapPartitionsWithIndex(sweep(totals, turn)))
        new = corpus(seated)
        known = fixed.union(seated).union(spread(counted.union(seated).mapPartitionsWithIndex(sum_contexts)))
        # Numbers that keep their direction are bounded by those of words and tokens, so this ends.
        old = np.array([totals.tables, totals.parent_tables])
        move = np.array([new.tables, new.parent_tables]) - old
        moving = bool(np.any((np.abs(move) > settled * old) & (move * moved >= 0)))
        totals, moved = new, move

    def score(rows: Iterator[tuple]) -> Iterator[tuple]:
        """What a shard's words add to the scores of each text."""
        found = by_kind(rows)
        yield from ((name, (ids,)) for name, ids in found["ids"])
        if not found["piece"]:
            return
        shard = Shard([p[1:] for p in found["piece"]], shards)
        seats, tables, parent, at = last_seating(found)
        d, customers = totals.discount, in_order(found["sums"], 1)
        open_new, seated, chance = (STRENGTH + d * at)[shard.context], np.minimum(shard.count, 1), 0
        for tables, _, parents in seats.seatings(tables, parent, at, totals, draws, seed):
            seated[shard.count > 1] = tables
            chance += (np.maximum(shard.count - d * seated, 0) + open_new * parents[shard.of]) / (STRENGTH + customers[shard.context]) / draws
        count = shard.per_word(shard.count)
        count[seats.many] = [totals.frequent[w][0] for w in seats.names.tolist()]
        base = np.log10((count + 0.5) / (totals.tokens + 0.5 * (totals.words + 1)))
        word = shard.of[shard.cell]
        sums = [np.bincount(shard.text, v, shard.texts[-1]) for v in (np.log10(chance)[shard.cell] / UNIT, base[word] / UNIT, (count > 0)[word])]
        for piece, begin, end in zip(found["piece"], shard.texts, shard.texts[1:], strict=False):
            yield piece[0], (piece[6], *(pack(np.rint(v[begin:end]), np.int64) for v in sums))

    def finish(rows: Iterator[tuple]) -> Iterator[tuple[bytes]]:
        together = defaultdict(list)
        for name, values in rows:
            together[name].append(values)
        while together:
            _, found = together.popitem()
            ids = from_bytes(next(v[0] for v in found if len(v) == 1))
            parts = [v for v in found if len(v) > 1]
            used = np.concatenate(unpack([p[0] for p in parts], np.uint16))
            copy = ids["copy"].to_numpy()
            sums = [np.bincount(used, np.concatenate(unpack([p[k] for p in parts], np.int64)))[copy] for k in (1, 2, 3)]
            yield (to_bytes(pa.RecordBatch.from_arrays([*ids.columns[:3], *map(pa.array, (sums[0] * UNIT, sums[1] * UNIT, sums[2].astype(np.int64)))], ["id", "held_out", "n_tokens", "score", "base", "known"])),)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (from_bytes(b) for b in batch.column(0).to_pylist())

    scored = dealt.union(known).mapPartitions(score).partitionBy(shards).mapPartitions(finish)
    schema = StructType([rows.schema["id"], *StructType.fromDDL("held_out boolean, n_tokens long, score double, base double, known long")])
    return spark.createDataFrame(scored, "texts binary").mapInArrow(read, schema).select(
        F.col("id").alias(id), "held_out", "n_tokens", F.col("known").alias("n_known"), F.lit(int(totals.tokens)).cast("long").alias("train_tokens"),
        F.col("base").alias("base_score"), "score", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
