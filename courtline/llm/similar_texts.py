"""Group texts whose word n-gram sets are similar, by partition-and-enumerate signatures.

Two sets of at most M n-grams whose Jaccard similarity is t or more differ in at most
k = (1 - t) / (1 + t) * 2M n-grams.  Deal the n-grams into more than k parts by their hash: at
least one part is then equal in both sets, so the two share the signature of a part.  Sets are
compared in bands of nearly equal size, each with its own k.

An equal part may be empty, and empty parts say nothing.  k + 1 + s parts leave s + 1 equal ones;
they can all be empty only if both sets have more than s empty parts.  Such rare sets are dealt
again with another seed, until they have no more than s empty parts, so no link is lost.

Texts with one and the same set are one class from the start.  Classes that share a signature often
share no more than a passage.  They are first told apart by small counts of their n-grams per bucket,
which can't differ by more than the sets do, and most of them by a few bits of each count, so that
large groups are soon told apart too.  Those that remain together are compared exactly, in groups of
bounded size, and only a spanning forest of their links leaves a task: the output grows with the
number of classes, not with the number of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.llm.components import connected_components
from courtline.llm.text import TEXT, add_columns, chunks, find_words, mix, space_separated, windows

#: Width of a size band: its largest set has about this many times the n-grams of its smallest.
BAND = 1.5
#: Classes that one task compares with each other; larger groups go through pairs of blocks.
GROUP_ROWS = 3000
#: The same for classes of which only the counts are compared.
COUNTED_ROWS = 24_000
#: Bits of the filter that tells which texts must be read again.
FILTER_BITS = 1 << 24
#: Signatures for one task to sort.
TASK_SIGNATURES = 2_000_000
SEEDS = 32
#: Buckets of n-grams that are counted for each set.
BUCKETS = 256


def shingle_sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct n-gram hashes, ascending within a text, and each text's bounds."""
    words = find_words(column, space_separated())
    first = words.offsets()
    hashed, at = windows(words, width)
    text = words.text[at]
    short = np.flatnonzero((np.diff(first) > 0) & (np.diff(first) < width))
    whole = np.zeros(len(short), np.uint64)
    for i in range(width - 1):  # fewer words than an n-gram has: all of them are one
        here = first[short] + i < first[short + 1]
        whole[here] = mix(whole[here] + words.hash[(first[short] + i)[here]])
    hashed, text = np.concatenate([hashed, whole]), np.concatenate([text, short])
    if len(short):
        order = np.argsort(text, kind="stable")
        hashed, text = hashed[order], text[order]
    bounds = np.searchsorted(text, np.arange(len(column) + 1))
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        hashed[a:b].sort()
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (text[1:] != text[:-1])
    return hashed[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def set_hashes(hashed: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit value for each set, whatever the order of its n-grams."""
    return mix(sums(mix(hashed), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def bucket_counts(hashed: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """N-grams of each set per bucket, as a byte each; more than 255 count as 255."""
    sets = len(bounds) - 1
    at = np.repeat(np.arange(sets) * BUCKETS, np.diff(bounds)) + (hashed >> np.uint64(56)).astype(np.int64)
    counts = np.minimum(np.bincount(at, minlength=sets * BUCKETS), 255).astype(np.uint8)
    ends = np.arange(sets + 1, dtype=np.int32) * BUCKETS
    return pa.Array.from_buffers(pa.binary(), sets, [None, pa.py_buffer(ends), pa.py_buffer(counts)])


def count_bits(counts: np.ndarray, differ: int) -> np.ndarray:
    """A column of bits for each set, of which no more differ between two sets than their counts do.

    Counting on by one flips one bit.  There are enough bits to tell sets apart that differ by more than ``differ``.
    """
    each = min(16, 1 << (differ // 64).bit_length())
    flags = [np.packbits((counts - np.uint8(i + 1)) % (2 * each) < each, axis=1) for i in range(each)]
    return np.ascontiguousarray(np.concatenate(flags, axis=1).view(np.uint64).T)


def maybe_linked(counts: np.ndarray, size: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one of its group: sets that could be linked, directly or through others.

    Sets whose counts differ by more than linked sets can are apart; most are told apart by bits of the
    counts alone.  A group is followed from set to set, and each is compared only with those that have
    no group yet.
    """
    size = size.astype(np.int64)
    all_bits = count_bits(counts, int((100 - percent) * 2 * size.max(initial=0) // (100 + percent)))
    root = np.full(len(size), -1)
    left, bits, sizes = np.arange(len(size)), all_bits, size
    while len(left):
        first = left[0]
        root[first] = first
        left, bits, sizes, ahead = left[1:], bits[:, 1:], sizes[1:], [first]
        while ahead and len(left):
            at = ahead.pop()
            most = (100 - percent) * (sizes + size[at]) // (100 + percent)
            near = np.flatnonzero(np.bitwise_count(bits ^ all_bits[:, at, None]).sum(0, dtype=np.int64) <= most)
            near = near[np.abs(counts[left[near]].astype(np.int16) - counts[at]).sum(1, dtype=np.int64) <= most[near]]
            if len(near):
                root[left[near]] = first
                ahead += left[near].tolist()
                rest = np.ones(len(left), bool)
                rest[near] = False
                left, bits, sizes = left[rest], bits[:, rest], sizes[rest]
    return root


def band_edges(largest: int) -> np.ndarray:
    edges = [1]
    while edges[-1] <= largest * 2:
        edges.append(max(edges[-1] + 1, int(edges[-1] * BAND)))
    return np.array(edges)


def deal(hashed, bounds, band, parts, spare, seed):
    """Signatures of the non-empty parts: value, set, and the sets with too many empty parts."""
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    value = hashed
    if seed:
        value = mix(hashed + np.uint64(seed))
        order = np.lexsort((value, owner))
        value = value[order]
    part = ((value >> np.uint64(32)) * parts[owner].astype(np.uint64)) >> np.uint64(32)
    new = np.ones(len(value), bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    if not len(at):
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    label = (band[owner[at]].astype(np.uint64) << np.uint64(40)) + (np.uint64(seed) << np.uint64(32)) + part[at]
    signature = mix(np.add.reduceat(mix(value), at) ^ mix(label))
    sparse = np.flatnonzero(parts - np.bincount(owner[at], minlength=len(size)) > spare)
    return signature, owner[at], sparse


def take(hashed: np.ndarray, bounds: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets at the positions ``chosen``, in their order there."""
    mask = np.zeros(len(bounds) - 1, bool)
    mask[chosen] = True
    return hashed[np.repeat(mask, np.diff(bounds))], np.concatenate([[0], np.cumsum(np.diff(bounds)[chosen])])


def spare_parts(differ: np.ndarray, smallest: np.ndarray) -> np.ndarray:
    """Parts beyond those that can differ: a little more than a set of ``smallest`` n-grams leaves empty."""
    spare = np.zeros(len(differ), np.int64)
    for _ in range(20):
        parts = differ + 1 + spare
        empty = parts * np.exp(-smallest / parts)
        spare = np.ceil(empty + 1.5 * np.sqrt(empty)).astype(np.int64)
    return spare


def signatures(hashed: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets, and the set that each belongs to."""
    size = np.diff(bounds)
    edges = band_edges(int(size.max(initial=1)))
    own = np.searchsorted(edges, size, "right") - 1
    found, owners = [], []
    for ahead in (0, 1):  # a set is also dealt like the next band if a set there can be similar
        band = own + ahead
        within = np.flatnonzero((size > 0) & ((ahead == 0) | (100 * size >= percent * edges[np.minimum(band, len(edges) - 2)])))
        differ = (100 - percent) * 2 * (edges[band[within] + 1] - 1) // (100 + percent)
        within, differ = within[differ > 0], differ[differ > 0]  # else only equal sets are similar
        spares = spare_parts(differ, percent * edges[band[within]] / 100)
        seed = 0
        while len(within):
            spare = spares
            some, limits = take(hashed, bounds, within)
            value, owner, sparse = deal(some, limits, band[within], differ + 1 + spare, spare, seed)
            found.append(value)
            owners.append(within[owner])
            seed += 1
            if seed == SEEDS:  # never seen; such sets are all compared with each other
                found.append(mix(band[within[sparse]].astype(np.uint64)))
                owners.append(within[sparse])
                break
            within, differ, spares = within[sparse], differ[sparse], spares[sparse]
    return np.concatenate([np.empty(0, np.uint64), *found]), np.concatenate([np.empty(0, np.int64), *owners]).astype(np.int64)


def short(hashed: np.ndarray) -> bytes:
    """The upper six bytes of each hash: enough to tell the n-grams of one group of classes apart."""
    return np.ascontiguousarray(hashed.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:]).tobytes()


def long(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def consecutive(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in the first ``keys`` columns, also across batches."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        cuts = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            key = tuple(c[a] for c in columns)
            if rest and key != last:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(a, b - a))
            last = key
    if rest:
        yield pa.Table.from_batches(rest)


def linked(hashed: np.ndarray, bounds: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first set that it is linked to, directly or through others."""
    n, size = len(bounds) - 1, np.diff(bounds)
    order = np.argsort(hashed, kind="stable")
    value, owner = hashed[order], np.repeat(np.arange(n), size)[order]
    new = np.ones(len(value), bool)
    new[1:] = value[1:] != value[:-1]
    column = np.cumsum(new) - 1
    count = np.bincount(column)[column]
    both = np.zeros((n, n), np.float32)
    # N-grams of a few sets are counted pair by pair, the others by a matrix product.
    few = (count > 1) & (count <= max(64, n // 40))
    rare, at = column[few], owner[few]
    ahead = 1
    while len(hit := np.flatnonzero(rare[ahead:] == rare[:-ahead])):
        both += np.bincount(at[hit] * n + at[hit + ahead], minlength=n * n).reshape(n, n)
        ahead += 1
    both += both.T
    many = (count > 1) & ~few
    owner, column = owner[many], np.unique(column[many], return_inverse=True)[1]
    step = max(1, 20_000_000 // n)
    for low in range(0, int(column.max(initial=-1)) + 1, step):
        a, b = np.searchsorted(column, [low, low + step])
        has = np.zeros((n, int(column[b - 1]) - low + 1), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        both += has @ has.T
    link = both.astype(np.int64) * (100 + percent) >= percent * (size[:, None] + size[None, :])
    np.fill_diagonal(link, True)
    root = np.arange(n)
    start, end = np.nonzero(link)
    first = np.searchsorted(start, root)
    while True:
        low = np.minimum.reduceat(root[end], first)
        low = np.minimum(low, low[low])
        if (low == root).all():
            return root
        root = low


def similar_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = 4, percent: int = 85) -> DataFrame:
    """The group of every text: those reachable over links of ``percent`` or more similarity.

    A text's set holds its distinct runs of ``width`` words (lower-cased A-Z, separated by white
    space); a shorter text is one run.  Returns ``id, n_shingles, component_id``, the last being
    the smallest id of the group.  Texts that are null or without words have an empty set and are
    linked with nothing.  Rows may repeat; a null id stays null and never names a group.
    """
    docs = docs.select(F.col(f"`{id}`").alias("id"), F.col(f"`{text}`").alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def describe(column: pa.Array) -> list[pa.Array]:
        hashed, bounds = shingle_sets(column, width)
        size = np.diff(bounds)
        return [pa.array(size), pa.array(set_hashes(hashed, bounds), mask=size == 0), bucket_counts(hashed, bounds)]

    sets = add_columns(docs, "text", describe, {"n_shingles": "long", "class": "long", "counts": "binary"}, keep=["id"]).checkpoint()
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    shards = max(parts, int(total * 0.3 / TASK_SIGNATURES) + 1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, TEXT):
                hashed, bounds = shingle_sets(part.column(0), width)
                name, first = np.unique(set_hashes(hashed, bounds), return_index=True)
                first.sort()  # copies within a chunk are signed once
                name = set_hashes(hashed, bounds)[first]
                value, owner = signatures(*take(hashed, bounds, first), percent)
                shard = (value % np.uint64(shards)).astype(np.int64)
                order = np.argsort(shard, kind="stable")
                cuts = np.searchsorted(shard[order], np.arange(shards + 1))
                full = np.flatnonzero(np.diff(cuts))
                value, name = value[order], name[owner[order]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full, pa.int32()), *(pa.array([x[cuts[s] : cuts[s + 1]].tobytes() for s in full], pa.binary()) for x in (value, name))],
                    ["shard", "signatures", "classes"],
                )

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each class, the hub included, beside the smallest class that it shares a signature with."""
        blobs = [(v.as_py(), c.as_py()) for batch in batches for v, c in zip(batch.column(1), batch.column(2), strict=True)]
        value = np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(v, np.uint64) for v, _ in blobs)])
        name = np.concatenate([np.empty(0, np.int64), *(np.frombuffer(c, np.int64) for _, c in blobs)])
        del blobs
        order = np.argsort(value)
        value, name = value[order], name[order]
        at = np.flatnonzero(np.concatenate([[True], value[1:] != value[:-1]])) if len(value) else np.empty(0, np.int64)
        if len(at):
            hub = np.repeat(np.minimum.reduceat(name, at), np.diff([*at, len(name)]))
            many = np.repeat(np.minimum.reduceat(name, at) != np.maximum.reduceat(name, at), np.diff([*at, len(name)]))
            pairs = np.unique(np.stack([hub[many], name[many]], 1), axis=0)
            for a in range(0, len(pairs), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[a : a + 100_000, 0].copy()), pa.array(pairs[a : a + 100_000, 1].copy())], ["hub", "class"])

    def merged(members: DataFrame) -> DataFrame:
        """Near copies meet at several hubs, which mostly meet each other too.  Their groups become one,
        so that each class is sent to fewer tasks; classes that were together stay together."""
        for _ in range(2):
            above = members.groupBy(F.col("class").alias("hub")).agg(F.min("hub").alias("above"))
            members = members.join(above, "hub").select(F.col("above").alias("hub"), "class").distinct().checkpoint()
        return members

    def together(members: DataFrame, described: DataFrame, most: int) -> DataFrame:
        """The described classes of each hub in one task; large groups go through pairs of blocks."""
        blocks = members.groupBy("hub").agg(F.ceil(F.count("*") / (most // 2)).cast("int").alias("blocks"))
        blocks = blocks.select("hub", F.when(F.col("blocks") > 2, F.col("blocks")).otherwise(1).alias("blocks"))
        tasks = (
            members.join(blocks, "hub")
            .withColumn("block", F.pmod("class", "blocks").cast("int"))
            .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
            .where("blocks = 1 or block <> other")
            .select("hub", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "class")
        )
        return tasks.join(described, "class").select("hub", "i", "j", *described.columns).repartition(shards, "hub", "i", "j").sortWithinPartitions("hub", "i", "j")

    def sift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Smaller groups of classes that may be linked; what is alone is gone."""
        for group in consecutive(batches, 3):
            name, first = np.unique(group.column("class").to_numpy(), return_index=True)
            counts = np.frombuffer(b"".join(group.column("counts").take(pa.array(first)).to_pylist()), np.uint8).reshape(-1, BUCKETS)
            root = maybe_linked(counts, group.column("n_shingles").to_numpy()[first], percent)
            kept = np.bincount(root, minlength=len(root))[root] > 1
            yield pa.RecordBatch.from_arrays([pa.array(name[root[kept]]), pa.array(name[kept])], ["hub", "class"])

    members = (
        docs.select(F.col("text").alias(TEXT))
        .mapInArrow(sign, "shard int, signatures binary, classes binary")
        .repartition(shards, "shard")
        .mapInArrow(meet, "hub long, class long")
        .distinct()
        .checkpoint()
    )
    counted = sets.select("class", "n_shingles", "counts").dropDuplicates(["class"])
    # Groups become one only after this: before, they would grow much faster than the input, as most share a class.
    members = merged(together(members, counted, COUNTED_ROWS).mapInArrow(sift, "hub long, class long").distinct().checkpoint())
    # The texts of these classes are read again.  A bit map of fixed size says which; a text that
    # it lets through by chance finds no partner in the join.
    bit = F.col("class").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    maps = members.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    wanted = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in maps.collect():
        piece = np.frombuffer(bytes(row.bits), np.uint8)
        wanted[(row.bucket - 1) * len(piece) : row.bucket * len(piece)] = piece
    wanted_everywhere = docs.sparkSession.sparkContext.broadcast(wanted)

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = wanted_everywhere.value
        for batch in batches:
            for part in chunks(batch, TEXT):
                hashed, bounds = shingle_sets(part.column(0), width)
                name, first = np.unique(set_hashes(hashed, bounds), return_index=True)
                at = name & (FILTER_BITS - 1)
                hit = (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(name[hit]), pa.array([short(hashed[bounds[i] : bounds[i + 1]]) for i in first[hit]], pa.binary())], ["class", "shingles"]
                )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in consecutive(batches, 3):
            name, first = np.unique(group.column("class").to_numpy(), return_index=True)
            shingles = group.column("shingles")
            found = [long(shingles[int(i)].as_py()) for i in first]
            root = linked(np.concatenate(found), np.cumsum([0, *map(len, found)]), percent)
            other = np.flatnonzero(root != np.arange(len(root)))
            yield pa.RecordBatch.from_arrays([pa.array(name[root[other]]), pa.array(name[other])], ["a", "b"])

    shingles = docs.select(F.col("text").alias(TEXT)).mapInArrow(again, "class long, shingles binary").dropDuplicates(["class"])
    edges = together(members, shingles, GROUP_ROWS).mapInArrow(compare, "a long, b long")
    component = connected_components(edges).withColumnRenamed("node", "class")
    firsts = sets.where("class is not null").groupBy("class").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    firsts = firsts.join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    smallest = firsts.groupBy("component").agg(F.min("first").alias("component_id"), F.sum("copies").alias("texts")).where("texts > 1")
    named = firsts.join(smallest, "component").select("class", "component_id")
    return sets.join(named, "class", "left").select(
        F.col("id").alias(id), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )


def without_similar(docs: DataFrame, text: str = "text", id: str = "doc_id", width: int = 4, percent: int = 85) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their group of similar texts.

    Rows with a null id stay.  Repeated rows have one id, so all of them stay or go together.
    """
    groups = similar_groups(docs, text, id, width, percent)
    gone = groups.where("component_id <> " + f"`{id}`").select(F.col(f"`{id}`").alias("id of a copy")).distinct()
    return docs.join(gone, docs[f"`{id}`"] == gone["id of a copy"], "left_anti")
