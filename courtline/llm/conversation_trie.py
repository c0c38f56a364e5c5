"""A prefix tree of conversations: which openings they share, and what storing those once would save.

Every turn gets an id from its role and text.  A conversation is cut into blocks of turns; the turn
ids of a block are columns, and one ROLLUP over them counts all prefixes that end in the block.  What
comes before a block is a grouping key of its own, so blocks of all depths are counted together and
conversations can be of any length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Turns in a block.
BLOCK = 8
TURNS = [f"turn_{i}" for i in range(1, BLOCK + 1)]
#: Conversation ids that are joined to one piece of text before they are hashed.
PIECE_IDS = 256


def node_key(before: Column, turns: Column) -> Column:
    """The key of the node that ``turns`` lead to from the node ``before``."""
    digests = F.array_join(F.transform(turns, lambda t: t["digest"]), "")
    return F.when(F.size(turns) == 0, before).otherwise(F.left(F.sha2(F.concat(before, digests), 256), F.lit(32)))


def turn_blocks(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Conversations cut into blocks of turn ids, ready for ``prefix_trie``.

    ``conversations`` may name (in ``conv_id``) conversations that have no turns.  Turns are ordered by
    ``turn``, null first; equal ones have a fixed order among themselves.  A null role or text is
    empty.  Rows with a null conversation id are in no conversation and are left out.  A repeated row
    is a further turn.  Turn ids, not texts, of one conversation are held in memory together.
    """
    role, text = (F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in (role, text))
    digest = F.left(F.sha2(F.concat(F.length(role), F.lit(":"), role, text), 256), F.lit(32))
    rows = turns.select(
        F.col(f"`{conv_id}`").alias("conv_id"), F.struct(F.col(f"`{turn}`").alias("turn"), digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")).alias("t")
    )
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(f"`{conv_id}`").alias("conv_id")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns")).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["bytes"].alias("bytes"))).alias("turns")
    )
    further = F.filter(F.sequence(F.lit(0), F.expr(f"cast((greatest(n_turns, 1) - 1) div {BLOCK} as int)")), lambda k: k > 0)
    before = F.aggregate(
        further, F.array(F.lit("")), lambda keys, k: F.array_append(keys, node_key(F.element_at(keys, -1), F.slice("turns", (k - 1) * BLOCK + 1, BLOCK)))
    )
    blocks = whole.select("conv_id", "n_turns", "turns", F.posexplode(before).alias("block", "before"))
    return blocks.select("conv_id", "n_turns", "block", "before", *(F.get("turns", F.col("block") * BLOCK + i).alias(t) for i, t in enumerate(TURNS))).checkpoint()


def all_prefixes(blocks: DataFrame, **sums: str) -> DataFrame:
    """A row for each prefix of any conversation, with aggregates over the conversations that have it."""
    rolled = blocks.sparkSession.sql(
        f"""SELECT before, {", ".join(TURNS)}, {BLOCK} - bit_count(grouping_id()) AS level, min(block) AS block, min(conv_id) AS conv_id,
              {", ".join(f"{what} AS {name}" for name, what in sums.items())}
            FROM {{blocks}} GROUP BY before, ROLLUP ({", ".join(TURNS)})""",
        blocks=blocks,
    )
    # A conversation that ends in a block also makes groups for the turns it lacks there.
    turns = F.slice(F.array(*TURNS), F.lit(1), F.col("level"))
    return rolled.withColumn("turns", turns).where("if(level = 0, before = '', get(turns, level - 1) is not null)").withColumn("depth", F.expr(f"block * {BLOCK} + level").cast("long"))


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """The nodes of the prefix tree; each is a distinct sequence of first turns, the root an empty one.

    Returns for each node its key ``node``, the smallest id ``conv_id`` of the conversations that begin
    with it, their number ``n_convs``, its ``depth`` in turns, ``parent_conv_id`` (null for the root),
    ``n_children``, ``n_leaves`` in its subtree, and ``saved_bytes``: what its subtree saves if every
    node's last text is stored once instead of once per conversation.  No conversations give no nodes.
    """
    level = F.col("level")
    nodes = all_prefixes(blocks, n_convs="count(*)", longest="max(n_turns)").select(
        "conv_id", "depth", "n_convs", (F.col("longest") == F.col("depth")).cast("long").alias("leaf"),
        node_key(F.col("before"), F.col("turns")).alias("node"),
        F.when(F.col("depth") > 0, node_key(F.col("before"), F.slice("turns", F.lit(1), F.greatest(level - 1, F.lit(0))))).alias("parent"),
        F.when(level > 0, (F.col("n_convs") - 1) * F.get("turns", level - 1)["bytes"]).otherwise(0).alias("saved"),
    ).checkpoint()
    # Each node counts for its smallest conversation.  The sums over the conversations of a node are
    # then those over its subtree, and over the nodes above it that have the same smallest conversation.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.sum("leaf").alias("leaves"))
    below = all_prefixes(blocks.join(own, "conv_id", "left"), saved_below="sum(saved)", n_leaves="sum(leaves)").select("conv_id", "depth", "saved_below", "n_leaves")
    above = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("saved_above", F.coalesce(F.sum("saved").over(above), F.lit(0)))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    return nodes.join(below, ["conv_id", "depth"]).join(children, "node", "left").join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
        (F.col("saved_below") - F.col("saved_above")).alias("saved_bytes"),
    )


def conversation_ends(blocks: DataFrame) -> DataFrame:
    """The node at which each conversation ends."""
    last = blocks.where(f"n_turns <= (block + 1) * {BLOCK}")
    return last.select(node_key(F.col("before"), F.filter(F.array(*TURNS), lambda t: t.isNotNull())).alias("node"), "conv_id")


def ends_fingerprint(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the conversations that end there, to compare trees by.

    Hashed are the whole-number ids in ascending order, joined by commas.  They are joined in pieces
    before one task streams them, as very many conversations can be the same.
    """
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if node == last:
                    running.update(b",")
                else:
                    done += [] if last is None else [(last, running.hexdigest())]
                    last, running = node, hashlib.sha256()
                running.update(text.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": s} for n, s in done], FINGERPRINT)
        if last is not None:
            yield pa.RecordBatch.from_pylist([{"node": last, "ends_sha256": running.hexdigest()}], FINGERPRINT)

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(digest, "node string, ends_sha256 string")


FINGERPRINT = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
