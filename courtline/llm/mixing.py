"""Draw a training mix whose tokens follow target weights on a tree of groups.

The tree's levels are columns, such as domain, language and source.  A budget of tokens flows down
by weight.  What a group can't fill, even with repeated epochs, goes to its siblings first and to
the siblings of its ancestors after that.  Each leaf then takes whole epochs of its texts and, of
one more epoch in seeded order, the first texts up to the rest of its budget.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Slices of an epoch's order; only the slice in which a leaf's budget ends is sorted.
SLICES = 4096
Path = tuple[str, ...]


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.expr(f"regexp_count(`{text}`, '[^\\\\x20\\\\x09-\\\\x0D]+')"), F.lit(0)).cast("long")


def share_out(budget: float, leaves: Mapping[Path, float], weights: Mapping[Path, float], at: Path = ()) -> dict[Path, float]:
    """Tokens for each leaf.  ``leaves`` has the most that each can give; a group without a weight has 1."""
    if at in leaves:
        return {at: min(budget, leaves[at])}
    room: dict[Path, float] = {}
    for leaf, most in leaves.items():
        if leaf[: len(at)] == at:
            group = leaf[: len(at) + 1]
            room[group] = room.get(group, 0) + most
    budget = min(budget, sum(room.values()))
    given, open_groups = {}, {g for g in room if weights.get(g, 1) > 0}
    while open_groups:
        part = budget / sum(weights.get(g, 1) for g in open_groups)
        full = {g for g in open_groups if room[g] <= part * weights.get(g, 1)}
        for g in full or open_groups:
            given[g] = room[g] if full else part * weights.get(g, 1)
            budget -= given[g] if full else 0
        open_groups = open_groups - full if full else set()
    out: dict[Path, float] = {}
    for group, tokens in given.items():
        below = {leaf: most for leaf, most in leaves.items() if leaf[: len(group)] == group}
        out |= share_out(tokens, below, weights, group)
    return out


def mix_to_weights(
    docs: DataFrame, levels: Sequence[str], weights: Mapping[Path, float], budget: int | None = None,
    tokens: Column | None = None, id: str = "doc_id", most_epochs: int = 4, seed: int = 0,
) -> DataFrame:
    """The chosen rows of ``docs``, each once for every epoch it is drawn in.

    Adds ``n_tokens`` and ``epoch`` (from 0), which replace columns of these names.  ``weights``
    maps a group, as the values of the first levels, to its weight among its siblings (1 if not
    given, 0 to leave it out).  ``budget`` is all tokens there are by default.  A null level is the
    group ``""``.  Rows without tokens are never drawn.  A leaf's last epoch ends with the text that
    reaches its budget.  The groups, not the texts, pass through the driver.
    """
    spark = docs.sparkSession
    kept = [c for c in docs.columns if c.lower() not in ("n_tokens", "epoch")]
    groups = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")) for c in levels]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), F.to_json(F.array(*groups)).alias("leaf"), F.col(f"`{id}`").alias("id"), (word_count() if tokens is None else tokens).alias("n_tokens")).where("n_tokens > 0")
    slim = rows.select("id", "leaf", "n_tokens").checkpoint()
    sizes = {r["leaf"]: r["n"] for r in slim.groupBy("leaf").agg(F.sum("n_tokens").alias("n")).collect()}
    names = {tuple(json.loads(leaf)): leaf for leaf in sizes}
    given = share_out(sum(sizes.values()) if budget is None else budget, {path: sizes[leaf] * most_epochs for path, leaf in names.items()}, weights)
    plan = [(names[path], int(t / sizes[names[path]] + 1e-9), max(0, round(t - sizes[names[path]] * int(t / sizes[names[path]] + 1e-9)))) for path, t in given.items()]
    leaves = spark.createDataFrame(plan, "leaf string, epochs int, rest long")
    order = F.xxhash64(F.lit(seed), "epochs", F.col("id").cast("string"))
    place = F.pmod(order, F.lit(SLICES)).cast("int")
    filled = (
        slim.join(leaves, "leaf").groupBy("leaf", "rest", place.alias("slice")).agg(F.sum("n_tokens").alias("n"))
        .withColumn("before", F.sum("n").over(Window.partitionBy("leaf").orderBy("slice")) - F.col("n"))
        .where("before < rest").groupBy("leaf").agg(F.max(F.struct("slice", "before")).alias("last"))
    )
    leaves = leaves.join(filled, "leaf", "left").select("leaf", "epochs", "rest", F.coalesce("last.slice", F.lit(-1)).alias("slice"), F.coalesce("last.before", F.lit(0)).alias("before"))
    dealt = rows.join(F.broadcast(leaves) if len(plan) <= 10_000 else leaves, "leaf").withColumn("place", place)
    inside = dealt.where("place <> slice").withColumn("more", (F.col("place") < F.col("slice")).cast("int"))
    ahead = Window.partitionBy("leaf").orderBy(order, "id", "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    border = dealt.where("place = slice").withColumn("more", (F.col("before") + F.coalesce(F.sum("n_tokens").over(ahead), F.lit(0)) < F.col("rest")).cast("int"))
    chosen = inside.unionByName(border).where("epochs + more > 0")
    return chosen.select("row.*", "n_tokens", F.explode(F.expr("sequence(0, epochs + more - 1)")).alias("epoch"))
