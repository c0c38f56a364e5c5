"""Match two feeds of one game in order."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def longest_matching(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[tuple[int, int]]:
    """As many pairs of equal items as possible that don't cross; None matches nothing.

    The fitting pairs, taken in the order of ``a`` and backwards in ``b``,
    are searched for their longest rising series of positions in ``b``.
    """
    places = defaultdict(list)
    for j, item in enumerate(b):
        if item is not None:
            places[item].append(j)
    ends: list[int] = []  # the smallest last position of a series of each length
    chains: list[tuple] = []
    for i, item in enumerate(a):
        for j in reversed(places.get(item, ())):
            at = bisect_left(ends, j)
            chain = (i, j, chains[at - 1] if at else None)
            ends[at:at + 1], chains[at:at + 1] = [j], [chain]
    pairs, chain = [], chains[-1] if chains else None
    while chain:
        pairs.append(chain[:2])
        chain = chain[2]
    return pairs[::-1]


MATCHED = pa.schema([("game_id", pa.string()), ("action_number", pa.int32()), ("action_pos", pa.int32())])


def match_feeds(events: DataFrame, actions: DataFrame) -> DataFrame:
    """Live events beside the archived actions that they became.

    Both have ``game_id``, ``period``, ``pc_time`` and ``person_id``, which must be
    known and equal to match; events are in order of ``action_number``, actions
    of ``action_pos``.  Unmatched rows of either side stay, with a null for the
    other.  Only games in both feeds are compared, each in one task: a game has
    some hundred events, however often it was polled or landed.
    """
    key = ["period", "pc_time", "person_id"]

    def match(game: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return MATCHED.empty_table()
        left, right = left.sort_by("action_number"), right.sort_by("action_pos")
        keys = [[None if None in k else k for k in zip(*(t.column(c).to_pylist() for c in key))] for t in (left, right)]
        numbers, positions = left.column("action_number").to_pylist(), right.column("action_pos").to_pylist()
        pairs = longest_matching(*keys)
        matched = [set(side) for side in zip(*pairs)] or [set(), set()]
        rows = [(numbers[i], positions[j]) for i, j in pairs]
        rows += [(n, None) for i, n in enumerate(numbers) if i not in matched[0]] + [(None, p) for j, p in enumerate(positions) if j not in matched[1]]
        return pa.Table.from_arrays([pa.array([game[0].as_py()] * len(rows), pa.string()), *(pa.array(c, pa.int32()) for c in zip(*rows))], schema=MATCHED)

    sides = [df.select("game_id", number, *key).groupBy("game_id") for df, number in ((events, "action_number"), (actions, "action_pos"))]
    return sides[0].cogroup(sides[1]).applyInArrow(match, "game_id string, action_number int, action_pos int")
