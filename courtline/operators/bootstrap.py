"""How much of a player's rating could be chance: redraw the games."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4000


@lru_cache(maxsize=512)
def game_counts(seed: int, draws: int) -> np.ndarray:
    """How often a game occurs in each redrawn season; the same for all its players."""
    return np.random.default_rng(seed % 2**64).poisson(1.0, draws)


def rating_intervals(impact: DataFrame, share: float = 0.95, draws: int = DRAWS) -> DataFrame:
    """An interval per season and player that holds ``share`` of the redrawn ratings.

    ``impact`` holds rated plays.  Each redrawn season takes every game a
    number of times, by the Poisson distribution with mean 1, drawn from a hash
    of the game; so tasks agree on it without exchanging it.  Ratings are
    added up per player in each partition before they are exchanged, as one name
    can stand for very many games.
    """
    player = ["season", "player_name"]
    games = impact.groupBy(*player, "game_id").agg(F.sum("rating_cents").alias("cents")).select(*player, F.xxhash64("game_id").alias("seed"), "cents")

    def sums(batches: Iterator[pa.RecordBatch], redrawn) -> Iterator[tuple[tuple, np.ndarray]]:
        """Redrawn ratings of each player; a player's rows follow each other."""
        last, total = None, None
        for batch in batches:
            for *who, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if tuple(who) != last:
                    if last is not None:
                        yield last, total
                    last, total = tuple(who), np.zeros(draws, np.int64)
                total += redrawn(a, b)
        if last is not None:
            yield last, total

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for who, total in sums(batches, lambda seed, cents: game_counts(seed, draws) * cents):
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.string()) for x in who] + [pa.array([total.tobytes()], pa.binary()), pa.array([0], pa.int32())], [*player, "ratings", "x"])

    def interval(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for who, total in sums(batches, lambda ratings, _: np.frombuffer(ratings, np.int64)):
            ends = np.quantile(total, [(1 - share) / 2, (1 + share) / 2], method="inverted_cdf") / 100
            yield pa.RecordBatch.from_arrays([*(pa.array([x], pa.string()) for x in who), *(pa.array([float(x)]) for x in ends)], [*player, "low", "high"])

    rows = "season string, player_name string"
    return games.sortWithinPartitions(*player).mapInArrow(partial, f"{rows}, ratings binary, x int") \
        .repartition(*player).sortWithinPartitions(*player).mapInArrow(interval, f"{rows}, low double, high double")
