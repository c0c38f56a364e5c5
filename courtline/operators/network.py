"""Who passes to whom, and who matters in that network."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
RANKED = "season_label string, surname string, assists bigint, assisted_shots bigint, importance double"


def assisted_shots(shots: DataFrame) -> DataFrame:
    """Shots per season, passer and scorer, from made shots with a description.

    Descriptions name the passer by surname, as in ``(Ames 3 AST)``; a
    scorer's surname is what follows the first blank of the name.  Shots
    without either are left out; namesakes are one.
    """
    passer = F.trim(F.regexp_extract("description", r"\(([^()]*) [0-9]+ AST\)", 1))
    name = F.trim("player_name")
    scorer = F.when(name.contains(" "), F.trim(F.regexp_replace(name, r"^[^ ]* ", ""))).otherwise(name)
    return shots.select("season_label", passer.alias("passer"), scorer.alias("scorer")).where("passer <> '' and scorer <> ''") \
        .groupBy("season_label", "passer", "scorer").agg(F.count(F.lit(1)).alias("shots"))


def link_importance(source: np.ndarray, target: np.ndarray, weight: np.ndarray, n: int, tolerance: float = 1e-12) -> np.ndarray:
    """Importance of n nodes: each hands its own on to its sources, by their share of its links.

    Nodes without links hand theirs to all alike, as does every node with a
    small part of its own.  The result sums to 1.
    """
    received = np.bincount(target, weight, n)
    share = weight / received[target]
    rank = np.full(n, 1 / n)
    while True:
        spread = (1 - DAMPING + DAMPING * rank[received == 0].sum()) / n
        new = spread + DAMPING * np.bincount(source, rank[target] * share, n)
        if np.abs(new - rank).sum() < tolerance:
            return new
        rank = new


def rank_passers(shots: DataFrame) -> DataFrame:
    """Assists, assisted shots and importance of each surname in each season.

    ``shots`` come from ``assisted_shots``.  A season is ranked in one task; it
    has a row for each pair that played together, however many shots they made.
    """
    def rank(season: pa.Table) -> pa.Table:
        names, at = np.unique(np.concatenate([season.column(c).to_numpy().astype(str) for c in ("passer", "scorer")]), return_inverse=True)
        passer, scorer = np.split(at, 2)
        count = season.column("shots").to_numpy()
        sums = [np.bincount(side, count, len(names)).astype(np.int64) for side in (passer, scorer)]
        label = pa.array(season.column("season_label").to_pylist()[:1] * len(names), pa.string())
        return pa.table([label, pa.array(names.tolist(), pa.string()), *map(pa.array, sums), pa.array(link_importance(passer, scorer, count, len(names)))],
                        names=["season_label", "surname", "assists", "assisted_shots", "importance"])

    return shots.groupBy("season_label").applyInArrow(rank, RANKED)
