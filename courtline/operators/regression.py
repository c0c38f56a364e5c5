"""Ridge regression on sparse rows, for ratings of many players at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.session import ensure_checkpoint_dir

# The member whose weight is the constant term; it isn't penalised.
CONSTANT = 0


def ridge_ratings(rows: DataFrame, penalty: float, tolerance: float = 1e-9) -> dict[int, float]:
    """The ratings that explain ``y`` best as the signed sum of a row's members.

    ``rows`` has ``members`` (an array of ``player_id`` and ``sign``) and ``y``.
    Ratings r and a constant c minimise the sum of (y - c - signed r)^2 plus
    ``penalty`` times the sum of r^2.  Returned by member; c is under
    ``CONSTANT``, so no member may have that id.

    Rows with the same members are added up first.  The normal equations are
    solved by conjugate gradients and never written out: each step is one
    pass over the rows in Spark that returns a number per member.  Only
    vectors with a number per member reach the driver.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    constant = F.array(F.struct(F.lit(CONSTANT).cast("bigint").alias("player_id"), F.lit(1).alias("sign")))
    groups = rows.groupBy(F.concat(constant, "members").alias("members")).agg(F.count(F.lit(1)).cast("double").alias("n"), F.sum("y").alias("y")) \
        .select("n", "y", F.col("members.player_id").alias("ids"), F.col("members.sign").cast("array<double>").alias("signs")).checkpoint()
    each = groups.select("n", "y", F.explode(F.arrays_zip("ids", "signs")).alias("m")).groupBy("m.ids").agg(
        F.sum(F.col("m.signs") * F.col("y")).alias("y"), F.sum(F.col("m.signs") ** 2 * F.col("n")).alias("n")).orderBy("ids").collect()
    if not each:
        return {}
    ids, target, counts = (np.array([row[i] for row in each]) for i in range(3))
    shrink = np.where(ids == CONSTANT, 0.0, penalty)
    scale = 1 / (counts + shrink)

    def normal_product(vector: np.ndarray) -> np.ndarray:
        def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(ids))
            for batch in batches:
                if batch.num_rows:
                    members = batch.column("ids")
                    at = np.searchsorted(ids, members.flatten().to_numpy())
                    signs, size = batch.column("signs").flatten().to_numpy(), members.value_lengths().to_numpy()
                    fitted = np.add.reduceat(signs * vector[at], np.cumsum(size) - size)
                    total += np.bincount(at, signs * np.repeat(fitted * batch.column("n").to_numpy(), size), len(ids))
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["i", "value"])

        sums = groups.mapInArrow(partial, "i bigint, value double").groupBy("i").agg(F.sum("value")).collect()
        product = shrink * vector
        for i, value in sums:
            product[i] += value
        return product

    ratings = np.zeros(len(ids))
    rest = target.astype(float)
    step = scale * rest
    size = rest @ step
    goal = tolerance**2 * size
    for _ in range(10 * len(ids)):
        if size <= goal:
            break
        product = normal_product(step)
        length = size / (step @ product)
        ratings += length * step
        rest -= length * product
        scaled = scale * rest
        size, before = rest @ scaled, size
        step = scaled + size / before * step
    else:
        raise RuntimeError(f"no solution after {10 * len(ids)} steps")
    return dict(zip(ids.tolist(), ratings.tolist(), strict=True))
