"""Rows of landed files by their place, so that wide rows can stay where they are read.

A poll holds the whole game so far.  What is to be done with it follows from
its key and its action numbers, so only those are shuffled.  The verdict
comes back to the scan by file and row, packed into a few bits or bytes a row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FILE, ROW = "_metadata.file_path", "_metadata.row_index"
# Rows whose values are packed together.
PACK = 256


def has_places(rows: DataFrame) -> bool:
    """Whether the rows come straight from files that number them, as Parquet files do."""
    try:
        return bool(rows.select(FILE, ROW).columns)
    except AnalysisException:
        return False


def one_of_copies(rows: DataFrame, key: list[str], newest: str | None = None) -> DataFrame:
    """One row of each key: that with the largest ``newest``, else any, as the others are copies.

    The rows to leave out are broadcast as bit maps, at most one bit a row.
    """
    if not has_places(rows):
        if newest is None:
            return rows.dropDuplicates(key)
        others = F.struct(*(c for c in rows.columns if c not in key))
        return rows.groupBy(*key).agg(F.max_by(others, newest).alias("row")).select(*key, "row.*")
    place = F.col("place.row_index") + 1
    rank = F.lit(None) if newest is None else F.col(newest)
    order = Window.partitionBy(*key).orderBy(F.desc_nulls_last("rank"), "place.file_path", "place.row_index")
    copies = rows.select(*key, rank.alias("rank"), F.struct(FILE, ROW).alias("place")).withColumn("copy", F.row_number().over(order)).where("copy > 1")
    maps = copies.groupBy(F.col("place.file_path").alias("copy_file"), F.bitmap_bucket_number(place).alias("copy_bucket")) \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("copy_bits"))
    bit = F.bitmap_bit_position(F.col(ROW) + 1)
    byte = F.conv(F.hex(F.substring("copy_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_copy = (F.col(FILE) == F.col("copy_file")) & (F.bitmap_bucket_number(F.col(ROW) + 1) == F.col("copy_bucket")) \
        & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return rows.join(F.broadcast(maps), is_copy, "left_anti")


def with_number(rows: DataFrame, numbers: DataFrame, key: list[str], name: str) -> DataFrame:
    """The rows whose key is in ``numbers``, with its int ``name``, which is never null.

    The numbers are broadcast in the order of the rows, four bytes each.
    """
    if not has_places(rows):
        return rows.join(numbers.select(*key, name), key)
    pack = F.floor(F.col(ROW) / PACK)
    found = rows.select(*key, F.col(FILE).alias("pack_file"), pack.alias("pack"), (F.col(ROW) % PACK).cast("int").alias("at")).join(numbers, key)
    packs = found.groupBy("pack_file", "pack").agg(F.map_from_entries(F.collect_list(F.struct("at", name))).alias("known"))
    packs = packs.select("pack_file", "pack", F.transform(F.sequence(F.lit(0), F.lit(PACK - 1)), lambda i: F.col("known")[i]).alias("packed"))
    here = (F.col(FILE) == F.col("pack_file")) & (pack == F.col("pack"))
    joined = rows.join(F.broadcast(packs), here).withColumn(name, F.get("packed", (F.col(ROW) % PACK).cast("int")))
    return joined.where(F.col(name).isNotNull()).drop("pack_file", "pack", "packed")
