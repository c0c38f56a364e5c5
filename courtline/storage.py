"""Writing job outputs and reading them back.

A job that stores a table writes it once as Parquet and continues from the
written copy: that cuts the lineage, so later stages and any recomputation
after a lost executor start from the stored files instead of the raw feed.
Outputs go to a folder the caller names or, by default, to a new folder
under the session's shared working folder; nothing existing is replaced.
"""

from __future__ import annotations

import json
import os
import uuid
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtline.session import new_run_dir


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir if out_dir else new_run_dir(spark, job)


def write_table(df: DataFrame, path: str, partition_by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` to ``path`` as Parquet and return the stored table.

    The column order of ``df`` is kept (partition columns are otherwise
    read back last).  An existing ``path`` is an error, never overwritten.
    Rows are first brought together by the partition columns, so that a
    partition has few files; large partitions are still split among tasks.
    """
    schema = df.schema
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return read_table(df.sparkSession, path, schema)


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a stored table; with ``schema`` partition values keep their type
    (a season code such as ``"09"`` must stay text) and columns their order."""
    if schema is None:
        return spark.read.parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def child(path: str, name: str) -> str:
    return os.path.join(path, name)


def _file_system(spark: SparkSession, path: str):
    """The Hadoop path and file system of ``path``, wherever it is stored."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def found_paths(spark: SparkSession, pattern: str) -> list[str]:
    path, files = _file_system(spark, pattern)
    return sorted(f.getPath().toString() for f in files.globStatus(path) or [])


def finished_write(spark: SparkSession, folder: str) -> str | None:
    """The attempt below ``folder`` that was written to its end, if any.

    Spark marks a finished write by ``_SUCCESS``; an attempt that a crash
    cut off has none and is passed over, never removed.
    """
    done = found_paths(spark, f"{folder}/attempt=*/_SUCCESS")
    return os.path.dirname(done[0]) if done else None


def write_once(df: DataFrame, folder: str, fmt: str = "parquet") -> str:
    """Write ``df`` unless an earlier attempt finished; returns where it is."""
    spark = df.sparkSession
    if (done := finished_write(spark, folder)) is None:
        df.write.format(fmt).save(f"{folder}/attempt={uuid.uuid4().hex}")
        done = finished_write(spark, folder)
    return done


def hashed_part(key: Column | str, parts: int = 64) -> Column:
    """A part for keys that are too many to have one each, such as games."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("string")


class PartTable:
    """A stored table that changes part by part.

    A part is all rows with one value of a key, such as a season.  Each
    version is a small list that says in which folder every part lies.
    Replacing parts writes their rows to new folders and then the next list;
    files of other parts stay as they are, and readers of an older version
    still find its files.  Nothing is removed, so old folders need a
    retention rule of their own.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str | StructType):
        self.spark, self.path, self.schema = spark, path, schema

    def versions(self) -> list[int]:
        return sorted(int(os.path.basename(p)[:-5]) for p in found_paths(self.spark, child(self.path, "versions/*.json")))

    def parts(self, before: int | None = None) -> dict[str, str]:
        """The folder of each part, in the newest version or the newest one ``before``."""
        versions = [v for v in self.versions() if before is None or v < before]
        if not versions:
            return {}
        path, files = _file_system(self.spark, child(self.path, f"versions/{versions[-1]}.json"))
        stream = files.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def read(self, parts=None, before: int | None = None) -> DataFrame:
        """The rows of some parts (all by default); other parts' files aren't opened."""
        folders = [folder for part, folder in self.parts(before).items() if parts is None or part in parts]
        reader = self.spark.read.schema(self.schema)
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, key: Column, parts, version: int | None = None) -> None:
        """Make ``rows`` the content of ``parts``; ``key`` gives the part of a row as text.

        A part without rows is gone from the new version.  A ``version`` that
        exists already is left as it is, so a repeated run changes nothing.
        """
        versions = self.versions()
        version = (versions[-1] + 1 if versions else 0) if version is None else version
        if version in versions:
            return
        folder = child(self.path, f"parts/version={version}-{uuid.uuid4().hex}")
        rows.withColumn("part", key).hint("rebalance", "part").write.partitionBy("part").parquet(folder)
        written = {unquote(os.path.basename(p).partition("=")[2]): p for p in found_paths(self.spark, f"{folder}/part=*")}
        if extra := set(written) - set(parts):
            raise ValueError(f"rows of parts that are not to be replaced: {sorted(extra)}")
        listed = {part: at for part, at in self.parts(before=version).items() if part not in parts} | written
        draft, files = _file_system(self.spark, child(self.path, f"versions/.{uuid.uuid4().hex}"))
        stream = files.create(draft)
        stream.write(bytearray(json.dumps(listed).encode()))
        stream.close()
        if not files.rename(draft, _file_system(self.spark, child(self.path, f"versions/{version}.json"))[0]):
            raise RuntimeError(f"version {version} of {self.path} was written by another job meanwhile")
