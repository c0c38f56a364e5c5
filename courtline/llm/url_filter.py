"""Allow or block URLs by long lists of rules for hosts and paths.

The rules are kept as Arrow files sorted by the 64-bit xxhash of each rule.  Spark hands every node a
copy, and tasks map it into memory, so that it takes no heap and workers share one copy.  All rules
that could fit some URLs are looked up together by binary search; the rules found are then compared
in full, as different rules can have one hash.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from courtline.session import new_run_dir

#: Rules in one file; the driver holds the rules of one file at a time.
FILE_RULES = 1_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty without a ``://``."""
    parts = [F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2)]
    return F.translate(parts[0], UPPER, LOWER), parts[1]


def sorted_rules(rules: DataFrame) -> DataFrame:
    """Each distinct host and path once, with its key; a rule that both allows and blocks, blocks."""
    path = F.coalesce("path", F.lit(""))
    path = F.when((path == "") | path.startswith("/"), path).otherwise(F.concat(F.lit("/"), path))
    rows = rules.where("host <> '' and verdict is not null").select(F.translate("host", UPPER, LOWER).alias("host"), path.alias("path"), "verdict")
    return rows.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", F.xxhash64(F.concat("host", "path")))


def hand_out(spark: SparkSession, table: pa.Table) -> str:
    """Give every node a copy of ``table`` as an Arrow file; returns the file's name."""
    name = f"rules-{uuid.uuid4().hex}.arrow"
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks(), max_chunksize=max(1, table.num_rows))
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'url_rules')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(sink.getvalue()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


@lru_cache(maxsize=None)
def mapped(name: str) -> pa.RecordBatch:
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(name))).get_batch(0)


def equal_keys(stored: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of positions in ``wanted`` and in the sorted ``stored`` that hold the same key."""
    low, high = (np.searchsorted(stored, wanted, side) for side in ("left", "right"))
    count = high - low
    first = np.cumsum(count) - count
    return np.repeat(np.arange(len(wanted)), count), np.arange(count.sum()) + np.repeat(low - first, count)


def longest_rules(files: list[pa.RecordBatch], keys: pa.ListArray, host: pa.Array, path: pa.Array) -> list[tuple | None]:
    """For each URL the longest rule that fits it, as host, path and verdict."""
    row = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy(zero_copy_only=False))
    wanted = keys.flatten().to_numpy()
    best: list[tuple | None] = [None] * len(keys)
    for rules in files:
        asked, at = equal_keys(rules.column("key").to_numpy(), wanted)
        of, at = row[asked], pa.array(at)
        columns = (host.take(pa.array(of)), path.take(pa.array(of)), *(rules.column(c).take(at) for c in ("host", "path", "verdict")))
        for i, url_host, url_path, *rule in zip(of.tolist(), *(c.to_pylist() for c in columns), strict=True):
            fits = (url_host == rule[0] or url_host.endswith("." + rule[0])) and url_path.startswith(rule[1])
            if fits and (best[i] is None or (len(rule[0] + rule[1]), len(rule[0])) > (len(best[i][0] + best[i][1]), len(best[i][0]))):
                best[i] = tuple(rule)
    return best


def filter_urls(pages: DataFrame, rules: DataFrame, url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Rows of ``pages`` with the ``host`` and ``path`` of their URL, the ``rule`` and its ``verdict``.

    ``rules`` has columns ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits its host
    and all subdomains if the URL's path starts with the rule's; the longest rule that fits decides,
    of two equally long ones that with the longer host.  Without one, ``rule`` is null and the
    verdict is ``otherwise``, as for null URLs and those without a host.  Rules without a host or a
    verdict are left out; repeated rules count once.  Repeated rows stay.  Columns of ``pages`` that
    are named like a new one give way to it.
    """
    spark = pages.sparkSession
    rules = sorted_rules(rules).checkpoint()
    size = rules.agg(F.count("*").alias("n"), F.sort_array(F.collect_set(F.length("path"))).alias("lengths")).first()
    files = math.ceil(size.n / FILE_RULES)
    names = [hand_out(spark, rules.where(F.pmod("key", F.lit(files)) == i).orderBy("key").toArrow()) for i in range(files)]

    # Only the lengths that rules' paths have are tried, for the host and all domains above it.
    labels, lengths = F.split("host", r"\."), F.array(*map(F.lit, size.lengths)).cast("array<int>")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.transform(F.filter(lengths, lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n))
    keys = F.flatten(F.transform(domains, lambda d: F.transform(starts, lambda s: F.xxhash64(F.concat(d, s)))))
    new = ("host", "path", "rule", "verdict")
    host, path = host_and_path(F.col(f"`{url}`"))
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in new]
    asked = pages.select(*kept, host.alias("host"), path.alias("path")).withColumn("rule keys", keys)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *columns, keys = batch.columns
            best = longest_rules([mapped(name) for name in names], keys, *columns[-2:])
            rule, verdict = [r and r[0] + r[1] for r in best], [r[2] if r else otherwise for r in best]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())], schema.names)

    schema = StructType([*asked.schema.fields[:-1], StructField("rule", StringType()), StructField("verdict", StringType())])
    return asked.mapInArrow(find, schema)
