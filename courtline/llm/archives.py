"""Write pages as WARC archives, read them back and merge their indexes into one ordered history.

Each archive is written by one task and gives one index run, sorted by URL key and capture time.
The runs are cut at common key ranges; in each range a loser tree merges the pieces of all runs.
"""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Callable, Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n\r\n"
LEAST_BYTES = 100
INDEX = {"url_key": "string", "captured_at": "string", "id": "string", "archive": "string", "position": "long", "record_type": "string", "payload_bytes": "long", "payload_digest": "string", "refers_to": "string"}


def write_archives(pages: DataFrame, folder: str, captured_at: Column, id: str = "page_id", url: str = "url", html: str = "html", records: int = 5000) -> None:
    """Write a WARC record for every row into compressed archives in a new ``folder``.

    Of records with equal payloads of at least 100 bytes, the one with the smallest id is a
    response and the others revisit it.  A null page has an empty payload.
    """
    rows = pages.select(
        F.col(f"`{id}`").alias("id"), F.coalesce(F.regexp_replace(f"`{url}`", r"\s", ""), F.lit("")).alias("url"), F.coalesce(f"`{html}`", F.lit("")).alias("html"),
        F.date_format(F.coalesce(captured_at, F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumns({"digest": F.sha2("html", 256), "size": F.octet_length("html")})
    # Payloads that occur once need no partner, so only repeated ones are joined.
    first = rows.where(f"size >= {LEAST_BYTES}").groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first")
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("id") != F.col("first"), F.lit(False)))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    block = F.concat(http, F.when(F.col("again"), "").otherwise(F.col("html")))
    refers = F.when(F.col("again"), F.concat(F.lit("WARC-Refers-To: <urn:page:"), F.col("first"), F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))).otherwise("")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("again"), "revisit").otherwise("response"), F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "), F.col("url"), F.lit("\r\nWARC-Date: "), F.col("date"), F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"), F.lit("\r\n"), refers,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length("block"), F.lit(END), F.col("block"),
    )
    # A record ends with two line breaks, which the writer puts between lines.
    rows.withColumn("block", block).select(record.alias("value")).write.option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", records).text(folder)


def url_key(url: str) -> str:
    """The URL with its host's labels reversed, so that a site's pages sort together."""
    host, path = re.fullmatch(r"(?:[a-z][a-z0-9+.-]*:)?(?://)?([^/?#]*)(.*)", url, re.I | re.S).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + (path.partition("#")[0] or "/")


def read_records(archive: BinaryIO) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Position, header fields and block of each record; one record is in memory at a time."""
    at = 0
    while version := archive.readline():
        size, fields = len(version), {}
        while line := archive.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode()] = value.strip().decode()
            size += len(line) + 2
        block = archive.read(int(fields["Content-Length"]))
        archive.read(len(END))
        yield at, fields, block
        at += size + 2 + len(block) + len(END)


def merge_runs(runs: list[Iterator], key: Callable) -> Iterator:
    """Merge sorted runs by a tree of losers: each next row costs one match per level."""
    heads = [next(run, None) for run in runs]
    n = len(runs)
    if not n:
        return

    def wins(a: int, b: int) -> bool:
        return heads[a] is not None and (heads[b] is None or (key(heads[a]), a) <= (key(heads[b]), b))

    losers, winner = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        a, b = winner[2 * node], winner[2 * node + 1]
        winner[node], losers[node] = (a, b) if wins(a, b) else (b, a)
    best = winner[1] if n > 1 else 0
    while heads[best] is not None:
        yield heads[best]
        heads[best] = next(runs[best], None)
        node = (best + n) // 2
        while node:
            if wins(losers[node], best):
                best, losers[node] = losers[node], best
            node //= 2


def read_history(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each record of the archives in ``folder``, ordered by URL key and capture time.

    Empty archives give no rows.  Payload sizes and digests come from the payloads read; a revisit's are those that it states.
    """
    names = list(INDEX)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                run = []
                for at, fields, block in read_records(gzip.open(BytesIO(content.as_py()))):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    revisit = fields["WARC-Type"] == "revisit"
                    size = int(re.search(rb"Content-Length: (\d+)", head)[1]) if revisit else len(payload)
                    digest = fields["WARC-Payload-Digest"].partition(":")[2] if revisit else hashlib.sha256(payload).hexdigest()
                    of = [fields.get(k, "")[len("<urn:page:") : -1] or None for k in ("WARC-Record-ID", "WARC-Refers-To")]
                    run.append((url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], of[0], path.as_py(), at, fields["WARC-Type"], size, digest, of[1]))
                run.sort(key=lambda r: (r[0], r[1], r[4]))
                if not run:  # a task without pages writes an empty archive
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*run, strict=True), TYPES, strict=True)], names)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                runs.setdefault(row[3], []).append(row)
        merged = list(merge_runs([iter(run) for run in runs.values()], lambda r: (r[0], r[1], r[3], r[4])))
        for a in range(0, len(merged), 10_000):
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*merged[a : a + 10_000], strict=True), TYPES, strict=True)], names)

    schema = ", ".join(f"{k} {v}" for k, v in INDEX.items())
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    return (
        files.mapInArrow(index, schema)
        .repartitionByRange("url_key", "captured_at", "archive", "position")
        .sortWithinPartitions("archive", "url_key", "captured_at", "position")
        .mapInArrow(merge, schema)
    )


TYPES = [pa.int64() if kind == "long" else pa.string() for kind in INDEX.values()]
