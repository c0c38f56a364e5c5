"""Find and hash the words of many texts at once, straight from their UTF-8 bytes.

The separators of every word rule in this package are single ASCII bytes, so words can be found
in the byte buffer of an Arrow column without decoding it.  Each word gets a 64-bit hash; texts
never become Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text that are worked on at once; bounds the memory of a task whatever its partition.
CHUNK_BYTES = 6_000_000
#: The name under which a task sees the text column, whatever the table calls it.
TEXT = "text to read"
MIX_1, MIX_2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
#: An odd multiplier and its inverse modulo 2**64, for position-independent word hashes.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def space_separated() -> np.ndarray:
    """True for the bytes of words that white space (space, \\t to \\r) separates."""
    inside = np.ones(256, bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return inside


def letters_and_digits() -> np.ndarray:
    """True for ASCII digits, lower-case ASCII letters and every byte of other scripts."""
    inside = np.zeros(256, bool)
    inside[0x30:0x3A] = inside[0x61:0x7B] = inside[0x80:] = True
    return inside


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x = x * MIX_1
    x = x ^ (x >> np.uint64(33))
    x = x * MIX_2
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table made so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, 1), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.cumprod(factors, dtype=np.uint64)
    return table[:n]


@dataclass
class Words:
    """The words of a run of texts, in order; positions are byte offsets into ``data``."""

    data: np.ndarray  # lower-cased bytes where asked for
    bounds: np.ndarray  # where each text starts in data, and the end
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    text: np.ndarray  # index of the text that each word is in
    sums: np.ndarray  # running sums from which any span can be hashed

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of the bytes from start to end, equal for equal bytes wherever they are."""
        back = powers(BACK, len(self.data) + 1)[start]
        return mix((self.sums[end] - self.sums[start]) * back + (end - start).astype(np.uint64))

    def per_text(self) -> np.ndarray:
        return np.bincount(self.text, minlength=len(self.bounds) - 1)

    def offsets(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words."""
        return np.concatenate([[0], np.cumsum(self.per_text())]).astype(np.int64)


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and bounds of a string column; null texts are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def find_words(column: pa.Array, inside: np.ndarray, lower: bool = True) -> Words:
    data, bounds = column_bytes(column)
    if lower:
        table = np.arange(256, dtype=np.uint8)
        table[0x41:0x5B] += 32
        data = table[data]
    flag = np.zeros(len(data) + 1, bool)
    flag[:-1] = inside[data]
    first = np.empty(len(data) + 1, bool)  # a word begins here
    first[0], first[1:] = flag[0], flag[1:] & ~flag[:-1]
    first[bounds[:-1]] = flag[bounds[:-1]]
    start = np.flatnonzero(first)
    stop = flag[:-1] & ~flag[1:]
    filled = bounds[1:][bounds[1:] > bounds[:-1]]
    stop[filled - 1] = flag[filled - 1]
    end = np.flatnonzero(stop) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers(STEP, len(data)), out=total[1:])
    words = Words(data, bounds, start, end, start, np.searchsorted(bounds, start, "right") - 1, total)
    words.hash = words.span_hash(start, end)
    return words


def chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``limit`` bytes of text each; a longer text is a slice alone."""
    if not batch.num_rows:
        return
    text = batch.column(batch.schema.get_field_index(column))
    at = np.concatenate([[0], np.cumsum(pa.compute.binary_length(text).fill_null(0).to_numpy(zero_copy_only=False))])
    begin = 0
    while begin < batch.num_rows:
        stop = max(begin + 1, int(np.searchsorted(at, at[begin] + limit, "right")) - 1)
        yield batch.slice(begin, stop - begin)
        begin = stop


def windows(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of n words inside one text, and the index of its first word."""
    if len(words.hash) < n:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    last = len(words.hash) - n + 1
    hashed = np.zeros(last, np.uint64)
    for i in range(n):
        hashed = hashed * np.uint64(STEP) + words.hash[i : i + last]
    at = np.flatnonzero(words.text[:last] == words.text[n - 1 :])
    return mix(hashed[at]), at


def add_columns(
    df: DataFrame,
    column: str,
    make: Callable[[pa.Array], list[pa.Array]],
    fields: dict[str, str],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Rows of ``df`` with columns that ``make`` derives from the text of ``column``.

    ``make`` gets some texts and returns an array for each of ``fields`` (name to SQL type).
    ``keep`` names the columns to return beside them (all by default); those whose names clash
    with a new column give way to it.
    """
    new = {name.lower() for name in fields}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").cast("string").alias(TEXT))
    schema = StructType([*source.schema.fields[:-1], *StructType.fromDDL(", ".join(f"`{k}` {v}" for k, v in fields.items()))])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, TEXT):
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *make(part.column(len(kept)))], names)

    return source.mapInArrow(run, schema)
