"""Words and raw bytes of text columns, shared by the operators of this package.

A word is a maximal run of characters other than space and U+0009..U+000D.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# Text a task works on at a time; bounds the arrays derived from it.
PIECE_BYTES = 2 << 20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def filled(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Number of words as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows with about PIECE_BYTES of text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(string_bytes(batch.column(column))[1])
        piece = np.cumsum(sizes) // PIECE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def string_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all strings (as UTF-8) or binary values end to end, and each one's bounds in them; null counts as empty."""
    array = array.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(array.buffers()[1], np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def ragged(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of the given lengths end to end: each element's run, and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    starts = np.cumsum(lengths) - lengths
    return run, np.arange(len(run)) - starts[run]


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

# A random odd 64-bit value per byte; capital A-Z share the value of their small letter.
_BYTE_VALUE = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values whose every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words with A-Z in small letters, in order, and each text's word count.

    A word's hash is the polynomial of its bytes, read off running sums, so
    that no word becomes a Python object.
    """
    space = _IS_SPACE[data]
    starts = ~space
    starts[1:] &= space[:-1]
    first = bounds[:-1][np.diff(bounds) > 0]
    starts[first] = ~space[first]
    ends = ~space
    ends[:-1] &= space[1:]
    last = bounds[1:][np.diff(bounds) > 0] - 1
    ends[last] = ~space[last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    counts = np.searchsorted(start, bounds[1:]) - np.searchsorted(start, bounds[:-1])
    if not len(start):
        return np.zeros(0, np.uint64), counts
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers, out=sums[1:])
    back = np.full(len(data), pow(_BASE, -1, 2**64), np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    value = (sums[end] - sums[start]) * back[start]
    return mixed(value + (end - start).astype(np.uint64)), counts
