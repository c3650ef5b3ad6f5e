"""Arrow batches of texts: bounded slices, flat code points and word hashes."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text bytes handled at once inside a task; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20
SLICE_ROWS = 1024

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES, max_rows: int = SLICE_ROWS
) -> Iterator[pa.RecordBatch]:
    """Cut batches into row slices whose texts hold at most `max_bytes`, to bound a task's memory."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > start and (held + size > max_bytes or row - start >= max_rows):
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        yield batch.slice(start)


def map_texts(
    rows: DataFrame,
    column: str,
    schema: StructType | str,
    handle: Callable[[pa.RecordBatch], pa.RecordBatch],
    max_bytes: int = SLICE_BYTES,
    max_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Apply `handle` to bounded slices of `rows` inside Spark's tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(handle, text_slices(batches, column, max_bytes, max_rows))

    return rows.mapInArrow(run, schema)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """A column's texts, a null as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points, a line feed after each text, and each text's start (with the end of the last)."""
    flat = np.frombuffer(("\n".join(texts) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(x) + 1 for x in texts], out=starts[1:])
    return flat, starts


@functools.cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """For the code points below 2^16: whether it is a letter or a mark, and its lower case."""
    letters = np.array([unicodedata.category(chr(i))[0] in "LM" for i in range(1 << 16)])
    lower = np.array([ord(c) if len(c := chr(i).lower()) == 1 else i for i in range(1 << 16)], np.uint32)
    return letters, lower


def letters_and_lower(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which code points are letters, and all of them in lower case; those from 2^16 on count as letters if alphabetic."""
    letters, lower = _letter_tables()
    low = np.minimum(flat, 0xFFFF)
    is_letter, small = letters[low], lower[low]
    if (high := np.flatnonzero(flat > 0xFFFF)).size:
        small[high] = flat[high]
        is_letter[high] = [chr(c).isalpha() for c in flat[high].tolist()]
    return is_letter, small


@functools.cache
def _marks() -> np.ndarray:
    """For the code points below 2^16: whether it is a mark, such as an accent, and no letter by itself."""
    return np.array([unicodedata.category(chr(i))[0] == "M" for i in range(1 << 16)])


def is_mark(flat: np.ndarray) -> np.ndarray:
    """Which code points are marks; those from 2^16 on are none that `letters_and_lower` takes for letters."""
    return _marks()[np.minimum(flat, 0xFFFF)]


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to n - 1 of the hash base and of its inverse, modulo 2^64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class WordHashes:
    """64-bit hashes of spans of a code-point array, each found in constant time from running sums."""

    def __init__(self, flat: np.ndarray):
        size = max(1 << 21, 1 << int(flat.size).bit_length())
        up, self._down = _powers(size)
        self._sums = np.zeros(flat.size + 1, np.uint64)
        np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * up[: flat.size], out=self._sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        h = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        h ^= h >> np.uint64(32)
        return h * np.uint64(0xD6E8FEB86659FD93)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True; the last element must be False."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask)).astype(np.int8)))
    return edges[::2], edges[1::2]
