"""Whole batches of texts as numpy arrays.

Spark hands a task its rows in Arrow batches, where all texts of a column lie
in one UTF-8 buffer. The functions here find words in that buffer and hash
words and runs of words without a Python loop per word. Everything works on
bytes: white space and ASCII classes are single bytes in UTF-8.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once, so that a task's memory does not depend on how
#: long the texts of a batch are. A longer single text is handled alone.
CHUNK_BYTES = 1 << 20

#: Values that a sum of multiples hashes safely, also where someone chose them.
SUMMED = 64

SPACES = b" \t\n\v\f\r"
_BASE = 0x9E3779B97F4A7C15 | 5
_WORD = (1 << 64) - 1


def byte_table(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = ~byte_table(SPACES)


def chunks(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that each piece holds at most `limit`
    bytes of `column`, or one row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


class Texts:
    """The texts of one batch: `data` (all bytes), `offsets` (where each text
    begins, and the end). A null counts as an empty text."""

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column, "").cast(pa.large_string())
        offsets = np.frombuffer(column.buffers()[1], np.int64)
        offsets = offsets[column.offset : column.offset + len(column) + 1]
        data = column.buffers()[2]
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = whole[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def runs(self, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the longest runs of bytes for which `member`
        (one value for each byte of `data`) is true; none crosses texts."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        inside = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        before = np.empty(n, bool)
        before[0], before[1:] = False, member[:-1]
        before[inside] = False
        after = np.empty(n, bool)
        after[-1], after[:-1] = False, member[1:]
        after[inside - 1] = False
        return np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1

    def counts(self, starts: np.ndarray) -> np.ndarray:
        """How many of the ascending positions lie in each text."""
        return np.diff(np.searchsorted(starts, self.offsets))

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of a value per byte over each text."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(values, out=total[1:])
        return np.diff(total[self.offsets])


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _sized_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2^64."""
    up, down = _sized_powers(max(1 << 20, 1 << (max(n, 1) - 1).bit_length()))
    return up[:n], down[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def hash_runs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the values from each start to its end, in their order.
    Long runs can be made up so that such sums are equal whatever the base, so
    these are digested one by one."""
    up, down = powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    out = mix((total[ends] - total[starts]) * down[starts])
    for at in np.flatnonzero(ends - starts > SUMMED).tolist():
        digest = hashlib.blake2b(values[starts[at] : ends[at]].tobytes(), digest_size=8).digest()
        out[at] = int.from_bytes(digest, "little")
    return out


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; it depends on the bytes alone."""
    return hash_runs(_BYTE_VALUES[data], starts, ends)


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of `size` consecutive values."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    return hash_runs(hashes, starts, starts + size)


def windows_within(counts: np.ndarray, size: int) -> np.ndarray:
    """For each run of `size` consecutive words of a batch: whether it lies in
    one text; `counts` holds the words of each text."""
    total = int(counts.sum())
    text = np.repeat(np.arange(len(counts)), counts)
    n = max(0, total - size + 1)
    return text[:n] == text[size - 1 : size - 1 + n]


def covered(starts: np.ndarray, size: np.ndarray | int, n: int) -> np.ndarray:
    """Which of n places lie in a run that begins at a start and is `size` long."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + size, -1)
    return np.cumsum(steps[:-1]) > 0
