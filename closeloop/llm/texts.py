"""Words and shingles of Arrow text batches as numpy arrays of 64-bit hashes.

A batch is cut into chunks of about ``CHUNK`` bytes, so a task's memory does
not depend on the batch size; a longer text is hashed piece by piece. Equal
words have equal hashes in every task. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK = 1 << 19

_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = {_BASE: np.ones(1, np.uint64), pow(_BASE, -1, 1 << 64): np.ones(1, np.uint64)}


def _byte_table(separators: bytes) -> bytes:
    """Separators become spaces, A-Z become lower case, other bytes stay."""
    table = bytearray(range(256))
    table[65:91] = bytes(range(97, 123))
    for b in separators:
        table[b] = 32
    return bytes(table)


# Letters, digits and every non-ASCII character belong to a word.
ALNUM_WORDS = _byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))
# Everything but ASCII white space belongs to a word.
SPACED_WORDS = _byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")


def chunks(column: pa.Array, size: int = CHUNK) -> Iterator[tuple[int, int]]:
    """Row ranges of a text column holding about ``size`` bytes each."""
    lengths = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths)
    start = 0
    while start < len(lengths):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield start, stop
        start = stop
    pa.default_memory_pool().release_unused()  # the Python process outlives the task


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS[base]
    if len(known) < n:
        steps = np.full(max(n, CHUNK + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def _hash_runs(data: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start position and hash of each run of non-space bytes; runs end at ``breaks`` too."""
    inside = data != 32
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    breaks = breaks[(breaks > 0) & (breaks < len(data))]
    start[breaks] = inside[breaks]
    end[breaks - 1] = inside[breaks - 1]
    first, last = np.flatnonzero(start), np.flatnonzero(end) + 1
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data)), out=total[1:])
    inverse = pow(_BASE, -1, 1 << 64)
    return first, mix((total[last] - total[first]) * _powers(inverse, len(data) + 1)[first])


def word_hashes(column: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, in order, and the word position at which
    each text starts (with one more entry for the end)."""
    column = pc.fill_null(column, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    if high == low:
        return np.zeros(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    raw = column.buffers()[2].slice(low, high - low).to_pybytes().translate(table)
    offsets = offsets - low
    starts, hashes, at = [], [], 0
    while at < len(raw):
        stop = len(raw)
        if stop - at > 2 * CHUNK:  # one very long text: cut it after a separator
            cut = raw.rfind(b" ", at, at + CHUNK)
            cut = cut if cut >= 0 else raw.find(b" ", at + CHUNK)
            stop = cut + 1 if cut >= 0 else stop
        inner = offsets[np.searchsorted(offsets, at): np.searchsorted(offsets, stop)] - at
        first, h = _hash_runs(np.frombuffer(raw, np.uint8, stop - at, at), inner)
        starts.append(first + at)
        hashes.append(h)
        at = stop
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets).astype(np.int64)


def shingle_hashes(words: np.ndarray, splits: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words of each text, and where each text
    starts among them. A shorter text that has words is one shingle."""
    counts = np.diff(splits)
    sizes = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate(([0], np.cumsum(sizes)))
    if not out[-1]:
        return np.zeros(0, np.uint64), out
    at = np.arange(out[-1]) + np.repeat(splits[:-1] - out[:-1], sizes)
    left = np.repeat(splits[1:], sizes) - at
    padded = np.concatenate((words, np.zeros(width, np.uint64)))
    total = np.zeros(len(at), np.uint64)
    for j in range(width):
        total = total * np.uint64(0xFF51AFD7ED558CCD) + np.where(left > j, padded[at + j], np.uint64(j + 1))
    return mix(total), out
