"""Word and shingle hashes of whole texts, a batch of texts at a time.

A word is a run of characters other than space and the controls tab to
carriage return; A-Z count as a-z. Hashes have 64 bits: texts are compared
by them without being held or moved.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# Texts are hashed in slices of about this many bytes, to bound memory.
SLICE_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
# A random value for each byte, the same one for both cases of a letter.
_VALUE = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_tables: dict[str, np.ndarray] = {}


def _power_tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_tables.get("up", ())) < count:
        _tables["up"] = _powers(_ODD, count)
        _tables["down"] = _powers(pow(_ODD, -1, 1 << 64), count)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible bit mixer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def returning_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """The function over a task's batches, after which the memory it used goes back to the system.

    Spark keeps Python workers for later tasks, and their allocators keep what
    was freed: memory that the rest of the executor could use.
    """

    def task(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        # Only the GNU C library has, and needs, this call.
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return task


def batch_parts(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in batches of at most `count`."""
    for batch in batches:
        for start in range(0, batch.num_rows, count):
            yield batch.slice(start, count)


def text_lists(column: pa.Array, count: int) -> Iterator[list[str | None]]:
    """A text column as Python strings, in lists of `count` texts."""
    for start in range(0, len(column), count):
        yield column.slice(start, count).to_pylist()


def text_slices(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The texts as bytes, in lists of about SLICE_BYTES; None counts as empty."""
    parts: list[bytes] = []
    size = 0
    for text in texts:
        parts.append((text or "").encode("utf-8", "surrogatepass"))
        size += len(parts[-1])
        if size >= SLICE_BYTES:
            yield parts
            parts, size = [], 0
    if parts:
        yield parts


def find_words(parts: list[bytes], gaps: np.ndarray, accents: bool = False) -> tuple[np.ndarray, ...]:
    """Words of several texts at once: runs of bytes that `gaps` (one flag a byte value) leaves.

    With `accents`, the capitals À to Þ count as lower case too. Returns the texts' bytes in one array, each word's start, end and hash in
    it, and for each text the number of words up to its end.
    """
    data = np.frombuffer(b" ".join(parts) + b" ", dtype=np.uint8)
    if accents:
        # In UTF-8 these letters are C3 80 to C3 9E, and their lower case is 20 (hexadecimal) higher.
        capital = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        data = data + np.concatenate(([False], capital)) * np.uint8(0x20)
    edges = np.flatnonzero(np.diff(gaps[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[data] * up[: len(data)], out=total[1:])
    hashes = mix((total[ends] - total[starts]) * down[starts])
    text_ends = np.cumsum([len(p) + 1 for p in parts])
    return data, starts, ends, hashes, np.searchsorted(starts, text_ends)


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for parts in text_slices(texts):
        *_, hashes, last = find_words(parts, _SPACE)
        yield from np.split(hashes, last[:-1])


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every run of `width` words, in order; empty if there are fewer."""
    count = len(words) - width + 1
    if count <= 0:
        return words[:0]
    total = words[:count].copy()
    for k in range(1, width):
        total *= np.uint64(_ODD)
        total += words[k : k + count]
    return mix(total)


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of runs of `width` words; a shorter text is one run."""
    if 0 < len(words) < width:
        return windows(words, len(words)) ^ np.uint64(len(words))
    return np.unique(windows(words, width))
