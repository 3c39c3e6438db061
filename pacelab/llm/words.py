"""Hashed words and shingles of whole Arrow batches, computed with numpy.

A word is a run of bytes other than the six ASCII white-space characters. Words
are compared by 64-bit hashes, which are the same in every process and on every
machine. Work proceeds in slabs cut between words, so memory depends on the
slab and not on the longest text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLAB_BYTES = 1 << 20
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * _STEP
    h = (h ^ (h >> np.uint64(32))) * _STEP
    return h ^ (h >> np.uint64(32))


def _letter_values(ignored: bytes = b"") -> np.ndarray:
    """A value per byte: A-Z as a-z, zero for white space and for ignored bytes."""
    values = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    values[65:91] = values[97:123]
    values[SPACE] = 0
    values[list(ignored)] = 0
    return values


FOLDED = _letter_values()
#: Words compare equal whatever punctuation follows them.
UNPUNCTUATED = _letter_values(b"!\"'(),-.:;?[]_`{}")
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of an odd base modulo 2**64, and their inverses."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, SLAB_BYTES + (SLAB_BYTES >> 3))
        _powers[:] = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _powers.append(np.multiply.accumulate(table))
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the n + 1 offsets of its texts; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.fill_null("").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def hashed_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray = FOLDED):
    """(hashes, starts, bounds): every word's hash and first byte; text i has words bounds[i] to bounds[i + 1]."""
    hashes, starts = [], []
    edges = np.unique(offsets[:-1]) if len(offsets) > 1 else offsets[:0]
    lo, n = 0, len(data)
    while lo < n:
        hi = _next_space(data, min(n, lo + SLAB_BYTES))
        part = data[lo:hi]
        word = ~SPACE[part]
        first = word.copy()
        first[1:] &= ~word[:-1]
        own = edges[np.searchsorted(edges, lo) : np.searchsorted(edges, hi)] - lo
        first[own] = word[own]
        at = np.flatnonzero(first)
        if len(at):
            powers, inverses = _power_tables(len(part))
            sums = np.add.reduceat(letters[part] * powers[: len(part)], at)
            hashes.append(mixed(sums * inverses[at]))
            starts.append(at + lo)
        lo = hi
    starts = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    hashes = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    return hashes, starts, np.searchsorted(starts, offsets)


def word_bytes(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The words that begin at ``starts``, as a binary column with A-Z lower-cased."""
    ends = np.unique(np.concatenate([np.flatnonzero(SPACE[data]), offsets]))
    lengths = ends[np.searchsorted(ends, starts, side="right")] - starts
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)]
    letters = np.where((letters >= 65) & (letters <= 90), letters + 32, letters).astype(np.uint8)
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(letters)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _next_space(data: np.ndarray, at: int) -> int:
    """The first position from ``at`` on that holds white space, or the end."""
    step = 4096
    while at < len(data):
        found = np.flatnonzero(SPACE[data[at : at + step]])
        if len(found):
            return at + int(found[0])
        at, step = at + step, step * 2
    return len(data)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct hashes of all runs of ``size`` words, sorted; a shorter text counts as one run."""
    if not len(words):
        return words
    size_here = min(size, len(words))
    runs = np.zeros(len(words) - size_here + 1, dtype=np.uint64)
    for i in range(size_here):
        runs *= np.uint64(_BASE)
        runs += words[i : i + len(runs)]
    return np.unique(mixed(runs + np.uint64(size_here)))


def portions(batches, column: str, limit: int = 8 << 20):
    """Cut record batches into pieces of whole rows with about ``limit`` bytes of text each."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
            yield batch.slice(at, end - at)
            at = end
