"""Vectorised helpers over the UTF-8 bytes of a batch of texts.

Functions running in Spark tasks receive Arrow batches.  These helpers view a
text column as one byte array plus row offsets, so hashing words or n-grams
costs a few array passes instead of a Python loop per text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Rows are handled in slices of about this many bytes, which bounds the size of temporary arrays.
SLICE_BYTES = 1_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and the ``n + 1`` row offsets into them; nulls are empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return raw[starts[0]:starts[-1]], starts - starts[0]


def slices(batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in batches of at most ``size`` bytes of ``text``, or one longer row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, starts = text_bytes(batch.column("text"))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(starts, starts[first] + size, side="right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            yield batch.slice(first, last - first)
            first = last


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word and the row it stands in.

    Words are maximal runs of bytes other than space and the ASCII controls
    from tab to carriage return.  Only ``A-Z`` are lower-cased.
    """
    n = len(data)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    word = np.zeros(n + 1, dtype=bool)
    word[:n] = ~SPACE[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[starts] = True
    before = np.empty(n + 1, dtype=bool)
    before[0], before[1:] = False, word[:-1]
    first = np.flatnonzero(word & (~before | edge))
    last = np.flatnonzero(before & (~word | edge))
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum((LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, n), out=sums[1:])
    hashed = mix((sums[last] - sums[first]) * _powers(pow(_BASE, -1, 1 << 64), n)[first])
    return hashed, np.searchsorted(starts, first, side="right") - 1


def shingles(words: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``size``-word shingle hashes of each row, sorted by row and hash.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    found, owners = [], []
    n = len(words)
    multiplier = np.uint64(0xD6E8FEB86659FD93)
    if n >= size:
        keep = rows[:n - size + 1] == rows[size - 1:]
        folded = np.zeros(n - size + 1, dtype=np.uint64)
        for k in range(size):
            folded = folded * multiplier + words[k:n - size + 1 + k]
        found.append(mix(folded[keep]))
        owners.append(rows[:n - size + 1][keep])
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1])) if n else np.zeros(0, dtype=np.int64)
    short_rows, counts = rows[first], np.diff(np.append(first, n))
    for length in range(1, size):
        at = first[counts == length]
        if len(at):
            folded = np.full(len(at), length, dtype=np.uint64)
            for k in range(length):
                folded = folded * multiplier + words[at + k]
            found.append(mix(folded))
            owners.append(short_rows[counts == length])
    if not found:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    values, owner = np.concatenate(found), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    return values[new], owner[new]
