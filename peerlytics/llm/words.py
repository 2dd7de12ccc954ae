"""Words of whole Arrow batches as 64-bit hashes, computed on the texts' bytes with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. Two different words share a hash with a chance of about 2^-60, two runs of words likewise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4_000_000
BATCH_ROWS = 4096
_U = np.uint64
_STEP = _U(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scramble (xor-shift and multiply, as in SplitMix64)."""
    x = np.asarray(x, dtype=np.uint64)
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    if fold_case:
        codes[65:91] += _U(32)
    return mix((codes + _U(1)) * _STEP)


_FOLDED, _PLAIN = _byte_values(True), _byte_values(False)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


_FACTOR = 0xD1342543DE82EF95
_STRETCH = 1 << 17


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The factor's powers from the first on, and its inverse's from the zeroth on."""
    inverse = np.full(n, pow(_FACTOR, -1, 1 << 64), dtype=np.uint64)
    inverse[0] = 1
    return np.cumprod(np.full(n, _FACTOR, dtype=np.uint64)), np.cumprod(inverse)


_POWERS = _powers(_STRETCH)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in one array, and where each text starts (with the end as last); null is empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or column.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    data = np.frombuffer(column.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """A 64-bit hash of each span of bytes; spans are in order, don't overlap and aren't empty."""
    lengths = ends - starts
    longest = int(lengths.max(initial=0))
    powers, inverses = _POWERS if longest <= _STRETCH else _powers(longest)
    values = _FOLDED if fold_case else _PLAIN
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):  # running sums over a stretch of bytes, of which each span takes the difference
        first = starts[i]
        j = int(np.searchsorted(ends, first + len(powers), side="right"))
        sums = np.zeros(ends[j - 1] - first + 1, dtype=np.uint64)
        np.cumsum(values[data[first : ends[j - 1]]] * powers[: len(sums) - 1], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - first] - sums[starts[i:j] - first]) * inverses[starts[i:j] - first]
        i = j
    return mix(hashes + lengths.astype(np.uint64) * _STEP)


def words(column: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the column's texts, in order, and how many words each text has."""
    data, offsets = text_bytes(column)
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(column), dtype=np.int64)
    inside = ~_SPACE[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    before[inner] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1] = False
    after[:-1] = inside[1:]
    after[inner[inner > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = span_hashes(data, starts, ends, fold_case)
    return hashes, np.diff(np.searchsorted(starts, offsets))


def slices(batch: pa.RecordBatch, text: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `limit` bytes of text and BATCH_ROWS rows at most, to bound memory."""
    sizes = np.diff(text_bytes(batch.column(text))[1]) if batch.num_rows else np.zeros(0, dtype=np.int64)
    start = total = 0
    for i, n in enumerate(sizes.tolist()):
        if i - start == BATCH_ROWS or total and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += n
    if start < batch.num_rows:
        yield batch.slice(start)
