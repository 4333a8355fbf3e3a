"""Whole texts as flat byte arrays: words and 64-bit hashes of a batch at once with NumPy.

Words are runs of bytes other than space and 0x09-0x0D. A batch's texts are
handled in blocks of a few megabytes, so memory does not follow the batch;
only a text longer than a block makes its own block larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 2 << 20
#: Rows taken from a batch at once, as filling NULLs copies their texts.
_BLOCK_ROWS = 1000
#: Bytes hashed at once; each takes up to 40 bytes of memory meanwhile.
_HASHED_BYTES = 1 << 18
_SEED = np.random.Generator(np.random.PCG64(20240607))
_BYTE_CODES = _SEED.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_CODES = _SEED.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15 | 5
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, bounds) of consecutive rows; a NULL text counts as empty.

    Text ``i`` of a block is ``data[bounds[i]:bounds[i + 1]]``.
    """
    for first in range(0, len(column), _BLOCK_ROWS):
        part = column.slice(first, _BLOCK_ROWS).fill_null("").cast(pa.large_string())
        _, offsets, data = part.buffers()
        bounds = np.frombuffer(offsets, np.int64)[part.offset:part.offset + len(part) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(part):
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + block_bytes, "right")) - 1)
            yield first + row, raw[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
            row = end


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lower-case A-Z only."""
    return data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text bound the number of words before it."""
    space = (data == 32) | ((data >= 9) & (data <= 13))
    begins = np.ones(len(data) + 1, bool)
    begins[1:-1] = space[:-1]
    begins[bounds] = True
    ends = np.ones(len(data) + 1, bool)
    ends[:-1] = space
    ends[bounds] = True
    start = np.flatnonzero(begins[:-1] & ~space)
    end = np.flatnonzero(ends[1:] & ~space) + 1
    return start, end, np.searchsorted(start, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0x7FB5D329728EA185)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd step and of its inverse modulo 2**64."""
    have = max(_powers, default=0)
    if have < size:
        _powers.clear()
        have = 1 << max(_HASHED_BYTES.bit_length(), int(size).bit_length())
        up = np.full(have, _STEP, np.uint64)
        down = np.full(have, pow(_STEP, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers[have] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers[have]


def group_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each group ``codes[start:end]``; groups ascend, do not overlap and hold something."""
    if not len(start):
        return np.zeros(0, np.uint64)
    up, down = _power_tables(len(codes) + 1)
    terms = np.append(codes * up[:len(codes)], np.uint64(0))
    sums = np.add.reduceat(terms, np.stack([start, end], 1).ravel())[::2]
    return mix(sums * down[start] + (end - start).astype(np.uint64))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span; spans ascend, do not overlap and hold something."""
    hashes, first = np.zeros(len(start), np.uint64), 0
    while first < len(start):
        begin = start[first]
        last = max(first + 1, int(np.searchsorted(end, begin + _HASHED_BYTES, "right")))
        hashes[first:last] = group_hashes(_BYTE_CODES[data[begin:end[last - 1]]], start[first:last] - begin, end[first:last] - begin)
        first = last
    return hashes


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive word hashes from each position that has as many left."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(count, length, np.uint64)
    for i in range(length):
        total += words[i:i + count] * _WORD_CODES[i]
    return mix(total)
