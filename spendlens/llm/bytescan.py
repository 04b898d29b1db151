"""Vectorised scans over the UTF-8 bytes of many texts at once.

An Arrow text column stores its texts back to back in one buffer. These helpers find words and
hash ranges of that buffer with NumPy, so that a task never loops over characters or words in
Python. Buffers are cut between documents into slices of about a quarter of a megabyte, which bounds
memory by the slice size or the longest single document: scans need up to a thousand bytes for each byte
of a slice, and a Python worker keeps much of that for its next task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 18

_rng = np.random.default_rng(20240229)
#: Random 64-bit stand-ins for byte values, and an odd base with its inverse modulo 2**64.
BYTE_CODES = _rng.integers(1, 1 << 63, (2, 256), dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

#: Byte classes of words: anything but ASCII white space; and ASCII letters, digits and all non-ASCII.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


class TextSlice(NamedTuple):
    """Consecutive rows of a batch: `data[offsets[i]:offsets[i + 1]]` is the text of row `first + i`."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def slices(texts: pa.Array, target: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string array into slices of whole texts; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + target, "right")) - 1)
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def words(part: TextSlice, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and for each text the index of its first word (one more at the end)."""
    inside = kind[part.data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = part.offsets[1:] > part.offsets[:-1]
    heads, tails = part.offsets[:-1][full], part.offsets[1:][full] - 1
    begins[heads], stops[tails] = inside[heads], inside[tails]
    begins = np.flatnonzero(begins)
    return begins, np.flatnonzero(stops) + 1, np.searchsorted(begins, part.offsets)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return values ^ (values >> np.uint64(32))


def prefix_sums(codes: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which `range_hashes` takes the hash of any range in constant time."""
    while len(_powers[0]) <= len(codes):
        size = 2 * len(codes) + 1024
        for k, base in enumerate((BASE, INVERSE)):
            grown = np.full(size, base, np.uint64)
            grown[0] = 1
            _powers[k] = np.cumprod(grown)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[0][: len(codes)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes that depend only on the codes in each range, not on where it lies."""
    return mix((sums[ends] - sums[starts]) * _powers[1][starts])


def run_hashes(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every range of `length` consecutive codes."""
    n = max(0, len(sums) - length)
    return mix((sums[length:][:n] - sums[:n]) * _powers[1][:n])


def window_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """Indexes at which `length` consecutive units start inside one text; text i has units bounds[i] to bounds[i + 1]."""
    change = np.zeros(int(bounds[-1]) + 1, np.int32)
    np.add.at(change, bounds[:-1], 1)
    np.add.at(change, np.maximum(bounds[1:] - length + 1, bounds[:-1]), -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0)


def covered(n: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of n units lie in any of the ranges."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0


def breaks(*columns: np.ndarray) -> np.ndarray:
    """Starts of the stretches in which every column stays the same, and the end."""
    n = len(columns[0])
    changed = np.ones(n, bool)
    changed[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.append(np.flatnonzero(changed), n)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word; another seed gives independent hashes."""
    return range_hashes(prefix_sums(BYTE_CODES[seed][data]), starts, ends)


def sliding_argmin(keys: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` keys, the index of its smallest; the first of equals."""
    n = len(keys) - width + 1
    if n <= 0:
        return np.empty(0, np.int64)
    if len(keys) >= 1 << 28:
        raise ValueError("a single text is limited to 2**28 bytes here")
    packed = (keys & ~np.uint64((1 << 28) - 1)) | np.arange(len(keys), dtype=np.uint64)
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(keys)] = packed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])
    return (least & np.uint64((1 << 28) - 1)).astype(np.int64)
