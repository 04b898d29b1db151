"""A count-min sketch over the whole corpus that tells which hashes may occur more than once.

Each task keeps two bits a cell, "seen" and "seen again"; the partition sketches are merged block by
block on the executors. Blocks are compressed before that: a larger corpus has more cells and more tasks,
each of which fills fewer of them, so plain blocks would grow with its square. Two different hashes may share a cell, so a count can only be overestimated:
a hash whose cell was seen once is certainly unique. The merged bitmap has at most 2**MOST_BITS bits
(64 MB), which is what is sent to the driver and to every executor. On a corpus with many more hashes
than cells it rules out less, and the exact pass behind it gets more to do; results do not change.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bytescan import TextSlice, breaks, slices

LEAST_BITS, MOST_BITS = 18, 29
_BLOCK = 1 << 18
_CODEC = "zstd"


def sketch_bits(docs: DataFrame, bytes_per_hash: float) -> int:
    """Cells (as a power of two) for about one hash a cell, from the total length of `text`."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(np.clip(np.ceil(np.log2(max(1.0, total / bytes_per_hash))), LEAST_BITS, MOST_BITS))


def _packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), _CODEC, asbytes=True)


def _unpacked(data: bytes | pa.Buffer, size: int, kind: str = "u1") -> np.ndarray:
    """`size` bytes as numbers; read-only."""
    return np.frombuffer(pa.decompress(data, size, _CODEC), kind)


def cells(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _read(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    """Set the bits of a packed bitmap at sorted places."""
    if len(at):
        cut = breaks(at >> 3)[:-1]
        bitmap[at[cut] >> 3] |= np.bitwise_or.reduceat(np.uint8(128) >> (at & 7).astype(np.uint8), cut)


def of_texts(hashes_of: Callable[[TextSlice], np.ndarray]) -> Callable[[pa.RecordBatch], Iterator[np.ndarray]]:
    """Hashes of column `text`, slice by slice."""
    return lambda batch: map(hashes_of, slices(batch.column("text")))


def repeated_cells(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int) -> np.ndarray:
    """Packed bitmap of the cells that more than one hash of the rows fell into."""
    block = min(_BLOCK, 1 << bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = np.zeros((2, (1 << bits) // 8), np.uint8)
        for batch in batches:
            for hashes in hashes_of(batch):
                found = np.sort(cells(hashes, bits))
                _set(again, found[1:][found[1:] == found[:-1]])
                _set(again, found[_read(once, found)])
                _set(once, found)
        for k, planes in enumerate(zip(once.reshape(-1, block // 8), again.reshape(-1, block // 8), strict=True)):
            if planes[0].any():
                yield pa.RecordBatch.from_arrays([pa.array([k]), *(pa.array([_packed(x)]) for x in planes)], ["block", "once", "again"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, *planes in zip(*batch.columns, strict=True):
                once, again = (_unpacked(x.as_buffer(), block // 8) for x in planes)
                if k.as_py() in merged:
                    was, twice = merged[k.as_py()]
                    twice |= again | (was & once)
                    was |= once
                else:
                    merged[k.as_py()] = once.copy(), again.copy()
        if merged:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(merged)), pa.array([again.tobytes() for _, again in merged.values()])], ["block", "again"]
            )

    parts = rows.mapInArrow(count, "block long, once binary, again binary")
    bitmap = np.zeros((1 << bits) // 8, np.uint8)
    for row in parts.repartition("block").mapInArrow(merge, "block long, again binary").collect():
        at = row["block"] * block // 8
        bitmap[at : at + block // 8] = np.frombuffer(row["again"], np.uint8)
    return bitmap


def may_repeat(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    """False for hashes that certainly occur once."""
    return _read(bitmap, cells(hashes, bits))


def frequencies(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], bits: int = LEAST_BITS) -> np.ndarray:
    """How many hashes fell into each of 2**bits cells; common hashes stand out however large the corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        for batch in batches:
            for hashes in hashes_of(batch):
                found = np.sort(cells(hashes, bits))
                cut = breaks(found) if len(found) else np.zeros(1, np.int64)
                total[found[cut[:-1]]] += np.diff(cut)
        for k, part in enumerate(np.split(total, 64)):
            if part.any():
                narrow = part.astype(np.min_scalar_type(part.max()))
                yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([narrow.itemsize]), pa.array([_packed(narrow)])], ["block", "width", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, width, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                wide = _unpacked(counts, width * (1 << bits) // 64, f"u{width}").astype(np.int64)
                totals[k] = totals[k] + wide if k in totals else wide
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(totals)), pa.array([x.tobytes() for x in totals.values()])], ["block", "counts"])

    table = np.zeros((64, (1 << bits) // 64), np.int64)
    parts = rows.mapInArrow(count, "block long, width long, counts binary").repartition("block").mapInArrow(add, "block long, counts binary")
    for row in parts.collect():
        table[row["block"]] = np.frombuffer(row["counts"], np.int64)
    return table.ravel()
