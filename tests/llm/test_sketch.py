"""The corpus-wide sketches: right counts, and little data from tasks that fill few cells."""

import numpy as np
import pyarrow as pa

from spendlens.llm import sketch
from spendlens.llm.bytescan import mix


def numbers(batch):
    return [mix(batch.column("id").to_numpy().view(np.uint64))]


def test_counts_over_partitions(spark):
    rows = spark.range(0, 3000, 1, 5).union(spark.range(0, 1000, 1, 3)).union(spark.range(0, 10, 1, 1))
    hashes = mix(np.concatenate([np.arange(3000), np.arange(1000), np.arange(10)]).astype(np.uint64))
    expected = np.bincount(sketch.cells(hashes, 18), minlength=1 << 18)
    assert (sketch.frequencies(rows, numbers, 18) == expected).all()
    assert (np.unpackbits(sketch.repeated_cells(rows, numbers, 18)) == (expected > 1)).all()


def test_sparse_blocks_are_small():
    """One bit in 128: about 2,000 places, each known by far less than the plain block's 16 bytes a place."""
    bits = np.zeros(1 << 18, bool)
    bits[np.random.default_rng(1).choice(1 << 18, 1 << 11, replace=False)] = True
    block = np.packbits(bits)
    packed = sketch._packed(block)
    assert len(packed) < len(block) / 6
    assert (sketch._unpacked(pa.py_buffer(packed), len(block)) == block).all()
