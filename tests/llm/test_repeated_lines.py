"""Repeated lines against a brute-force search over small made-up texts."""

import random

import numpy as np

from spendlens.llm import repeated_lines
from spendlens.llm.repeated_lines import PerfectHash, drop_repeated_lines


def brute(docs, documents, length):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = [[x.strip(" \t\n\x0b\x0c\r").translate(lower) for x in (t or "").split("\n")] for _, t in docs]
    holders = {}
    for (d, _), own in zip(docs, keys):
        for key in set(own):
            holders.setdefault(key, []).append(-1 if d is None else d)
    out = []
    for (d, t), own in zip(docs, keys):
        gone = [len(k) >= length and len(holders[k]) >= documents and max(holders[k]) != (-1 if d is None else d) for k in own]
        out.append((d, len(own), sum(gone), "\n".join(x for x, g in zip((t or "").split("\n"), gone) if not g)))
    return sorted(out, key=str)


def test_equals_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    shared = ["All rights reserved here", "Überall gleiche Zeile 日本", "short", "\tall RIGHTS reserved here ", "x" * 90_000, ""]
    docs = [(None, None), (1, ""), (2, "\n\n"), (3, "All rights reserved here\n" * 50), (None, "only in nameless rows it is")]
    docs += [(None, "only in nameless rows it is")] * 2 + [(7, "the same row more than once")] * 3
    for i in range(10, 150):
        docs.append((i, "\n".join(rng.choice(shared) if rng.random() < 0.4 else f"own line number {i} {k}" for k in range(rng.randrange(12)))))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    expected = brute(docs, 3, 20)
    for shard_bytes, questions in ((1 << 24, 1 << 18), (5000, 10)):
        monkeypatch.setattr(repeated_lines, "SHARD_BYTES", shard_bytes)
        monkeypatch.setattr(repeated_lines, "COPY_QUESTIONS", questions)
        assert sorted((tuple(r) for r in drop_repeated_lines(df).collect()), key=str) == expected


def test_perfect_hash_numbers_all_keys():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 5000):
        first, second = np.arange(n, dtype=np.uint64) // np.uint64(3), rng.integers(0, 1 << 63, n, dtype=np.uint64)
        assert sorted(PerfectHash.build(first, second).number(first, second)) == list(range(n))


def test_odd_tables(spark):
    schema = "doc_id long, text string, hash string, place int"
    assert drop_repeated_lines(spark.createDataFrame([], schema)).count() == 0
    few = spark.createDataFrame([(1, "a line of 20 characters", "x", 1), (2, None, None, None)], schema)
    assert sorted(map(tuple, drop_repeated_lines(few).collect())) == [(1, 1, 0, "a line of 20 characters"), (2, 1, 0, "")]
