"""Sampled segmentations: exact round trip, reproducible, and in proportion to the paths' probabilities."""

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spendlens.llm import pieces
from spendlens.llm.bytescan import slices

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_of_odd_texts(spark):
    texts = [None, "", " ", "a", "  lead and trail \n\n", "▁ ▁", "日本語 naïve 😀", "x" * 5000, "\x00\t", "the the the " * 3000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "null key", 1)], "doc_id long, text string, pieces int")
    rows = {r.doc_id: r for r in pieces.piece_table(docs.repartition(3), MODEL).collect()}
    assert all(r.lossless for r in rows.values()) and len(rows) == 11
    assert rows[0].pieces == rows[1].pieces == []
    again = {r.doc_id: r.pieces for r in pieces.piece_table(docs.orderBy(F.desc("doc_id")), MODEL).collect()}
    assert again == {k: r.pieces for k, r in rows.items()}
    assert pieces.piece_table(docs.limit(0), MODEL).count() == 0


@pytest.mark.parametrize("chunk", [32, 2])
def test_samples_follow_path_probabilities(chunk, monkeypatch):
    monkeypatch.setattr(pieces, "CHUNK", chunk)
    words = pieces.read_vocabulary(MODEL)
    weight = {t: 1 / (10.0 + i) for i, t in enumerate(words.texts) if t and i not in words.of_byte}

    def paths(text):
        if not text:
            return {(): 1.0}
        return {(text[:k], *rest): weight[text[:k]] * p for k in range(1, len(text) + 1) if text[:k] in weight for rest, p in paths(text[k:]).items()}

    expected, n = paths(b" then"), 40_000
    part = next(slices(pa.array([" then"] * n)))
    ids, bounds = pieces._sample(part, np.arange(n), words)
    got = Counter(tuple(words.texts[i] for i in ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True))
    total = sum(expected.values())
    for path, p in expected.items():
        assert abs(got[path] / n - p / total) < 0.01


def test_pieces_reach_across_long_stretches():
    """Without spaces, no character that has a piece is split into bytes, and longer pieces occur anywhere."""
    words = pieces.read_vocabulary(MODEL)
    ids, _ = pieces._sample(next(slices(pa.array(["数据获取" * 2000]))), np.array([1]), words)
    found = [words.texts[i] for i in ids]
    assert b"".join(found).decode() == "数据获取" * 2000 and not set(ids.tolist()) & set(words.of_byte.tolist())
    assert found.count("数据".encode()) > 1000


def test_draws_of_any_key_are_spread():
    """The first key and place are zero; their random numbers are like any others."""
    seed = pieces.mix(np.zeros(1, np.uint64) ^ pieces.mix(np.zeros(1, np.uint64)))
    draws = np.array([pieces._draws(seed, np.uint64(step))[0] for step in range(1000)])
    assert draws.min() > 0 and abs(draws.mean() - 0.5) < 0.05 and draws[0] > 1e-6


def test_encode_and_decode_apart(spark):
    docs = spark.createDataFrame([(0, "one two"), (1, None)], "doc_id long, text string")
    rows = pieces.decode(pieces.encode(docs, MODEL), MODEL).collect()
    assert [(r.text, r.decoded) for r in rows] == [("one two", "one two"), (None, "")]
    assert [r.pieces for r in rows] == [r.pieces for r in pieces.piece_table(docs, MODEL).collect()]
