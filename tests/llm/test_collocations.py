"""Collocations against a count of every phrase of small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import collocations
from spendlens.llm.collocations import mine_collocations


def brute(docs, longest, least, top, covered):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[i : i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in counts.items():
        if len(p) > 1 and a >= least:
            longer = [b for (other, q), b in counts.items() if other == lang and len(q) > len(p) and b >= least
                      and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if all(100 * b < covered * a for b in longer):
                cuts = [(10**6 * a * a // (counts[lang, p[:k]] * counts[lang, p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                found.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), counts[lang, p[:k]], counts[lang, p[k:]]))
    return {(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for lang, rows in found.items() for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])}


@pytest.mark.parametrize(("longest", "gathered"), [(3, 1 << 22), (4, 50)])
def test_equals_brute_force(spark, monkeypatch, longest, gathered):
    rng = random.Random(3)
    vocabulary = ["A", "b", "é", "über", "日本", "New", "york", "\x00", "-", "x1"]
    passage = " ".join(rng.choices(vocabulary, k=60)) + ". new York city, "
    docs = [("en", None), (None, ""), ("en", " .,\t\n"), ("de", "new york " * 300)]
    for _ in range(120):
        own = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for w in rng.choices(vocabulary, k=rng.randrange(50)))
        docs.append((rng.choice(["en", "de", None, "und"]), rng.choice([own, own + passage, passage + own])))
    monkeypatch.setattr(collocations, "GATHERED", gathered)
    df = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    got = {tuple(r) for r in mine_collocations(df, longest, 10, 40, 50).collect()}
    assert got == brute(docs, longest, 10, 40, 50)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "lang string, text string, phrase int, n string")
    assert mine_collocations(empty).count() == 0
    few = spark.createDataFrame([("en", "a b", 1, "x")] * 10, "lang string, text string, phrase int, n string")
    assert [tuple(r) for r in mine_collocations(few).collect()] == [("en", 1, "a b", 10, 10, 10, 20, 10**6)]


def test_rare_sequences_are_passed_on_before_they_fill_a_task():
    taken = []

    def found():
        for k in range(64):
            taken.append(k)
            yield pa.table({"lang": ["en"] * 65536, "phrase": pa.array(map(str, range(k << 16, k + 1 << 16)), pa.large_string()), "words": [1] * 65536, "n": [2] * 65536})

    batch = next(collocations._added_up(found(), collocations.GATHERED))
    assert batch.num_rows and len(taken) <= 16
    again = collocations._added_up(iter([pa.table({"lang": ["en"], "phrase": pa.array(["a"], pa.large_string()), "words": [1], "n": [2]})] * 9), 3)
    assert [b.to_pylist() for b in again] == [[{"lang": "en", "phrase": "a", "words": 1, "n": 18}]]


def test_sequences_are_grouped_as_plain_strings(monkeypatch):
    grouped, concat = [], pa.concat_tables
    monkeypatch.setattr(pa, "concat_tables", lambda tables: grouped.append(concat(tables)) or grouped[-1])
    found = [pa.table({"lang": ["en", "de"], "phrase": pa.array(["a b", ""], pa.large_string()), "words": [2, 1], "n": [k, 1]}) for k in (2, 3)]
    rows = pa.Table.from_batches(collocations._added_up(iter(found), 9)).to_pylist()
    assert rows == [{"lang": "en", "phrase": "a b", "words": 2, "n": 5}, {"lang": "de", "phrase": "", "words": 1, "n": 2}]
    assert [t.schema.field("phrase").type for t in grouped] == [pa.string()]


def test_rare_sequences_of_frequent_pairs_are_ruled_out(spark):
    docs = [("en", t) for t in ["a b, b c"] * 10 + ["a b c"] * 9 + ["d e f"] * 10]
    chunks = collocations._dictionary(spark.createDataFrame(docs, "lang string, text string"), 3)
    pairs = collocations._frequent(chunks, range(1, 3), 10, 64)
    longer = collocations._frequent(chunks, range(3, 4), 10, 64, spark.sparkContext.broadcast(pairs))
    assert [int(np.unpackbits(x).sum()) for x in (pairs, longer)] == [10, 1]
