"""Repeated byte strings against a brute-force search over small made-up texts."""

import random
from collections import Counter

from spendlens.llm.repeated_spans import remove_repeated_spans


def brute(docs, length):
    texts = [(d, (t or "").encode()) for d, t in docs]
    count = Counter(t[i : i + length] for _, t in texts for i in range(len(t) - length + 1))
    out = []
    for d, t in texts:
        gone = {k for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1 for k in range(i, i + length)}
        spans = [i for i in sorted(gone) if i - 1 not in gone]
        out.append((d or 0, len(t), len(gone), len(spans), bytes(b for i, b in enumerate(t) if i not in gone)))
    return sorted(out)


def check(spark, docs, length):
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    rows = remove_repeated_spans(df, length).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, sum(s.last - s.first for s in r.spans), len(r.spans), bytes(r.kept)) for r in rows) == brute(docs, length)


def test_equals_brute_force(spark):
    rng = random.Random(3)
    text = lambda n: "".join(rng.choices("ab é日\n", k=n))
    passage = text(700)
    docs = [(1, None), (2, ""), (3, "a" * 1500), (4, "ab" * 300), (5, passage), (6, passage), (6, passage), (None, passage[10:500])]
    for i in range(10, 70):
        own = text(rng.randrange(500))
        docs.append((i, rng.choice([own, own + passage[rng.randrange(300) :], passage[: rng.randrange(700)] + own, own + text(9) + own])))
    check(spark, docs, 400)
    check(spark, [(d, t and t[:200]) for d, t in docs], 12)


def test_empty_table(spark):
    assert remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string, spans int")).count() == 0
