"""Benchmark matches against a plain search over small made-up texts."""

import random
import re

from spendlens.llm.contamination import find_benchmark


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute(docs, items, length):
    out = []
    for doc, text in docs:
        found, hit, ids = plain_words(text), set(), set()
        for item, words in ((i, plain_words(t)) for i, t in items):
            size = min(length, len(words))
            windows = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()
            for k in range(len(found) - size + 1):
                if tuple(found[k : k + size]) in windows:
                    ids.add(item)
                    hit.update(range(k, k + size))
        out.append((doc, len(found), len(hit), sorted(ids, key=str)))
    return out


def test_equals_brute_force(spark):
    rng = random.Random(5)
    text = lambda n: "".join(w + rng.choice([" ", ", ", "\n", "--"]) for w in rng.choices(["a", "É", "b1", "Ab", "日本", "x" * 9], k=n))
    items = [(i, text(rng.randrange(9))) for i in range(12)] + [(20, None), (21, "?!"), (3, "É")]
    docs = [(i, text(rng.randrange(40))) for i in range(60)] + [(70, None), (71, ""), (71, "")]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    rows = find_benchmark(df, spark.createDataFrame(items, "item_id long, text string"), 4).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in rows) == sorted(brute(docs, items, 4))
    texts = dict(docs)
    for r in rows:
        inside = sum(len(plain_words((texts[r.doc_id] or "").encode()[s.first : s.last].decode())) for s in r.spans)
        assert inside == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 3)], "doc_id long, text string, item_id int")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r.item_ids, r.spans) for r in find_benchmark(docs, none).collect()] == [(2, 0, [], [])]
    assert find_benchmark(docs.limit(0), none).count() == 0
