"""Repeated word windows against a brute-force search over small made-up texts."""

import random
import re

from spendlens.llm.repeated_windows import remove_repeated_windows


def brute(docs, length):
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs}
    seen, out = set(), {}
    for d in sorted(words):
        gone = set()
        for i in range(len(words[d]) - length + 1):
            window = tuple(words[d][i : i + length])
            if window in seen:
                gone.update(range(i, i + length))
            seen.add(window)
        out[d] = (len(words[d]), len(gone), " ".join(w for i, w in enumerate(words[d]) if i not in gone))
    return out


def made_up_texts():
    rng = random.Random(7)
    vocabulary = ["a", "é", "xx", "word", "B", "日本", "\x00", "-"]
    passage = " ".join(rng.choices(vocabulary, k=40))
    docs = [(9, None), (8, ""), (7, " \t\n "), (6, "a " * 100), (5, passage), (4, passage)]
    for i in range(10, 80):
        own = " ".join(rng.choices(vocabulary, k=rng.randrange(60)))
        docs.append((i, rng.choice([own, own + "\n" + passage, passage[20:150] + "  " + own, own + own])))
    return docs


def test_equals_brute_force(spark):
    docs = made_up_texts()
    for length in (3, 20):
        df = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
        got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_windows(df, length).collect()}
        assert got == brute(docs, length)


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_windows(empty).count() == 0
    text = " ".join(map(str, range(30)))
    rows = [(1, text, 5, "x"), (1, text, 5, "x"), (None, text, None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_words int, row string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_windows(df).collect())
    assert got == [(0, 0), (1, 30), (1, 30)]
