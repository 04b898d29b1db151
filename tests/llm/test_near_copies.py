"""Near copies against a brute-force comparison of all pairs of small made-up texts."""

import random
import re

import pytest

from spendlens.llm.components import components
from spendlens.llm.near_copies import _finer, group_near_copies


def shingle_set(text, size=3):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def brute(docs, percent):
    sets, least = [shingle_set(t) for _, t in docs], [d for d, _ in docs]
    linked = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if x and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if least[i] != least[j]:
                least[i] = least[j] = min(least[i], least[j])
                changed = True
    return sorted((d, len(s), c) for (d, _), s, c in zip(docs, sets, least, strict=True))


def made_up_texts(seed):
    """Unrelated texts, and families whose members differ from their base in more and more words."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("abÉd", k=5))
    docs = [(1, None), (2, ""), (3, " \n"), (4, "a"), (5, "A"), (6, "a b"), (7, "A  b"), (8, "x " * 50), (9, "x " * 40), (9, "x " * 40)]
    common = [word() for _ in range(15)]
    for family in range(12):
        base = [word() for _ in range(rng.choice([5, 30, 60, 150, 700]))] + common
        for member in range(14):
            text = list(base)
            for _ in range(rng.randrange(2 + len(base) // 25)):
                text[rng.randrange(len(text))] = word()
            docs.append((100 * family + member + 10, " ".join(text)))
    rng.shuffle(docs)
    return docs


@pytest.mark.parametrize("percent", [90, 80])
def test_equals_brute_force(spark, percent):
    docs = made_up_texts(percent)
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = group_near_copies(df, 3, percent).collect()
    assert sorted(map(tuple, got)) == brute(docs, percent)


def test_finer_sketches_take_one_python_worker(spark, capsys):
    texts = spark.createDataFrame([(k, f"{k} b c d e") for k in range(20)], "row long, text string")
    finer = _finer(texts.where("row < 5").selectExpr("row", "binary('') AS parity"), texts, 3)
    assert sorted(r.row for r in finer.collect()) == list(range(5))
    finer.explain("simple")
    assert capsys.readouterr().out.split("== Initial Plan ==")[0].count("MapInArrow") == 1


def test_empty_table(spark):
    assert group_near_copies(spark.createDataFrame([], "doc_id long, text string, n int, row int")).count() == 0


def test_components_over_partitions(spark, monkeypatch):
    monkeypatch.setattr("spendlens.llm.components.TASK_EDGES", 10)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        edges = [(i, i + 1) for i in range(60)] + [(100, 101), (103, 102), (101, 103), (7, 7)] + [(200, i) for i in range(201, 230)] * 2
        df = spark.createDataFrame(edges, "a long, b long").repartition(7)
        got = sorted(map(tuple, components(df).collect()))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == [(i, 0) for i in range(1, 61)] + [(101, 100), (102, 100), (103, 100)] + [(i, 200) for i in range(201, 230)]


def test_components_have_no_repeats(spark, monkeypatch):
    monkeypatch.setattr("spendlens.llm.components.TASK_EDGES", 10)
    df = spark.createDataFrame([(0, i) for i in range(1, 40)] * 3, "a long, b long").repartition(7)
    assert sorted(map(tuple, components(df).collect())) == [(i, 0) for i in range(1, 40)]
