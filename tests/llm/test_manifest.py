"""Manifests against trees built level by level in plain Python, over small made-up rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from spendlens.llm import manifest
from spendlens.llm.manifest import build_manifest, complete, height, position


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [row[0], row[1], row[2], row[3], text]
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """The root, and for each node the siblings left and right of its path."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, i in enumerate(at):
            run = i // 16 * 16
            paths[k].append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + 16])))
        nodes, at = [H(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)], [i // 16 for i in at]
    return nodes[0], paths


def brute(docs):
    first = lambda v: (v is not None, v if not isinstance(v, str) else v.encode())
    sources = sorted({d[1] for d in docs}, key=first)
    trees = {s: sorted((d for d in docs if d[1] == s), key=lambda d: (first(d[0]), leaf(d, d[4]))) for s in sources}
    built = {s: climb([leaf(d, d[4]) for d in ds]) for s, ds in trees.items()}
    root, upper = climb([built[s][0] for s in sources])
    out = []
    for s, above in zip(sources, upper):
        for d, path in zip(trees[s], built[s][1]):
            folded = leaf(d, d[4] and d[4].replace("T", "t").replace("B", "b"))
            for left, right in path + above:
                folded = H(left, folded, right)
            out.append((d[0], leaf(d, d[4]), built[s][0], root, H(*(a + b for a, b in path + above)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("levels", [3, 1])
def test_equals_plain_trees(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "TILE", 16**levels)
    docs = [(i * 7 % 1000, "big", "en", i, f"Text {i}" if i % 3 else f"text {i}") for i in range(300)]
    docs += [(i + 2000, f"s{i}" if i else None, None, None, [None, "", "É\n", "x" * 70_000][i % 4]) for i in range(20)]
    docs += [(5000 + i, None, "fr", 1, "a") for i in range(17)] + [(None, "big", "en", 1, "B")]
    df = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    got = sorted((tuple(r) for r in build_manifest(df, F.translate("text", "TB", "tb")).collect()), key=str)
    assert got == brute(docs) and sum(not r[6] for r in got) == 201


def test_positions_follow_completion():
    for n in (1, 2, 16, 17, 300, 4096):
        nodes = {}
        leaves = [str(i) for i in range(n)]
        log = complete(leaves, height(n))
        assert [log[position(n, 0, i)] for i in range(n)] == leaves
        for level in range(height(n) + 1):
            for i in range(-(-n // 16**level)):
                nodes[position(n, level, i)] = True
        assert sorted(nodes) == list(range(len(log)))


def test_odd_tables(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string, tree int, at string"
    assert build_manifest(spark.createDataFrame([], schema)).count() == 0
    twice = [(1, "a", "en", 1, "x", 3, "y")] * 2
    rows = build_manifest(spark.createDataFrame(twice, schema)).collect()
    assert len(rows) == 2 and all(r["verified"] for r in rows) and rows[0] == rows[1]
