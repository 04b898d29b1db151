"""Quality and toxicity: accuracy on held-out labels, and odd inputs."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import quality, toxicity
from spendlens.llm.quality import Rule, tree_rules
from tests.conftest import data_root


@pytest.mark.parametrize(("report", "label", "least"), [(quality.quality_report, "quality", 0.97), (toxicity.toxicity_report, "toxic", 0.93)])
def test_held_out_accuracy(spark, report, label, least):
    base = os.path.join(data_root(), "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    rows = report(spark, base).join(labels, "doc_id").where("held_out").groupBy(label, "predicted").count().collect()
    counts = {(r[label], r["predicted"]): r["count"] for r in rows}
    right = [counts.get((k, k), 0) / max(1, counts.get((k, 0), 0) + counts.get((k, 1), 0)) for k in (0, 1)]
    assert np.mean(right) >= least


@pytest.mark.parametrize(("score", "label"), [(quality.score_quality, "quality"), (toxicity.score_toxicity, "toxic")])
def test_odd_inputs(spark, score, label):
    docs = spark.createDataFrame([(1, None, 0.5), (2, "", 0.5), (2, "", 0.5), (None, "a \x00 b " * 9000, None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 0), (2, None), (None, 1)], f"doc_id long, {label} int")
    for known in (labels, labels.limit(0)):
        rows = score(docs, known, F.lit(True)).collect()
        assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), labels, F.lit(True)).count() == 0


def test_tree_rules():
    printed = """Tree
  If (feature 0 <= 0.5)
   If (feature 1 <= -1.0E-4)
    Predict: 0.0
   Else (feature 1 > -1.0E-4)
    Predict: 1.0
  Else (feature 0 > 0.5)
   Predict: 1.0
"""
    a, b = ("x", False, 0.5), ("x", True, 0.5)
    assert tree_rules(printed, ["x", "y"]) == {Rule((a,)), Rule((a, ("y", False, -1e-4))), Rule((a, ("y", True, -1e-4))), Rule((b,))}


def test_quality_does_not_depend_on_partitions(spark):
    base = os.path.join(data_root(), "sf0.01")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    scores = [sorted(map(tuple, quality.score_quality(d, labels, F.lit(True)).collect())) for d in (docs, docs.repartition(7), docs.repartition(3, "text"))]
    assert scores[0] == scores[1] == scores[2]
