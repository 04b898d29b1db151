"""Scores document quality with a sparse ensemble of readable rules.

Shallow trees are grown on statistics of labelled texts. Every path from a root becomes a rule, a
conjunction of thresholds; a logistic regression with an L1 penalty keeps the few rules that matter,
and these are compiled into one Spark column expression.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlens.llm.bytescan import NOT_SPACE, TextSlice, breaks, prefix_sums, run_hashes, slices, window_starts, word_hashes, words
from spendlens.llm.samples import fold, training_labels
from spendlens.session import persist_table

#: Most labelled rows that a model is fitted on.
MOST_TRAINING_ROWS = 20_000

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "lower": (_BYTES >= 97) & (_BYTES <= 122),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "stop": np.isin(_BYTES, list(b".,;:?")),
    "symbol": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~!")),
    "line": _BYTES == 10,
    "foreign": _BYTES >= 128,
}
STATISTICS = ["bytes_log", "words_log", "word_bytes", *(f"{k}_share" for k in _KINDS), "distinct_words", "distinct_runs"]


def _distinct(bounds: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Share of distinct hashes for each text; 1 where it has none."""
    text = np.searchsorted(bounds, at, "right") - 1
    order = np.lexsort((hashes, text))
    fresh = text[order][breaks(text[order], hashes[order])[:-1]]
    n = len(bounds) - 1
    total = np.bincount(text, minlength=n)
    return np.where(total > 0, np.bincount(fresh, minlength=n) / np.maximum(total, 1), 1.0)


def _statistics(part: TextSlice) -> list[np.ndarray]:
    starts, ends, firsts = words(part, NOT_SPACE)
    hashes = word_hashes(part.data, starts, ends)
    size, count = np.diff(part.offsets), np.diff(firsts)
    shares = []
    for kind in _KINDS.values():
        sums = np.concatenate([[0], np.cumsum(kind[part.data])])[part.offsets]
        shares.append(np.diff(sums) / np.maximum(size, 1))
    letters = np.concatenate([[0], np.cumsum(ends - starts)])[firsts]
    run = window_starts(firsts, 5)
    return [
        np.log1p(size), np.log1p(count), np.diff(letters) / np.maximum(count, 1), *shares,
        _distinct(firsts, np.arange(len(starts)), hashes), _distinct(firsts, run, run_hashes(prefix_sums(hashes), 5)[run]),
    ]


def text_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and the STATISTICS of each whole `text`; null counts as empty."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(part.first, len(part.offsets) - 1)
                yield pa.RecordBatch.from_arrays([ids, *(pa.array(x, pa.float64()) for x in _statistics(part))], ["doc_id", *STATISTICS])

    return docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS))


class Rule(NamedTuple):
    """Thresholds that must all hold: statistic, whether it must be above (or else at most), value."""

    terms: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        found = F.lit(True)
        for name, above, value in self.terms:
            found &= F.col(name) > value if above else F.col(name) <= value
        return found


def tree_rules(description: str, names: list[str]) -> set[Rule]:
    """The rules of all nodes below the root, read from a tree's printed form."""
    rules, path = set(), []
    for indent, feature, sign, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) ([-\d.Ee]+)\)", description, re.M):
        path = [(d, t) for d, t in path if d < len(indent)] + [(len(indent), (names[int(feature)], sign == ">", float(value)))]
        rules.add(Rule(tuple(t for _, t in path)))
    return rules


class RuleModel(NamedTuple):
    """A logistic sum of weighted rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            total += F.when(rule.column(), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(rows: DataFrame, trees: int = 30, depth: int = 4, penalty: float = 0.002) -> RuleModel:
    """Fit a model on a bounded table of STATISTICS and `label` (0 or 1); with one class only, a constant one."""
    ones, n = rows.agg(F.sum("label"), F.count("*")).first()
    if not n or ones in (0, n):
        share = ((ones or 0) + 0.5) / (n + 1)
        return RuleModel(float(np.log(share / (1 - share))), {})
    data = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, subsamplingRate=0.7, featureSubsetStrategy="onethird").fit(data)
    rules = sorted(set().union(*(tree_rules(t.toDebugString, STATISTICS) for t in forest.trees)))
    held = rows.select("label", *(r.column().cast("double").alias(f"rule{k}") for k, r in enumerate(rules)))
    data = VectorAssembler(inputCols=held.columns[1:], outputCol="features").transform(held)
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=60).fit(data)
    return RuleModel(fitted.intercept, {r: float(w) for r, w in zip(rules, fitted.coefficients.toArray(), strict=True) if abs(w) > 1e-6})


def score_quality(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.3) -> DataFrame:
    """Learn from `labels` (`doc_id`, `quality`) where `train` holds, and score every text of `docs`.

    Returns `doc_id`, `score` (0 to 1, higher is better) and `predicted`, 1 from the threshold on. Only
    the text counts; empty and null texts are scored by their statistics, all 0 or 1. The model is fitted
    on at most MOST_TRAINING_ROWS rows; without labels every score is the same. Each input row gives one.
    """
    rows = persist_table(text_statistics(docs), "statistics")
    sample = training_labels(labels, "quality", train, MOST_TRAINING_ROWS)
    # Trees draw their samples by partition: one sorted partition makes the fit independent of how rows were dealt.
    training = persist_table(rows.join(F.broadcast(sample), "doc_id"), "training")
    model = fit_rules(training.repartition(1).sortWithinPartitions("doc_id", *STATISTICS))
    return rows.select("doc_id", model.score().alias("score")).withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def quality_report(spark, base: str) -> DataFrame:
    """Quality of every document, learnt without the fifth of them that is held out."""
    read = lambda table: spark.read.parquet(f"{base}/{table}.parquet")
    scored = score_quality(read("documents"), read("labels"), fold(5) != 0, 0.3)
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")
