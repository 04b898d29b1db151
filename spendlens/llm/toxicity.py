"""Scores toxicity by weak supervision.

Many weak voters look at a text: a lexicon of abusive English words, and word beginnings that stand out
in toxic training texts, in any language. Each votes "toxic" where it finds a word of its own. A
generative label model estimates from their votes how often each is right and which repeat one another,
and turns the votes into a probability for each training text. A linear classifier learns from these
probabilities and scores the whole corpus.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from spendlens.llm.bytescan import LOWER, TextSlice, breaks, prefix_sums, BYTE_CODES, range_hashes, slices, words
from spendlens.llm.samples import fold, training_labels
from spendlens.session import persist_table

#: Most labelled rows that voters and classifier are fitted on, and most mined voters.
MOST_TRAINING_ROWS, MOST_VOTERS = 20_000, 300
#: Abusive English words.
LEXICON = [
    "bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "filth", "idiot", "imbecile", "loser", "moron", "pathetic",
    "retard", "scum", "stupid", "trash", "vermin", "worthless",
]
#: Lengths in bytes of the word beginnings that are mined.
LENGTHS = range(3, 9)

_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


class Voters(NamedTuple):
    """Hashes of word beginnings, sorted, and their lengths in bytes."""

    hashes: np.ndarray
    lengths: tuple[int, ...]


def _beginnings(part: TextSlice, lengths) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """For each length: text index, hash and the hash of one byte less, of every word at least so long."""
    data = LOWER[part.data]
    starts, ends, firsts = words(part._replace(data=data), _LETTERS)
    text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
    sums = prefix_sums(BYTE_CODES[0][data])
    for k in lengths:
        long = ends - starts >= k
        at = starts[long]
        yield text[long], range_hashes(sums, at, at + k), range_hashes(sums, at, at + k - 1), k


def _hash(word: str) -> int:
    codes = prefix_sums(BYTE_CODES[0][np.frombuffer(word.encode(), np.uint8)])
    return int(range_hashes(codes, np.array([0]), np.array([len(codes) - 1]))[0])


def mine_voters(texts: DataFrame) -> Voters:
    """The lexicon and the word beginnings most typical of label 1 in a bounded table of `text` and `label`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            for part in slices(batch.column("text")):
                for text, hashes, parents, k in _beginnings(part, LENGTHS):
                    order = np.lexsort((text, hashes))
                    order = order[breaks(hashes[order], text[order])[:-1]]
                    cut = breaks(hashes[order])
                    toxic = np.concatenate([[0], np.cumsum(labels[part.first + text[order]])])[cut]
                    first = order[cut[:-1]]
                    columns = hashes[first].view(np.int64), parents[first].view(np.int64), np.full(len(first), k), np.diff(toxic), np.diff(cut)
                    yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], ["hash", "parent", "bytes", "toxic", "texts"])

    ones, n = texts.agg(F.sum("label"), F.count("*")).first()
    ones, zeros = ones or 0, n - (ones or 0)
    counts = texts.select("text", "label").mapInArrow(count, "hash long, parent long, bytes long, toxic double, texts long")
    counts = counts.groupBy("hash", "parent", "bytes").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    clean = F.col("texts") - F.col("toxic")
    odds = F.log((F.col("toxic") + 0.5) / (ones - F.col("toxic") + 0.5)) - F.log((clean + 0.5) / (zeros - clean + 0.5))
    found = counts.withColumn("odds", odds).where("toxic >= 4 and odds > 2.5").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "hash").limit(8 * MOST_VOTERS)
    chosen, best = {_hash(w): len(w.encode()) for w in LEXICON}, {}
    for row in sorted(found.collect(), key=lambda r: r["bytes"]):
        shorter = best.get(row["parent"], -np.inf)
        best[row["hash"]] = max(shorter, row["odds"])
        if row["odds"] > shorter + 1 and len(chosen) < MOST_VOTERS:
            chosen[row["hash"] % 2**64] = row["bytes"]
    return Voters(np.array(sorted(chosen), np.uint64), tuple(sorted(set(chosen.values()))))


def _votes(part: TextSlice, voters: Voters) -> tuple[np.ndarray, np.ndarray]:
    """Text and voter index of each vote, sorted, without repeats."""
    sieve = np.zeros(1 << 16, bool)
    sieve[(voters.hashes >> np.uint64(48)).astype(np.int64)] = True
    found = [np.empty((2, 0), np.int64)]
    for text, hashes, _, _ in _beginnings(part, voters.lengths):
        maybe = np.flatnonzero(sieve[(hashes >> np.uint64(48)).astype(np.int64)])
        at = np.minimum(np.searchsorted(voters.hashes, hashes[maybe]), len(voters.hashes) - 1)
        right = voters.hashes[at] == hashes[maybe]
        found.append(np.stack([text[maybe[right]], at[right]]))
    return tuple(np.unique(np.concatenate(found, 1), axis=1))


def label_model(votes: np.ndarray, labels: np.ndarray, trust: float = 0.95, rounds: int = 30) -> np.ndarray:
    """Probability of "toxic" for each row of a 0/1 matrix of votes, by expectation maximisation.

    Each voter fires with one rate on toxic texts and another on clean ones, and abstains where it does not
    fire; only a row without any vote speaks for "clean", as one more voter. Voters that fire together more
    often than the classes explain are correlated, and share the weight of their evidence. The people who
    labelled the rows (1, 0, or NaN for no label) are one more voter, right with probability `trust`.
    """
    people = np.nan_to_num(2 * labels - 1) * np.log(trust / (1 - trust))
    belief = np.where(np.isnan(labels), np.where(votes.any(1), 0.9, 0.1), np.where(labels == 1, trust, 1 - trust))
    votes = np.column_stack([votes, ~votes.any(1)])
    for _ in range(rounds):
        toxic, clean = belief.sum() + 1, (1 - belief).sum() + 1
        hit, false = (belief @ votes + 0.02) / (toxic + 0.04), ((1 - belief) @ votes + 0.02) / (clean + 0.04)
        apart = votes - np.outer(belief, hit) - np.outer(1 - belief, false)
        spread = np.sqrt((apart**2).sum(0)) + 1e-9
        related = np.clip(apart.T @ apart / np.outer(spread, spread), 0, 1)
        share = 1 / np.maximum(1, np.where(related > 0.2, related, 0).sum(0))
        evidence = votes @ (np.log(hit / false) * share)
        belief = 1 / (1 + np.exp(-np.clip(evidence + people + np.log(toxic / clean), -30, 30)))
    return belief


def fit_linear(votes: np.ndarray, target: np.ndarray, penalty: float = 0.1, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression on probabilities, the intercept last, by Newton's method.

    The penalty draws the voters' weights towards a common one, so that rare voters count like the others.
    """
    x = np.column_stack([votes, votes.sum(1), np.ones(len(votes))])
    weights, ridge = np.zeros(x.shape[1]), np.append(np.full(votes.shape[1], penalty), [1e-2, 1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + ridge * weights
        weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return np.append(weights[:-2] + weights[-2], weights[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column, threshold: float = 0.7, keep: Sequence[str] = ()) -> DataFrame:
    """Learn from `labels` (`doc_id`, `toxic`) where `train` holds, and score every text of `docs`.

    Returns `doc_id`, the columns of `docs` that `keep` names, `score` (0 to 1, higher is more toxic) and
    `predicted`, 1 from the threshold on. Only
    the text counts; null and empty texts have no votes and get the lowest common score. Voters and
    classifier are fitted on at most MOST_TRAINING_ROWS rows; without labels the lexicon alone votes. Each
    input row gives one row.
    """
    sample = training_labels(labels, "toxic", train, MOST_TRAINING_ROWS)
    texts = persist_table(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label"), "training")
    voters = mine_voters(texts)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                text, voter = _votes(part, voters)
                bounds = np.searchsorted(text, np.arange(len(part.offsets))).astype(np.int32)
                label = batch.column("label").slice(part.first, len(bounds) - 1)
                yield pa.RecordBatch.from_arrays([label, pa.ListArray.from_arrays(pa.array(bounds), pa.array(voter))], ["label", "votes"])

    rows = texts.select("text", "label").mapInArrow(vote, "label double, votes array<long>").collect()
    votes = np.zeros((len(rows) + 1, len(voters.hashes)))
    for k, row in enumerate(rows):
        votes[k, row["votes"]] = 1
    weights = fit_linear(votes, label_model(votes, np.array([r["label"] for r in rows] + [0.0])))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                text, voter = _votes(part, voters)
                n = len(part.offsets) - 1
                total = np.bincount(text, weights[voter], minlength=n) + weights[-1]
                own = [batch.column(c).slice(part.first, n) for c in ("doc_id", *keep)]
                yield pa.RecordBatch.from_arrays([*own, pa.array(1 / (1 + np.exp(-total)))], ["doc_id", *keep, "score"])

    schema = StructType([StructField("doc_id", LongType()), *docs.select(*keep).schema, StructField("score", DoubleType())])
    scored = docs.select("doc_id", "text", *(c for c in keep if c != "text")).mapInArrow(score, schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_report(spark, base: str) -> DataFrame:
    """Toxicity of every document, learnt without the third of them that is held out."""
    read = lambda table: spark.read.parquet(f"{base}/{table}.parquet")
    scored = score_toxicity(read("documents"), read("labels"), fold(3) != 1, 0.7)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")
