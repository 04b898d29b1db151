"""Prepares a text corpus for training: filters, deduplicates, decontaminates and tokenises documents.

Each stage takes (spark, docs, base folder) and returns a DataFrame, which is written and read again
before the next one. All but the last return the columns of `documents`. They decide on rows, not on
ids: a doc_id may be null or shared, and rows may be repeated.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.llm import contamination, exact_copies, near_copies, pieces, toxicity
from spendlens.llm.samples import fold
from spendlens.session import persist_table


def _packed(docs: DataFrame) -> DataFrame:
    """`doc_id`, `text` and the whole row in one column, so that its names cannot meet those of an operator."""
    return docs.select("doc_id", "text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("document"))


def _unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("document")[c].alias(c) for c in columns])


def _one_each(docs: DataFrame, key: Column, kept: DataFrame) -> DataFrame:
    """One row of `docs` for each `key` that is in `kept`."""
    rows = docs.select(key.alias("key"), F.struct(*docs.columns).alias("row")).join(kept, "key", "left_semi")
    return rows.groupBy("key").agg(F.min("row").alias("row")).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents that the toxicity score does not reject."""
    labels = spark.read.parquet(f"{base}/labels.parquet")
    scored = toxicity.score_toxicity(_packed(docs), labels, fold(3) != 1, keep=["text", "document"])
    return _unpacked(scored.where("predicted = 0"), docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    key = lambda digest: F.concat_ws(":", digest, F.col("doc_id").cast("string"))
    kept = exact_copies.new_index(spark).add(docs).where("kept").select(key("text_sha256").alias("key"))
    return _one_each(docs, key(exact_copies.text_digest()), kept)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near copies: 5-word shingles, a similarity of 0.8 or more."""
    return _one_each(docs, near_copies.row_key(), near_copies.first_of_groups(docs, 5, 80).toDF("key"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents without any window of benchmark text."""
    benchmark = spark.read.parquet(f"{base}/benchmark.parquet")
    found = contamination.find_benchmark(_packed(docs), benchmark, keep=["text", "document"])
    return _unpacked(found.where("n_hit = 0"), docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Turn each document into SentencePiece ids."""
    return pieces.piece_table(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("pieces", tokenise),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the table `documents`."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = persist_table(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
