"""Labelled training rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """A document's fold: the CRC-32 of its doc_id as text, modulo the number of folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds, F.lit(0))


def training_labels(labels: DataFrame, label: str, train: Column, most_rows: int) -> DataFrame:
    """`doc_id` and `label` (0 or 1) of at most `most_rows` rows for which `train` holds, chosen by a hash of doc_id."""
    rows = labels.where(F.col(label).isin(0, 1) & train & F.col("doc_id").isNotNull())
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
