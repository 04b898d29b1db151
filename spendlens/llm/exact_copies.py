"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table bucketed and sorted by digest. A new batch is reduced to one row per
digest, anti-joined with the index by sort-merge, which reads the index in place without a shuffle,
and what is new is appended. The table's folder outlives the session; open it again to go on.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendlens.session import persist_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def text_digest(text: str = "text"):
    """SHA-256 in lowercase hex of the UTF-8 text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER).cast("binary"), 256)


class DigestIndex:
    """The digests seen so far and, for each, the document that stays.

    `folder` must be reachable by every executor. `buckets` is fixed when the index is created; size it
    so that a bucket sorts in one task's memory.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int):
        self.spark, self.buckets = spark, buckets
        self.table = "digests_" + hashlib.sha1(folder.encode()).hexdigest()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest STRING, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against the index and itself, and append its new digests.

        Takes `doc_id` (integer) and `text`; other columns are ignored. Of equal new texts the row with
        the largest doc_id stays; a text that the index already has keeps the document named there.
        Returns every row as `doc_id`, `keep_id`, `group_size` (equal rows in this batch), `kept` and
        `text_sha256`. Null and empty texts are equal; a null doc_id stays only if its text has no other;
        rows that repeat a doc_id and text count each and share their answer. Adding a batch twice
        changes nothing.
        """
        digests = persist_table(docs.select("doc_id", text_digest().alias("digest")), "digests")
        groups = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        new = groups.join(self.rows().hint("merge"), "digest", "left_anti").select("digest", "keep_id")
        new.repartition(self.buckets, "digest").sortWithinPartitions("digest").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)
        stays = groups.select("digest", "group_size").join(self.rows().hint("merge"), "digest")
        return digests.join(stays, "digest").select(
            "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
        )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder of the shared checkpoint folder, with a bucket per shuffle partition."""
    import uuid

    from spendlens.session import checkpoint_dir

    folder = f"{checkpoint_dir(spark).rstrip('/')}/digest-index-{uuid.uuid4().hex}"
    return DigestIndex(spark, folder, int(spark.conf.get("spark.sql.shuffle.partitions")))


def exact_copy_report(spark: SparkSession, base: str) -> DataFrame:
    """Which document of each group of equal texts stays, for every document."""
    return new_index(spark).add(spark.read.parquet(f"{base}/documents.parquet"))


EXACT_COPY_REPORT_SQL = """
WITH n AS (SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = max(doc_id) OVER g AS kept, h AS text_sha256
FROM n WINDOW g AS (PARTITION BY h)
"""
