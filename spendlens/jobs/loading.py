"""Loading jobs, as ``(spark, base)`` functions.

Each run writes into a fresh folder under the cluster's checkpoint folder
(``spark.checkpoint.dir``) and returns the table read back from there.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendlens.plans import loading as plan
from spendlens.session import checkpoint_dir
from spendlens.sources.wallet import table_path
from spendlens.streaming import fact_stream


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A folder for a new table under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def wallet_fact_load(spark: SparkSession, base: str) -> DataFrame:
    """Validate, de-duplicate and write the fact as a year-partitioned table."""
    return plan.load_fact(spark, table_path(base, "fact_transaction"), fresh_folder(spark, "fact"))


WALLET_FACT_LOAD_SQL = """
SELECT DISTINCT *, CAST(year(transaction_time) AS INTEGER) AS year FROM fact_transaction
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND status_id IS NOT NULL
  AND transaction_time IS NOT NULL
"""


def wallet_fact_stream_load(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fact files into a year-partitioned table, skipping transactions already loaded."""
    root = fresh_folder(spark, "fact-stream")
    target, checkpoint = f"{root}/table", f"{root}/checkpoint"
    query = fact_stream.start_fact_stream(spark, fact_stream.stream_glob(table_path(base, "fact_transaction")),
                                          target, checkpoint)
    query.awaitTermination()
    return fact_stream.read_loaded(spark, target)


WALLET_FACT_STREAM_LOAD_SQL = WALLET_FACT_LOAD_SQL


def retail_tables_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the seven retail tables and report what fails validation per table."""
    return plan.load_retail(spark, base, fresh_folder(spark, "retail"))


def _report_sql() -> str:
    from spendlens.sources.retail import RETAIL_REFERENCES, RETAIL_REQUIRED, RETAIL_SCHEMAS

    parts = []
    for name, schema in RETAIL_SCHEMAS.items():
        key = schema.fields[0].name
        nulls = " OR ".join(f"t.{c} IS NULL" for c in RETAIL_REQUIRED[name])
        refs = [(c, p, k) for child, c, p, k in RETAIL_REFERENCES if child == name]
        dangling = " OR ".join(f"(t.{c} IS NOT NULL AND t.{c} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL))"
                               for c, p, k in refs) or "false"
        parts.append(f"SELECT '{name}' AS table_name, count(*) AS row_count, "
                     f"count(CASE WHEN {nulls} THEN 1 END) AS null_required, "
                     f"count(t.{key}) - count(DISTINCT t.{key}) AS duplicate_keys, "
                     f"count(CASE WHEN {dangling} THEN 1 END) AS dangling_refs FROM {name} t")
    return "\nUNION ALL\n".join(parts)


RETAIL_TABLES_LOAD_SQL = _report_sql()
