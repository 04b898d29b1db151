"""Keeps a table of every customer's current state while transaction files arrive.

Each micro-batch turns the tables of the batch before it into its own:

- ``ids``: the transactions counted so far, by month, so that a repeated delivery is recognised. It
  repeats the row's time, so only the months of the batch are read.
- ``open``: the failures after each customer's last success. Earlier ones never matter again, as a
  last success only moves forward; a late success removes the failures before it.
- ``customers``: one row per customer, merged from the old row and the batch's totals. Every column is a
  maximum or a sum, so the order in which rows arrive does not change it.

Everything a batch writes lies in folders named after its number and is replaced when the batch runs
again, always starting from the batch before. A stop at any point therefore loses and repeats nothing.
The ``done`` marker is written last and tells readers which state is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spendlens.sources.wallet import FACT_REQUIRED, FACT_SCHEMA, distinct_rows

_IDS = "transaction_id long, batch int, month date"
_OPEN = "customer_id long, transaction_time timestamp_ntz, transaction_id long"
_CUSTOMERS = ("customer_id long, last struct<transaction_time: timestamp_ntz, transaction_id: long, status_id: int>, "
              "success struct<transaction_time: timestamp_ntz, transaction_id: long>, success_trans long, success_amount long, "
              "failed_since_success long")


def _before(spark: SparkSession, root: str, table: str, schema: str, batch_id: int) -> DataFrame:
    """The table as the batch before left it; empty for the first."""
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{table}/batch={batch_id - 1}")


def _unseen(batch: DataFrame, batch_id: int, root: str) -> DataFrame:
    """The complete rows of the batch, each once, that no earlier batch counted."""
    spark = batch.sparkSession
    rows = distinct_rows(batch.dropna(subset=FACT_REQUIRED).select(*FACT_REQUIRED, "charged_amount"))
    rows = rows.withColumn("month", F.trunc(F.to_date("transaction_time"), "month"))
    if batch_id == 0:
        return rows
    months = rows.select("month").distinct()
    seen = spark.read.schema(_IDS).parquet(f"{root}/ids").filter(F.col("batch") < batch_id)
    return rows.join(seen.join(F.broadcast(months), "month", "left_semi"), ["transaction_id", "month"], "left_anti")


def update_state(batch: DataFrame, batch_id: int, root: str) -> None:
    """Bring the tables under ``root`` from batch ``batch_id - 1`` to ``batch_id``."""
    spark = batch.sparkSession
    fresh = _unseen(batch, batch_id, root).persist()
    customers = None
    try:
        fresh.select("transaction_id", "month").write.mode("overwrite").partitionBy("month").parquet(f"{root}/ids/batch={batch_id}")
        success = F.col("status_id") == 1
        new = fresh.groupBy("customer_id").agg(
            F.max(F.struct("transaction_time", "transaction_id", "status_id")).alias("last"),
            F.max(F.when(success, F.struct("transaction_time", "transaction_id"))).alias("success"),
            F.count(F.when(success, 1)).alias("success_trans"), F.sum(F.when(success, F.col("charged_amount"))).alias("success_amount"))
        old = _before(spark, root, "customers", _CUSTOMERS, batch_id).drop("failed_since_success")
        customers = old.unionByName(new).groupBy("customer_id").agg(
            F.max("last").alias("last"), F.max("success").alias("success"), F.sum("success_trans").alias("success_trans"),
            F.sum("success_amount").alias("success_amount")).persist()

        failures = fresh.filter(~success).select("customer_id", "transaction_time", "transaction_id")
        failures = _before(spark, root, "open", _OPEN, batch_id).unionByName(failures)
        later = F.col("success").isNull() | (F.struct("transaction_time", "transaction_id") > F.col("success"))
        still_open = failures.join(customers.select("customer_id", "success"), "customer_id").filter(later).drop("success")
        still_open.write.mode("overwrite").parquet(f"{root}/open/batch={batch_id}")

        failed = spark.read.schema(_OPEN).parquet(f"{root}/open/batch={batch_id}").groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("failed_since_success"))
        state = customers.join(failed, "customer_id", "left").fillna(0, ["failed_since_success"])
        state.write.mode("overwrite").parquet(f"{root}/customers/batch={batch_id}")
        spark.range(1).write.mode("overwrite").parquet(f"{root}/done/batch={batch_id}")
    finally:
        if customers is not None:
            customers.unpersist()
        fresh.unpersist()


def start_state_stream(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Keep the state under ``root`` up to date with the fact files at ``source`` (a folder or a glob).

    ``available_now`` processes every file present and then stops. Start it again with the same ``root`` to
    go on from there.
    """
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda df, batch_id: update_state(df, batch_id, root))
              .option("checkpointLocation", f"{root}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete state, one row per customer."""
    newest = spark.read.parquet(f"{root}/done").agg(F.max("batch")).first()[0]
    state = spark.read.schema(_CUSTOMERS).parquet(f"{root}/customers/batch={newest}")
    return state.select("customer_id", F.col("last.transaction_id").alias("last_transaction_id"),
                        F.col("last.transaction_time").alias("last_transaction_time"), F.col("last.status_id").alias("last_status_id"),
                        "success_trans", "success_amount", "failed_since_success")
