"""Incremental fact loading with Structured Streaming.

New fact files are read as a stream with the declared schema. Each micro-batch

1. quarantines rows missing a required value (into a folder per batch id, so a replayed batch
   overwrites rather than duplicates its quarantine),
2. removes repeats inside the batch with a whole-row ``distinct``,
3. drops transactions already in the target with an anti join on ``transaction_id``, reading only
   the target partitions of the years the batch touches and, inside them, only the row groups whose
   id range overlaps the batch's (the target is written sorted by id, so Parquet statistics skip
   the rest),
4. appends the rest to the year-partitioned target.

Progress lives in the checkpoint folder. A batch that is replayed after a failure finds its own
rows already in the target and appends nothing, so a restart loses and repeats nothing. Late
rows simply land in their own year's partition; no watermark discards them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from spendlens.plans.loading import missing_required
from spendlens.sources.wallet import FACT_COLUMNS, FACT_REQUIRED, FACT_SCHEMA


def stream_glob(path: str) -> str:
    """A source pattern matching a table stored either as one file or as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _existing_ids(spark: SparkSession, target: str, years: list[int], low: int, high: int) -> DataFrame | None:
    try:
        table = spark.read.parquet(target)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    in_range = F.col("year").isin(years) & F.col("transaction_id").between(low, high)
    return table.filter(in_range).select("transaction_id")


def append_new(batch: DataFrame, batch_id: int, target: str, quarantine: str) -> None:
    """Process one micro-batch: quarantine, de-duplicate, skip loaded ids, append."""
    spark = batch.sparkSession
    batch = batch.persist()
    try:
        bad = missing_required(FACT_REQUIRED)
        batch.filter(bad).write.mode("overwrite").parquet(f"{quarantine.rstrip('/')}/batch={batch_id}")
        fresh = (batch.filter(~bad).select(*FACT_COLUMNS).distinct()
                 .withColumn("year", F.year("transaction_time").cast("int")))
        # One small row: the batch's years (a handful of values) and its id range.
        bounds = fresh.agg(F.collect_set("year").alias("years"), F.min("transaction_id").alias("low"),
                           F.max("transaction_id").alias("high")).first()
        if not bounds["years"]:
            return
        loaded = _existing_ids(spark, target, sorted(bounds["years"]), bounds["low"], bounds["high"])
        if loaded is not None:
            fresh = fresh.join(loaded, "transaction_id", "left_anti")
        (fresh.select(*FACT_COLUMNS, "year").sortWithinPartitions("year", "transaction_id")
         .write.mode("append").partitionBy("year").parquet(target))
    finally:
        batch.unpersist()


def start_fact_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      quarantine: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Start the incremental loader from ``source`` (a folder or a glob) into ``target``.

    ``available_now`` processes every file present and then stops; otherwise the query keeps
    polling for new files.
    """
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    quarantine = quarantine or target.rstrip("/") + "_quarantine"
    writer = (stream.writeStream
              .foreachBatch(lambda df, batch_id: append_new(df, batch_id, target, quarantine))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The loaded table with the nine fact columns and ``year``."""
    return spark.read.parquet(target).select(*FACT_COLUMNS, F.col("year").cast("int").alias("year"))
