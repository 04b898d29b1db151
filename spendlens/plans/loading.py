"""Batch loaders: validate raw files against the declared schemas, quarantine bad rows, remove
re-delivered rows and write durable tables.

A rerun replaces its output (``overwrite``), so loading the same input twice gives the same
table. The clean fact is partitioned by year, so analyses prune partitions and can read it with
``WalletTables(..., unique=True)``, skipping their repeat-removal shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.operators.skew import balanced_join
from spendlens.sources.retail import RETAIL_REFERENCES, RETAIL_REQUIRED, RETAIL_SCHEMAS
from spendlens.sources.wallet import FACT_COLUMNS, FACT_REQUIRED, FACT_SCHEMA


def conform(raw: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast ``raw`` to ``schema``, adding ``_misfit`` for rows whose values do not fit.

    A value fails when it is present but does not survive the cast to its declared type, or when
    a declared column is missing from the files (every row then fails).
    """
    cols, misfit = [], F.lit(False)
    for field in schema.fields:
        if field.name not in raw.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            misfit = F.lit(True)
            continue
        src = F.col(field.name)
        if raw.schema[field.name].dataType == field.dataType:
            cols.append(src.alias(field.name))
        else:
            cast = src.try_cast(field.dataType)
            cols.append(cast.alias(field.name))
            misfit = misfit | (src.isNotNull() & cast.isNull())
            if all(isinstance(t, T.NumericType) for t in (raw.schema[field.name].dataType, field.dataType)):
                misfit = misfit | F.coalesce(cast != src, F.lit(False))
    return raw.select(*cols, misfit.alias("_misfit"))


def missing_required(required) -> object:
    """True when any required column is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])


def split_valid(raw: DataFrame, schema: T.StructType, required) -> tuple[DataFrame, DataFrame]:
    """(valid rows in the declared schema, quarantined rows with a ``reason``)."""
    conformed = conform(raw, schema)
    reason = (F.when(F.col("_misfit"), F.lit("type"))
              .when(missing_required(required), F.lit("missing required value")))
    flagged = conformed.withColumn("reason", reason).drop("_misfit")
    return flagged.filter(F.col("reason").isNull()).drop("reason"), flagged.filter(F.col("reason").isNotNull())


def clean_fact(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid fact rows, each transaction once, with its calendar ``year``; and the quarantine."""
    valid, quarantined = split_valid(raw, FACT_SCHEMA, FACT_REQUIRED)
    clean = valid.select(*FACT_COLUMNS).distinct()
    return clean.withColumn("year", F.year("transaction_time").cast("int")), quarantined


def load_fact(spark: SparkSession, source: str, target: str, quarantine: str | None = None) -> DataFrame:
    """Load the fact files at ``source`` into a year-partitioned table at ``target``.

    Rows failing validation go to ``quarantine`` (``target`` + ``_quarantine`` by default).
    Returns the written table.
    """
    raw = spark.read.parquet(source)
    clean, quarantined = clean_fact(raw)
    # Sorted by id inside each file, so later lookups by id skip row groups by their statistics.
    clean.sortWithinPartitions("year", "transaction_id").write.mode("overwrite").partitionBy("year").parquet(target)
    quarantined.write.mode("overwrite").parquet(quarantine or target.rstrip("/") + "_quarantine")
    return spark.read.parquet(target).select(*FACT_COLUMNS, F.col("year").cast("int").alias("year"))


def table_report(name: str, table: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row: row count, rows missing a required value, repeated keys and dangling references."""
    key = RETAIL_SCHEMAS[name].fields[0].name
    flagged = table
    flags = []
    for i, (child, column, parent, parent_key) in enumerate(RETAIL_REFERENCES):
        if child != name:
            continue
        keys = tables[parent].select(F.col(parent_key).alias(column)).distinct().withColumn(f"_hit{i}", F.lit(True))
        flagged = balanced_join(flagged, keys, column, "left", salt_by=key)
        flags.append(F.col(column).isNotNull() & F.col(f"_hit{i}").isNull())
    dangling = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
    return flagged.agg(
        F.lit(name).alias("table_name"),
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(missing_required(RETAIL_REQUIRED[name]), 1)).alias("null_required"),
        (F.count(key) - F.count_distinct(key)).alias("duplicate_keys"),
        F.count(F.when(dangling, 1)).alias("dangling_refs"))


def load_retail(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Read the seven retail tables with declared schemas, write each under ``target`` and report
    per table what fails validation; no row is dropped."""
    from spendlens.sources.retail import RetailTables

    source = RetailTables(spark, base)
    written = {}
    for name in RETAIL_SCHEMAS:
        path = f"{target.rstrip('/')}/{name}"
        source.table(name).write.mode("overwrite").parquet(path)
        written[name] = spark.read.schema(RETAIL_SCHEMAS[name]).parquet(path)
    reports = [table_report(name, df, written) for name, df in written.items()]
    return reduce(DataFrame.unionByName, reports)
