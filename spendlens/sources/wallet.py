"""The mobile-wallet payment star: one fact table and four small dimensions.

Loading rules shared by every analysis:

- Tables are read with their declared schema, so a file with a drifted type fails at the scan.
- A period is a half-open time range on ``transaction_time``; the predicate reaches Parquet.
- Re-delivered rows repeat a ``transaction_id`` with identical values in every column. They are
  removed with a whole-row ``distinct`` *after* the caller's filters and projection, which keeps the
  de-duplicating shuffle as small as the slice. A fact already written by the loader
  (``plans.loading.load_fact``) is unique and skips that shuffle (``unique=True``).
- Dimensions are broadcast only after their rows and bytes are checked; a larger dimension is joined by
  Spark's normal shuffle join.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlens.functions.dates import in_periods

FACT_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("scenario_id", T.StringType()),
    T.StructField("payment_channel_id", T.IntegerType()),
    T.StructField("platform_id", T.StringType()),
    T.StructField("promotion_id", T.StringType()),
    T.StructField("status_id", T.IntegerType()),
    T.StructField("charged_amount", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
])

FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_REQUIRED = ["transaction_id", "customer_id", "status_id", "transaction_time"]

DIM_SCHEMAS = {
    "dim_scenario": T.StructType([
        T.StructField("scenario_id", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("sub_category", T.StringType()),
    ]),
    "dim_status": T.StructType([
        T.StructField("status_id", T.IntegerType()),
        T.StructField("status_description", T.StringType()),
    ]),
    "dim_platform": T.StructType([
        T.StructField("platform_id", T.StringType()),
        T.StructField("payment_platform", T.StringType()),
    ]),
    "dim_payment_channel": T.StructType([
        T.StructField("payment_channel_id", T.IntegerType()),
        T.StructField("payment_method", T.StringType()),
    ]),
}

# Dimensions are lookup lists of a few dozen rows; anything past this bound is not broadcast.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

_checked_sizes: dict[tuple, bool] = {}


def _as_datetime(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def _years(periods) -> list[int]:
    """Calendar years touched by half-open ``(start, end)`` ranges."""
    years = set()
    for start, end in periods:
        first, stop = _as_datetime(start), _as_datetime(end)
        last = stop.year - 1 if stop == _dt.datetime(stop.year, 1, 1) else stop.year
        years.update(range(first.year, last + 1))
    return sorted(years)


def table_path(base: str, name: str) -> str:
    """Location of a table under ``base``: a ``name.parquet`` file or folder."""
    return os.path.join(base, f"{name}.parquet")


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Whether a table, or a projection of one, is small enough to be copied to every executor.

    Reads at most ``max_rows + 1`` rows. The answer is kept for the same files and columns, so a table that has
    grown is checked again; rows that come from no files are counted each time.
    """
    files = df.inputFiles()
    memo = (*sorted(files), *df.columns, max_rows, max_bytes)
    if not files or memo not in _checked_sizes:
        width = F.octet_length(F.concat_ws("", *[df[c].cast("string") for c in df.columns]))
        rows, size = df.select(width.alias("width")).limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum("width")).first()
        _checked_sizes[memo] = rows <= max_rows and (size or 0) <= max_bytes
    return _checked_sizes[memo]


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if :func:`fits_broadcast` finds it small enough."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


class WalletTables:
    """Named access to the wallet star stored under one base folder.

    ``unique=True`` declares that the fact holds no repeated transaction (for example the output
    of the fact loader), so analyses skip their de-duplicating step.
    """

    def __init__(self, spark: SparkSession, base: str, fact_path: str | None = None,
                 unique: bool = False, max_broadcast_rows: int = MAX_BROADCAST_ROWS):
        self.spark = spark
        self.base = base
        self.fact_path = fact_path or table_path(base, "fact_transaction")
        self.unique = unique
        self.max_broadcast_rows = max_broadcast_rows

    def fact(self, periods=None, columns=None) -> DataFrame:
        """Fact rows inside ``periods`` (a list of half-open ranges), repeats still present."""
        df = self.spark.read.schema(FACT_SCHEMA).parquet(self.fact_path)
        if periods:
            df = df.filter(in_periods("transaction_time", periods))
            if "year" in df.columns:
                # A loaded, year-partitioned table: also prune whole partitions.
                df = df.filter(F.col("year").isin(_years(periods)))
        if columns:
            df = df.select(*columns)
        return df

    def dim(self, name: str) -> DataFrame:
        """A dimension with its declared schema, marked for broadcast behind a size check."""
        path = table_path(self.base, name)
        df = self.spark.read.schema(DIM_SCHEMAS[name]).parquet(path)
        return bounded_broadcast(df, self.max_broadcast_rows)

    @property
    def scenario(self) -> DataFrame:
        return self.dim("dim_scenario")

    @property
    def status(self) -> DataFrame:
        return self.dim("dim_status")

    @property
    def platform(self) -> DataFrame:
        return self.dim("dim_platform")

    @property
    def channel(self) -> DataFrame:
        return self.dim("dim_payment_channel")


def distinct_rows(df: DataFrame, unique: bool = False) -> DataFrame:
    """Count every transaction once.

    Repeated deliveries are identical in every column, so a whole-row ``distinct`` over any
    projection that keeps ``transaction_id`` removes exactly the repeats. It is planned as a hash
    aggregate with a map-side partial step, spread over all columns' hash, so a hot customer does
    not concentrate it.
    """
    if unique:
        return df
    if "transaction_id" not in df.columns:
        raise ValueError("repeat removal needs transaction_id among the columns")
    return df.distinct()
