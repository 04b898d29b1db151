"""Session helpers: sensible defaults for the workloads in this package."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every analysis relies on: zone-free times are compared in UTC, adaptive execution
# coalesces small shuffles and splits skewed join partitions at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "spendlens", master: str | None = None,
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults; extra ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def shuffles_for(spark: SparkSession, rows: int, rows_per_task: int = 1_000_000) -> Iterator[None]:
    """Within this block, jobs over ``rows`` rows shuffle into enough partitions that a task's share does not
    grow with the table, and adaptive execution merges small ones to 16 MB only. The session's own number of
    partitions is the least; its settings are put back afterwards."""
    number, merged = "spark.sql.shuffle.partitions", "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    own = {name: spark.conf.get(name) for name in (number, merged)}
    spark.conf.set(number, str(max(int(own[number]), -(-rows // rows_per_task))))
    spark.conf.set(merged, "16m")
    try:
        yield
    finally:
        for name, value in own.items():
            spark.conf.set(name, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    The Spark context is pointed at it when it has no checkpoint folder yet. A missing setting is an
    error: lineage must be cut on storage every executor can reach, never on a local disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def persist_table(df, label: str):
    """Write ``df`` as Parquet to a fresh folder under the shared checkpoint folder and return the
    table read back, cutting the lineage so later actions start from durable storage."""
    import uuid

    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
