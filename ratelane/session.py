"""Spark session settings the jobs rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs need: UTC session time (epoch-aligned windows and epoch
# millisecond arithmetic), adaptive execution with skew handling, and the
# RocksDB state store for known messages of a stream. Tables written by route keep a file open for
# each, so that rows with their documents need not be sorted first.
# A row may hold a few bytes or, with the phones of a busy address, megabytes. Parquet guesses from earlier
# rows when to look at its buffers again, and reads thousands of rows at once, so both are kept to few rows.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    "spark.sql.parquet.columnarReaderBatchSize": "128",
    "parquet.page.size.row.check.min": "10",
    "parquet.page.size.row.check.max": "10",
    "parquet.block.size.row.check.min": "10",
    "parquet.block.size.row.check.max": "10",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ratelane", extra: dict | None = None) -> SparkSession:
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_job_conf(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)
    return spark


def materialize(df, eager: bool = True):
    """Cut the lineage of ``df`` at a stage boundary of a job.

    With a checkpoint folder configured (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``) the rows are written there as a Parquet
    table in one pass and read back, so later stages and retries after a lost
    executor read the table instead of recomputing the whole plan. Without
    one, the rows are persisted to memory and disk; every operator in this
    package is deterministic, so a lost block is recomputed to the same rows.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if checkpoint_dir(spark):
        path = scratch_folder(spark, "table")
        df.write.parquet(path)
        return spark.read.parquet(path)
    out = df.persist(StorageLevel.MEMORY_AND_DISK)
    if eager:
        out.count()
    return out


def checkpoint_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder for job-owned tables under the shared checkpoint folder
    (or, when none is configured, under the session's warehouse folder)."""
    import uuid

    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"
