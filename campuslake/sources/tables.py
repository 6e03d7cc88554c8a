"""Warehouse tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that serves it (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders in a few tasks per core; by default Spark starts one for each of up to 10,000 folders."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` (``<name>.parquet``, or a folder ``<name>``); filters and
    column pruning reach the Parquet scan."""
    base = root.rstrip("/")
    path = f"{base}/{name}.parquet"
    if not path_exists(spark, path) and path_exists(spark, f"{base}/{name}"):
        path = f"{base}/{name}"
    return spark.read.parquet(path)


def scan_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [scan_table(spark, root, n) for n in names]
