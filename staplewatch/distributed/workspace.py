"""Shared checkpoint and scratch storage, so that intermediate results survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staplewatch.errors import BuildError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temp one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise BuildError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        root = tempfile.mkdtemp(prefix="staplewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage."""
    return f"{get_checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, target: str | None, purpose: str) -> str:
    """Return ``target`` if given; otherwise log and return a new scratch path."""
    if not target:
        target = new_scratch_dir(spark, purpose)
        logging.getLogger(__name__).warning(
            "No target given; the %s is in %s", purpose, target
        )
    return str(target)


def checkpoint_rows(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame to a reliable checkpoint, for plans that read it repeatedly."""
    get_checkpoint_root(df.sparkSession)
    with default_settings(df.sparkSession, SKEW_SETTINGS):
        return df.checkpoint()


def write_bucketed(
    dfs: Sequence[DataFrame], key: Sequence[str], buckets: int
) -> DataFrame:
    """Write the DataFrames to one table bucketed by ``key``, so grouping by it needs no shuffle.

    The inputs are shuffled and written sequentially. Spark only supports bucketing for named
    tables, so the table is registered in the catalog just for the duration of the write.
    """
    spark = dfs[0].sparkSession
    table_name = f"staplewatch_{uuid.uuid4().hex}"
    buckets = min(
        buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    writer = dfs[0].limit(0).write.bucketBy(buckets, *key)
    writer.saveAsTable(
        table_name,
        "parquet",
        path=new_scratch_dir(spark, "buckets"),
        compression="zstd",
    )
    try:
        for df in dfs:
            df.repartition(buckets, *key).write.insertInto(table_name)
        return spark.table(table_name)
    finally:
        # The table is external, so dropping it leaves the data files in place.
        spark.sql(f"DROP TABLE {table_name}")


def get_num_partitions(df: DataFrame) -> int:
    """Return the partition count. For a scan or checkpointed DataFrame this triggers no job."""
    return df.rdd.getNumPartitions()


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition a scan with fewer partitions than cores to parallelise expensive per-row work."""
    num_cores = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(num_cores, key)
        if get_num_partitions(scan_df) < num_cores
        else scan_df
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Any failure is raised after all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that are not set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
