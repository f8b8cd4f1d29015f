"""Spark session helpers for shared storage, checkpointing, concurrent jobs and small DataFrames."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_PARTIAL_RESULTS = 16_384
_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``, accessible to all executors."""
    sc = spark.sparkContext
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that the whole cluster shares"
        )
    return tempfile.mkdtemp(prefix="txnscore-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it is computed once and survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_columnar(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but write Parquet so repeated scans of a wide table benefit from column pruning."""
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_partition_count(df: DataFrame) -> int:
    """Return the number of partitions in a stored or materialized DataFrame."""
    return df.rdd.getNumPartitions()


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a stored DataFrame to the default parallelism if its scan would use at most half the cores.

    Intended for use before expensive per-row operations. A DataFrame with enough partitions is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * get_partition_count(df) <= parallelism
        else df
    )


def cap_partitions(df: DataFrame) -> DataFrame:
    """Coalesce partitions, without a shuffle, if their count exceeds a limit sized for a very large cluster.

    Intended for scans where each task produces a large partial result, such as a sketch.
    """
    return df.coalesce(_MAX_PARTIAL_RESULTS)


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Any]], max_workers: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    Each task inherits the caller's job group, tags and scheduler pool. After a failure, tasks
    that have not started yet are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=max_workers)
    try:
        futures = [pool.submit(_inherit_thread_context(spark, task)) for task in tasks]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def _inherit_thread_context(
    spark: SparkSession, task: Callable[[], Any]
) -> Callable[[], Any]:
    # When pinned thread mode is disabled, there is no context to inherit and no decorator is returned.
    decorator = inheritable_thread_target(spark)
    return decorator(task) if callable(decorator) else task


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame of fitted values or settings via Arrow, so reading it requires no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
