"""SparkSession utilities. The caller always manages the session lifecycle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gradewood.functions.values import quoted

T = TypeVar("T")

MAX_BROADCAST_ROWS = 2_000_000
# Range of compressed input bytes per core worth repartitioning; see `repartition_small_scan`.
MIN_SPREAD_BYTES = 240 * 1024
MAX_SPREAD_BYTES = 32 * 1024**2


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, readable without a job or Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_together(
    spark: SparkSession, actions: Iterable[Callable[[], T]], parallelism: int = 4
) -> list[T]:
    """Run independent Spark actions concurrently so stragglers do not leave the cluster idle.

    Results are returned in the order of `actions`. Threads inherit the caller's job group, so
    cancelling the group or stopping the enclosing streaming query also cancels their jobs.
    """
    with ThreadPoolExecutor(parallelism) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def bounded_listing(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing to one task per core, unless already set on the session.

    By default, a stream launches one listing task per file in a micro-batch. For small files,
    this takes several times longer than scoring them.
    """
    conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    if spark.conf.get(conf_key, None) is not None:
        yield
        return
    spark.conf.set(conf_key, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(conf_key)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate (file sizes for scans, conservative for joins)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def cache_capacity(spark: SparkSession) -> int:
    """Return the application's current total storage memory in bytes, both used and free."""
    memory_status = (
        spark.sparkContext._jsc.sc().getExecutorMemoryStatus().values().toIndexedSeq()
    )
    return sum(memory_status.apply(i)._1() for i in range(memory_status.size()))


def can_broadcast(df: DataFrame) -> bool:
    """Return True if `df` is within the broadcast join threshold and `MAX_BROADCAST_ROWS`.

    The size estimate is in compressed bytes and does not bound memory usage, but checking it
    first keeps the row count cheap.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold and df.count() <= MAX_BROADCAST_ROWS


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across cores before expensive per-row work.

    Parquet row groups are not splittable, so such a scan would leave most cores idle. Large scans
    already have enough partitions and are returned unchanged.
    """
    if df.isStreaming:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = estimate_size_bytes(df)
    n_partitions = min(n_cores, n_bytes // MIN_SPREAD_BYTES)
    if (
        n_partitions <= 2
        or n_bytes > n_cores * MAX_SPREAD_BYTES
        or len(df.inputFiles()) >= n_partitions
    ):
        return df
    return df.repartition(n_partitions, *map(quoted, df.columns))
