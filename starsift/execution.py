"""Execution helpers for repartitioning, broadcast joins, session config and concurrent actions."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from starsift.sources.storage import Materialize, checkpointed, count_row_groups

Item = TypeVar("Item")
Result = TypeVar("Result")


def fills_cluster(df: DataFrame) -> bool:
    """Return whether a scan has enough partitions to saturate all cores on its own."""
    return (
        df.rdd.getNumPartitions() > 2 * df.sparkSession.sparkContext.defaultParallelism
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan before expensive work if it would leave most cores idle.

    Parallelism is limited by the number of input splits and of Parquet row groups, since a single
    task reads each row group however its file is split. Large inputs have enough of both and are
    never shuffled.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    parallelism = df.rdd.getNumPartitions()
    if num_cores / 2 < parallelism <= 2 * num_cores:
        parquet_files = [path for path in df.inputFiles() if path.endswith(".parquet")]
        if 0 < len(parquet_files) < parallelism:
            parallelism = sum(count_row_groups(spark, path) for path in parquet_files)
    return df if parallelism > num_cores / 2 else df.repartition(num_cores)


def broadcast_if_small(
    df: DataFrame, max_rows: int, materialize: Materialize = checkpointed
) -> DataFrame:
    """Materialize ``df`` for a join, adding a broadcast hint if it has at most ``max_rows`` rows.

    Adaptive query execution would also detect the size, but only after shuffling the other side.
    """
    materialized_df = materialize(df)
    row_count = materialized_df.count()
    if row_count == 0:
        # A relation that is known to be empty lets Catalyst eliminate the join.
        return materialized_df.limit(0)
    return broadcast(materialized_df) if row_count <= max_rows else materialized_df


@contextmanager
def session_settings(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group and scheduler pool. Errors are raised only after
    all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_together(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply a Spark action to each of a small number of items using ``run_concurrently``."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
