"""Spark session utilities shared by all jobs."""

import sys
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SPARK_DEFAULT_PARTITIONS = 200
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"
_CONSERVATIVE_BROADCAST_BYTES = 2**18


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, which every executor can reach and outlives them.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crowdtape-"))
    return sc.getCheckpointDir()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for explicit repartitioning, using the configured value if there is one.

    Spark sizes tasks by bytes, so compute-heavy stages would otherwise get too few partitions.
    """
    configured = spark.conf.get(SHUFFLE_PARTITIONS, None)
    cores = spark.sparkContext.defaultParallelism
    if configured and configured.isdigit():
        return int(configured)
    return cores if _is_local(spark) else max(cores, _SPARK_DEFAULT_PARTITIONS)


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding values that are already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cautious_broadcasts(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the auto-broadcast threshold so a table 100x its estimated size still fits on the driver.

    Spark estimates table size from compressed files and ignores the rows added by `explode`.
    """
    if spark._jconf.autoBroadcastJoinThreshold() <= _CONSERVATIVE_BROADCAST_BYTES:
        yield
        return
    original_threshold = spark.conf.get(BROADCAST_THRESHOLD, None)
    spark.conf.set(BROADCAST_THRESHOLD, _CONSERVATIVE_BROADCAST_BYTES)
    try:
        yield
    finally:
        if original_threshold is None:
            spark.conf.unset(BROADCAST_THRESHOLD)
        else:
            spark.conf.set(BROADCAST_THRESHOLD, original_threshold)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so small ones don't leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's code with the tasks that use it, so executors don't need crowdtape installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
