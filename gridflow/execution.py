"""Job execution helpers: shared scratch space, checkpointing, broadcasts, caching and concurrent actions."""

import atexit
import functools
import math
import re
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, zeroifnull

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Size threshold for ``broadcast_if_small``, measured as serialized JSON.
BROADCAST_BYTES = 32 << 20

# This many readings use about 100 MB during a sort or aggregation.
ROWS_PER_TASK = 500_000


def shared_folder(spark: SparkSession) -> str:
    """Return the shared directory, which is accessible to all executors and survives executor loss.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that the whole cluster shares."
        )
    return _local_temp_dir()


@functools.cache
def _local_temp_dir() -> str:
    temp_dir = tempfile.TemporaryDirectory(
        prefix="gridflow-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, preserving partitioning."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join, then hint a broadcast join if it is small or a sort-merge join otherwise.

    Spark estimates an aggregate to be about the size of its input. Adaptive query execution gets the
    actual size, but only after it has started shuffling the other side, however large that is.
    """
    rows = checkpoint_to_scratch(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and ``rows`` is no larger than ``BROADCAST_BYTES``."""
    if rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1":
        return False
    size_bytes = rows.select(
        zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    ).first()[0]
    return size_bytes <= BROADCAST_BYTES


@contextmanager
def with_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply Spark settings that are not already set on the session."""
    with _override_spark_conf(
        spark,
        {key: settings[key] for key in settings if spark.conf.get(key, None) is None},
    ):
        yield


@contextmanager
def bounded_tasks(spark: SparkSession, row_count: int) -> Iterator[None]:
    """Temporarily size scan and shuffle partitions for ``row_count`` rows, up to about ``ROWS_PER_TASK`` each.

    Spark sizes tasks by compressed bytes. Readings are 20x larger in memory, so default-sized tasks would spill.
    """
    num_tasks = math.ceil(row_count / ROWS_PER_TASK)
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    settings = {
        "spark.sql.files.minPartitionNum": str(
            max(num_tasks, spark.sparkContext.defaultParallelism)
        ),
        "spark.sql.shuffle.partitions": str(max(num_tasks, num_partitions)),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with _override_spark_conf(
        spark,
        (
            settings
            if num_tasks > min(num_partitions, spark.sparkContext.defaultParallelism)
            else {}
        ),
    ):
        yield


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across multiple writes and unpersist on exit. Lost blocks are recomputed."""
    # Without this setting, a small result would keep all its shuffle partitions and write one file for each.
    with with_defaults(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results once all have finished."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
