"""Deduplication that keeps similar rows co-located.

Shuffling on all columns scatters a unit's readings across partitions. When co-located, their names, locations and
timestamps compress much better, both in the shuffle and in downstream writes.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    lit,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.evaluation import ColumnOrName

CLUSTER = "_cluster"

# Approximate row count at which a key is considered hot, i.e. too large for a single task.
CROWD_ROWS = 100_000
_SEEN_OF_A_CROWD = 50
# Below this many sampled rows per partition, prefer Spark's range partitioning, which can coalesce small partitions.
_SEEN_OF_A_RANGE = 20


def get_sample_fraction() -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(_SEEN_OF_A_CROWD / CROWD_ROWS, 1.0)


def sample_and_estimate_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a random sample at ``get_sample_fraction()`` and estimate the total row count in one pass.

    The estimate is padded by three standard deviations so that tasks sized from it are not too large.
    """
    observation = Observation()
    sample = checkpoint_to_scratch(
        df.sample(get_sample_fraction(), seed=0).observe(
            observation, count("*").alias("rows")
        )
    )
    sample_count = observation.get["rows"]
    return sample, math.ceil(
        (sample_count + 3 * math.sqrt(sample_count)) / get_sample_fraction()
    )


def within_clusters(
    df: DataFrame,
    keys: Sequence[ColumnOrName],
    transform: Callable[[DataFrame], DataFrame],
    sample: DataFrame | None = None,
) -> DataFrame:
    """Apply ``transform`` after a single shuffle that co-locates rows with the same ``keys``.

    ``transform`` must include the added ``CLUSTER`` column in its grouping and window partition keys. Hot keys skip
    the repartition and rely on the shuffles in ``transform``, which combine duplicates map-side and distribute the
    rest. Pass a materialized ``sample`` of ``df`` to avoid an extra scan for hot keys.
    """
    clustered_df = df.withColumn(CLUSTER, xxhash64(*keys))
    hot_keys = _find_hot_keys(df, xxhash64(*keys), sample)
    is_hot_key = col(CLUSTER).isin(hot_keys)
    result_df = transform(clustered_df.where(~is_hot_key).repartition(CLUSTER))
    return (
        result_df.unionByName(transform(clustered_df.where(is_hot_key)))
        if hot_keys
        else result_df
    ).drop(CLUSTER)


def deduplicate_and_sort(
    df: DataFrame, order_by: Sequence[str], sample: DataFrame | None = None
) -> DataFrame:
    """Deduplicate and sort in a single shuffle. Only heavily duplicated rows are deduplicated beforehand.

    A materialized random ``sample``, drawn at ``get_sample_fraction()``, avoids the scans for hot keys and range bounds.
    """
    row_hash = xxhash64(*df.columns)
    if hot_keys := _find_hot_keys(df, row_hash, sample):
        df = df.where(~row_hash.isin(hot_keys)).union(
            df.where(row_hash.isin(hot_keys)).distinct()
        )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if sample is None or sample.count() < num_partitions * _SEEN_OF_A_RANGE:
        return df.repartitionByRange(*order_by).distinct().orderBy(*order_by)
    partitioned_df = _range_partition(
        df, order_by, sample.where(~row_hash.isin(hot_keys)), num_partitions
    )
    return partitioned_df.distinct().drop(CLUSTER).sortWithinPartitions(*order_by)


def _range_partition(
    df: DataFrame, order_by: Sequence[str], sample: DataFrame, num_partitions: int
) -> DataFrame:
    """Range-partition ``df`` using bounds from ``sample``, storing the partition ID in ``CLUSTER``.

    Calling ``repartitionByRange`` on ``df`` directly would recompute the entire input just to sample it.
    """
    key = struct(*order_by)
    partition_id = col(CLUSTER)
    ranges = sample.repartitionByRange(num_partitions, *order_by).groupBy(
        spark_partition_id()
    )
    lower_bounds = (
        ranges.agg(F.min(key).alias("start"))
        .select(sort_array(collect_list("start")))
        .scalar()
    )
    # Binary search for the last range whose lower bound is at most the row's key.
    assigned_df = df.withColumn(CLUSTER, lit(0))
    for bit in reversed(range(num_partitions.bit_length())):
        probe = partition_id + 2**bit
        assigned_df = assigned_df.withColumn(
            CLUSTER,
            when(get(lower_bounds, probe) <= key, probe).otherwise(partition_id),
        )
    return assigned_df.repartitionById(num_partitions, CLUSTER)


def _find_hot_keys(
    df: DataFrame, key: Column, sample: DataFrame | None = None
) -> list[int]:
    """Return keys estimated to have at least ``CROWD_ROWS`` rows. The estimate affects routing only, never results."""
    if df.isStreaming:
        return []
    key_counts = (
        (df.sample(get_sample_fraction(), seed=0) if sample is None else sample)
        .groupBy(key)
        .count()
    )
    return [
        row[0] for row in key_counts.where(col("count") >= _SEEN_OF_A_CROWD).collect()
    ]
