"""A uniform random shuffle into exactly sized shards, using a hypergeometric communication matrix.

Based on Gustedt, "Efficient Sampling of Random Permutations" (2008). The number of rows each source partition sends
to each target is sampled first, from exactly the distribution a uniform permutation would produce. Each source then
permutes its rows and distributes them according to its row of the matrix, and each target permutes the rows it
receives. The data goes through a single exchange and is processed only by built-in Spark functions.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    floor,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.evaluation import array_literal
from gridflow.llm.arrays import lengths_to_offsets
from gridflow.llm.corpus import unpack_row

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 0, max_partitions: int = 1024
) -> DataFrame:
    """Assign each row a ``shard`` and a contiguous, zero-based ``slot`` in it. Shard sizes differ by at most one row.

    The result is partitioned by shard and sorted by slot; a large shard spans several consecutive partitions. It is
    deterministic for a given seed and input partitioning. The input is coalesced to at most ``max_partitions``, which
    together with the shard count bounds the size of the matrix that is sampled on the driver and broadcast.

    Column values are never inspected, so nulls, long texts, ties and duplicate rows need no special handling.
    Existing ``shard`` and ``slot`` columns are overwritten. Remainder rows go to the first shards, and empty input
    returns no rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    # Checkpoint to pin the partitions and their order, so that losing an executor cannot change the counts.
    packed = df.select(struct("*").alias("row")).coalesce(max_partitions)
    permuted = checkpoint_to_scratch(
        packed.sortWithinPartitions(xxhash64(lit(seed), monotonically_increasing_id()))
    )
    counts = dict(permuted.groupBy(spark_partition_id()).count().collect())
    source_sizes = np.array(
        [counts.get(source, 0) for source in range(max(counts, default=0) + 1)]
    )

    partitions_per_shard = -(-max(len(counts), 1) // shards)
    target_sizes = np.array(
        [
            even_sizes(size, partitions_per_shard)
            for size in even_sizes(source_sizes.sum(), shards)
        ]
    )
    matrix = communication_matrix(
        source_sizes, target_sizes.ravel(), np.random.default_rng(seed)
    )
    slot_offsets = array_literal(
        (target_sizes.cumsum(axis=1) - target_sizes).ravel().tolist(), "long"
    )

    repartitioned = _assign_targets(permuted, matrix).repartitionById(
        target_sizes.size, "target"
    )
    target_window = Window.partitionBy("target").orderBy(
        xxhash64("source", "rank", lit(seed)), "source", "rank"
    )
    slot = get(slot_offsets, "target") + row_number().over(target_window) - 1
    return unpack_row(
        repartitioned,
        shard=floor(col("target") / partitions_per_shard).cast("int"),
        slot=slot,
    )


def write_shards(df: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Shuffle the rows and write them as Parquet, partitioned by shard and sorted by slot."""
    shuffled = shuffle_into_shards(df, shards, seed)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def even_sizes(total: int, n_parts: int) -> np.ndarray:
    return total // n_parts + (np.arange(n_parts) < total % n_parts)


def communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample source-to-target row counts. Each source draws without replacement from the remaining target capacity."""
    matrix, capacity = [], target_sizes
    for size in source_sizes:
        matrix.append(_sample_hypergeometric(capacity, size, rng))
        capacity = capacity - matrix[-1]
    return np.array(matrix)


def _sample_hypergeometric(
    population: np.ndarray, n_samples: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, without NumPy's limit of one billion items.

    Selecting each item independently gives a uniform subset of roughly the requested size. If it is too large,
    sampling continues within it. Otherwise it is accepted and sampling continues on the remaining items.
    """
    accepted = np.zeros_like(population)
    while n_samples:
        drawn = rng.binomial(population, n_samples / population.sum())
        if drawn.sum() > n_samples:
            population = drawn
        else:
            accepted = accepted + drawn
            population = population - drawn
            n_samples = n_samples - drawn.sum()
    return accepted


def _assign_targets(permuted: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Assign each row's ``target`` by binary search for its rank in its source partition's cumulative counts."""
    offsets = from_json(
        lit(json.dumps([lengths_to_offsets(row)[:-1].tolist() for row in matrix])),
        "array<array<long>>",
    )
    lookup = permuted.sparkSession.range(1, numPartitions=1).select(
        posexplode(offsets).alias("source", "firsts")
    )
    rank = monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("rank")
    ranked = permuted.select(
        "row", spark_partition_id().alias("source"), rank, lit(0).alias("target")
    )
    joined = ranked.join(broadcast(lookup), "source")
    for power in reversed(range(matrix.shape[1].bit_length())):
        joined = joined.withColumn(
            "target", _binary_search_step(col("target"), 1 << power)
        )
    return joined.drop("firsts")


def _binary_search_step(target: Column, step: int) -> Column:
    return when(get("firsts", target + step) <= col("rank"), target + step).otherwise(
        target
    )
