"""Global row indexes and running aggregates without shuffling all rows into a single partition.

``order_by`` is a list of column names, each sorted ascending with nulls last. Rows are sorted into range
partitions, which are checkpointed so that their boundaries cannot change if an executor is lost.
One aggregate per partition then summarizes all preceding partitions.
"""

from bisect import bisect_right
from collections.abc import Collection, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    asc_nulls_last,
    col,
    collect_list,
    desc_nulls_first,
    explode,
    get,
    greatest,
    inline,
    isnull,
    lit,
    max_by,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.evaluation import array_literal

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1

# Limits up to this size use a top-N query instead of a full sort.
_MAX_TOP_N_ROWS = 10_000


def sort_key(order_by: Sequence[str]) -> Column:
    """Build a struct that sorts by the ``order_by`` columns, ascending with nulls last."""
    return struct(*(field for name in order_by for field in (isnull(name), col(name))))


def sort_balanced(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort with the source partition ID as a tiebreaker, spreading skewed sort keys across partitions."""
    salted_df = df.withColumn("_origin", spark_partition_id())
    return salted_df.orderBy(*map(asc_nulls_last, order_by), "_origin").drop("_origin")


def add_row_index(df: DataFrame, order_by: Sequence[str], index_col: str) -> DataFrame:
    """Sort rows and prepend a consecutive, zero-based index column."""
    sorted_df = checkpoint_to_scratch(sort_balanced(df, order_by))
    offset = _lookup_by_partition_id(_compute_partition_offsets(sorted_df, lit(1)))
    return sorted_df.select(
        (offset + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)).alias(
            index_col
        ),
        "*",
    )


def get_first_rows(
    df: DataFrame, order_by: Sequence[str], count: int, index_col: str
) -> DataFrame:
    """Return the first ``count`` rows of ``add_row_index``, using a per-partition top-N for small counts."""
    if count > _MAX_TOP_N_ROWS:
        return add_row_index(df, order_by, index_col).where(col(index_col) < count)
    return _add_row_index_small(
        df.orderBy(*map(asc_nulls_last, order_by)).limit(count), order_by, index_col
    )


def get_last_rows(
    df: DataFrame, order_by: Sequence[str], count: int, index_col: str
) -> DataFrame:
    """Return the last ``count`` rows of ``add_row_index``, using a per-partition top-N for small counts."""
    offset = greatest(df.select(F.count("*")).scalar() - count, lit(0))
    if count > _MAX_TOP_N_ROWS:
        return add_row_index(df, order_by, index_col).where(col(index_col) >= offset)
    tail_df = _add_row_index_small(
        df.orderBy(*map(desc_nulls_first, order_by)).limit(count), order_by, index_col
    )
    return tail_df.withColumn(index_col, col(index_col) + offset)


def get_partition_head_and_tail(
    df: DataFrame, order_by: Sequence[str], count: int
) -> tuple[DataFrame, int]:
    """Return each partition's first and last ``count`` rows and the total number omitted. Evaluates ``df`` once."""
    indexed_df = df.sortWithinPartitions(*map(asc_nulls_last, order_by)).select(
        struct("*").alias("row"),
        spark_partition_id().alias("part"),
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("place"),
    )
    row, row_index = col("row"), col("place")
    # With sorted rows assigned round-robin to ``count`` buckets, the buckets' first and last rows form the head and tail.
    head = collect_list(when(row_index < count, row))
    tail = max_by(row, when(row_index >= count, row_index))
    buckets_df = checkpoint_to_scratch(
        indexed_df.groupBy("part", row_index % max(count, 1)).agg(
            array_compact(array_append(head, tail)).alias("ends"),
            F.count("*").alias("height"),
        )
    )
    omitted_count = buckets_df.select(
        zeroifnull(F.sum(col("height") - size("ends")))
    ).first()[0]
    return buckets_df.select(inline("ends")), omitted_count


def with_running_max(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the running maximum of ``value_col`` per key as ``output_col``.

    The running maximum within each range partition is combined with the maxima of preceding partitions,
    so keys can be arbitrarily large or skewed.
    """
    sorted_df = checkpoint_to_scratch(
        sort_balanced(df, [key, *order_by]).withColumn("part", spark_partition_id())
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first key can appear in an earlier partition, so this has at most one row per partition.
    preceding_max_df = (
        sorted_df.groupBy(key, "part")
        .agg(F.max(value_col).alias("greatest"))
        .select(key, "part", F.max("greatest").over(preceding_window).alias("carried"))
        .where(col("carried").isNotNull())
    )
    local_max = F.max(value_col).over(
        Window.partitionBy(key, "part").orderBy(*map(asc_nulls_last, order_by))
    )
    return sorted_df.join(preceding_max_df, [key, "part"], "left").select(
        *df.columns, greatest(local_max, "carried").alias(output_col)
    )


def get_values_at_positions(
    df: DataFrame, value_col: str, positions: Collection[int]
) -> DataFrame:
    """Return the ``value`` at each zero-based ``position`` in sort order. Expects few positions and a non-null column."""
    value_counts = df.groupBy(col(value_col).alias("value")).agg(
        F.count("*").alias("copies")
    )
    sorted_df = checkpoint_to_scratch(value_counts.orderBy("value"))
    offsets = _compute_partition_offsets(sorted_df, col("copies"))
    target_offsets = sorted(
        {offsets[bisect_right(offsets, position) - 1] for position in positions}
    )
    end_offset = col("start") + F.sum("copies").over(
        Window.partitionBy("start").orderBy("value")
    )
    matching_positions = F.filter(
        array_literal(set(positions), "long"),
        lambda position: position.between(col("end") - col("copies"), col("end") - 1),
    )
    return (
        sorted_df.withColumn("start", _lookup_by_partition_id(offsets))
        .where(col("start").isin(target_offsets))
        .withColumn("end", end_offset)
        .select(explode(matching_positions).alias("position"), "value")
    )


def _add_row_index_small(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Index at most ``_MAX_TOP_N_ROWS`` rows by aggregating them into a single sorted array."""
    sorted_rows = sort_array(
        collect_list(struct(sort_key(order_by), struct(*df.columns).alias("row")))
    )
    indexed_df = df.select(sorted_rows.alias("rows")).select(
        posexplode("rows.row").alias(index_col, "row")
    )
    return indexed_df.select(col(index_col).cast("long"), "row.*")


def _compute_partition_offsets(sorted_df: DataFrame, weight: Column) -> list[int]:
    """Return each partition's offset: the sum of ``weight`` over all preceding partitions."""
    totals = dict(sorted_df.groupBy(spark_partition_id()).agg(F.sum(weight)).collect())
    return list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )


def _lookup_by_partition_id(values: Sequence[int]) -> Column:
    return get(array_literal(values, "long"), spark_partition_id())
