import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import array, col, get, lit, nullif, spark_partition_id, when

from gridflow.operators.ordering import (
    get_first_rows,
    get_last_rows,
    add_row_index,
    with_running_max,
)
from gridflow.operators.profiles import compute_exact_profile, head_and_tail
from tests.support import (
    NAN,
    collect_multiset,
    make_raw_df,
    reading,
    collect_tuples,
    values,
)


def test_row_index_is_contiguous_and_ties_are_spread_across_partitions(uncoalesced):
    value = when(col("id") % 2 == 0, 500).otherwise(col("id") * 7919 % 1000)
    df = uncoalesced.range(0, 4000, 1, 16).select(value.alias("value"))
    indexed_df = add_row_index(df, ["value"], "position")

    assert collect_tuples(indexed_df) == list(enumerate(sorted(values(df, "value"))))
    assert collect_tuples(indexed_df.where("value > 990")) == [
        row for row in collect_tuples(indexed_df) if row[1] > 990
    ]
    assert max(values(indexed_df.groupBy(spark_partition_id()).count(), "count")) < 1000


@pytest.mark.parametrize("count", [3, 10_001, 20_000])
def test_first_and_last_rows_have_global_row_index(spark, count):
    df = spark.range(10_010).select(
        nullif(col("id") * 7919 % 10_007, lit(5)).alias("value")
    )
    all_rows = collect_tuples(add_row_index(df, ["value"], "position"))
    assert all_rows[-1] == (10_009, None)
    assert (
        collect_tuples(get_first_rows(df, ["value"], count, "position"))
        == all_rows[:count]
    )
    assert (
        collect_tuples(get_last_rows(df, ["value"], count, "position"))
        == all_rows[-count:]
    )


@pytest.mark.parametrize(
    "size, partitions, count",
    [(0, 2, 5), (3, 8, 5), (7, 1, 5), (11, 1, 5), (31, 3, 5), (900, 2, 200), (9, 2, 0)],
)
def test_head_and_tail_match_global_sort_order(spark, size, partitions, count):
    value = get(array(*map(lit, [NAN, 2.0, None, -1.0])), col("id") % 4)
    df = (
        spark.range(0, size, 1, partitions)
        .select(value, nullif(col("id") % 3, lit(2)))
        .toDF("value", "tie")
    )
    indexed_df = add_row_index(df, df.columns, "seq")
    head_df = indexed_df.where(col("seq") < count).select(lit("head"), "*")
    tail_df = indexed_df.where(col("seq") >= size - count).select(lit("tail"), "*")
    assert collect_multiset(head_and_tail(df, df.columns, count)) == collect_multiset(
        head_df
    ) + collect_multiset(tail_df)


def test_running_max_carries_across_partitions(uncoalesced):
    key = when(col("id") % 2 == 0, 3).otherwise(col("id") % 7)
    df = uncoalesced.range(3000).select(
        key.alias("key"), "id", (col("id") * 7919 % 1000).alias("value")
    )
    result = sorted(
        collect_tuples(with_running_max(df, "key", ["id"], "value", "greatest"))
    )
    assert len(result) == 3000
    for group_key in range(7):
        _, _, group_values, running_max = zip(
            *(row for row in result if row[0] == group_key)
        )
        assert list(running_max) == list(accumulate(group_values, max))


@pytest.mark.parametrize(
    "numbers",
    [
        [1.0, 2.0, 3.0, 4.0],
        [0.0] * 700 + [random.Random(seed).uniform(-1, 9) for seed in range(1302)],
    ],
    ids=["four", "a third zero"],
)
def test_exact_profile_matches_numpy(uncoalesced, numbers):
    raw_df = make_raw_df(
        uncoalesced, [reading(emissions_t=number) for number in [*numbers, None, NAN]]
    )
    expected = (
        len(numbers),
        np.mean(numbers),
        np.std(numbers, ddof=1),
        *np.quantile(numbers, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert collect_tuples(compute_exact_profile(raw_df, "emissions_t")) == [
        pytest.approx(expected, rel=1e-12)
    ]


def test_stddev_is_null_for_single_value(spark):
    assert collect_tuples(
        compute_exact_profile(make_raw_df(spark, [reading()]), "emissions_t")
    ) == [(1, 1.0, None, *[1.0] * 5)]
