"""Test that approximate aggregates stay within their stated error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit

from gridflow.functions.times import floor_time
from gridflow.market import HOUR
from gridflow.operators import model, profiles
from gridflow.queries.cleaning import approx_measure_quartiles, approx_reporting_units
from gridflow.queries.deliveries import approx_delivery_delay
from gridflow.sources.datasets import load
from tests.support import (
    NAN,
    at,
    collect_multiset,
    make_log_df,
    log_row,
    make_raw_df,
    reading,
    collect_tuples,
    values,
)


def assert_near_rank(
    numbers: list[float], quantile: float, count: int, estimate: float
) -> None:
    sorted_numbers = sorted(numbers)
    tolerance = 0.001 * len(numbers) + 1
    min_rank = bisect_left(sorted_numbers, estimate) + 1
    max_rank = bisect_right(sorted_numbers, estimate)
    assert count == len(numbers) and min_rank <= max_rank
    assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_sample_quartiles_are_within_rank_tolerance(spark, sample_dir):
    rows = collect_tuples(approx_measure_quartiles(spark, sample_dir))
    assert len(rows) == 6
    for measure, *estimate in rows:
        measure_values = values(load(spark, sample_dir, "raw_readings"), measure)
        assert_near_rank(
            [
                number
                for number in measure_values
                if number is not None and math.isfinite(number)
            ],
            *estimate,
        )


def test_quartiles_handle_large_input_and_column_without_finite_values(spark):
    rng = random.Random(1)
    numbers = [rng.lognormvariate(0, 3) for _ in range(60_000)]
    rows = (
        {"power_mw": number, "emissions_t": NAN}
        for number in [*numbers, None, math.inf]
    )
    for measure, quantile, count, estimate in collect_tuples(
        profiles.estimate_quartiles(make_raw_df(spark, rows))
    ):
        if measure == "power_mw":
            assert_near_rank(numbers, quantile, count, estimate)
        else:
            assert (count, estimate) == (0, None)


def test_sample_delay_percentiles_are_within_rank_tolerance(spark, sample_dir):
    delays_by_day = defaultdict(list)
    for received_at, event_time in collect_tuples(
        load(spark, sample_dir, "received_log"), "received_at", "event_time"
    ):
        if event_time:
            delays_by_day[received_at.date()].append(
                (received_at - event_time).total_seconds()
            )
    rows = collect_tuples(approx_delivery_delay(spark, sample_dir))
    assert len(rows) == 3 * len(delays_by_day)
    for day, *estimate in rows:
        assert_near_rank(delays_by_day[day], *estimate)


def test_delay_percentiles_include_negative_delays_and_exclude_null_event_times(spark):
    estimates_df = profiles.estimate_delay_percentiles(
        make_log_df(spark, [log_row(0.125, 0), log_row(None, 5000)])
    )
    assert (
        collect_tuples(estimates_df, "deliveries", "delay_seconds") == [(1, -7.5)] * 3
    )


def test_low_cardinality_distinct_counts_are_exact(spark, sample_dir):
    exact_df = (
        model.measurements(load(spark, sample_dir, "raw_readings"))
        .groupBy(floor_time("event_time", HOUR))
        .agg(
            F.count("*"),
            count_distinct("facility_code"),
            count_distinct("facility_code", "unit_code"),
        )
    )
    assert collect_multiset(
        approx_reporting_units(spark, sample_dir)
    ) == collect_multiset(exact_df)
    codes = [("", ""), ("A", "BC"), ("AB", "C"), (" A", "BC")]
    edge_case_df = model.measurements(
        make_raw_df(
            spark, [reading(facility_code=code, unit_code=unit) for code, unit in codes]
        )
    )
    assert collect_tuples(profiles.estimate_hourly_distinct_counts(edge_case_df)) == [
        (at(0), 4, 3, 3)
    ]


def test_high_cardinality_distinct_counts_are_within_tolerance_and_ignore_duplicates_and_order(
    spark,
):
    df = spark.range(0, 150_000, 1, 1).select(
        lit(at(0)).alias("event_time"),
        floor(col("id") / 3).cast("string").alias("facility_code"),
        col("id").cast("string").alias("unit_code"),
    )
    (baseline_counts,) = collect_tuples(
        profiles.estimate_hourly_distinct_counts(df),
        "approx_facilities",
        "approx_units",
    )
    assert baseline_counts == pytest.approx((50_000, 150_000), rel=0.05)
    counts_with_duplicates_df = profiles.estimate_hourly_distinct_counts(
        df.union(df).repartition(5)
    )
    assert collect_tuples(
        counts_with_duplicates_df, "approx_facilities", "approx_units"
    ) == [baseline_counts]
