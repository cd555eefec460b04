"""Data profiling: previews, exact statistics, and approximations for when exact results are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    stddev_samp,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from gridflow.functions.numbers import finite_or_null, is_finite
from gridflow.functions.times import calendar_day, floor_time, seconds_between
from gridflow.market import HOUR
from gridflow.operators.ordering import (
    get_first_rows,
    get_last_rows,
    get_partition_head_and_tail,
    get_values_at_positions,
)
from gridflow.schemas import MEASURES, UNIT_KEY

QUARTILES = (0.25, 0.5, 0.75)
DELAY_QUANTILES = (0.5, 0.9, 0.99)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Distinct counts are exact up to 2**SKETCH_BITS; above that, the standard error is under 1%.
SKETCH_BITS = 14


def head_and_tail(rows: DataFrame, order: Sequence[str], count: int) -> DataFrame:
    """Return the first and last ``count`` rows by ``order``, with their ``side`` and global position ``seq``."""
    candidates, skipped_count = get_partition_head_and_tail(rows, order, count)
    head = get_first_rows(candidates, order, count, "seq")
    tail = get_last_rows(candidates, order, count, "seq").withColumn(
        "seq", col("seq") + skipped_count
    )
    return head.select(lit("head").alias("side"), "*").unionByName(
        tail.withColumn("side", lit("tail"))
    )


def compute_exact_profile(rows: DataFrame, column: str) -> DataFrame:
    """Return one row of summary statistics for a column's finite values, with exact, interpolated quartiles.

    Spark's ``percentile`` collects all distinct values in one task. This instead looks up only the six
    sorted positions needed to interpolate the quartiles.
    """
    values = rows.select(column).where(is_finite(column))
    count, mean, stddev, min_value, max_value = values.select(
        F.count("*"), avg(column), stddev_samp(column), F.min(column), F.max(column)
    ).first()
    positions = {
        f"q{quantile * 100:.0f}": quantile * max(count - 1, 0) for quantile in QUARTILES
    }
    lookup_positions = {
        round_fn(pos)
        for pos in positions.values()
        for round_fn in (math.floor, math.ceil)
    }
    return get_values_at_positions(values, column, lookup_positions).select(
        lit(count).cast("long").alias("value_count"),
        lit(mean).cast("double").alias("mean"),
        lit(stddev).cast("double").alias("std"),
        lit(min_value).cast("double").alias("min"),
        *(_interpolate(pos).alias(name) for name, pos in positions.items()),
        lit(max_value).cast("double").alias("max"),
    )


def _interpolate(position: float) -> Column:
    lower, upper = (
        F.max(when(col("position") == round_fn(position), col("value")))
        for round_fn in (math.floor, math.ceil)
    )
    return lower + (upper - lower) * (position % 1)


def estimate_quartiles(raw: DataFrame) -> DataFrame:
    """Estimate the quartiles of both measures' finite values in a single pass."""
    measure_stats = (
        struct(
            lit(name).alias("measure"),
            F.count(finite_or_null(name)).alias("value_count"),
            _approx_percentiles(finite_or_null(name), QUARTILES).alias("estimates"),
        )
        for name in MEASURES
    )
    summary = raw.select(array(*measure_stats).alias("measures")).select(
        inline("measures")
    )
    return _explode_quantiles(summary, QUARTILES).select(
        "measure", "quantile", "value_count", "estimate"
    )


def estimate_delay_percentiles(log: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay in seconds from event time to arrival, per arrival date."""
    delay = seconds_between("event_time", "received_at")
    daily_stats = (
        log.where(col("event_time").isNotNull())
        .groupBy(calendar_day("received_at").alias("arrival_date"))
        .agg(
            F.count("*").alias("deliveries"),
            _approx_percentiles(delay, DELAY_QUANTILES).alias("estimates"),
        )
    )
    return _explode_quantiles(daily_stats, DELAY_QUANTILES).select(
        "arrival_date", "quantile", "deliveries", col("estimate").alias("delay_seconds")
    )


def _approx_percentiles(value: Column, quantiles: Sequence[float]) -> Column:
    return percentile_approx(value, list(quantiles), QUANTILE_ACCURACY)


def _explode_quantiles(summary: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    exploded = summary.select(
        "*", posexplode(lit(list(quantiles))).alias("index", "quantile")
    )
    return exploded.withColumn("estimate", get("estimates", "index"))


def estimate_hourly_distinct_counts(measurements: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct facility and unit counts per clock hour.

    The estimates are unaffected by row order and duplicates.
    """
    return measurements.groupBy(floor_time("event_time", HOUR).alias("hour_start")).agg(
        F.count("*").alias("row_count"),
        _approx_distinct_count("facility_code").alias("approx_facilities"),
        _approx_distinct_count(*UNIT_KEY).alias("approx_units"),
    )


def _approx_distinct_count(*columns: str) -> Column:
    # Hash first so that empty codes are counted; theta sketches skip empty strings.
    return theta_sketch_estimate(theta_sketch_agg(xxhash64(*columns), SKETCH_BITS))
