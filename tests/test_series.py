import pytest

from gridflow.market import Selection
from gridflow.operators import model, series
from tests.support import (
    NAN,
    at,
    make_measurement_df,
    make_raw_df,
    reading,
    collect_tuples,
)


def make_unit_readings(spark, power_by_minute: dict):
    rows = [
        reading(minutes, power_mw=power) for minutes, power in power_by_minute.items()
    ]
    return model.readings(make_measurement_df(spark, rows))


def test_rolling_window_excludes_lower_bound_and_is_unaffected_by_earlier_spike(spark):
    rolling_df = series.compute_rolling_power(
        make_unit_readings(spark, {20: 1e30, 75: 1.0, 80: 2.0, 82.5: 6.0, 135: 4.0})
    )
    assert sorted(
        collect_tuples(
            rolling_df, "event_time", "hour_readings", "hour_mean_mw", "ramp_mw"
        )
    ) == [
        (at(20), 1, 1e30, None),
        (at(75), 2, 5e29, None),
        (at(80), 2, 1.5, 1.0),
        (at(82.5), 3, 3.0, None),
        (at(135), 3, 4.0, None),
    ]


def test_resample_interpolates_gaps_up_to_30_minutes_across_time_buckets(spark):
    resampled_df = series.resample_readings(
        make_unit_readings(spark, {102.5: 0.0, 132.5: 30.0, 165: 7.0})
    )
    interpolated_rows = [
        (at(minutes), pytest.approx(minutes - 102.5), True)
        for minutes in range(105, 135, 5)
    ]
    assert sorted(
        collect_tuples(resampled_df, "event_time", "power_mw", "interpolated")
    ) == [*interpolated_rows, (at(165), 7.0, False)]


def test_find_gaps_ignores_contiguous_runs_and_detects_single_missing_slot(spark):
    minutes = [*(minute for minute in range(0, 1000, 5) if minute != 500), 4.9, 2002]
    gaps_df = series.find_gaps(make_measurement_df(spark, map(reading, minutes)))
    assert sorted(collect_tuples(gaps_df, "gap_start", "gap_end", "missing_slots")) == [
        (at(500), at(505), 1),
        (at(1000), at(2000), 200),
    ]


def test_completeness_counts_slots_within_period(spark):
    rows = [
        reading(0),
        reading(4),
        reading(5, power_mw=NAN),
        reading(50),
        reading(-1, unit_code="EARLY"),
    ]
    coverage_df = series.completeness(
        make_raw_df(spark, rows), Selection(start=at(0), end=at(50))
    )
    assert sorted(collect_tuples(coverage_df)) == [
        ("A", "A1", 2, 1, 0.1),
        ("A", "EARLY", 0, 0, 0.0),
    ]
