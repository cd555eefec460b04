"""Check reports on small inputs against hand-calculated results."""

from datetime import date

from gridflow.operators import deliveries, energy, model, status
from tests.support import (
    NAN,
    at,
    make_log_df,
    log_row,
    make_measurement_df,
    make_raw_df,
    reading,
    collect_tuples,
)

MINUTES_PER_DAY = 1440


def test_energy_is_split_by_sign_and_by_market_day(spark):
    rows = [
        reading(-5, power_mw=-6.0),
        reading(0, power_mw=24.0),
        reading(0, power_mw=1.0),
        reading(5, power_mw=-12.0),
    ]
    assert sorted(
        collect_tuples(
            energy.daily_energy(model.readings(make_measurement_df(spark, rows)))
        )
    ) == [
        ("A", date(2026, 5, 8), 1, 1, 0.0, 0.5, 1.0, None),
        ("A", date(2026, 5, 9), 2, 1, 2.0, 1.0, 2.0, 1.0),
    ]


def test_top_emitters_breaks_near_ties_by_code_and_computes_share_of_daily_total(spark):
    emissions = {"B": 4 + 2**-30, "A": 4 - 2**-30, "C": 2.0}
    readings_df = make_measurement_df(
        spark,
        [reading(facility_code=code, emissions_t=t) for code, t in emissions.items()],
    )
    top_rows = collect_tuples(
        energy.top_emitters(readings_df, count=2), "place", "facility_code", "share"
    )
    assert sorted(top_rows) == [
        (1, "A", emissions["A"] / 10),
        (2, "B", emissions["B"] / 10),
    ]


def test_lateness_does_not_compare_rows_with_same_arrival_time(uncoalesced):
    log_df = make_log_df(
        uncoalesced,
        [log_row(10, 20), log_row(0, 20), log_row(10, 21), log_row(7.5, 22)],
    )
    assert collect_tuples(deliveries.compute_lateness(log_df)) == [("A", 4, 1, 150.0)]


def test_deliveries_are_reconciled_by_trimmed_key(spark):
    stored_df = make_measurement_df(spark, [reading(0), reading(0), reading(5)])
    log_df = make_log_df(
        spark, [log_row(0), log_row(0, facility_code="A "), log_row(10), log_row(None)]
    )
    assert collect_tuples(deliveries.reconcile(stored_df, log_df)) == [
        ("A", 2, 1, 1, 1, 1)
    ]


def test_daily_status_is_forward_filled_on_days_without_newer_readings(spark):
    rows = [
        log_row(5, 0, power_mw=NAN),
        log_row(None, MINUTES_PER_DAY),
        log_row(0, 3 * MINUTES_PER_DAY),
        log_row(5, 4 * MINUTES_PER_DAY),
    ]
    history_df = status.build_daily_status(make_log_df(spark, rows))
    assert sorted(
        collect_tuples(history_df, "as_of_date", "status_rows", "max_power_mw")
    ) == [
        (date(2026, 5, 8), 1, None),
        (date(2026, 5, 9), 1, None),
        (date(2026, 5, 11), 1, None),
        (date(2026, 5, 12), 2, 10.0),
    ]


def test_reverted_facility_name_starts_new_validity_period(spark):
    names = {
        0: "Old",
        MINUTES_PER_DAY: " Old",
        3 * MINUTES_PER_DAY: "New",
        3 * MINUTES_PER_DAY + 5: "Old",
        5 * MINUTES_PER_DAY: "Old",
    }
    raw_df = make_raw_df(
        spark, [reading(minutes, facility_name=name) for minutes, name in names.items()]
    )
    assert sorted(
        collect_tuples(
            model.build_facility_history(raw_df),
            "valid_from",
            "valid_to",
            "facility_name",
        )
    ) == [
        (at(0), at(3 * MINUTES_PER_DAY), "Old"),
        (at(3 * MINUTES_PER_DAY), at(3 * MINUTES_PER_DAY + 5), "New"),
        (at(3 * MINUTES_PER_DAY + 5), None, "Old"),
    ]
