"""End-to-end query tests on small synthetic datasets, with expected results calculated by hand."""

import pytest

from gridflow.queries import (
    cleaning,
    dashboard,
    deliveries,
    energy,
    files,
    learning,
    model,
    retrieval,
    status,
)
from gridflow.sources.datasets import SCHEMAS
from tests.support import (
    CSV_HEADER,
    NAN,
    at,
    catalogue_response,
    entry,
    to_iso_timestamp,
    log_row,
    metric_body,
    metric_response,
    period_response,
    reading,
    series,
    collect_tuples,
    write_parquet,
)

MINUTES_PER_WEEK = 7 * 1440


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted rows, nulls first."""

    def run_query(query, **tables) -> list[tuple]:
        for name, rows in tables.items():
            write_parquet(tmp_path / f"{name}.parquet", SCHEMAS[name], rows)
        result = collect_tuples(query(spark, str(tmp_path)))
        return sorted(
            result, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def landed(*file_specs: tuple[float, list[str]]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "landed_at": at(minutes),
            "content": "\r\n".join([CSV_HEADER, *lines]),
        }
        for file_id, (minutes, lines) in enumerate(file_specs)
    ]


def test_catalogue_coverage(run):
    responses = [
        catalogue_response(1, [entry("A"), entry("A "), entry("B"), entry(None)])
    ]
    rows = [
        reading(),
        reading(facility_code=" A", unit_code="A1 "),
        reading(unit_code=None, timestamp=None),
    ]
    rows += [reading(facility_code="a", unit_code=None), reading(facility_code=None)]
    assert run(
        retrieval.catalogue_coverage, catalogue_responses=responses, raw_readings=rows
    ) == [
        ("A", "covered", 3, 1),
        ("B", "no_readings", 0, 0),
        ("a", "unlisted", 1, 0),
    ]


def test_misplaced_facilities(run):
    responses = [
        catalogue_response(1, [entry("A", lat=0, lng=180), entry("B", lat=None)])
    ]
    # A thousandth of a degree along the equator is 111.195 metres.
    rows = [
        reading(lat=0.0, lon=lon) for lon in (179.996, -179.996, 179.995, 181.0, NAN)
    ]
    rows += [reading(facility_code=code) for code in ("B", "C")]
    assert run(
        retrieval.misplaced_facilities, catalogue_responses=responses, raw_readings=rows
    ) == [("A", "Alpha", 0.0, 179.995, 0.0, 180.0, pytest.approx(555.975, abs=0.001))]


def test_series_points(run):
    body = metric_body(
        series("A1", (-5, 1), (0, 2), ["soon", 3], (0, "n/a"), (MINUTES_PER_WEEK, 4)),
        series(None, (MINUTES_PER_WEEK - 5, 5)),
    )
    simple_body = metric_body(series("X", (0, 9)))
    responses = [
        metric_response(2, "A", "power", body),
        metric_response(1, "A", "power", simple_body),
    ]
    responses += [
        metric_response(4, "B", "power", simple_body),
        metric_response(3, "B", "power", simple_body, 404, fetched=1),
    ]
    assert run(retrieval.series_points, metric_responses=responses) == [
        ("A", "power", 0, 1, "A1", at(0), 2.0),
        ("A", "power", 0, 3, "A1", at(0), None),
        ("A", "power", 1, 0, None, at(MINUTES_PER_WEEK - 5), 5.0),
    ]


def test_apply_refetches(run):
    originals = [
        metric_response(
            9,
            "A",
            "power",
            metric_body(series("A1", (0, 1), (5, 1), (10, 1), (15, None))),
        )
    ]
    refetched = [
        period_response(
            5,
            20,
            1,
            "A",
            "power",
            metric_body(series("A1", (0, 7), (5, 3), (5, 2), (10, None), (20, 7))),
        ),
        period_response(
            0,
            20,
            2,
            "A",
            "power",
            metric_body(series("A1", (0, 8), (15, 4))),
            fetched=-1,
        ),
        period_response(
            10,
            15,
            3,
            "A",
            "emissions",
            metric_body(series("A1", (10, 0.5)), series(None, (10, 1))),
        ),
        period_response(
            0,
            20,
            4,
            "A",
            "power",
            metric_body(series("A1", (0, 9))),
            status=500,
            fetched=1,
        ),
    ]
    assert run(
        retrieval.apply_refetches,
        metric_responses=originals,
        period_responses=refetched,
    ) == [
        ("A", "A1", at(0), 1.0, None, "unchanged"),
        ("A", "A1", at(5), 2.0, None, "updated"),
        ("A", "A1", at(10), 1.0, 0.5, "updated"),
        ("A", "A1", at(15), 4.0, None, "inserted"),
    ]


def test_refetch_requests(run):
    gaps_by_unit = {"A1": (5, 10, 15, 80), "A2": (10, 150)}
    rows = [
        reading(minutes, unit_code=unit, power_mw=NAN if minutes in gaps else 1.0)
        for unit, gaps in gaps_by_unit.items()
        for minutes in range(0, 160, 5)
    ]
    assert run(energy.refetch_requests, raw_readings=rows) == [
        ("A", metric, *period)
        for metric in ("emissions", "power")
        for period in ((at(5), at(85), 4), (at(150), at(155), 1))
    ]


def test_csv_load_report(run):
    lines = [
        '"a,b",A,A1,1,1,soon,1,1',
        "",
        'a,A,"NA",1,1,soon,1,1',
        "a,A,A1,off,,soon,1,1",
        "too,few",
    ]
    assert run(
        files.csv_load_report,
        reading_files=landed((5, lines), (0, lines), (0, lines), (0, [])),
    ) == [
        (0, 4, 1, 1, 2, 1),
        (1, 4, 1, 1, 2, None),
        (2, 4, 1, 1, 2, 1),
        (3, 0, 0, 0, 0, None),
    ]


def test_csv_infer_types(run):
    lines = [
        f"NA,1,x,1e3,-.5,{to_iso_timestamp(0)},1,1",
        f",2,{to_iso_timestamp(0)},+2,null,2026-05-09 00:00:00, 1,1d",
        "words,only",
    ]
    assert run(files.csv_infer_types, reading_files=landed((0, lines))) == [
        ("emissions_t", 1, 1, 0, "double"),
        ("facility_code", 2, 2, 0, "double"),
        ("facility_name", 0, 0, 0, "string"),
        ("lat", 2, 1, 0, "string"),
        ("lon", 2, 1, 0, "string"),
        ("power_mw", 2, 2, 0, "double"),
        ("timestamp", 2, 0, 2, "timestamp"),
        ("unit_code", 2, 0, 1, "string"),
    ]


def test_cleaning_report(run):
    rows = [reading(), reading(lat=NAN), reading(timestamp="soon")] * 2
    rows += [
        reading(timestamp="2026-05-08T14:00:00Z"),
        reading(facility_code=" A"),
        reading(facility_code=None),
    ]
    assert run(cleaning.cleaning_report, raw_readings=rows) == [
        (None, 1, 1, 0, 0, 0),
        (" A", 1, 0, 0, 0, 1),
        ("A", 7, 2, 2, 1, 2),
    ]


def test_conflicting_readings(run):
    rows = [
        reading(),
        reading(),
        reading(facility_code="A ", timestamp="2026-05-08T14:00:00Z", emissions_t=3.0),
    ]
    rows += [
        reading(power_mw=NAN),
        reading(5),
        reading(5, facility_name="Other"),
        reading(5, emissions_t=None),
    ]
    assert run(cleaning.conflicting_readings, raw_readings=rows) == [
        ("A", "A1", at(0), 3, 2, 10.0, 10.0, 1.0, 3.0)
    ]


def test_dimension_key_conflicts(run):
    rows = [
        reading(),
        reading(facility_name=" Alpha"),
        reading(lat=-30.0),
        reading(facility_name="Beta", lat=None),
    ]
    rows += [reading(facility_code="a"), reading(facility_code=None)]
    assert run(model.dimension_key_conflicts, raw_readings=rows) == [
        ("facility", "A", 2),
        ("unit", "A1", 2),
    ]


def test_points_as_well_known_text(run):
    rows = [
        reading(lon=lon, lat=lat)
        for lon, lat in ((151.0, -33.5), (-0.00001, 0.0), (1e7, 1.25), (None, 2.0))
    ]
    assert [row[-1] for row in run(model.facility_dimension, raw_readings=rows)] == [
        "POINT(151.0 -33.5)",
        "POINT(-0.00001 0.0)",
        "POINT(10000000.0 1.25)",
    ]


def test_facility_code_variants(run):
    log = [
        log_row(facility_code=code)
        for code in ("ab", "ab", "AB", " ab\t", "c", "C", "D", None)
    ]
    assert run(deliveries.facility_code_variants, received_log=log) == [
        (" ab\t", "ab", 1),
        ("AB", "ab", 1),
        ("c", "C", 1),
    ]


def test_latest_times(run):
    log = [
        log_row(5, 5),
        log_row(0, 6),
        log_row(None, 10, facility_code="B"),
        log_row(10.5, 0, facility_code=None),
    ]
    assert run(status.latest_times, received_log=log) == [
        (None, at(10.5), -30.0),
        ("A", at(5), 300.0),
        ("B", None, None),
    ]


def test_latest_status_one_row(run):
    log = [
        log_row(5, 6),
        log_row(5, 7, unit_code=None),
        log_row(5, 7, unit_code="A2", power_mw=NAN),
    ]
    log += [
        log_row(5, 7, unit_code="A2"),
        log_row(0, 9),
        log_row(None, 0, facility_code="B"),
    ]
    assert run(status.latest_status_one_row, received_log=log) == [
        ("Alpha", "A", "A2", at(5), 10.0, 1.0, -33.5, 151.0, at(7), 4)
    ]


def test_facility_current_output(run):
    log = [
        log_row(5, 6, power_mw=99.0),
        log_row(5, 7, power_mw=2.0),
        log_row(5, 7, power_mw=3.0, unit_code="A1 "),
    ]
    log += [
        log_row(10, 11, emissions_t=NAN),
        log_row(0, 20, unit_code="A2", power_mw=-1.0),
        log_row(15, unit_code=None),
    ]
    assert run(status.facility_current_output, received_log=log) == [
        ("A", 2, 2.0, 2.0, at(0), at(5))
    ]


def test_map_grid_cells(run):
    log = [
        log_row(),
        log_row(),
        log_row(unit_code="A2", latitude=-34.0, longitude=151.5, power_mw=NAN),
    ]
    log += [
        log_row(facility_code="B", latitude=90.0, longitude=-180.0, emissions_t=None)
    ]
    log += [
        log_row(facility_code="C", latitude=90.5),
        log_row(facility_code="D", longitude=None),
    ]
    assert run(dashboard.map_grid_cells, received_log=log) == [
        (-34, 151, 2, 1, -33.75, 151.25, 10.0, 2.0),
        (90, -180, 1, 1, 90.0, -180.0, 10.0, None),
    ]


def test_network_interval_totals(run):
    rows = [
        reading(0),
        reading(0, power_mw=12.0, emissions_t=0.5),
        reading(4.5, power_mw=-2.0),
    ]
    rows += [reading(0, facility_code="B"), reading(5), reading(10, emissions_t=None)]
    assert run(energy.network_interval_totals, raw_readings=rows) == [
        (at(0), 3, 2, 20.0, 2.5),
        (at(5), 1, 1, 10.0, 1.0),
    ]


def test_power_spikes(run):
    # The first spike falls on a block boundary. Exact doublings and jumps from zero or across a gap are not spikes.
    power_by_minute = {
        115: 1,
        120: 4.5,
        125: 2,
        130: 4,
        135: 1,
        140: 9,
        145: 0,
        155: 1,
        160: 9,
        170: 1,
    }
    rows = [
        reading(minutes, power_mw=float(power))
        for minutes, power in power_by_minute.items()
    ]
    assert run(energy.power_spikes, raw_readings=rows) == [
        ("A", "A1", at(120), 4.5, 1.0, 2.0)
    ]


def test_unit_emission_factors(run):
    points_by_unit = {
        "A1": [(-12, 0), (0, 2), (12, 1)],
        "FLAT": [(12, 0.5), (24, 0.5)],
        "STEADY": [(12, 1), (12, 2)],
    }
    rows = [
        reading(
            5 * step,
            unit_code=unit,
            power_mw=float(power),
            emissions_t=float(emissions),
        )
        for unit, points in points_by_unit.items()
        for step, (power, emissions) in enumerate(points)
    ]
    assert run(
        learning.unit_emission_factors,
        raw_readings=[*rows, *rows, reading(0, power_mw=-99.0)],
    ) == [
        ("A", "A1", 3, pytest.approx(0.5), pytest.approx(1.0), pytest.approx(0.25)),
        ("A", "FLAT", 2, 0.0, 0.5, None),
    ]
