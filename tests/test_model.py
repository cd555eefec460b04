import pytest

from gridflow.operators import cleaning
from gridflow.operators import model as derive
from gridflow.plans import model as jobs
from gridflow.plans.cleaning import integrate, preview
from gridflow.queries.cleaning import clean_readings, cleaning_report
from gridflow.queries.publishing import stream_feed_round_trip
from gridflow.schemas import CATALOGUE_RESPONSE, METRIC_RESPONSE, READING
from gridflow.sources import csv
from gridflow.sources.model import Model
from gridflow.sources.tables import Table
from tests.support import (
    Interrupted,
    at,
    collect_multiset,
    catalogue_response,
    list_data_files,
    entry,
    make_df,
    to_iso_timestamp,
    make_log_df,
    log_row,
    make_measurement_df,
    metric_body,
    metric_response,
    make_raw_df,
    reading,
    series,
    collect_tuples,
    values,
    write_parquet,
)


@pytest.fixture
def model(spark, tmp_path):
    return Model(spark, str(tmp_path / "model"))


def test_integrated_csv_is_cleaned_and_sorted_by_time(uncoalesced, tmp_path):
    rows = [reading(minutes) for minutes in range(200, -5, -5)] * 2 + [
        reading(timestamp="soon"),
        reading(lat=None),
    ]
    records_df = cleaning.as_records(make_raw_df(uncoalesced, rows))
    quarantine = Table(uncoalesced, tmp_path / "rejected")
    assert integrate(records_df, str(tmp_path / "integrated"), quarantine)
    assert not integrate(records_df.limit(0), str(tmp_path / "integrated"), quarantine)

    files = list_data_files(tmp_path / "integrated", ".csv")
    timestamps = [
        line.split(",")[5]
        for file in files
        for line in file.read_text().splitlines()[1:]
    ]
    assert len(files) > 1 and timestamps == [
        to_iso_timestamp(minutes) for minutes in range(0, 205, 5)
    ]
    assert collect_tuples(quarantine.read(), "timestamp", "reason") == [
        ("soon", "bad_time")
    ]


def test_preview_reports_row_count_and_column_types(spark):
    result = preview(
        cleaning.clean(make_raw_df(spark, [reading(5 * step) for step in range(7)] * 2))
    )
    assert (
        result.row_count,
        result.column_types["event_time"],
        result.column_types["lat"],
    ) == (7, "timestamp", "double")
    assert sorted(values(result.rows.where("side = 'tail'"), "seq")) == [2, 3, 4, 5, 6]


def test_missing_csv_fails_before_any_write(model, tmp_path):
    with pytest.raises(FileNotFoundError):
        jobs.build(str(tmp_path / "absent.csv"), model)
    assert list(tmp_path.iterdir()) == []


def test_rebuild_overwrites_tables_and_resets_log_unless_keep_log(
    spark, model, tmp_path
):
    path = str(tmp_path / "raw.csv")
    rows = [
        reading(),
        reading(facility_code=" A", power_mw=None),
        reading(facility_name="Renamed", timestamp="soon"),
    ]
    csv.write_cache(make_raw_df(spark, rows), path)
    model.log.append(make_log_df(spark, [log_row()]))

    assert values(jobs.build(path, model, keep_log=True), "row_count") == [
        3,
        2,
        1,
        2,
        1,
        1,
    ]
    assert values(jobs.build(path, model), "row_count") == [3, 2, 1, 2, 0, 0]
    assert values(model.rejected_readings.read(), "reason") == ["bad_time"]
    assert collect_tuples(
        spark.sql("SELECT DISTINCT geometry.x, geometry.y FROM facilities")
    ) == [(151.0, -33.5)]


def test_batch_pipeline_resumes_from_completed_caches(
    spark, model, tmp_path, monkeypatch
):
    body = metric_body(series(" A1 ", (0, 1), (0, 1), (5, None), ["soon", 1]))
    catalogues_df = make_df(
        spark, CATALOGUE_RESPONSE, [catalogue_response(1, [entry("A")])]
    )
    metrics_df = make_df(
        spark,
        METRIC_RESPONSE,
        [
            metric_response(1, "A", "power", body),
            metric_response(2, "A", "emissions", body),
        ],
    )
    write_csv = csv.write_csv

    def fail_on_second_cache_write(df, output_dir):
        write_csv(df, output_dir)
        if (tmp_path / "raw.csv").exists():
            raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(csv, "write_csv", fail_on_second_cache_write)
        jobs.build_from_responses(catalogues_df, metrics_df, str(tmp_path), model)
    assert not (tmp_path / "integrated.csv").exists()

    counts = dict(
        collect_tuples(
            jobs.build_from_responses(
                catalogues_df.limit(0), metrics_df.limit(0), str(tmp_path), model
            )
        )
    )
    assert (
        counts["facilities"],
        counts["facility_units"],
        counts["power_emissions_measurements"],
    ) == (1, 1, 1)
    assert collect_tuples(model.measurements.read()) == [(at(0), "A", "A1", 1.0, 1.0)]


def test_upsert_is_idempotent(spark, model):
    table = model.measurements
    table.replace(
        derive.readings(
            make_measurement_df(spark, [reading(0), reading(5), reading(10)])
        )
    )
    log_df = make_log_df(
        spark,
        [
            log_row(0),
            log_row(5, 6, power_mw=99.0),
            log_row(5, 7, power_mw=1.0),
            log_row(3000),
        ],
    )

    merged_df = jobs.upsert_logged_readings(log_df, table)
    assert sorted(collect_tuples(merged_df, "event_time", "power_mw", "outcome")) == [
        (at(0), 10.0, "unchanged"),
        (at(5), 1.0, "updated"),
        (at(10), 10.0, "unchanged"),
        (at(3000), 10.0, "inserted"),
    ]
    rerun_df = jobs.upsert_logged_readings(log_df, table)
    assert collect_multiset(rerun_df.drop("outcome")) == collect_multiset(
        merged_df.drop("outcome")
    )
    assert set(values(rerun_df, "outcome")) == {"unchanged"}


def test_boundary_timestamps_round_trip_through_csv_and_feed(spark, tmp_path):
    timestamps = [
        "0001-01-01T00:00:00+18:00",
        to_iso_timestamp(0),
        "9999-12-31T23:59:59Z",
    ]
    rows = [
        reading(timestamp=timestamp, power_mw=float(i))
        for i, timestamp in enumerate(timestamps)
    ]
    write_parquet(tmp_path / "raw_readings.parquet", READING, rows)
    assert (
        values(cleaning_report(spark, tmp_path), "kept_rows")
        == [clean_readings(spark, tmp_path).count()]
        == [3]
    )
    assert values(stream_feed_round_trip(spark, tmp_path), "power_mw") == [2.0]
