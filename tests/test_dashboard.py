import pytest

from gridflow.operators import dashboard, model
from gridflow.operators.status import get_latest_status
from gridflow.plans.dashboard import Dashboard
from tests.support import (
    Interrupted,
    collect_multiset,
    make_log_df,
    log_row,
    make_raw_df,
    reading,
    count_parquet_rows,
    collect_tuples,
    values,
)


@pytest.fixture
def facilities(spark):
    return model.facilities(
        make_raw_df(
            spark, [reading(facility_code=f"F{index:03d}") for index in range(353)]
        )
    )


def status_of(spark, *rows):
    return get_latest_status(make_log_df(spark, rows))


def test_placeholders_are_shown_and_flagged_only_when_status_is_empty(
    spark, facilities, tmp_path
):
    dashboard_store = Dashboard(spark, tmp_path)
    placeholder_snapshot = dashboard_store.refresh(
        status_of(spark, log_row(None)), facilities
    )
    assert collect_tuples(
        placeholder_snapshot.summary(), "rows_shown", "zoom", "shows_placeholders"
    ) == [(300, 5, True)]
    assert max(values(placeholder_snapshot.shown(), "facility_code")) == "F299"
    assert values(placeholder_snapshot.preview(), "position") == list(range(30))
    assert set(values(placeholder_snapshot.markers(), "label")) == {
        "Waiting for stream"
    }

    dashboard_store.refresh(status_of(spark, log_row()), facilities)
    live_snapshot = Dashboard(spark, tmp_path).current()
    assert collect_tuples(
        live_snapshot.summary(), "rows_shown", "shows_placeholders"
    ) == [(1, False)]
    assert values(live_snapshot.markers(), "tooltip") == ["Alpha | 10.000 MW"]


def test_snapshot_refresh_is_atomic(spark, facilities, tmp_path, monkeypatch):
    dashboard_store = Dashboard(spark, tmp_path)
    dashboard_store.refresh(status_of(spark, log_row(emissions_t=0.0625)), facilities)

    def interrupt(*_):
        raise Interrupted

    monkeypatch.setattr(dashboard, "preview", interrupt)
    with pytest.raises(Interrupted):
        dashboard_store.refresh(status_of(spark, log_row(emissions_t=2.0)), facilities)
    assert values(dashboard_store.current().markers("emissions"), "label") == [
        "0.062 t"
    ]


def test_snapshot_serves_both_metrics_and_rejects_unknown_metric(
    spark, facilities, tmp_path
):
    snapshot = Dashboard(spark, tmp_path).refresh(
        status_of(spark, log_row()), facilities
    )
    assert collect_tuples(snapshot.markers(), "metric", "metric_value", "label") == [
        ("Power", 10.0, "10.000 MW")
    ]
    assert collect_tuples(
        snapshot.markers("emissions"), "metric", "metric_value", "label"
    ) == [("Emissions", 1.0, "1.000 t")]
    with pytest.raises(ValueError):
        snapshot.markers("price")


def test_updates_are_incremental_until_next_full_refresh(
    spark, facilities, tmp_path, monkeypatch
):
    monkeypatch.setattr("gridflow.plans.dashboard.UPDATES_PER_REFRESH", 2)
    dashboard_store = Dashboard(spark, tmp_path)
    log = [log_row(5, facility_code=str(index)) for index in range(500)]
    dashboard_store.refresh(status_of(spark, *log), facilities)
    rows_written = []
    for batch in (
        [log_row(10, facility_code="0")],
        [log_row(0, facility_code="1"), log_row(5, facility_code="2")],
        [],
    ):
        count_before = count_parquet_rows(tmp_path)
        log = log + batch
        snapshot = dashboard_store.update(make_log_df(spark, batch), facilities)
        status_df = status_of(spark, *log)
        rows_written.append(count_parquet_rows(tmp_path) - count_before)
        assert collect_multiset(snapshot.shown()) == collect_multiset(status_df)
        assert collect_multiset(snapshot.markers("emissions")) == collect_multiset(
            dashboard.markers(status_df, "emissions")
        )
        assert collect_tuples(snapshot.preview()) == collect_tuples(
            dashboard.preview(status_df)
        )
        assert values(snapshot.summary(), "rows_shown") == [status_df.count()]
    # Each status row is written with its two markers; every update also writes 30 preview rows and one summary row.
    assert rows_written == [3 + 31, 2 * 3 + 31, 501 * 3 + 31]


def test_viewport_averages_each_coordinate_independently(spark):
    assert collect_tuples(dashboard.compute_viewport(status_of(spark))) == [
        (-25.0, 134.0, 4, 0)
    ]
    status_df = status_of(
        spark,
        log_row(latitude=-30.0, longitude=150.0),
        log_row(latitude=-20.0, longitude=None),
    )
    assert collect_tuples(dashboard.compute_viewport(status_df)) == [
        (-25.0, 150.0, 5, 2)
    ]
    assert dashboard.markers(status_df, "power").count() == 1
    assert collect_tuples(
        dashboard.compute_viewport(status_of(spark, log_row(latitude=None)))
    ) == [(None, 151.0, 5, 1)]


def test_html_is_escaped_in_popup_but_not_in_tooltip(spark):
    status_df = status_of(
        spark, log_row(facility_name="A & <B> 5%s", unit_code=None, power_mw=1234.5)
    )
    assert collect_tuples(
        dashboard.markers(status_df, "power"), "tooltip", "popup_html"
    ) == [
        (
            "A & <B> 5%s | 1234.500 MW",
            "<b>A &amp; &lt;B&gt; 5%s</b><br>Facility code: A<br>Unit code: <br>"
            "Latest time: 2026-05-09T00:00:00+10:00<br>Power: 1234.500 MW",
        )
    ]
