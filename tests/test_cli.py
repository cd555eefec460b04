import json

import pyarrow.parquet as pq
import pytest

from gridflow.cli import parse_arguments
from gridflow.plans.dashboard import Dashboard
from gridflow.sources import broker, service
from gridflow.sources.model import Model
from gridflow.sources.tables import Table
from gridflow.streaming.followers import ReportingSessions
from tests.support import (
    CSV_HEADER,
    entry,
    make_file_backed_topic,
    to_iso_timestamp,
    read_lines,
    metric_body,
    series,
    values,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` arguments to paths under ``tmp_path``."""

    def run_command(*argv: str) -> None:
        args = parse_arguments(
            [str(tmp_path / arg[1:]) if arg.startswith("@") else arg for arg in argv]
        )
        args.run(spark, args)

    return run_command


def test_raw_csv_to_dashboard_end_to_end(spark, run, tmp_path):
    lines = [
        f"Alpha,A,A1,{power},0.5,{to_iso_timestamp(minutes)},-33.5,151"
        for minutes, power in ((5, 2), (0, 1), (10, "NA"))
    ]
    (tmp_path / "raw.csv").write_text("\n".join([CSV_HEADER, *lines]))

    run("clean", "@raw.csv", "@integrated", "@rejected")
    run("build", "@integrated", "@model", "--dialect", "cache")
    run("subscribe", "@feed", "@model", "--once")
    run("publish", "@integrated", "@feed", "@unpublished")
    run("serve", "@feed", "@model", "@dashboard", "--once")
    run("compact", "@model")
    run("follow", "@model", "sessions", "@sessions", "--once")
    run(
        "sql",
        "@model",
        "SELECT power_mw FROM latest_facility_status",
        "--output",
        "@answer",
    )
    run("markers", "@dashboard", "--metric", "emissions", "--output", "@markers")

    assert values(
        Dashboard(spark, tmp_path / "dashboard").current().markers(), "tooltip"
    ) == ["Alpha | 2.000 MW"]
    assert values(
        ReportingSessions(spark, tmp_path / "sessions").read(), "deliveries"
    ) == [2]
    assert pq.read_table(tmp_path / "answer").to_pylist() == [{"power_mw": 2.0}]
    assert pq.read_table(tmp_path / "markers")["label"].to_pylist() == ["0.500 t"]


def test_service_fetch_to_incremental_model_update_end_to_end(
    spark, run, tmp_path, monkeypatch
):
    catalogue_json = json.dumps({"data": [entry("A")]})
    metric_json = metric_body(series("A1", (0, 1)))

    def patch_transport(status: int) -> None:
        def transport(request, _token):
            return (
                (status, metric_json) if "metric" in request else (200, catalogue_json)
            )

        monkeypatch.setattr(service, "http_transport", lambda _url: transport)

    # Dummy token for testing.
    (tmp_path / "token").write_text("not-a-real-token")
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "new.csv").write_text(
        f"{CSV_HEADER}\nBeta,B,B1,2,1,{to_iso_timestamp(5)},-30,150"
    )

    patch_transport(500)
    run(
        "fetch",
        "https://metrics.example",
        "@token",
        "@responses",
        "--start",
        to_iso_timestamp(0),
        "--end",
        to_iso_timestamp(60),
    )
    patch_transport(200)
    run("retry", "https://metrics.example", "@token", "@responses")
    run("batch", "@responses", "@caches", "@model")
    run("update-model", "@landing", "@model", "--once")

    assert sorted(
        values(Model(spark, str(tmp_path / "model")).measurements.read(), "unit_code")
    ) == ["A1", "B1"]


def test_sent_messages_are_replayed_after_log_reset(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        broker, "mqtt_topic", lambda *_: make_file_backed_topic(tmp_path / "topic")
    )
    (tmp_path / "raw.csv").write_text(
        f"{CSV_HEADER}\nAlpha,A,A1,2,1,{to_iso_timestamp(5)},-30,150"
    )
    log = Model(spark, str(tmp_path / "model")).log

    run("send", "@raw.csv", "broker.example", "readings", "@work")
    for _ in range(2):
        run("subscribe", "@topic", "@model", "--once")
        assert log.read().count() == 1
        run("reset-log", "@model")
        assert log.read().count() == 0


def test_named_query_prints_results(run, sample_dir, capsys):
    run("query", "dashboard.map_viewport", sample_dir)
    assert "centre_lat" in capsys.readouterr().out


def test_landed_files_are_loaded_and_sent(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr(
        broker, "mqtt_topic", lambda *_: make_file_backed_topic(tmp_path / "topic")
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "new.csv").write_text(
        f"{CSV_HEADER}\nBeta,B,B1,2,1,{to_iso_timestamp(5)},-30,150"
    )

    run("load", "@landing", "@loaded")
    run("send-files", "@landing", "broker.example", "readings", "@work", "--once")
    assert values(
        Table(spark, tmp_path / "loaded" / "readings").read(), "unit_code"
    ) == ["B1"]
    assert [
        json.loads(line)["unit_code"] for line in read_lines(tmp_path / "topic")
    ] == ["B1"]
