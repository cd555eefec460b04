import io
import json
import urllib.error
import urllib.request

import pytest

from gridflow.market import Selection
from gridflow.operators import catalogue, pairing, responses
from gridflow.operators.cleaning import well_formed
from gridflow.plans import retrieval
from gridflow.queries.retrieval import TWO_WEEKS
from gridflow.schemas import CATALOGUE_RESPONSE, METRIC_RESPONSE
from gridflow.sources import csv, service
from gridflow.sources.tables import Table
from tests.support import (
    at,
    catalogue_response,
    entry,
    make_df,
    to_iso_timestamp,
    metric_body,
    metric_response,
    series,
    collect_tuples,
)

# Dummy token for tests; not a real credential.
TOKEN = "not-a-real-token"


@pytest.fixture
def catalogues(spark):
    # The malformed response bodies are synthetic.
    bodies = [[entry("A"), entry("B")], "<html>", "{}"]
    return make_df(
        spark,
        CATALOGUE_RESPONSE,
        [
            catalogue_response(response_id, body)
            for response_id, body in enumerate(bodies)
        ],
    )


@pytest.fixture
def metrics(spark):
    power = metric_body(series("A1", (0, 10), (5, 20), (10, 30)), series("A2", (0, 70)))
    emissions = metric_body(series("A1", (5, 2), (10, 3)), series("A2", (0, 7)))
    rows = [
        metric_response(1, "A", "power", power),
        metric_response(2, "A", "emissions", emissions),
        metric_response(3, "B", "power", power),
        metric_response(4, "B", "emissions", emissions),
        metric_response(5, "B", "emissions", emissions, status=404),
    ]
    return make_df(spark, METRIC_RESPONSE, rows)


def test_retrieve_pairs_by_position_and_quarantines_invalid_responses(
    spark, catalogues, metrics, tmp_path
):
    raw_csv = str(tmp_path / "raw.csv")
    assert retrieval.retrieve(catalogues, metrics, raw_csv, str(tmp_path))
    assert not retrieval.retrieve(catalogues, metrics.limit(0), raw_csv, str(tmp_path))

    rows = collect_tuples(
        well_formed(csv.read_cache(spark, raw_csv)),
        "unit_code",
        "timestamp",
        "power_mw",
        "emissions_t",
    )
    assert rows == [
        ("A1", to_iso_timestamp(0), 10.0, 2.0),
        ("A1", to_iso_timestamp(5), 20.0, 3.0),
    ]
    rejected_catalogues_df = Table(spark, tmp_path / "rejected_catalogues").read()
    assert sorted(collect_tuples(rejected_catalogues_df, "body", "reason")) == [
        ("<html>", "bad_body"),
        ("{}", "no_data"),
    ]
    (rejected,) = Table(spark, tmp_path / "rejected_responses").read().collect()
    assert (rejected.response_id, rejected.reason) == (
        5,
        "error_status",
    ) and "A2" in rejected.body


def test_pair_by_time_recovers_rows_dropped_by_positional_pairing(catalogues, metrics):
    series_df = responses.get_latest_series(metrics)
    assert collect_tuples(pairing.audit_positional_pairing(series_df)) == [
        ("A", 3, 2, 2, True, 1)
    ]
    paired_df = pairing.pair_by_time(
        series_df, catalogue.get_current_facilities(catalogues)
    )
    assert sorted(
        collect_tuples(paired_df, "unit_code", "event_time", "power_mw", "emissions_t")
    ) == [
        ("A1", at(5), 20.0, 2.0),
        ("A1", at(10), 30.0, 3.0),
        ("A2", at(0), 70.0, 7.0),
    ]


def test_retrieve_by_time_from_saved_response_files(spark, tmp_path):
    bodies_by_partition = {
        "catalogues/network_id=NEM/status_id=operating": json.dumps(
            {"data": [entry("007")]}, indent=2
        ),
        "metrics/facility_code=007/metric=power": metric_body(
            series("A1", (0, 10)), series("A2", (0, 60), (5, 70))
        ),
        "metrics/facility_code=007/metric=emissions": metric_body(series("A2", (5, 7))),
    }
    for partition_dir, body in bodies_by_partition.items():
        (tmp_path / partition_dir).mkdir(parents=True)
        (tmp_path / partition_dir / "body.json").write_text(body)

    response_dfs = (
        service.read_saved_responses(spark, str(tmp_path / kind))
        for kind in ("catalogues", "metrics")
    )
    retrieval.retrieve(
        *response_dfs, str(tmp_path / "raw.csv"), str(tmp_path), by_time=True
    )
    rows = collect_tuples(well_formed(csv.read_cache(spark, str(tmp_path / "raw.csv"))))
    assert rows == [
        ("Alpha", "007", "A2", 70.0, 7.0, to_iso_timestamp(5), -33.5, 151.0)
    ]


def test_fetch_stores_all_responses_without_token_and_retries_only_failures(
    spark, tmp_path
):
    catalogue_body = json.dumps({"data": [entry("A"), entry("A"), entry("B")]})
    body = metric_body(series("A1", (0, 1)))
    call_count = spark.sparkContext.accumulator(0)
    expected_token = TOKEN

    def fake_transport(request, token):
        call_count.add(1)
        if token != expected_token or request["network_id"] != "ISLE":
            return 401, None
        if "metric" not in request:
            return 200, catalogue_body
        return (200, body) if request["facility_code"] == "A" else (500, "busy")

    catalogues = Table(spark, tmp_path / "catalogues")
    metrics = Table(spark, tmp_path / "metrics")
    retrieval.fetch(
        fake_transport,
        TOKEN,
        catalogues,
        metrics,
        Selection(network_id="ISLE"),
        connections=2,
    )

    assert call_count.value == 5
    assert sorted(
        collect_tuples(metrics.read(), "facility_code", "metric", "status_code")
    ) == [
        ("A", "emissions", 200),
        ("A", "power", 200),
        ("B", "emissions", 500),
        ("B", "power", 500),
    ]
    assert responses.get_latest_series(metrics.read()).count() == 2
    assert TOKEN not in repr(metrics.read().collect() + catalogues.read().collect())
    assert not any(
        TOKEN.encode() in file.read_bytes()
        for file in tmp_path.rglob("*")
        if file.is_file()
    )

    retrieval.retry_unanswered_requests(
        lambda *_: (200, body), TOKEN, catalogues, metrics, Selection(network_id="ISLE")
    )
    assert (
        metrics.read().count(),
        responses.get_latest_series(metrics.read()).count(),
    ) == (6, 4)


def test_http_transport_returns_errors_instead_of_raising(monkeypatch):
    sent_requests = []

    def failing_urlopen(http_request, timeout):
        sent_requests.append(http_request)
        if len(sent_requests) == 1:
            raise urllib.error.HTTPError(
                http_request.full_url,
                404,
                "Not Found",
                {},
                io.BytesIO(b"no such facility"),
            )
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    transport = service.http_transport("https://metrics.example/v1/")
    request = {
        "network_id": "NEM",
        "metric": "power",
        "request_interval": "5m",
        "facility_code": "A&B",
    }

    assert transport({**request, "date_start": "s", "date_end": "e"}, TOKEN) == (
        404,
        "no such facility",
    )
    assert transport({"network_id": "NEM", "status_id": "operating"}, TOKEN) == (
        None,
        None,
    )
    assert [
        http_request.full_url.removeprefix("https://metrics.example/v1")
        for http_request in sent_requests
    ] == [
        "/data/facilities/NEM?metrics=power&interval=5m&facility_code=A%26B&date_start=s&date_end=e",
        "/facilities/?network_id=NEM&status_id=operating",
    ]
    assert sent_requests[0].get_header("Authorization") == f"Bearer {TOKEN}"


def test_selection_rejects_naive_or_reversed_time_range():
    with pytest.raises(ValueError):
        Selection(start=at(0).replace(tzinfo=None))
    with pytest.raises(ValueError):
        Selection(start=at(5), end=at(0))


def test_fetched_weeks_can_be_retrieved_independently(spark, tmp_path):
    catalogue_body = json.dumps({"data": [entry("A")]})
    bodies = {
        week.local_bounds[0]: metric_body(series("A1", (0, i)))
        for i, week in enumerate(TWO_WEEKS)
    }

    def fake_transport(request, _token):
        return 200, (
            bodies[request["date_start"]] if "metric" in request else catalogue_body
        )

    catalogues = Table(spark, tmp_path / "catalogues")
    metrics = Table(spark, tmp_path / "metrics")
    for week in TWO_WEEKS:
        retrieval.fetch(fake_transport, TOKEN, catalogues, metrics, week, connections=1)
    for i, week in enumerate(TWO_WEEKS):
        output_dir = tmp_path / week.period_name
        retrieval.retrieve(
            catalogues.read(),
            metrics.read(),
            f"{output_dir}/raw.csv",
            str(output_dir),
            week,
        )
        assert collect_tuples(
            csv.read_cache(spark, f"{output_dir}/raw.csv"), "power_mw"
        ) == [(i,)]
