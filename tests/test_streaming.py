"""Streaming results match the batch operators regardless of arrival order, batch boundaries and restarts."""

import json
import os
import random
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from gridflow.operators import catalogue, cleaning, energy, messages
from gridflow.operators import model as derive
from gridflow.operators.status import get_latest_status
from gridflow.plans.dashboard import Dashboard
from gridflow.plans.model import replace_tables
from gridflow.schemas import CATALOGUE_RESPONSE, DELIVERY, LOG, STATUS_COLUMNS
from gridflow.sources import csv, tables
from gridflow.sources.feed import Feed
from gridflow.sources.model import Model
from gridflow.sources.tables import Table
from gridflow.streaming import followers, monitors, subscriber
from gridflow.streaming.model import start_model_updates
from gridflow.streaming.publisher import start_publisher, start_sender
from gridflow.streaming.runner import start_foreach_batch, stop_gracefully
from tests.odd_tables import (
    CATALOGUE_RESPONSES,
    MIDNIGHT_OFFSET_MINUTES,
    RAW_READINGS,
    READING_FILES,
    RECEIVED_LOG,
    TOPIC_MESSAGES,
)
from tests.support import (
    CSV_HEADER,
    NAN,
    Interrupted,
    at,
    collect_multiset,
    delivery_rows,
    make_file_backed_topic,
    make_df,
    to_iso_timestamp,
    read_lines,
    make_log_df,
    log_row,
    payload,
    make_raw_df,
    reading,
    count_parquet_rows,
    collect_tuples,
    values,
    write_parquet,
)


class StreamRestartHarness:
    """Writes input to a folder in batches and simulates a stream crash between them."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.folder = root / "arrivals"
        self.folder.mkdir()

    def stream(self, schema):
        return self.spark.readStream.schema(schema).parquet(str(self.folder))

    def add(self, schema, rows) -> None:
        write_parquet(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet", schema, rows
        )

    def play(self, schema, batches, start_query) -> None:
        for batch in batches:
            self.add(schema, batch)
            self.run(lambda: start_query(self.stream(schema)))

    def play_files(self, start_query) -> None:
        """Stream the CSV files in two batches, backdating the second batch's modification times by years."""
        for batch, mtime in zip(shuffle_and_split(READING_FILES), (time.time(), 1e9)):
            for file in batch:
                path = self.folder / f"{file['file_id']}.csv"
                path.write_bytes(file["content"].encode())
                os.utime(path, (mtime, mtime))
            self.run(
                lambda: start_query(
                    csv.read_landed_stream(self.spark, str(self.folder))
                )
            )

    def run(self, start_query) -> None:
        """Run the query to completion, as if the previous run crashed between its last write and checkpoint commit."""
        for commits_dir in self.root.rglob("_progress/**/commits"):
            batch_ids = [int(file.name) for file in commits_dir.glob("[0-9]*")]
            for file in commits_dir.glob(f"*{max(batch_ids)}*") if batch_ids else ():
                file.unlink()
        start_query().awaitTermination()


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamRestartHarness(spark, tmp_path)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table")


@pytest.fixture
def model(spark, tmp_path):
    return Model(spark, str(tmp_path / "model"))


def shuffle_and_split(rows: list) -> list[list]:
    shuffled = random.Random(7).sample(rows, len(rows))
    return [shuffled[::2], shuffled[1::2]]


def test_batches_run_with_adaptive_execution(arrivals, table):
    settings = []

    def record_aqe_setting(batch_df, _label):
        settings.append(batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"))

    arrivals.play(
        LOG,
        [[log_row()]],
        lambda log_df: start_foreach_batch(
            log_df, record_aqe_setting, table.progress_path(), every=None
        ),
    )
    assert settings == ["true"]


def test_latest_status(spark, arrivals, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    status = followers.LatestStatus(spark, tmp_path / "status")
    batches = [*shuffle_and_split(RECEIVED_LOG), [log_row(10)]]
    arrivals.play(LOG, batches, status.start)
    assert collect_multiset(status.read()) == collect_multiset(
        get_latest_status(make_log_df(spark, sum(batches, [])))
    )


@pytest.mark.parametrize(
    "kind",
    [followers.LatestStatus, followers.HourlyTotals, followers.ReportingSessions],
)
def test_single_row_batch_writes_at_most_two_rows(spark, arrivals, tmp_path, kind):
    follower = kind(spark, tmp_path / "state")
    arrivals.play(
        LOG, [[log_row(facility_code=str(i)) for i in range(500)]], follower.start
    )
    initial_count = count_parquet_rows(tmp_path / "state")
    arrivals.play(LOG, [[log_row(5, facility_code="7")]], follower.start)
    assert 0 < count_parquet_rows(tmp_path / "state") - initial_count <= 2
    assert follower.read().count() == 500


def test_deduplication_drops_arbitrarily_late_duplicates(spark, arrivals, table):
    first_batch = [log_row(9000, power_mw=NAN), log_row(None, power_mw=0.0)]
    late_batch = [
        log_row(9000, 99999, power_mw=-NAN),
        log_row(None, power_mw=-0.0),
        log_row(0, 99999),
    ]
    arrivals.play(
        LOG,
        [first_batch, late_batch],
        lambda log_df: followers.start_deduplication(log_df, table),
    )
    assert collect_multiset(table.read()) == collect_multiset(
        make_log_df(spark, [*first_batch, log_row(0)]), *STATUS_COLUMNS
    )


def test_correction_in_later_batch_replaces_original_reading(
    spark, arrivals, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    totals = followers.HourlyTotals(spark, tmp_path / "hourly")
    batches = [
        *shuffle_and_split(RECEIVED_LOG),
        [log_row(0, 9999, power_mw=-1.0), log_row(5, -1, power_mw=500.0)],
    ]
    arrivals.play(LOG, batches, totals.start)

    expected_df = energy.hourly_totals(
        derive.get_latest_logged_readings(make_log_df(spark, sum(batches, [])))
    )
    for actual, expected in zip(
        sorted(collect_tuples(totals.read())),
        sorted(collect_tuples(expected_df)),
        strict=True,
    ):
        assert actual[:3] == expected[:3] and actual[3:] == pytest.approx(expected[3:])


def test_late_row_merges_sessions_across_midnight(
    spark, arrivals, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 2)
    sessions = followers.ReportingSessions(spark, tmp_path / "sessions")
    arrivals.play(
        LOG,
        [
            [
                log_row(MIDNIGHT_OFFSET_MINUTES + minutes)
                for minutes in (-15, 5, 5, 15.001)
            ]
        ],
        sessions.start,
    )
    assert sessions.read().count() == 3
    arrivals.play(
        LOG, [[log_row(MIDNIGHT_OFFSET_MINUTES - 5), log_row(None)]], sessions.start
    )
    assert sorted(collect_tuples(sessions.read())) == [
        ("A", at(MIDNIGHT_OFFSET_MINUTES - 15), at(MIDNIGHT_OFFSET_MINUTES + 5), 4),
        (
            "A",
            at(MIDNIGHT_OFFSET_MINUTES + 15.001),
            at(MIDNIGHT_OFFSET_MINUTES + 15.001),
            1,
        ),
    ]


def test_catalogue_alerts(spark, arrivals, table):
    facilities_df = catalogue.get_current_facilities(
        make_df(spark, CATALOGUE_RESPONSE, CATALOGUE_RESPONSES)
    )
    arrivals.play(
        LOG,
        shuffle_and_split(RECEIVED_LOG),
        lambda log_df: followers.start_catalogue_alerts(log_df, facilities_df, table),
    )
    assert collect_multiset(table.read()) == collect_multiset(
        catalogue.catalogue_alerts(make_log_df(spark, RECEIVED_LOG), facilities_df)
    )


def test_subscriber_logs_or_quarantines_each_delivery_exactly_once(
    spark, arrivals, model
):
    model.log.append(make_log_df(spark, [log_row()]))
    arrivals.play(
        DELIVERY,
        shuffle_and_split(TOPIC_MESSAGES),
        lambda deliveries_df: subscriber.start_subscriber(
            deliveries_df, model.log, model.rejected_messages, every=None
        ),
    )
    decoded_df = messages.decode(make_df(spark, DELIVERY, TOPIC_MESSAGES))
    expected_df = messages.accepted(decoded_df).unionByName(
        make_log_df(spark, [log_row()])
    )
    columns = ("received_at", *STATUS_COLUMNS, "geometry.*")
    assert collect_multiset(model.log.read(), *columns) == collect_multiset(
        expected_df, *columns
    )
    assert collect_multiset(model.rejected_messages.read()) == collect_multiset(
        messages.rejected(decoded_df)
    )


def test_running_subscriber_removes_compacted_appends_when_configured(
    arrivals, model, monkeypatch
):
    monkeypatch.setattr(tables, "FOLD_EVERY", 1)
    stream_df = arrivals.stream(DELIVERY)
    concurrent_model = Model(model.spark, model.path)
    query = subscriber.start_subscriber(
        stream_df, model.log, model.rejected_messages, timedelta(), timedelta()
    )
    try:
        for minutes in (0, 5, 10):
            concurrent_model.compact()
            write_parquet(
                arrivals.root / "next", DELIVERY, delivery_rows([payload(minutes)])
            )
            (arrivals.root / "next").rename(arrivals.folder / str(minutes))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted(values(model.log.read(), "event_time")) == [at(0), at(5), at(10)]
    assert len(list(Path(model.log.location.path).glob("*-append"))) == 1


def test_ingest_counts_are_reported_per_batch_and_stored_per_hour(arrivals, table):
    reports = []
    batches = [
        delivery_rows([payload(), b"", payload()]),
        delivery_rows([b"", payload()], first_id=5),
    ]
    arrivals.play(
        DELIVERY,
        batches,
        lambda deliveries_df: monitors.start_ingest_counts(
            deliveries_df, table, reports.append
        ),
    )
    assert (reports[0], reports[-1]) == ((3, 2, 1), (2, 1, 1))
    assert sorted(collect_tuples(table.read())) == [(at(0), 4, 2, 2), (at(60), 1, 1, 0)]


def test_debug_sink_writes_every_delivery(spark, arrivals, tmp_path):
    path = str(tmp_path / "tap")
    # The invalid bytes are synthetic test data.
    batches = [
        delivery_rows([b"\xff", b""]),
        delivery_rows(["é\n".encode()], first_id=2),
    ]
    arrivals.play(
        DELIVERY,
        batches,
        lambda deliveries_df: monitors.start_debug_sink(deliveries_df, path),
    )
    assert sorted(collect_tuples(spark.read.parquet(path))) == [
        (0, 1, None),
        (1, 0, ""),
        (2, 3, "é\n"),
    ]


def test_serving_starts_with_placeholders_and_recovers_from_crash_before_refresh(
    spark, arrivals, model, tmp_path
):
    class FailingDashboard(Dashboard):
        def refresh(self, status_df, facilities_df):
            if not status_df.isEmpty():
                raise Interrupted
            return super().refresh(status_df, facilities_df)

    def serve(dashboard):
        facilities_df = derive.facilities(make_raw_df(spark, [reading()]))
        stream_df = arrivals.stream(DELIVERY)
        query = subscriber.start_serving(
            stream_df,
            model.log,
            model.rejected_messages,
            facilities_df,
            dashboard,
            every=None,
        )
        query.awaitTermination()

    live_dashboard = Dashboard(spark, tmp_path / "dashboard")
    arrivals.add(DELIVERY, delivery_rows([payload(5), payload(5, facility_code="B")]))
    with pytest.raises(StreamingQueryException):
        serve(FailingDashboard(spark, live_dashboard.path))
    assert values(live_dashboard.current().summary(), "shows_placeholders") == [True]

    arrivals.add(
        DELIVERY, delivery_rows([payload(5), payload(0, facility_code="B")], first_id=2)
    )
    serve(live_dashboard)
    displayed_rows = collect_tuples(
        live_dashboard.current().numbered(), "position", "facility_code", "event_time"
    )
    assert sorted(displayed_rows) == [(0, "A", at(5)), (1, "A", at(5)), (2, "B", at(5))]
    assert values(live_dashboard.current().summary(), "shows_placeholders") == [False]


def test_incremental_model_updates_match_full_rebuild(spark, arrivals, model):
    raw_df = make_raw_df(spark, [reading()])
    replace_tables(raw_df, model)
    arrivals.play_files(lambda records_df: start_model_updates(records_df, model))

    landed_df = csv.read_landed(spark, str(arrivals.folder))
    combined_df = raw_df.unionByName(cleaning.well_formed(landed_df))
    assert collect_multiset(
        model.facilities.read().drop("geometry")
    ) == collect_multiset(derive.facilities(combined_df).drop("geometry"))
    assert collect_multiset(model.units.read()) == collect_multiset(
        derive.units(combined_df)
    )
    assert collect_multiset(model.measurements.read()) == collect_multiset(
        derive.measurements(combined_df)
    )
    assert collect_multiset(
        model.rejected_readings.read(), "reason"
    ) == collect_multiset(cleaning.rejected_records(landed_df), "reason")


def test_publisher_processes_each_file_exactly_once(spark, arrivals, table, tmp_path):
    feed = Feed(spark, tmp_path / "feed")
    arrivals.play_files(
        lambda records_df: start_publisher(records_df, feed, table, every=None)
    )
    expected_df = messages.encode(
        messages.filter_publishable(
            cleaning.well_formed(csv.read_landed(spark, str(arrivals.folder)))
        )
    )
    assert collect_multiset(feed.read()) == collect_multiset(expected_df, "payload")
    assert feed.message_count() == expected_df.count()
    for commit_dir in (tmp_path / "feed").glob("commit=*"):
        timestamps = [json.loads(line)["timestamp"] for line in read_lines(commit_dir)]
        assert timestamps == sorted(timestamps)
    assert set(values(table.read(), "reason")) == {"malformed_line", "bad_time"}


def test_sender_attempts_each_message_once_and_stores_receipt(
    spark, arrivals, table, tmp_path
):
    topic = make_file_backed_topic(tmp_path / "topic")
    receipts = Table(spark, tmp_path / "receipts")
    reports = []
    arrivals.play_files(
        lambda records_df: start_sender(
            records_df, topic, receipts, table, None, reports.append
        )
    )
    expected_df = messages.encode(
        messages.filter_publishable(
            cleaning.well_formed(csv.read_landed(spark, str(arrivals.folder)))
        )
    )
    assert sorted(read_lines(tmp_path / "topic")) == sorted(
        values(expected_df, "payload")
    )
    assert collect_multiset(receipts.read(), "outcome", "error") == {
        ("sent", None): expected_df.count()
    }
    assert [sum(counts) for counts in zip(*reports)] == [expected_df.count(), 0, 0]
    assert set(values(table.read(), "reason")) == {"malformed_line", "bad_time"}


def test_sender_does_not_resend_after_failing_to_commit_receipts(
    spark, arrivals, table, tmp_path
):
    class FailingTable(Table):
        def _write_files(self, *args):
            super()._write_files(*args)
            raise Interrupted

    def send(receipts: Table) -> None:
        records_df = csv.read_landed_stream(spark, str(arrivals.folder))
        start_sender(
            records_df,
            make_file_backed_topic(tmp_path / "topic"),
            receipts,
            table,
            every=None,
        ).awaitTermination()

    (arrivals.folder / "landed.csv").write_text(
        f"{CSV_HEADER}\nAlpha,A,A1,1e999,1,{to_iso_timestamp(0)},-30,150"
    )
    with pytest.raises(StreamingQueryException):
        send(FailingTable(spark, tmp_path / "receipts"))
    send(receipts := Table(spark, tmp_path / "receipts"))
    (line,) = read_lines(tmp_path / "topic")
    assert '"power_mw":1e999,' in line and values(receipts.read(), "outcome") == [
        "sent"
    ]


def test_continuous_publisher_stops_gracefully(spark, arrivals, table, tmp_path):
    feed = Feed(spark, tmp_path / "feed")
    (arrivals.folder / "landed.csv").write_text(READING_FILES[0]["content"])
    query = start_publisher(
        csv.read_landed_stream(spark, str(arrivals.folder)),
        feed,
        table,
        every=timedelta(seconds=60),
    )
    while query.isActive and not (
        query.status["isTriggerActive"] or query.lastProgress
    ):
        time.sleep(0.01)
    stop_gracefully(query)
    assert not query.isActive and query.exception() is None
    assert feed.message_count() == 1


def test_publish_and_ingest_can_be_rerun(spark, model, tmp_path):
    raw_df = make_raw_df(spark, RAW_READINGS)
    feed = Feed(spark, tmp_path / "feed")
    clean_count = cleaning.clean(raw_df).count()
    model.log.append(make_log_df(spark, [log_row()]))
    for _ in range(2):
        assert subscriber.publish_and_ingest(
            raw_df, feed, model.log, model.rejected_messages
        ) == (clean_count, clean_count, 0)


def test_messages_are_counted_once_after_crash_between_log_and_quarantine_writes(
    spark, model, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise Interrupted

    raw_df = make_raw_df(spark, RAW_READINGS)
    feed = Feed(spark, tmp_path / "feed")
    clean_count = cleaning.clean(raw_df).count()
    # Seed the feed with a synthetic truncated message.
    feed.append(spark.createDataFrame([("{",)], "payload string"))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Interrupted"):
        patch.setattr(model.rejected_messages, "append_any", raise_interrupted)
        subscriber.publish_and_ingest(raw_df, feed, model.log, model.rejected_messages)
    assert subscriber.publish_and_ingest(
        raw_df, feed, model.log, model.rejected_messages
    ) == (clean_count, clean_count, 1)
    assert model.log.read().count() == clean_count
