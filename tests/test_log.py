from datetime import timedelta

import pytest

from gridflow.operators.messages import decode
from gridflow.operators.status import get_latest_rows
from gridflow.plans.log import ingest, merge_status, reset_and_replay
from gridflow.schemas import LOG, STATUS_COLUMNS
from gridflow.sources.locations import Location
from gridflow.sources.log import ReceivedLog
from gridflow.sources.tables import Table
from gridflow.streaming.followers import LatestStatus
from tests.odd_tables import RECEIVED_LOG
from tests.support import (
    Interrupted,
    at,
    collect_multiset,
    list_data_files,
    make_delivery_df,
    make_log_df,
    log_row,
    with_row_counter,
    payload,
    collect_tuples,
    values,
)


@pytest.fixture
def log(spark, tmp_path):
    return ReceivedLog(spark, tmp_path / "log")


def test_ensure_creates_log_with_schema_and_preserves_existing_rows(spark, log):
    assert log.ensure().read().schema == LOG
    log.append(make_log_df(spark, [log_row()]))
    assert log.ensure().read().count() == 1


def test_views_include_later_appends_exactly_once_across_compaction(spark, log):
    log.ensure().define_view("defined_first")
    log.define_status_view("status")
    assert spark.table("status").count() == 0

    other_writer = ReceivedLog(spark.newSession(), log.location.path)
    other_writer.append(make_log_df(other_writer.spark, [log_row(0), log_row(5)]))
    other_writer.compact()
    log.define_view("defined_later")
    other_writer.append(make_log_df(other_writer.spark, [log_row(5, unit_code="A2")]))

    assert (
        spark.table("defined_first").count()
        == spark.table("defined_later").count()
        == 3
    )
    assert sorted(collect_tuples(spark.table("status"), "unit_code", "event_time")) == [
        ("A1", at(5)),
        ("A2", at(5)),
    ]


def test_view_includes_appends_when_version_reaches_two_digits(spark, log):
    df = make_log_df(spark, [log_row()])
    for version in range(2, 13):
        log.append(df)
        if version in (8, 9):
            log.compact()
            log.define_view(f"after_{version}")
    assert (
        spark.table("after_8").count()
        == spark.table("after_9").count()
        == log.read().count()
        == 11
    )


def test_view_defined_during_compaction_has_no_duplicates(spark, log, monkeypatch):
    log.append(make_log_df(spark, [log_row(0)]))
    write_files = log._write_files

    def write_with_concurrent_append(*args):
        other_writer = ReceivedLog(spark, log.location.path)
        other_writer.append(make_log_df(spark, [log_row(5)]))
        other_writer.define_view("defined_meanwhile")
        write_files(*args)

    monkeypatch.setattr(log, "_write_files", write_with_concurrent_append)
    log.compact()
    assert sorted(values(spark.table("defined_meanwhile"), "event_time")) == [
        at(0),
        at(5),
    ]


def test_status_view_matches_get_latest_rows(spark, log):
    log.append(make_log_df(spark, RECEIVED_LOG))
    log.define_status_view("status")
    assert collect_multiset(spark.table("status"), *STATUS_COLUMNS) == collect_multiset(
        get_latest_rows(log.read()), *STATUS_COLUMNS
    )


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, log, monkeypatch
):
    log.append(make_log_df(spark, RECEIVED_LOG).repartition(4))
    expected_rows = collect_multiset(log.read().drop("geometry"))
    initial_file_count = len(log.read().inputFiles())
    write_files = log._write_files

    def write_then_interrupt(*args):
        write_files(*args)
        raise Interrupted

    with monkeypatch.context() as patch, pytest.raises(Interrupted):
        patch.setattr(log, "_write_files", write_then_interrupt)
        log.compact()
    assert collect_multiset(log.read().drop("geometry")) == expected_rows

    log.compact()
    assert collect_multiset(log.read().drop("geometry")) == expected_rows
    assert (
        len(log.read().inputFiles())
        == len(log.days_of(log.read()))
        < initial_file_count
    )


def test_reset_clears_rows_and_progress(spark, log, tmp_path):
    log.append(make_log_df(spark, [log_row(0)]))
    initial_progress_path = log.progress_path()
    quarantine = Table(spark, tmp_path / "rejected")
    for _ in range(2):
        reset_and_replay(
            make_delivery_df(spark, [payload(5), payload(5), b""]), log, quarantine
        )
        assert values(log.read(), "event_time") == [at(5), at(5)]
        assert quarantine.read().count() == 1
    assert log.progress_path() != initial_progress_path


def test_stream_consumer_reads_each_row_since_reset_exactly_once(spark, log, tmp_path):
    status = LatestStatus(spark, tmp_path / "status")
    log.append(make_log_df(spark, [log_row(99)]))
    log.reset()
    for _ in range(2):
        log.append(make_log_df(spark, [log_row(5)]))
        log.compact()
        status.start(log.read_stream("status")).awaitTermination()
    assert values(status.read(), "event_time") == [at(5), at(5)]


def test_merge_status_upserts_keeps_ties_and_skips_stale_rows_and_retries(
    spark, tmp_path
):
    status = Table(spark, tmp_path / "status")
    merge_status(
        make_log_df(spark, [log_row(5, facility_code=code) for code in "ABCD"]),
        status,
        "start",
    )
    batch = [
        log_row(minutes, facility_code=code)
        for minutes, code in ((10, "A"), (5, "B"), (0, "C"), (0, "E"))
    ]

    assert merge_status(make_log_df(spark, batch), status, "batch")
    assert not merge_status(make_log_df(spark, batch), status, "batch")
    expected = [
        ("A", at(10)),
        ("B", at(5)),
        ("B", at(5)),
        ("C", at(5)),
        ("D", at(5)),
        ("E", at(0)),
    ]
    assert (
        sorted(collect_tuples(status.read(), "facility_code", "event_time")) == expected
    )


def test_retry_is_idempotent_after_fifty_later_merges(spark, tmp_path):
    status = Table(spark, tmp_path)
    first_df = make_log_df(spark, [log_row(5)])
    stale_df = make_log_df(spark, [log_row(0)])
    merge_status(first_df, status, "b0")
    for batch_id in range(1, 51):
        merge_status(stale_df, status, f"b{batch_id}")
    status.expire(grace=timedelta())
    assert status.superseded_paths() == []
    assert not merge_status(first_df, Table(spark, tmp_path), "b0")
    assert values(status.read(), "event_time") == [at(5)]


def test_ingest_avoids_directory_listing_and_empty_quarantine_commits(
    spark, log, tmp_path, monkeypatch
):
    decoded_df = decode(make_delivery_df(spark, [payload()]))
    quarantine = Table(spark, tmp_path / "rejected")
    ingest(decoded_df, log, quarantine, "feed.0")
    with monkeypatch.context() as patch:
        patch.delattr(Location, "names")
        reopened_log = ReceivedLog(spark, log.location.path)
        assert [
            ingest(decoded_df, reopened_log, quarantine, label)
            for label in ("feed.0", "feed.1")
        ] == [False, True]
    assert (log.read().count(), quarantine.version()) == (2, 1)


@pytest.mark.parametrize(
    "good, broken, passes", [(3, 0, 1), (3, 2, 2), (0, 2, 2), (0, 0, 0)]
)
def test_ingest_rescans_batch_only_when_it_has_rejected_deliveries(
    spark, log, tmp_path, good, broken, passes
):
    # The malformed payloads are synthetic, truncated JSON.
    deliveries_df, row_counter = with_row_counter(
        make_delivery_df(spark, [payload()] * good + [b"{"] * broken)
    )
    quarantine = Table(spark, tmp_path / "rejected")
    reported_counts = []
    assert ingest(
        decode(deliveries_df), log, quarantine, "feed.0", reported_counts.append
    )
    assert row_counter.value == passes * (good + broken)
    assert (reported_counts, log.read().count(), quarantine.read().count()) == (
        [good],
        good,
        broken,
    )


def test_views_are_empty_after_reset(spark, log):
    log.append(make_log_df(spark, [log_row(5)]))
    log.define_view("all_rows")
    log.define_status_view("status")
    log.reset()
    assert spark.table("all_rows").count() == spark.table("status").count() == 0
    log.append(make_log_df(spark, [log_row(0)]))
    assert values(spark.table("status"), "event_time") == [at(0)]


def test_expire_removes_files_without_data_loss_for_views_or_stream_consumers(
    spark, log, tmp_path
):
    def consume_and_count(name: str) -> int:
        status = LatestStatus(spark, tmp_path / name)
        status.start(log.read_stream(name)).awaitTermination()
        return status.read().count()

    for _ in range(3):
        log.append(make_log_df(spark, [log_row()]))
    log.define_view("all_rows")
    assert consume_and_count("early") == 3
    initial_file_count = len(list_data_files(tmp_path / "log", ".parquet"))

    log.compact()
    log.expire(grace=timedelta())
    assert len(list_data_files(tmp_path / "log", ".parquet")) == initial_file_count - 2
    assert spark.read.parquet(log.location.path).count() == 3

    log.append(make_log_df(spark, [log_row()]))
    assert (
        spark.table("all_rows").count()
        == consume_and_count("early")
        == consume_and_count("late")
        == 4
    )
