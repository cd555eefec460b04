"""Jobs over all readings minimise shuffle and write volume without changing their results."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    timestamp_seconds,
)

from gridflow import execution
from gridflow.operators import cleaning, deliveries, grouping, joins, profiles
from gridflow.operators.messages import EVENT_ORDER
from gridflow.operators.status import get_latest_rows
from gridflow.plans.cleaning import integrate
from gridflow.queries import publishing
from gridflow.queries.cleaning import clean_readings, readings_preview
from gridflow.queries.model import measurement_upsert
from gridflow.schemas import LOG, READING
from gridflow.sources import csv
from gridflow.sources.datasets import GZIP
from gridflow.sources.feed import Feed
from gridflow.sources.log import ReceivedLog
from gridflow.sources.tables import Table
from gridflow.streaming.subscriber import publish_and_ingest
from tests.support import (
    collect_multiset,
    list_data_files,
    to_iso_timestamp,
    make_log_df,
    log_row,
    with_row_counter,
    make_raw_df,
    reading,
    collect_tuples,
    values,
    write_parquet,
)

READINGS = [
    reading(minutes, unit_code=unit)
    for minutes in range(0, 100, 5)
    for unit in ("A1", "A2", "A3")
]
# Synthetic data: missing values, an unparseable timestamp, signed zeros, padding and an alternative timestamp format.
EDGE_CASE_READINGS = [
    *(reading(**{name: None}) for name in READING.names),
    *(reading(power_mw=power) for power in (float("nan"), float("inf"), 0.0, -0.0)),
    reading(timestamp="soon"),
    reading(unit_code=" A1", facility_name=""),
    reading(timestamp=to_iso_timestamp(0).replace("T", " ")),
]


@pytest.fixture
def session(spark, tmp_path):
    """Yield a session with automatic broadcast joins disabled, and scratch files and raw readings in tmp_path."""
    write_parquet(tmp_path / "raw_readings.parquet", READING, READINGS * 2)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    with pytest.MonkeyPatch.context() as patch:
        execution.checkpoint_to_scratch(session.range(1))
        patch.setattr(execution, "shared_folder", lambda _: str(tmp_path))
        yield session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_gzip_lines(folder, suffix: str) -> list[str]:
    files = list_data_files(folder, f"{suffix}.gz")
    return [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).decode().splitlines()
    ]


def test_round_trip_uses_compressed_feed(session, tmp_path):
    assert sorted(
        values(publishing.stream_feed_round_trip(session, tmp_path), "unit_code")
    ) == ["A1", "A2", "A3"]
    timestamps = [
        json.loads(line)["timestamp"] for line in read_gzip_lines(tmp_path, ".txt")
    ]
    assert sorted(timestamps) == [
        to_iso_timestamp(minutes) for minutes in range(0, 100, 5) for _ in range(3)
    ]


@pytest.mark.parametrize(
    "rows, messages",
    [((READINGS + EDGE_CASE_READINGS) * 2, len(READINGS) + 4), ([], 0)],
)
def test_round_trip_scans_input_twice_and_never_reads_log(
    spark, tmp_path, rows, messages
):
    raw_df, row_counter = with_row_counter(make_raw_df(spark, rows))
    log = ReceivedLog(spark, tmp_path / "log")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(log, "read", None)
        counts = publish_and_ingest(
            raw_df,
            Feed(spark, tmp_path / "feed"),
            log,
            Table(spark, tmp_path / "rejected"),
        )
    assert row_counter.value == 2 * len(rows)
    assert counts == (messages, messages, 0) and log.read().count() == messages


def test_sample_detects_skewed_keys_and_overestimates_row_count(uncoalesced):
    df = uncoalesced.range(2_000_000).select(
        "id", greatest(floor(col("id") / 100), lit(4000)).alias("unit")
    )
    sample_df, estimated_count = grouping.sample_and_estimate_count(df)
    assert 2_000_000 <= estimated_count < 2_400_000
    deduplicated_df = grouping.within_clusters(
        df, ["unit"], lambda subset_df: subset_df.distinct(), sample_df
    )
    partition_counts_df = (
        deduplicated_df.select("unit", spark_partition_id())
        .distinct()
        .groupBy("unit")
        .count()
    )
    assert values(partition_counts_df.where("count > 1"), "unit") == [4000]


def test_bounded_tasks_scales_partitions_with_row_count_and_restores_config(session):
    original_conf = session.conf.getAll
    with execution.bounded_tasks(session, 300 * execution.ROWS_PER_TASK):
        assert (
            session.range(10).groupBy(col("id") % 2).count().rdd.getNumPartitions()
            == 300
        )
    assert session.conf.getAll == original_conf


def test_cleaning_colocates_rows_by_unit_and_day_unless_skewed(
    uncoalesced, monkeypatch
):
    monkeypatch.setattr(grouping, "CROWD_ROWS", 50)
    skewed_rows = [
        reading(unit_code="busy", power_mw=float(i % 100)) for i in range(300)
    ]
    raw_df = make_raw_df(uncoalesced, READINGS * 2 + skewed_rows)
    clean_df = cleaning.clean(raw_df)
    assert collect_multiset(clean_df) == collect_multiset(
        cleaning.with_event_time(raw_df.distinct())
    )
    units = [
        unit
        for unit, _ in set(collect_tuples(clean_df, "unit_code", spark_partition_id()))
    ]
    assert units.count("A1") == 1 and units.count("busy") > 1


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_bloom_filter_join_matches_plain_join(session, monkeypatch, how):
    monkeypatch.setattr(joins, "_FILTER_WORDS", 8)
    left_df = session.range(2000).select(
        nullif(col("id") % 900, lit(7)).alias("key"), "id"
    )
    right_df = session.range(300).select(
        nullif(col("id") % 200 * 7, lit(14)).alias("key"), col("id").alias("mark")
    )
    assert collect_multiset(
        joins.broadcast_or_bloom_join(left_df, right_df, ["key"], how)
    ) == collect_multiset(left_df.join(right_df, "key", how))


def test_log_with_many_facilities_is_filtered_before_shuffle(session):
    log_df = session.range(1000).select(
        (col("id") % 10).alias("facility_code"), timestamp_seconds("id")
    )
    latest_df = get_latest_rows(log_df.toDF("facility_code", "event_time"))
    assert (
        re.search("Filter .*Subquery", get_physical_plan(latest_df))
        and latest_df.count() == 10
    )


def test_undelivered_readings_are_found_in_one_shuffle(session):
    readings_df = cleaning.with_event_time(
        make_raw_df(session, [*READINGS * 2, reading(500, power_mw=-0.0)])
    )
    log_df = make_log_df(
        session,
        [
            log_row(0),
            log_row(0),
            log_row(5, power_mw=None),
            log_row(500, power_mw=0.0),
            log_row(900),
        ],
    )
    undelivered_df = deliveries.find_undelivered(readings_df, log_df)
    assert get_physical_plan(undelivered_df).count("Exchange") == 1
    join_keys = ["facility_code", "unit_code", "event_time", "power_mw", "emissions_t"]
    assert collect_multiset(undelivered_df) == collect_multiset(
        readings_df.distinct().join(log_df, join_keys, "left_anti"),
        *readings_df.columns,
    )
    assert undelivered_df.count() == len(READINGS) - 1


def test_compressed_csv_is_published_as_compressed_feed_in_event_order(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    monkeypatch.setitem(GZIP, "maxRecordsPerFile", 7)
    published = collect_tuples(
        publishing.publish_feed(session, tmp_path), "seq", "payload"
    )
    assert len(published) == 2 * len(READINGS) and published == list(
        enumerate(read_gzip_lines(tmp_path, ".txt"))
    )
    assert len(list_data_files(tmp_path, ".csv.gz")) > 1 and not list_data_files(
        tmp_path, ".csv"
    )


@pytest.mark.parametrize("copies, shuffles", [(2, 1), (200, 2)])
def test_cleaning_shares_shuffle_with_sort_and_preaggregates_skewed_keys(
    uncoalesced, monkeypatch, copies, shuffles
):
    monkeypatch.setattr(grouping, "CROWD_ROWS", 50)
    raw_df = make_raw_df(
        uncoalesced,
        [
            *reversed(READINGS),
            reading(power_mw=-0.0),
            *[reading(power_mw=0.0)] * copies,
        ],
    )
    sort_columns = ["event_time", "unit_code", "power_mw"]
    clean_df = cleaning.clean(raw_df, sort_columns)
    assert get_physical_plan(clean_df).count("Exchange") == shuffles
    assert collect_tuples(clean_df) == collect_tuples(
        cleaning.with_event_time(raw_df.distinct()).orderBy(*sort_columns)
    )


def test_integrated_csv_is_compressed_and_sorted_by_time(
    session, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "ROWS_PER_TASK", 10)
    assert clean_readings(session, tmp_path).count() == len(READINGS)
    (folder,) = tmp_path.glob("*/integrated.csv")
    timestamps = [line.split(",")[5] for line in read_gzip_lines(folder, ".csv")]
    assert [ts for ts in timestamps if ts != "timestamp"] == [
        row["timestamp"] for row in READINGS
    ]


@pytest.mark.parametrize(
    "rows, passes",
    [
        ((READINGS + EDGE_CASE_READINGS) * 3, 2),
        (READINGS + EDGE_CASE_READINGS + [reading(50)] * 200, 3),
        ([], 0),
    ],
)
def test_integrate_takes_two_passes_or_three_when_skewed(
    uncoalesced, tmp_path, monkeypatch, rows, passes
):
    monkeypatch.setattr(grouping, "CROWD_ROWS", 50)
    raw_df, row_counter = with_row_counter(make_raw_df(uncoalesced, rows))
    records_df = cleaning.as_records(raw_df)
    quarantine = Table(uncoalesced, tmp_path / "rejected")
    integrate(records_df, str(tmp_path / "integrated"), quarantine)
    assert row_counter.value == passes * len(rows)

    file_dfs = (
        csv.read_cache(uncoalesced, str(file))
        for file in list_data_files(tmp_path / "integrated", ".csv")
    )
    written_rows = [
        row
        for file_df in file_dfs
        for row in collect_tuples(
            cleaning.with_event_time(cleaning.well_formed(file_df))
        )
    ]
    assert written_rows == collect_tuples(
        cleaning.with_event_time(raw_df.dropna().distinct()).orderBy(*EVENT_ORDER)
    )
    assert collect_multiset(quarantine.read()) == collect_multiset(
        cleaning.rejected_records(records_df)
    )


def test_sampled_range_partitioning_balances_skewed_timestamp(uncoalesced, monkeypatch):
    monkeypatch.setattr(grouping, "CROWD_ROWS", 50)
    raw_df = make_raw_df(
        uncoalesced,
        [reading(unit_code=f"U{i}") for i in range(400)] + [reading()] * 400,
    )
    clean_df = cleaning.clean(raw_df, EVENT_ORDER, sample=raw_df)
    partition_sizes = collect_multiset(clean_df, spark_partition_id())
    assert (
        len(partition_sizes) == 8
        and sum(partition_sizes.values()) == 401
        and max(partition_sizes.values()) < 60
    )


def test_biased_sample_does_not_change_results(uncoalesced):
    raw_df = make_raw_df(uncoalesced, (READINGS + EDGE_CASE_READINGS) * 2)
    sample_df = make_raw_df(
        uncoalesced, [reading(minutes) for minutes in (20, 21, 22, 50, 55)] * 40
    )
    assert collect_tuples(
        cleaning.clean(raw_df, EVENT_ORDER, sample_df)
    ) == collect_tuples(cleaning.clean(raw_df).orderBy(*EVENT_ORDER))


def test_upsert_too_large_to_broadcast_joins_only_candidate_rows(session, tmp_path):
    write_parquet(
        tmp_path / "received_log.parquet",
        LOG,
        [log_row(0), log_row(5, power_mw=99.0), log_row(3000)],
    )
    merged_df = measurement_upsert(session, tmp_path)
    assert re.search("Filter .*Subquery", get_physical_plan(merged_df))
    expected = {
        ("unchanged", 10.0): len(READINGS) - 1,
        ("updated", 99.0): 1,
        ("inserted", 10.0): 1,
    }
    assert collect_multiset(merged_df, "outcome", "power_mw") == expected


@pytest.mark.parametrize("crowd_rows", [50, grouping.CROWD_ROWS])
def test_upsert_does_not_call_count_on_readings_or_target_table(
    session, tmp_path, monkeypatch, crowd_rows
):
    counted_files = []
    original_count = type(session.range(0)).count

    def record_counted_files(df):
        counted_files.extend(Path(file).name for file in df.inputFiles())
        return original_count(df)

    log_rows = [
        log_row(5, power_mw=99.0),
        log_row(3000),
        log_row(None),
        log_row(unit_code=None),
        log_row(10, power_mw=None),
    ]
    write_parquet(tmp_path / "received_log.parquet", LOG, log_rows * 2)
    write_parquet(
        tmp_path / "raw_readings.parquet", READING, READINGS + EDGE_CASE_READINGS * 10
    )
    monkeypatch.setattr(grouping, "CROWD_ROWS", crowd_rows)
    monkeypatch.setattr(type(session.range(0)), "count", record_counted_files)
    expected = {
        ("unchanged", 10.0): len(READINGS) - 1,
        ("updated", 99.0): 1,
        ("inserted", 10.0): 1,
    }
    assert (
        collect_multiset(measurement_upsert(session, tmp_path), "outcome", "power_mw")
        == expected
    )
    assert counted_files == ["received_log.parquet"]


def test_upsert_into_empty_table_inserts_log_rows(session, tmp_path):
    write_parquet(tmp_path / "raw_readings.parquet", READING, [])
    write_parquet(
        tmp_path / "received_log.parquet", LOG, [log_row(0), log_row(0), log_row(5)]
    )
    assert values(measurement_upsert(session, tmp_path), "outcome") == [
        "inserted",
        "inserted",
    ]


def test_preview_deduplicates_with_bounded_partition_size(
    session, tmp_path, monkeypatch
):
    partition_counts = []
    original_head_and_tail = profiles.head_and_tail

    def record_partition_count(df, sort_columns, count):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_head_and_tail(df, sort_columns, count)

    monkeypatch.setattr(execution, "ROWS_PER_TASK", 6)
    monkeypatch.setattr(profiles, "head_and_tail", record_partition_count)
    assert sorted(values(readings_preview(session, tmp_path), "seq")) == [
        *range(5),
        *range(55, 60),
    ]
    assert partition_counts == [20]


def test_head_tail_and_count_are_computed_in_one_pass(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_row(value):
        row_counter.add(1)
        return (value,)

    df = spark.createDataFrame(
        spark.sparkContext.range(100, numSlices=4).map(count_row), "value long"
    )
    preview_rows = collect_tuples(profiles.head_and_tail(df, ["value"], 2))
    assert sorted(preview_rows) == [
        ("head", 0, 0),
        ("head", 1, 1),
        ("tail", 98, 98),
        ("tail", 99, 99),
    ]
    assert row_counter.value == 100


def test_cleaning_avoids_shuffling_redundant_timestamps_and_keeps_formats_distinct(
    spark, monkeypatch
):
    shuffled_timestamps = []

    def record_timestamps(df, keys, aggregate):
        shuffled_timestamps.extend(values(df.where("unit_code = 'A1'"), "timestamp"))
        return grouping.within_clusters(df, keys, aggregate)

    # Synthetic data: one instant in several formats, nearby instants and unparseable timestamps.
    time_suffixes = [
        "T00:01:00",
        " 00:01:00",
        "T00:01:00Z",
        "T00:01:00.0Z",
        "T10:01:00+10:00",
        "T00:01:01",
        "T00:01:00.5",
    ]
    time_suffixes += ["T00:00:60", "T24:00:00", "T00:01", ""]
    edge_cases = [
        reading(unit_code="B1", timestamp=f"2026-05-09{suffix}")
        for suffix in time_suffixes
    ]
    raw_df = make_raw_df(spark, (READINGS + edge_cases) * 2)
    monkeypatch.setattr(cleaning, "within_clusters", record_timestamps)
    clean_df = cleaning.clean(cleaning.parse_times(raw_df))
    assert (
        collect_multiset(clean_df)
        == collect_multiset(cleaning.with_event_time(raw_df.distinct()))
        and clean_df.count() == len(READINGS) + 7
    )
    assert len(set(shuffled_timestamps)) == 1
