import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, raise_error, unix_micros, when

from gridflow.schemas import READING_KEY
from gridflow.sources.locations import Location
from gridflow.sources.model import BY_EVENT_DATE
from gridflow.sources.tables import DailyTable, Table
from tests.support import (
    at,
    collect_multiset,
    list_data_files,
    make_log_df,
    log_row,
    make_measurement_df,
    reading,
    collect_tuples,
    values,
)

MINUTES_PER_DAY = 1440


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "a table, with odd name")


@pytest.fixture
def daily(spark, tmp_path):
    return DailyTable(spark, tmp_path / "daily", BY_EVENT_DATE)


def ids(table) -> list[int]:
    return sorted(values(table.read(), "id"))


def list_rewritten_partitions(folder, mode: str = "rewrite") -> list[str]:
    return sorted(
        path.name.removeprefix("event_date=")
        for path in folder.glob(f"daily/*-{mode}/event_date=*")
    )


def test_replace_and_append(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().where("id = 1"))
    table.append(spark.range(5, 6))
    assert ids(table) == [1, 5]
    assert snapshot_df.count() == 2


def test_append_is_idempotent_per_label(spark, table):
    assert table.append(spark.range(1), "first")
    assert table.append(spark.range(1), "second")
    assert not Table(spark, table.location.path).append(spark.range(1), "first")
    assert ids(table) == [0, 0]


def test_label_cannot_cause_path_traversal(spark, table, tmp_path):
    assert table.append(spark.range(1), "../elsewhere") and not table.append(
        spark.range(1), "../elsewhere"
    )
    assert len(list(tmp_path.iterdir())) == 1


def test_append_skips_batches_up_to_highest_committed_id_per_stream(spark, table):
    labels = "one.0", "one.1", "two.0", "one.0", "one.10", "one.2"
    assert [table.append(spark.range(1), label) for label in labels] == [
        True,
        True,
        True,
        False,
        True,
        False,
    ]


def test_dangling_or_empty_commit_pointer_is_ignored(spark, table):
    table.append(spark.range(1), "first")
    for invalid_pointer in ("0000000007-append", ""):
        (table.location / "_last").write_text(invalid_pointer, overwrite=True)
        assert table.version() == 1 and not table.append(spark.range(1), "first")
    assert table.append(spark.range(1), "second") and table.version() == 2


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(spark.range(2))
    failing_df = spark.range(8).select(
        when(col("id") < 7, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df, "rebuild")
    assert ids(table) == [0, 1]
    assert table.replace(spark.range(3), "rebuild")


def test_expire_removes_only_own_superseded_commits_after_grace_period(spark, table):
    Table(spark, table.location.path).replace(spark.range(1))
    for _ in range(3):
        table.replace(spark.range(1))
    previous_run_path, *current_run_paths = table.superseded_paths()
    table.expire()
    assert (
        table.superseded_paths() == [previous_run_path, *current_run_paths]
        and len(current_run_paths) == 2
    )
    table.expire(grace=timedelta())
    assert table.superseded_paths() == [previous_run_path] and ids(table) == [0]
    with pytest.raises(PermissionError):
        Location(spark, table.location.path).discard()


def test_append_rejects_schema_mismatch_and_null_partition_key(spark, table, daily):
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1).toDF("other"))
    with pytest.raises(Exception, match="belongs to no day"):
        daily.append(make_log_df(spark, [log_row(None)]))


def test_compaction_preserves_last_batch_label(spark, table):
    for label in "abc":
        table.append(spark.range(2), label)
    table.compact()
    for path in table.superseded_paths():
        shutil.rmtree(path)
    assert not table.append(spark.range(2), "c")
    assert ids(table) == [0, 0, 0, 1, 1, 1] and len(table.read().inputFiles()) == 1


def test_upsert_rewrites_only_affected_partitions(spark, daily, tmp_path):
    daily.replace(
        make_log_df(spark, [log_row(0), log_row(5), log_row(MINUTES_PER_DAY)])
    )
    daily.upsert(
        make_log_df(spark, [log_row(5, power_mw=1.0), log_row(10, power_mw=2.0)]),
        READING_KEY,
    )
    rows = sorted(collect_tuples(daily.read(), "event_time", "power_mw"))
    assert rows == [
        (at(0), 10.0),
        (at(5), 1.0),
        (at(10), 2.0),
        (at(MINUTES_PER_DAY), 10.0),
    ]
    assert list_rewritten_partitions(tmp_path) == ["2026-05-08"]
    assert len(daily.read([date(2026, 5, 9)]).inputFiles()) == 1


def test_upsert_handles_extreme_partition_dates(spark, daily):
    timestamps = ["0001-01-01T00:00:00+10:00", "9999-12-31T23:59:59-03:00"]
    df = make_measurement_df(spark, [reading(timestamp=ts) for ts in timestamps])
    daily.replace(df)
    daily.upsert(df.withColumn("power_mw", lit(1.0)), READING_KEY)
    epoch_micros = unix_micros("event_time")
    assert collect_multiset(daily.read(), epoch_micros, "power_mw") == collect_multiset(
        df, epoch_micros, lit(1.0)
    )


def test_compaction_preserves_rows_and_skips_compacted_partitions(
    spark, daily, tmp_path
):
    for minutes in (0, 0, 5):
        daily.append(make_log_df(spark, [log_row(minutes)]))
    daily.compact()
    assert list_rewritten_partitions(tmp_path, "tidy") == ["2026-05-08"]
    daily.append(make_log_df(spark, [log_row(MINUTES_PER_DAY)]))
    original_rows = collect_multiset(daily.read().drop("geometry"))

    for _ in range(2):
        daily.compact()
        assert list_rewritten_partitions(tmp_path, "tidy") == [
            "2026-05-08",
            "2026-05-09",
        ]

    for path in daily.superseded_paths():
        shutil.rmtree(path)
    assert collect_multiset(daily.read().drop("geometry")) == original_rows
    assert len(daily.read().inputFiles()) == 2
    assert len(list_data_files(tmp_path, ".parquet")) == 2


def test_compaction_preserves_concurrent_append(spark, daily, monkeypatch):
    daily.append(make_log_df(spark, [log_row(0)]))
    original_write_files = daily._write_files

    def write_with_concurrent_append(*args):
        DailyTable(spark, daily.location.path, BY_EVENT_DATE).append(
            make_log_df(spark, [log_row(5)])
        )
        original_write_files(*args)

    monkeypatch.setattr(daily, "_write_files", write_with_concurrent_append)
    daily.compact()
    assert sorted(values(daily.read(), "event_time")) == [at(0), at(5)]
