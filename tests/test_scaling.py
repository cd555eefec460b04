"""Check the physical plan properties that operators need to scale to large and skewed data."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha1, timestamp_seconds, when

from gridflow import execution
from gridflow.operators import messages
from gridflow.operators.joins import join_aggregate, filter_by_batch_keys
from gridflow.operators.status import get_latest_rows
from gridflow.queries import (
    cleaning,
    dashboard,
    deliveries,
    energy,
    files,
    learning,
    model,
    publishing,
    retrieval,
    status,
)
from gridflow.sources.datasets import load
from gridflow.sources.feed import Feed

REPORTS = [
    cleaning.approx_measure_quartiles,
    cleaning.approx_reporting_units,
    cleaning.cleaning_report,
    cleaning.conflicting_readings,
    dashboard.map_grid_cells,
    dashboard.map_markers,
    dashboard.status_preview,
    deliveries.delivery_reconciliation,
    deliveries.late_arrivals,
    energy.facility_daily_energy,
    energy.fill_short_gaps,
    energy.reading_gaps,
    energy.refetch_requests,
    energy.top_emitters_daily,
    energy.unit_completeness,
    energy.unit_rolling_power,
    files.csv_infer_types,
    files.csv_load_report,
    learning.unit_emission_factors,
    model.facility_history,
    retrieval.catalogue_coverage,
    retrieval.pair_all_units_by_time,
    retrieval.pairing_audit,
    retrieval.series_points,
    status.latest_status_one_row,
    status.latest_times,
    status.status_history_daily,
]


@pytest.fixture
def large(spark):
    """Return a session that simulates large data by disabling auto-broadcast joins and lowering the skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8kb"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8kb")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", REPORTS, ids=lambda query: query.__name__)
def test_plan_has_no_python_udfs_cartesian_products_or_forced_broadcasts(
    large, sample_dir, query
):
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|Broadcast",
        get_physical_plan(query(large, sample_dir)),
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(large, sample_dir):
    plan = get_physical_plan(retrieval.catalogue_coverage(large, sample_dir))
    assert "EqualTo(network_id,NEM)" in plan
    assert "ReadSchema: struct<facility_code:string,unit_code:string>" in plan


def test_text_is_parsed_once(large, sample_dir):
    assert (
        get_physical_plan(energy.load_unit_readings(large, sample_dir)).count(
            "as timestamp)"
        )
        == 1
    )
    assert (
        get_physical_plan(files.csv_load_report(large, sample_dir)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_positional_pairing_shuffles_responses_once(large, sample_dir):
    assert (
        get_physical_plan(retrieval.pairing_audit(large, sample_dir)).count("Exchange")
        == 1
    )


def test_top_n_reports_apply_limit_before_shuffle(large, sample_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(energy.top_emitters_daily(large, sample_dir)),
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        dashboard.status_preview(large, sample_dir)
    )


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows share the same facility code and event time."""
    code = when(col("id") % 3 == 0, -1).otherwise(col("id"))
    return spark.range(0, 30_000, 1, 8).select(
        code.alias("facility_code"),
        timestamp_seconds(code).alias("event_time"),
        sha1(F.hex("id")).alias("filler"),
    )


def test_latest_rows_uses_skew_join_for_hot_key_ties(large):
    latest_df = get_latest_rows(make_skewed_df(large))
    assert latest_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(latest_df)


@pytest.mark.parametrize(
    "limit, shuffled", [(execution.BROADCAST_BYTES, False), (1000, True)]
)
def test_log_is_shuffled_only_when_max_timestamps_exceed_broadcast_limit(
    large, monkeypatch, limit, shuffled
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(execution, "BROADCAST_BYTES", limit)
    latest_df = get_latest_rows(make_skewed_df(large))
    assert latest_df.toArrow().num_rows == 30_000
    assert (
        "Exchange hashpartitioning" in get_physical_plan(latest_df),
        "Broadcast" in get_physical_plan(latest_df),
    ) == (shuffled, not shuffled)


def test_skew_join_applies_when_side_is_too_large_to_broadcast(large):
    df = make_skewed_df(large)
    joined_df = df.join(
        execution.broadcast_if_small(df.groupBy("facility_code").count()),
        "facility_code",
    )
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_join_aggregate_uses_skew_join_for_hot_key(large):
    df = make_skewed_df(large)
    joined_df = join_aggregate(
        df, df.groupBy("facility_code").count(), ["facility_code"]
    )
    assert joined_df.toArrow().num_rows == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_small_batch_lookup_does_not_shuffle_stored_table(large):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "8kb")
    stored_df = make_skewed_df(large)
    # Like a streaming micro-batch, this DataFrame has no size statistics.
    batch_df = large.createDataFrame([(1,), (1,), (2,)], "facility_code long")
    matched_df = filter_by_batch_keys(stored_df, batch_df, ["facility_code"])
    assert matched_df.toArrow().num_rows == 2
    assert "SortMergeJoin" not in get_physical_plan(matched_df)


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_readings,
        model.build_model,
        publishing.publish_feed,
        publishing.publish_first_messages,
    ],
)
def test_batch_jobs_do_not_cache_their_input(spark, sample_dir, monkeypatch, job):
    monkeypatch.setattr(type(spark.range(0)), "persist", None)
    assert job(spark, sample_dir).count() > 0


def test_capped_publish_cycle_uses_top_n_without_shuffle(large, sample_dir):
    plan = get_physical_plan(
        messages.numbered_messages(
            messages.filter_publishable(load(large, sample_dir, "raw_readings")),
            cap=300,
        )
    )
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_round_trip_does_not_sort_feed(large, sample_dir, monkeypatch):
    plans, original_append = [], Feed.append

    def capture_plan_and_append(feed, df, label):
        plans.append(get_physical_plan(df))
        return original_append(feed, df, label)

    monkeypatch.setattr(Feed, "append", capture_plan_and_append)
    publishing.stream_feed_round_trip(large, sample_dir)
    assert [(plan.count("Exchange"), "Sort" in plan) for plan in plans] == [(1, False)]
