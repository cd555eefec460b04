"""Queries that measure message delivery quality from the received log."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import new_scratch_path
from gridflow.operators import deliveries, profiles, quality
from gridflow.queries.model import measurements
from gridflow.queries.retrieval import load_listed_facilities
from gridflow.sources.datasets import load, load_stream
from gridflow.sources.tables import Table
from gridflow.streaming.followers import (
    ReportingSessions,
    start_catalogue_alerts,
    start_deduplication,
)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored readings with the log, counting missing, duplicate and unexpected deliveries per facility."""
    return deliveries.reconcile(
        measurements(spark, data_dir), load(spark, data_dir, "received_log")
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order messages per facility and measure their lateness."""
    return deliveries.compute_lateness(load(spark, data_dir, "received_log"))


def facility_code_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-canonical facility codes in the log, each of which adds a stale duplicate marker to the map."""
    return quality.find_facility_code_variants(load(spark, data_dir, "received_log"))


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of the delay between event time and arrival time."""
    return profiles.estimate_delay_percentiles(load(spark, data_dir, "received_log"))


def stream_drop_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and deduplicate its readings."""
    deduplicated_table = Table(spark, new_scratch_path(spark, "first-deliveries"))
    start_deduplication(
        load_stream(spark, data_dir, "received_log"), deduplicated_table
    ).awaitTermination()
    return deduplicated_table.read()


def stream_unlisted_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and flag rows whose facility code is unlisted or whose name differs from the catalogue."""
    alerts = Table(spark, new_scratch_path(spark, "alerts"))
    log_df = load_stream(spark, data_dir, "received_log")
    start_catalogue_alerts(
        log_df, load_listed_facilities(spark, data_dir), alerts
    ).awaitTermination()
    return alerts.read()


def stream_reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return each facility's sessions of uninterrupted reporting."""
    sessions = ReportingSessions(spark, new_scratch_path(spark, "sessions"))
    sessions.start(load_stream(spark, data_dir, "received_log")).awaitTermination()
    return sessions.read()
