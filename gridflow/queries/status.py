"""Queries for each facility's latest logged readings."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import cached, new_scratch_path
from gridflow.functions.geo import point_fields
from gridflow.operators import messages, status
from gridflow.plans.log import merge_status
from gridflow.queries.model import create_scratch_model
from gridflow.sources.datasets import load, load_stream
from gridflow.sources.log import STATUS_VIEW_NAME
from gridflow.sources.tables import Table
from gridflow.streaming.followers import LatestStatus


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log rows at each facility's latest event time, including ties and duplicates."""
    return status.get_latest_status(load(spark, data_dir, "received_log"))


def latest_status_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the status view over a new log, populate the log, and return the view with its geometry flattened."""
    log = create_scratch_model(spark).log.ensure()
    log.define_status_view()
    log.append(load(spark, data_dir, "received_log"))
    return (
        spark.table(STATUS_VIEW_NAME)
        .select("*", *point_fields("geometry"))
        .drop("geometry")
    )


def latest_status_one_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one latest row per facility with the number of tied rows, breaking ties deterministically."""
    return status.get_deduplicated_status(load(spark, data_dir, "received_log"))


def latest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's latest event time and its age, to detect facilities that stopped reporting."""
    return status.compute_status_ages(load(spark, data_dir, "received_log"))


def facility_current_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum power and emissions per facility over the latest reading of each unit."""
    return status.compute_current_output(load(spark, data_dir, "received_log"))


def status_history_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return end-of-day status snapshots for each facility."""
    return status.build_daily_status(load(spark, data_dir, "received_log"))


def latest_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a status table from the log, merge in the pending deliveries as one batch, and return the table."""
    table = Table(spark, new_scratch_path(spark, "status"))
    table.replace(latest_status(spark, data_dir))
    with cached(
        messages.accepted(messages.decode(load(spark, data_dir, "topic_messages")))
    ) as batch:
        merge_status(batch, table, label="waiting-deliveries")
    return table.read()


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a latest-status table, and return that table."""
    table = LatestStatus(spark, new_scratch_path(spark, "status"))
    table.start(load_stream(spark, data_dir, "received_log")).awaitTermination()
    return table.read()
