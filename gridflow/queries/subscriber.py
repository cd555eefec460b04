"""Queries for message ingestion and log maintenance."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import new_scratch_path
from gridflow.functions.geo import point_fields
from gridflow.operators import messages
from gridflow.plans.log import reset_and_replay
from gridflow.queries.model import create_scratch_model
from gridflow.schemas import STATUS_COLUMNS
from gridflow.sources.datasets import load, load_stream
from gridflow.sources.tables import Table
from gridflow.streaming.monitors import start_ingest_counts, start_debug_sink
from gridflow.streaming.subscriber import start_subscriber


def stream_ingest_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the deliveries into the existing log, and return all its rows."""
    model = create_scratch_model(spark)
    model.log.append(load(spark, data_dir, "received_log"))
    deliveries = load_stream(spark, data_dir, "topic_messages")
    start_subscriber(
        deliveries, model.log, model.rejected_messages, every=None
    ).awaitTermination()
    return model.log.read().select(*STATUS_COLUMNS)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the deliveries that fail validation, and return them with their rejection reasons."""
    quarantine = create_scratch_model(spark).rejected_messages
    quarantine.replace(
        messages.rejected(messages.decode(load(spark, data_dir, "topic_messages")))
    )
    return quarantine.read().select("delivery_id", "delivered_at", "reason")


def log_reset_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the existing log, replay the retained deliveries into it, and return its rows."""
    model = create_scratch_model(spark)
    model.log.append(load(spark, data_dir, "received_log"))
    reset_and_replay(
        load(spark, data_dir, "topic_messages"), model.log, model.rejected_messages
    )
    return model.log.read().select(
        "received_at", *STATUS_COLUMNS, *point_fields("geometry")
    )


def log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as small files (one per task and day), compact it, expire the old files, and return its rows."""
    log = create_scratch_model(spark).log
    log.append(
        load(spark, data_dir, "received_log").repartition(
            spark.sparkContext.defaultParallelism
        )
    )
    log.compact()
    log.expire(grace=timedelta())
    return log.read_with_day().select(
        "arrival_date", "received_at", *STATUS_COLUMNS, *point_fields("geometry")
    )


def stream_payload_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's payload size and decoded text, without validation."""
    path = new_scratch_path(spark, "tap")
    start_debug_sink(
        load_stream(spark, data_dir, "topic_messages"), path
    ).awaitTermination()
    return spark.read.parquet(path)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running counts of received, accepted and rejected deliveries per hour."""
    hourly_counts = Table(spark, new_scratch_path(spark, "ingest-counts"))
    start_ingest_counts(
        load_stream(spark, data_dir, "topic_messages"), hourly_counts
    ).awaitTermination()
    return hourly_counts.read()
