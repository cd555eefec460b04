"""Queries that publish readings as JSON messages."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import new_scratch_path
from gridflow.operators.cleaning import as_records, with_event_time
from gridflow.operators.messages import with_payload_fields
from gridflow.operators.status import get_latest_status
from gridflow.plans.publishing import publish_cycle, send_to_broker
from gridflow.queries.files import export_raw_csv, stream_landed_records
from gridflow.queries.model import create_scratch_model
from gridflow.sources import broker, csv
from gridflow.sources.datasets import load
from gridflow.sources.feed import Feed
from gridflow.sources.tables import Table
from gridflow.streaming.publisher import start_publisher, start_sender
from gridflow.streaming.subscriber import publish_and_ingest

MESSAGES_PER_CYCLE = 300


def _create_feed(spark: SparkSession) -> Feed:
    return Feed(spark, new_scratch_path(spark, "feed"), compressed=True)


def _create_quarantine(spark: SparkSession) -> Table:
    return Table(spark, new_scratch_path(spark, "rejected-readings"))


def publish_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the readings CSV to a feed in event order, and return the messages with sequence numbers."""
    records = csv.read_cache(spark, export_raw_csv(spark, data_dir))
    return publish_cycle(
        records, _create_feed(spark), _create_quarantine(spark)
    ).messages


def publish_first_messages(
    spark: SparkSession, data_dir: str, cap: int | None = MESSAGES_PER_CYCLE
) -> DataFrame:
    """Publish only the first ``cap`` readings in event order. ``None`` publishes all, and 0 publishes nothing."""
    records = as_records(load(spark, data_dir, "raw_readings"))
    return publish_cycle(
        records, _create_feed(spark), _create_quarantine(spark), cap
    ).messages


def publish_undelivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the distinct stored readings that are missing from the subscriber's log."""
    records = as_records(load(spark, data_dir, "raw_readings"))
    log = load(spark, data_dir, "received_log")
    messages = publish_cycle(
        records, _create_feed(spark), _create_quarantine(spark), missing_from=log
    ).messages
    return with_event_time(messages.drop("payload"))


def broker_publish(
    spark: SparkSession, data_dir: str, topic: broker.Topic = broker.dry_run_topic()
) -> DataFrame:
    """Send every message at most once, and return a receipt for each.

    Pass ``broker.mqtt_topic(...)`` for a live broker. By default this is a dry run.
    """
    return send_to_broker(
        as_records(load(spark, data_dir, "raw_readings")),
        topic,
        new_scratch_path(spark, "broker"),
    )


def stream_broker_publish(
    spark: SparkSession, data_dir: str, topic: broker.Topic = broker.dry_run_topic()
) -> DataFrame:
    """Stream the landed files to a topic, by default as a dry run, and return a receipt for each message."""
    receipts = Table(spark, new_scratch_path(spark, "receipts"))
    records = stream_landed_records(spark, data_dir)
    start_sender(
        records, topic, receipts, _create_quarantine(spark), every=None
    ).awaitTermination()
    return receipts.read()


def stream_publish_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed files through the publisher, and return the messages in the resulting feed."""
    feed = _create_feed(spark)
    start_publisher(
        stream_landed_records(spark, data_dir),
        feed,
        _create_quarantine(spark),
        every=None,
    ).awaitTermination()
    return with_payload_fields(feed.read())


def stream_feed_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the cleaned readings, stream the feed into an empty log, and return each facility's latest status."""
    model = create_scratch_model(spark)
    raw_readings = load(spark, data_dir, "raw_readings")
    publish_and_ingest(
        raw_readings, _create_feed(spark), model.log, model.rejected_messages
    )
    return get_latest_status(model.log.read())
