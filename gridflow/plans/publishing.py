"""Publish stored readings as messages to a feed directory or a broker."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from gridflow.execution import bounded_tasks, checkpoint_to_scratch
from gridflow.operators import cleaning, deliveries, messages
from gridflow.schemas import MEASURES, READING_KEY, UNIT_KEY
from gridflow.sources import broker
from gridflow.sources.feed import Feed
from gridflow.sources.locations import Location
from gridflow.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Cycle:
    """The result of a publish cycle: its sequenced messages and the counts of publishable and published readings."""

    messages: DataFrame
    prepared: int
    published: int


class SendCounts(NamedTuple):
    attempted: int
    failed: int
    unconfirmed: int


def log_sends(counts: SendCounts) -> None:
    level = logging.WARNING if counts.failed or counts.unconfirmed else logging.INFO
    logger.log(
        level, "Attempted %d messages: %d failed and %d are unconfirmed.", *counts
    )


def publish_cycle(
    records_df: DataFrame,
    feed: Feed,
    quarantine: Table,
    limit: int | None = None,
    missing_from: DataFrame | None = None,
) -> Cycle:
    """Append publishable CSV readings to the feed in event order, up to an optional ``limit``.

    To backfill a subscriber, pass its log as ``missing_from``. Each missing reading is then published once.
    """
    messages_df, prepared_count = _prepare_messages(
        records_df, quarantine, limit, missing_from
    )
    published_count = feed.append(messages_df)
    logger.info(
        "Prepared %d readings and published %d.", prepared_count, published_count
    )
    return Cycle(messages_df, prepared_count, published_count)


def send_to_broker(
    records_df: DataFrame, topic: broker.Topic, work_dir: str, limit: int | None = None
) -> DataFrame:
    """Send publishable CSV readings to a topic, up to an optional ``limit``, and return a receipt for each.

    Failed sends are reported but not retried. Messages are first persisted to an outbox in ``work_dir``, so a rerun
    with the same directory sends only unattempted messages. The quarantine table is also stored there.
    """
    folder = Location(records_df.sparkSession, work_dir)
    outbox, receipts, quarantine = (
        Table(folder.spark, (folder / name).path)
        for name in ("outbox", "receipts", "rejected_readings")
    )
    if not outbox.exists():
        # Message fields stored as columns and sorted by unit take a fraction of the space of serialized payloads.
        outbox.replace(
            _prepare_messages(records_df, quarantine, limit)[0]
            .drop("payload")
            .sortWithinPartitions(*UNIT_KEY, "seq")
        )
    outbox_df = outbox.read()
    ledger = folder / "ledger"
    payload = (
        "payload"
        if "payload" in outbox_df.columns
        else messages.payload(col("timestamp"))
    )
    message_count = outbox_df.count()
    observation = Observation()
    shard_count = broker.get_shard_count(ledger, message_count)
    with bounded_tasks(folder.spark, message_count):
        receipts_df = broker.send_at_most_once(
            outbox_df, ["seq"], topic, ledger, shard_count, columns=["seq", payload]
        )
        receipts.replace(_observe_send_counts(receipts_df, observation))
    log_sends(SendCounts(**observation.get))
    return receipts.read()


def send_cycle(
    readings_df: DataFrame, topic: broker.Topic, receipts: Table, label: str
) -> SendCounts | None:
    """Send one cycle of readings and append their receipts. Return None if ``label`` was already committed."""
    ledger = receipts.location / "_ledger" / label
    columns = [*READING_KEY, *MEASURES, messages.payload()]
    receipts_df = broker.send_at_most_once(
        readings_df, messages.EVENT_ORDER, topic, ledger, columns=columns
    )
    observation = Observation()
    appended = receipts.append(_observe_send_counts(receipts_df, observation), label)
    return SendCounts(**observation.get) if appended else None


def _prepare_messages(
    records_df: DataFrame,
    quarantine: Table,
    limit: int | None,
    missing_from: DataFrame | None = None,
) -> tuple[DataFrame, int]:
    """Return the sequenced messages and the publishable reading count, observed during the quarantine write."""
    parsed_df = cleaning.parse_times(records_df)
    is_publishable = (
        isnull("malformed_line")
        & isnotnull("event_time")
        & messages.has_publishable_fields()
    )
    observation = Observation()
    quarantine.replace(
        cleaning.rejected_records(
            parsed_df.observe(observation, count_if(is_publishable).alias("prepared"))
        )
    )
    prepared_count = observation.get["prepared"]

    readings_df = messages.filter_publishable(cleaning.well_formed(parsed_df))
    with bounded_tasks(
        records_df.sparkSession,
        prepared_count + (0 if missing_from is None else missing_from.count()),
    ):
        if missing_from is not None:
            readings_df = deliveries.find_undelivered(readings_df, missing_from)
        messages_df = messages.numbered_messages(readings_df, limit)
        return (
            messages_df if limit is None else checkpoint_to_scratch(messages_df)
        ), prepared_count


def _observe_send_counts(receipts_df: DataFrame, counts: Observation) -> DataFrame:
    error_counts = (
        count_if(col("outcome") == outcome).alias(outcome)
        for outcome in (broker.FAILED, broker.UNCONFIRMED)
    )
    return receipts_df.observe(counts, count("*").alias("attempted"), *error_counts)
