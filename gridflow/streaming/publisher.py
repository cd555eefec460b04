"""Streaming publisher that converts newly landed readings files into messages."""

import logging
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.execution import cached, run_concurrently
from gridflow.operators import cleaning, messages
from gridflow.plans.publishing import SendCounts, log_sends, send_cycle
from gridflow.sources.broker import Topic
from gridflow.sources.feed import Feed
from gridflow.sources.tables import Table
from gridflow.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

PUBLISH_INTERVAL = timedelta(seconds=60)


def start_publisher(
    records: DataFrame,
    feed: Feed,
    quarantine: Table,
    every: timedelta | None = PUBLISH_INTERVAL,
) -> StreamingQuery:
    """Append each batch's complete CSV records to the feed in event order. Each file is published exactly once."""

    def publish(readings: DataFrame, label: str) -> None:
        logger.info(
            "Cycle %s published %d messages.",
            label,
            feed.append(messages.ordered_messages(readings), label),
        )

    return _start_publish_batches(
        records, publish, quarantine, f"{feed.location.path}/_progress", every
    )


def start_sender(
    records: DataFrame,
    topic: Topic,
    receipts: Table,
    quarantine: Table,
    every: timedelta | None = PUBLISH_INTERVAL,
    report: Callable[[SendCounts], object] = log_sends,
) -> StreamingQuery:
    """Send each batch's complete CSV records to a topic, in event order per unit, and store a receipt per message.

    Each message is attempted at most once, even after a crash, and none is skipped after a graceful shutdown.
    A failed send is not retried and does not affect other messages.
    """

    def send(readings: DataFrame, label: str) -> None:
        if counts := send_cycle(readings, topic, receipts, label):
            report(counts)

    return _start_publish_batches(
        records, send, quarantine, receipts.progress_path(), every
    )


def _start_publish_batches(
    records: DataFrame,
    publish: Callable[[DataFrame, str], None],
    quarantine: Table,
    checkpoint_path: str,
    every: timedelta | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            readings = cleaning.with_event_time(
                cleaning.well_formed(batch_df).where(cleaning.is_complete())
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: publish(readings, label),
                lambda: quarantine.append_any(
                    cleaning.rejected_records(batch_df), label
                ),
            )

    return start_foreach_batch(
        cleaning.parse_times(records), process_batch, checkpoint_path, every
    )
