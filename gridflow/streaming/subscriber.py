"""Streaming subscriber that validates deliveries, appends them to the log and optionally updates a dashboard."""

import json
import logging
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.execution import bounded_tasks, cached
from gridflow.operators import cleaning, messages
from gridflow.operators.grouping import sample_and_estimate_count
from gridflow.operators.status import get_latest_status
from gridflow.plans.dashboard import Dashboard
from gridflow.plans.log import ingest
from gridflow.sources import tables
from gridflow.sources.feed import Feed
from gridflow.sources.log import ReceivedLog
from gridflow.sources.tables import Table
from gridflow.streaming.runner import start_foreach_batch

logger = logging.getLogger(__name__)

REFRESH_INTERVAL = timedelta(seconds=3)


class RoundTripCounts(NamedTuple):
    published: int
    accepted: int
    rejected: int


def start_subscriber(
    deliveries: DataFrame,
    log: ReceivedLog,
    quarantine: Table,
    every: timedelta | None = REFRESH_INTERVAL,
    compacted_retention: timedelta | None = None,
    then: Callable[[DataFrame], object] | None = None,
    report: Callable[[int], object] | None = None,
) -> StreamingQuery:
    """Append every accepted delivery to the log, including late and duplicate ones, and quarantine the rest.

    If ``compacted_retention`` is set, this run's append commits are deleted that long after compaction supersedes them.
    ``then`` is called with the rows that each batch appended to the log, and ``report`` with their count.
    """

    def ingest_batch(decoded_df: DataFrame, label: str) -> None:
        with cached(decoded_df):
            if ingest(decoded_df, log, quarantine, label, report) and then:
                then(messages.accepted(decoded_df))
        if compacted_retention is not None and log.version() % tables.FOLD_EVERY == 0:
            log.expire(compacted_retention)
            quarantine.expire(compacted_retention)

    return start_foreach_batch(
        messages.decode(deliveries), ingest_batch, log.progress_path(), every
    )


def start_serving(
    deliveries: DataFrame,
    log: ReceivedLog,
    quarantine: Table,
    facilities: DataFrame,
    dashboard: Dashboard,
    every: timedelta | None = REFRESH_INTERVAL,
    compacted_retention: timedelta | None = None,
) -> StreamingQuery:
    """Run the subscriber and update the dashboard after each batch.

    The full log is read once at startup, which also picks up any batch logged just before a shutdown. After that,
    each batch reads the stored status instead of the log and writes only its own changes.
    """
    dashboard.refresh(get_latest_status(log.ensure().read()), facilities)
    return start_subscriber(
        deliveries,
        log,
        quarantine,
        every,
        compacted_retention,
        then=lambda df: dashboard.update(df, facilities),
    )


def publish_and_ingest(
    raw_df: DataFrame, feed: Feed, log: ReceivedLog, quarantine: Table
) -> RoundTripCounts:
    """Publish each clean reading once, then stream the feed into the log until it is fully consumed.

    An interrupted run resumes where it left off. The counts exclude rows stored before the first run.
    """
    # Count the log only once. Each batch then adds the row count observed during its write.
    log_row_counts = [_count_rows(log)]

    def get_current_counts() -> list[int]:
        return [feed.message_count(), sum(log_row_counts), _count_rows(quarantine)]

    baseline_dir = feed.location / "_before-trip"
    baseline_dir.create_once(
        lambda folder: (folder / "counts").write_text(json.dumps(get_current_counts()))
    )
    sample, row_count = sample_and_estimate_count(raw_df)
    with bounded_tasks(raw_df.sparkSession, row_count):
        feed.append(
            messages.encode(cleaning.clean(raw_df, sample=sample)),
            label="clean-readings",
        )
    start_subscriber(
        feed.read_stream(), log, quarantine, every=None, report=log_row_counts.append
    ).awaitTermination()
    baseline_counts = json.loads((baseline_dir / "counts").read_text())
    counts = RoundTripCounts(
        *(
            current - baseline
            for current, baseline in zip(get_current_counts(), baseline_counts)
        )
    )
    logger.info("Published %d messages; %d were accepted and %d rejected.", *counts)
    return counts


def _count_rows(table: Table) -> int:
    return table.read().count() if table.exists() else 0
