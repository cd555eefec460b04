"""Ingest batches of deliveries into the log and a persisted status table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation

from gridflow.execution import cached
from gridflow.operators import messages
from gridflow.operators.status import updated_status
from gridflow.schemas import STATUS_COLUMNS
from gridflow.sources.log import ReceivedLog
from gridflow.sources.tables import Table


def ingest(
    decoded_df: DataFrame,
    log: ReceivedLog,
    quarantine: Table,
    label: str | None = None,
    on_append: Callable[[int], object] | None = None,
) -> bool:
    """Append accepted deliveries to the log and rejected ones to ``quarantine``. Idempotent per ``label``.

    Return whether this call appended to the log; if so, ``on_append`` is called with the accepted count.
    Cache ``decoded_df``, since writing rejected deliveries requires a second pass over it.
    """
    # Write sequentially: concurrent writes would both miss the cache and decode the same deliveries twice.
    observation = Observation()
    rejected_df = messages.rejected(decoded_df)
    appended = log.append(
        messages.accepted(
            decoded_df.observe(observation, *messages.delivery_count_aggregates())
        ),
        label,
    )
    none_rejected = appended and observation.get["rejected"] == 0
    quarantine.append_any(rejected_df.limit(0) if none_rejected else rejected_df, label)
    if appended and on_append:
        on_append(observation.get["accepted"])
    return appended


def reset_and_replay(
    deliveries_df: DataFrame, log: ReceivedLog, quarantine: Table
) -> None:
    """Truncate the log, reset the subscriber's read position, and replay retained deliveries into the log."""
    with cached(messages.decode(deliveries_df)) as decoded_df:
        quarantine.replace(messages.rejected(decoded_df))
        log.reset()
        log.append(messages.accepted(decoded_df))


def merge_status(
    new_rows_df: DataFrame, status_table: Table, label: str | None
) -> bool:
    """Merge new log rows into the latest-status table.

    Tied rows accumulate, so ``label`` must identify any batch that may be replayed; retries are then skipped.
    """
    return status_table.fold(new_rows_df.select(*STATUS_COLUMNS), updated_status, label)
