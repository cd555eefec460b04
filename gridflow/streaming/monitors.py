"""Topic monitoring: inspect raw payloads and count how many the subscriber accepts."""

import logging
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from gridflow.execution import cached
from gridflow.functions.times import floor_time
from gridflow.market import HOUR
from gridflow.operators import messages
from gridflow.sources.tables import Table
from gridflow.streaming.runner import with_trigger, start_foreach_batch

logger = logging.getLogger(__name__)


class IngestCounts(NamedTuple):
    deliveries: int
    accepted: int
    rejected: int


def log_counts(counts: IngestCounts) -> None:
    logger.info("Batch of %d deliveries: %d accepted, %d rejected.", *counts)


def start_debug_sink(
    deliveries: DataFrame, path: str | None = None, every: timedelta | None = None
) -> StreamingQuery:
    """Write each delivery as unvalidated text to Parquet at ``path``, or to the console if no path is given."""
    writer = with_trigger(messages.decode_payloads(deliveries).writeStream, every)
    if path is None:
        return writer.start(format="console", truncate=False)
    return writer.start(path, format="parquet", checkpointLocation=f"{path}/_progress")


def start_ingest_counts(
    deliveries: DataFrame,
    hourly_table: Table,
    report: Callable[[IngestCounts], object] = log_counts,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain running delivery counts per arrival hour in a table, and pass each batch's counts to ``report``."""

    def build_sum_exprs() -> list[Column]:
        return [zeroifnull(F.sum(name)).alias(name) for name in IngestCounts._fields]

    def update_counts(batch_df: DataFrame, label: str) -> None:
        with cached(
            batch_df.groupBy("hour_start").agg(*messages.delivery_count_aggregates())
        ) as counts:
            hourly_table.fold(
                counts,
                lambda df: df.groupBy("hour_start").agg(*build_sum_exprs()),
                label,
            )
            report(IngestCounts(*counts.select(*build_sum_exprs()).first()))

    validation_df = messages.decode(deliveries).select(
        floor_time("delivered_at", HOUR).alias("hour_start"), "reason"
    )
    return start_foreach_batch(
        validation_df, update_counts, hourly_table.progress_path(), every
    )
