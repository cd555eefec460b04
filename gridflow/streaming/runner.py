"""Helpers for starting and stopping streaming queries.

Every streaming job takes ``every``: the trigger interval, or None to process all available
data and then stop.
"""

import json
import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridflow.sources.locations import Location

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"

# Configuration for streams whose state may exceed executor memory.
ROCKSDB_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def with_trigger(writer: DataStreamWriter, every: timedelta | None) -> DataStreamWriter:
    if every is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(
        processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
    )


def start_foreach_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, str], object],
    checkpoint_path: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls ``handler(batch_df, label)`` for each micro-batch.

    On restart, Spark replays the unfinished batch with the same rows and label. Table writes that
    use the label as their idempotency key therefore happen exactly once.
    """
    metadata_file = Location(stream_df.sparkSession, checkpoint_path) / "metadata"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart with each new checkpoint location, so prefix the query ID to keep labels unique.
        handler(batch_df, f"{json.loads(metadata_file.read_text())['id']}.{batch_id}")

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_path)
    )
    return with_trigger(writer, every).start()


def stop_gracefully(
    query: StreamingQuery, timeout: timedelta = timedelta(minutes=5)
) -> None:
    """Wait up to ``timeout`` for the running batch, then stop. An interrupted batch is replayed on restart."""
    deadline = time.monotonic() + timeout.total_seconds()
    last_timestamp = _get_last_batch_timestamp(query)
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and _get_last_batch_timestamp(query) == last_timestamp
    ):
        if time.monotonic() > deadline:
            break
        time.sleep(0.05)
    query.stop()


def _get_last_batch_timestamp(query: StreamingQuery) -> str | None:
    progress = query.lastProgress
    return progress["timestamp"] if progress else None
