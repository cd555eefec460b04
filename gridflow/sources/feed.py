"""A message feed backed by text files, and an adapter from any transport to the delivery schema."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit

from gridflow.sources.commits import APPEND, CommitLog
from gridflow.sources.datasets import GZIP, file_stream_reader
from gridflow.sources.locations import Location


def as_deliveries(
    messages: DataFrame,
    delivered_at: Column | None = None,
    delivery_id: Column | None = None,
) -> DataFrame:
    """Convert a table or stream with a ``value`` column (e.g. text files or Kafka) to the subscriber's delivery schema.

    ``delivered_at`` defaults to the batch timestamp if the transport provides no arrival time.
    """
    return messages.select(
        lit(delivery_id).cast("long").alias("delivery_id"),
        (current_timestamp() if delivered_at is None else delivered_at).alias(
            "delivered_at"
        ),
        col("value").cast("binary").alias("payload"),
    )


class Feed:
    """A file-based feed with one UTF-8 payload per line. Sorting by directory, file name and line gives the send order.

    If ``compressed``, files are written with gzip. Reads handle both plain and gzip files regardless of this setting.
    """

    def __init__(self, spark: SparkSession, path: str, compressed: bool = False):
        self.spark = spark
        self.compressed = compressed
        self.location = Location(spark, path)
        self._cycles = CommitLog(self.location)

    def append(self, messages: DataFrame, label: str | None = None) -> int:
        """Append the ``payload`` column in its current order, once per label. Return the count written by this call."""
        observation = Observation()

        def write(staging: Location, metadata: dict) -> None:
            payloads = messages.observe(
                observation, count("*").alias("messages")
            ).select("payload")
            payloads.write.options(**(GZIP if self.compressed else {})).text(
                staging.path
            )
            metadata["messages"] = (
                metadata.get("messages", 0) + observation.get["messages"]
            )

        return (
            observation.get["messages"] if self._cycles.add(APPEND, label, write) else 0
        )

    def message_count(self) -> int:
        return self._cycles.notes(self._cycles.last()).get("messages", 0)

    def read(self) -> DataFrame:
        """Read the ``payload`` of every message."""
        commit_paths = [
            self._cycles.folder(commit).path for commit in self._cycles.history()
        ]
        return self.spark.read.text(commit_paths).select(col("value").alias("payload"))

    def read_stream(self) -> DataFrame:
        """Read the feed as a stream of deliveries."""
        reader = file_stream_reader(self.spark, self.compressed).options(
            recursiveFileLookup=True
        )
        # Use a glob pattern so that the path need not exist before the first commit.
        return as_deliveries(reader.text(f"{self.location.path}/[^_.]*"))
