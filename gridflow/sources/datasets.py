"""Batch and streaming readers for the landed Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from gridflow import schemas

SCHEMAS = {
    "catalogue_responses": schemas.CATALOGUE_RESPONSE,
    "metric_responses": schemas.METRIC_RESPONSE,
    "period_responses": schemas.PERIOD_RESPONSE,
    "raw_readings": schemas.READING,
    "reading_files": schemas.READING_FILE,
    "topic_messages": schemas.DELIVERY,
    "received_log": schemas.LOG,
}

_BATCH_BYTES_PER_CORE = 256 << 20

# Write options for compressed text. Gzip files are unsplittable, so cap their rows to bound the work per task.
GZIP = {
    "compression": "gzip",
    "zlib.compress.level": "FOUR",
    "maxRecordsPerFile": 250_000,
}
_GZIP_RATIO = 16


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory, with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def load_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``load``, but read the table's files as a stream."""
    # The streaming file source only accepts a single file if the path is a glob pattern.
    return (
        landing_stream_reader(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{{{name}}}.parquet")
    )


def file_stream_reader(
    spark: SparkSession, compressed: bool = False
) -> DataStreamReader:
    """Return a stream reader for files these jobs write. It caps micro-batch size and tracks seen files for a week."""
    bytes_per_core = _BATCH_BYTES_PER_CORE // (_GZIP_RATIO if compressed else 1)
    return spark.readStream.options(
        maxBytesPerTrigger=spark.sparkContext.defaultParallelism * bytes_per_core
    )


def landing_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Like ``file_stream_reader``, but with no age limit, since external files may have any modification time."""
    return file_stream_reader(spark).options(maxFileAge="36500d")
