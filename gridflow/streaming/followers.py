"""Tables updated incrementally from a stream of log rows, such as the one ``ReceivedLog.read_stream`` returns.

None uses a watermark: a row may arrive days late and still be its facility's latest. Each micro-batch appends only
its own partial results, which are merged on read and compacted every hundredth batch.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from gridflow.execution import cached, checkpoint_to_scratch, with_defaults
from gridflow.functions.times import period_number
from gridflow.market import HOUR
from gridflow.operators import catalogue, deliveries, energy
from gridflow.operators.joins import filter_by_batch_keys
from gridflow.operators.model import get_latest_logged_readings
from gridflow.operators.status import updated_status
from gridflow.schemas import MEASURES, READING_KEY, STATUS_COLUMNS
from gridflow.sources.model import BY_EVENT_DATE
from gridflow.sources.tables import DailyTable, DayPartition, Table
from gridflow.streaming.runner import ROCKSDB_STATE_STORE_CONF, start_foreach_batch


class LatestStatus:
    """The latest rows per facility. State is a table rather than a per-facility value, to allow any number of ties."""

    def __init__(self, spark: SparkSession, path: str):
        self._candidates = Table(spark, path)

    def start(
        self, log_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        return start_foreach_batch(
            log_df.select(*STATUS_COLUMNS),
            self._update,
            self._candidates.progress_path(),
            every,
        )

    def read(self) -> DataFrame:
        return updated_status(self._candidates.read())

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self._candidates.accumulate(updated_status(batch_df), updated_status, label)


def start_deduplication(
    log_df: DataFrame, target: Table, every: timedelta | None = None
) -> StreamingQuery:
    """Deduplicate the stream, appending the first occurrence of each distinct reading to ``target``."""

    def append_batch(batch_df: DataFrame, label: str) -> None:
        if not target.append(batch_df, label):
            # Spark commits a batch's state only when its rows are consumed, so force a no-op write.
            batch_df.write.format("noop").mode("append").save()

    with with_defaults(log_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return start_foreach_batch(
            deliveries.drop_replays(log_df), append_batch, target.progress_path(), every
        )


def start_catalogue_alerts(
    log_df: DataFrame,
    facilities: DataFrame,
    alerts: Table,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Append rows with an unknown facility code or mismatched name to ``alerts``, using the catalogue as of startup."""
    catalogue_df = checkpoint_to_scratch(
        facilities.select("facility_code", "facility_name")
    )

    def append_alerts(batch_df: DataFrame, label: str) -> None:
        alerts.append(catalogue.catalogue_alerts(batch_df, catalogue_df), label)

    return start_foreach_batch(
        log_df.select("received_at", "facility_name", *READING_KEY),
        append_alerts,
        alerts.progress_path(),
        every,
    )


class HourlyTotals:
    """Energy and emissions totals per facility and hour, where a corrected reading replaces the original.

    Applying corrections requires the hour's earlier readings, so they are stored alongside the totals. Each batch
    recomputes only the affected (facility, hour) pairs and appends a new version of their totals.
    """

    _KEY = ("facility_code", "hour_start")

    def __init__(self, spark: SparkSession, path: str):
        self._readings = DailyTable(spark, f"{path}/readings", BY_EVENT_DATE)
        self._totals = DailyTable(
            spark, f"{path}/totals", DayPartition("event_date", "hour_start")
        )

    def start(
        self, log_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        stream_df = log_df.select(*READING_KEY, "received_at", *MEASURES)
        return start_foreach_batch(
            stream_df, self._update, self._totals.progress_path(), every
        )

    def read(self) -> DataFrame:
        return self._last_versions(self._totals.read()).drop("version")

    def _update(self, batch_df: DataFrame, label: str) -> None:
        with cached(self._counting(batch_df)) as new_df:
            self._readings.accumulate(new_df, self._counting, label)
            # The collect is bounded by calendar hours. A literal IN list is pushed down so the scan skips other hours.
            hours = ", ".join(
                str(row.hour) for row in new_df.select("hour").distinct().collect()
            )
            stored_df = self._readings.read(self._readings.days_of(new_df)).where(
                f"hour IN ({hours or 'NULL'})"
            )
            totals = energy.hourly_totals(
                get_latest_logged_readings(
                    filter_by_batch_keys(stored_df, new_df, ("facility_code", "hour"))
                )
            )
            versioned_df = totals.withColumn(
                "version", lit(self._readings.version()).cast("long")
            )
            self._totals.accumulate(versioned_df, self._last_versions, label)

    @staticmethod
    def _counting(readings: DataFrame) -> DataFrame:
        return get_latest_logged_readings(readings).withColumn(
            "hour", period_number("event_time", HOUR)
        )

    def _last_versions(self, totals: DataFrame) -> DataFrame:
        return (
            totals.groupBy(*self._KEY)
            .agg(max_by(struct("*"), "version").alias("last"))
            .select("last.*")
        )


class ReportingSessions:
    """The periods in which each facility reported without interruption.

    Sessions are stored split at midnight and merged on read, so compaction rewrites only partitions with new appends.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spans = DailyTable(spark, path, DayPartition("event_date", "first_time"))

    def start(
        self, log_df: DataFrame, every: timedelta | None = None
    ) -> StreamingQuery:
        stream_df = log_df.select("facility_code", "event_time")
        return start_foreach_batch(
            stream_df, self._update, self._spans.progress_path(), every
        )

    def read(self) -> DataFrame:
        return deliveries.sessions(self._spans.read())

    def _update(self, batch_df: DataFrame, label: str) -> None:
        self._spans.accumulate(
            deliveries.reporting_spans(batch_df), deliveries.sessions_within_days, label
        )
