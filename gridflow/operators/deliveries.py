"""Message delivery quality: missing messages, duplicates, late arrivals and reporting gaps."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    nanvl,
    spark_partition_id,
    when,
)

from gridflow.functions.times import calendar_day, period_number, seconds_between
from gridflow.operators.grouping import CLUSTER, within_clusters
from gridflow.operators.model import select_unit_rows
from gridflow.operators.ordering import with_running_max
from gridflow.operators.status import filter_dated_rows
from gridflow.schemas import (
    MEASURES,
    DOUBLE,
    READING_KEY,
    STATUS,
    STATUS_COLUMNS,
    UNIT_KEY,
)

# Long enough that one missing five-minute reading does not end a session.
SESSION_GAP = timedelta(minutes=10)

_REPLAY_SALTS = 64


def reconcile(measurements: DataFrame, log: DataFrame) -> DataFrame:
    """Count delivered, missing, unexpected and duplicate readings per facility by comparing stored keys to the log."""
    stored = measurements.select(*READING_KEY, lit(False).alias("from_log"))
    logged = select_unit_rows(filter_dated_rows(log), "event_time").withColumn(
        "from_log", lit(True)
    )
    key_stats = (
        stored.unionByName(logged)
        .groupBy(*READING_KEY)
        .agg(
            bool_or(~col("from_log")).alias("is_stored"),
            count_if("from_log").alias("deliveries"),
        )
    )
    is_stored = col("is_stored")
    is_logged = col("deliveries") > 0
    return key_stats.groupBy("facility_code").agg(
        count_if(is_stored).alias("stored_keys"),
        count_if(is_stored & is_logged).alias("delivered_keys"),
        count_if(is_stored & ~is_logged).alias("missing_keys"),
        count_if(~is_stored).alias("unexpected_keys"),
        (F.sum("deliveries") - count_if(is_logged)).alias("repeated_deliveries"),
    )


def compute_lateness(log: DataFrame) -> DataFrame:
    """Compute the number of out-of-order deliveries and their maximum event-time lag per facility."""
    # Break ties by event time so that rows received together do not mark each other as late.
    order_by = ("received_at", "event_time")
    arrivals = filter_dated_rows(log).select("facility_code", *order_by)
    lag_seconds = when(
        col("event_time") < col("front"), seconds_between("event_time", "front")
    )
    return (
        with_running_max(arrivals, "facility_code", order_by, "event_time", "front")
        .groupBy("facility_code")
        .agg(
            count("*").alias("deliveries"),
            count(lag_seconds).alias("late_deliveries"),
            F.max(lag_seconds).alias("max_behind_seconds"),
        )
    )


def find_undelivered(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Return the distinct readings that have no log row with the same reading key and measures."""
    match_key = [*READING_KEY, *MEASURES]

    def filter_undelivered(df: DataFrame) -> DataFrame:
        is_delivered = bool_or("from_log").over(Window.partitionBy(*match_key, CLUSTER))
        return (
            df.distinct().withColumn("delivered", is_delivered).where(~col("delivered"))
        )

    logged = log.select(*match_key, lit(True).alias("from_log")).dropna()
    combined = readings.withColumn("from_log", lit(False)).unionByName(
        logged, allowMissingColumns=True
    )
    return within_clusters(
        combined, (*UNIT_KEY, calendar_day("event_time")), filter_undelivered
    ).select(*readings.columns)


def drop_replays(log: DataFrame) -> DataFrame:
    """Deduplicate readings. On a stream, each reading is emitted in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles all copies of a reading to one task. To limit skew, rows are first
    deduplicated within salted groups, each of which emits at most one copy.
    """
    # The state store compares numbers bitwise, so normalise signed zeros and NaNs first.
    double_cols = [field.name for field in STATUS if field.dataType == DOUBLE]
    normalized = {name: nanvl(col(name) + 0.0, lit(math.nan)) for name in double_cols}
    salted = log.select(
        *STATUS_COLUMNS, (spark_partition_id() % _REPLAY_SALTS).alias("salt")
    ).withColumns(normalized)
    return salted.dropDuplicates().drop("salt").dropDuplicates()


def reporting_spans(log: DataFrame) -> DataFrame:
    """Aggregate log rows into spans per facility and ``SESSION_GAP`` window, whose rows always share a session."""
    return (
        filter_dated_rows(log)
        .groupBy(
            "facility_code", period_number("event_time", SESSION_GAP).alias("period")
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            count("*").alias("deliveries"),
        )
        .drop("period")
    )


def sessions_within_days(spans: DataFrame) -> DataFrame:
    """Merge spans into sessions split at midnight, so that a late row affects only its own day."""
    return _merge_spans(
        spans.withColumn("day", calendar_day("first_time")), "facility_code", "day"
    )


def sessions(spans: DataFrame) -> DataFrame:
    """Merge spans into sessions when they overlap or are at most ``SESSION_GAP`` apart."""
    return _merge_spans(spans, "facility_code")


def _merge_spans(spans: DataFrame, *partition_cols: str) -> DataFrame:
    # The number of spans per facility is bounded by the time range, not by delivery volume.
    window = Window.partitionBy(*partition_cols).orderBy("first_time")
    prev_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "interrupted",
            seconds_between(prev_max_end, "first_time") > SESSION_GAP.total_seconds(),
        )
        .withColumn("session", count_if("interrupted").over(window))
        .groupBy(*partition_cols, "session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("facility_code", "first_time", "last_time", "deliveries")
    )
