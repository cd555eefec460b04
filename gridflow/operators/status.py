"""Derive current facility status and daily status snapshots from the log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lead,
    lit,
    min_by,
    struct,
    unix_micros,
)

from gridflow.functions.evaluation import array_literal
from gridflow.functions.numbers import finite_or_null
from gridflow.functions.times import calendar_day, seconds_between
from gridflow.operators.joins import broadcast_or_bloom_join
from gridflow.operators.model import select_unit_rows, usable
from gridflow.operators.ordering import sort_key
from gridflow.schemas import MEASURES, STATUS_COLUMNS, UNIT_KEY

# Status rows are sorted by facility name, with the remaining columns as tie-breakers.
DISPLAY_ORDER = (
    "facility_name",
    "facility_code",
    "unit_code",
    "power_mw",
    "emissions_t",
    "latitude",
    "longitude",
)


def filter_dated_rows(log: DataFrame) -> DataFrame:
    """Keep log rows with a non-null facility code and event time."""
    return log.where(col("facility_code").isNotNull() & col("event_time").isNotNull())


def get_latest_rows(log: DataFrame) -> DataFrame:
    """Return all rows at each facility's latest event time, with all columns, including ties and duplicates.

    A ranking window would send all of a facility's ties to one task. Instead, the latest event times are
    broadcast when small enough, so the log is not shuffled. Otherwise a Bloom filter limits the shuffle to
    roughly the latest rows, and Spark can split a skewed join.
    """
    latest = broadcast_or_bloom_join(
        filter_dated_rows(log),
        get_latest_event_times(log),
        ["facility_code", "event_time"],
        "left_semi",
    )
    return latest.select(*log.columns)


def get_latest_status(log: DataFrame) -> DataFrame:
    """Return the status columns of ``get_latest_rows``."""
    return get_latest_rows(log.select(*STATUS_COLUMNS))


def updated_status(status_and_new_rows: DataFrame) -> DataFrame:
    """Return the same result as ``get_latest_status`` using a plain semi join.

    Intended for input barely larger than its set of latest event times, where broadcasting gains little.
    """
    return filter_by_event_times(
        status_and_new_rows.select(*STATUS_COLUMNS),
        get_latest_event_times(status_and_new_rows),
    )


def get_latest_event_times(log: DataFrame) -> DataFrame:
    """Return the latest event time for each facility."""
    return (
        filter_dated_rows(log)
        .groupBy("facility_code")
        .agg(F.max("event_time").alias("event_time"))
    )


def filter_by_event_times(log: DataFrame, event_times: DataFrame) -> DataFrame:
    """Keep rows whose facility and event time appear in ``event_times``."""
    return (
        filter_dated_rows(log)
        .join(event_times, ["facility_code", "event_time"], "left_semi")
        .select(*log.columns)
    )


def get_deduplicated_status(log: DataFrame) -> DataFrame:
    """Return one latest row per facility, breaking ties by most recent arrival and then by display order."""
    tie_breaker = struct(-unix_micros("received_at"), sort_key(DISPLAY_ORDER))
    selected_row = min_by(struct(*STATUS_COLUMNS, "received_at"), tie_breaker)
    return (
        get_latest_rows(log)
        .groupBy("facility_code")
        .agg(selected_row.alias("chosen"), count("*").alias("tied_rows"))
        .select("chosen.*", "tied_rows")
    )


def compute_status_ages(log: DataFrame) -> DataFrame:
    """Return each facility's latest event time and its age in seconds as of the log's last arrival."""
    last_arrival = log.select(F.max("received_at")).scalar()
    return (
        log.groupBy("facility_code")
        .agg(F.max("event_time").alias("latest_time"))
        .withColumn("age_seconds", seconds_between("latest_time", last_arrival))
    )


def compute_current_output(log: DataFrame) -> DataFrame:
    """Sum power and emissions per facility, using each unit's latest usable reading."""
    precedence = ("event_time", "received_at", *MEASURES)
    return (
        select_unit_rows(usable(filter_dated_rows(log)), *precedence)
        .groupBy(*UNIT_KEY)
        .agg(F.max(struct(*precedence)).alias("latest"))
        .groupBy("facility_code")
        .agg(
            count("*").alias("unit_count"),
            *(F.sum(f"latest.{name}").alias(name) for name in MEASURES),
            F.min("latest.event_time").alias("oldest_time"),
            F.max("latest.event_time").alias("newest_time"),
        )
    )


def build_daily_status(log: DataFrame) -> DataFrame:
    """Build an end-of-day status snapshot per facility for every arrival date in the log."""
    log = log.withColumn("day", calendar_day("received_at"))
    daily_latest = (
        filter_dated_rows(log)
        .groupBy("facility_code", "day", col("event_time").alias("latest_time"))
        .agg(
            count("*").alias("rows"),
            F.max(finite_or_null("power_mw")).alias("power_mw"),
        )
        .groupBy("facility_code", "day")
        .agg(F.max(struct("latest_time", "rows", "power_mw")).alias("newest"))
        .select("facility_code", "day", "newest.*")
    )
    # With one row per facility and day, the date range bounds both the windows and the collected list of days.
    facility_window = Window.partitionBy("facility_code").orderBy("day")
    event_time_window = Window.partitionBy("facility_code", "latest_time").orderBy(
        "day"
    )
    changes = (
        daily_latest.withColumn("front", F.max("latest_time").over(facility_window))
        .where(col("latest_time") == col("front"))
        .withColumns(
            {
                "next_change": lead("day").over(facility_window),
                "status_rows": F.sum("rows").over(event_time_window),
                "max_power_mw": F.max("power_mw").over(event_time_window),
            }
        )
    )
    log_days = array_literal(log.select(collect_set("day")).first()[0], "date")
    valid_days = F.filter(
        log_days,
        lambda day: (day >= col("day")) & coalesce(day < col("next_change"), lit(True)),
    )
    return changes.select(
        explode(valid_days).alias("as_of_date"),
        "facility_code",
        "latest_time",
        "status_rows",
        "max_power_mw",
    )
