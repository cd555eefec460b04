"""Build the data model's facility, unit and measurement tables from raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    max_by,
    struct,
    trim,
    when,
)

from gridflow.functions.geo import point
from gridflow.functions.numbers import is_finite, nan_to_null
from gridflow.functions.times import calendar_day, period_number
from gridflow.market import DAY
from gridflow.operators.cleaning import with_event_time
from gridflow.operators.grouping import CLUSTER, within_clusters
from gridflow.operators.joins import filter_by_batch_keys
from gridflow.schemas import MEASURES, READING_KEY, UNIT_KEY


def _trim_columns(*names: str) -> list[Column]:
    return [trim(name).alias(name) for name in names]


def select_unit_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select the trimmed facility and unit codes plus ``columns``, dropping rows where either code is null."""
    valid_df = df.where(col("facility_code").isNotNull() & col("unit_code").isNotNull())
    return valid_df.select(*_trim_columns(*UNIT_KEY), *columns)


def _select_facility_rows(raw_df: DataFrame, *columns: str) -> DataFrame:
    valid_df = raw_df.where(
        col("facility_code").isNotNull()
        & col("facility_name").isNotNull()
        & is_finite("lat", "lon")
    )
    return valid_df.select(
        *_trim_columns("facility_code", "facility_name"),
        col("lat").alias("latitude"),
        col("lon").alias("longitude"),
        *columns,
    )


def facilities(raw_df: DataFrame) -> DataFrame:
    """Return each distinct code, name and location with its geometry. Renamed or moved facilities have multiple rows."""
    return (
        _select_facility_rows(raw_df)
        .distinct()
        .withColumn("geometry", point("longitude", "latitude"))
    )


def units(raw_df: DataFrame) -> DataFrame:
    """Return the distinct pairs of unit and facility codes."""
    return select_unit_rows(raw_df).select("unit_code", "facility_code").distinct()


def measurements(raw_df: DataFrame) -> DataFrame:
    """Return a typed row per raw row with both codes and a valid timestamp, keeping duplicates and null measures."""
    parsed_df = select_unit_rows(with_event_time(raw_df), "event_time", *MEASURES)
    return parsed_df.select(
        "event_time", *UNIT_KEY, *(nan_to_null(name).alias(name) for name in MEASURES)
    )


def deduplicate_readings(
    df: DataFrame,
    *precedence: str,
    clustered: bool = False,
    sample: DataFrame | None = None
) -> DataFrame:
    """Keep the highest-ranked row by the ``precedence`` columns for each unit and event time. Nulls rank lowest.

    Setting ``clustered`` co-locates rows by unit and day, which improves compression if the result is written.
    This requires an extra scan unless a materialized ``sample`` of ``df`` is provided.
    """
    max_record = F.max(struct(*precedence)).alias("best")
    if clustered:
        cluster_keys = (*UNIT_KEY, calendar_day("event_time"))
        deduped_df = within_clusters(
            df,
            cluster_keys,
            lambda subset: subset.groupBy(*READING_KEY, CLUSTER).agg(max_record),
            sample,
        )
    else:
        deduped_df = df.groupBy(*READING_KEY).agg(max_record)
    return deduped_df.select(*READING_KEY, "best.*")


def usable(df: DataFrame) -> DataFrame:
    """Keep rows where both measures are finite."""
    return df.where(is_finite(*MEASURES))


def readings(
    measurements_df: DataFrame, clustered: bool = False, sample: DataFrame | None = None
) -> DataFrame:
    """Build the reporting time series from the usable measurement with the highest power per unit and event time."""
    sample = None if sample is None else usable(sample)
    return deduplicate_readings(
        usable(measurements_df), *MEASURES, clustered=clustered, sample=sample
    )


def get_latest_logged_readings(log_df: DataFrame) -> DataFrame:
    """Return the last received usable log row per unit and event time, so corrections supersede earlier readings."""
    return deduplicate_readings(
        usable(log_df.dropna(subset=READING_KEY)), "received_at", *MEASURES
    )


def detect_changes(incoming_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return new or changed readings with an ``outcome`` of inserted or updated."""
    join_key = list(READING_KEY)
    existing_df = filter_by_batch_keys(stored_df, incoming_df, join_key).select(
        *join_key, struct(*MEASURES).alias("earlier")
    )
    outcome = when(col("earlier").isNull(), "inserted").otherwise("updated")
    return (
        incoming_df.join(existing_df, join_key, "left")
        .where(~col("earlier").eqNullSafe(struct(*MEASURES)))
        .select(*stored_df.columns, outcome.alias("outcome"))
    )


def build_facility_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of facility names and locations. ``valid_to`` is null for the current version.

    Runs of unchanged state are detected per day. Only a day's first and last runs can cross a day boundary, so
    each window partition holds either one day of a facility's data or at most two rows per day.
    """
    states = (
        _select_facility_rows(with_event_time(raw_df), "event_time")
        .groupBy("facility_code", col("event_time").alias("valid_from"))
        .agg(F.min(struct("facility_name", "latitude", "longitude")).alias("state"))
    )
    state = col("state")
    day_window = Window.partitionBy("facility_code", "day").orderBy("valid_from")
    runs = (
        states.withColumn("day", period_number("valid_from", DAY))
        .withColumn("previous", lag(state).over(day_window))
        .where(~state.eqNullSafe(col("previous")))
        .withColumn("valid_to", lead("valid_from").over(day_window))
    )
    is_interior = col("previous").isNotNull() & col("valid_to").isNotNull()
    columns = ("facility_code", "valid_from", "valid_to", "state.*")
    return (
        runs.where(is_interior)
        .select(*columns)
        .unionByName(_merge_adjacent_runs(runs.where(~is_interior)).select(*columns))
    )


def _merge_adjacent_runs(boundary_runs: DataFrame) -> DataFrame:
    """Merge each day's first run into the preceding run if they have the same state."""
    facility_window = Window.partitionBy("facility_code").orderBy("valid_from")
    is_continuation = col("previous").isNull() & col("state").eqNullSafe(
        lag("state").over(facility_window)
    )
    return (
        boundary_runs.withColumns(
            {
                "continues": is_continuation,
                "valid_to": coalesce(
                    "valid_to", lead("valid_from").over(facility_window)
                ),
            }
        )
        .withColumn("period", count_if(~col("continues")).over(facility_window))
        .groupBy("facility_code", "period", "state")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
    )
