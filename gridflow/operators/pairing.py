"""Pair a facility's power series with its emissions series.

All functions take usable responses, at most one per facility and metric.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array_size,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    max_by,
    shiftleft,
    when,
    zeroifnull,
)

from gridflow.functions.times import iso_text, parse_instant
from gridflow.market import EMISSIONS, METRICS, POWER
from gridflow.operators.responses import explode_points, point_time, point_value
from gridflow.schemas import READING, READING_KEY

_FACILITY_ATTRIBUTES = ("facility_name", "lat", "lon")


def pair_by_position(usable: DataFrame, facilities: DataFrame) -> DataFrame:
    """Build raw readings by zipping the first power series with the first emissions series.

    The timestamp and unit come from the power series. Additional units are dropped and a gap misaligns all later
    emissions; ``audit_positional_pairing`` measures both problems, and ``pair_by_time`` avoids them.
    """
    pairs = _get_first_series(usable).join(facilities, "facility_code")
    return (
        pairs.select(
            "facility_code",
            *_FACILITY_ATTRIBUTES,
            f"{POWER}.columns.unit_code",
            explode(_zipped_points()).alias("pair"),
        )
        .withColumns(
            {
                "timestamp": point_time(col("pair")[POWER]),
                "power_mw": point_value(col("pair")[POWER]),
                "emissions_t": point_value(col("pair")[EMISSIONS]),
            }
        )
        .select(*READING.names)
    )


def audit_positional_pairing(usable: DataFrame) -> DataFrame:
    """Report the data that positional pairing would drop or misalign for each facility."""

    def is_misaligned(pair: Column) -> Column:
        same_instant = parse_instant(point_time(pair[POWER])) == parse_instant(
            point_time(pair[EMISSIONS])
        )
        return ~coalesce(same_instant, lit(False))

    same_unit = col(f"{POWER}.columns.unit_code") == col(
        f"{EMISSIONS}.columns.unit_code"
    )
    return _get_first_series(usable).select(
        "facility_code",
        _point_count(POWER).cast("long").alias("power_points"),
        _point_count(EMISSIONS).cast("long").alias("emissions_points"),
        zeroifnull(array_size(F.filter(_zipped_points(), is_misaligned)))
        .cast("long")
        .alias("misaligned_pairs"),
        coalesce(same_unit, lit(False)).alias("same_unit"),
        (col("power_series") - 1).cast("long").alias("ignored_series"),
    )


def pair_by_time(usable: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return one reading per unit and event time present in both responses, keeping the last of any duplicate points."""
    points = explode_points(usable.join(facilities, "facility_code")).where(
        col("unit_code").isNotNull()
    )
    position = shiftleft(col("series_no").cast("long"), 32) + col("point_no")
    power_position, emissions_position = (
        when(col("metric") == metric, position) for metric in METRICS
    )
    return (
        points.groupBy(*READING_KEY, *_FACILITY_ATTRIBUTES)
        .agg(
            max_by("metric_value", power_position).alias("power_mw"),
            max_by("metric_value", emissions_position).alias("emissions_t"),
            ((count(power_position) > 0) & (count(emissions_position) > 0)).alias(
                "in_both"
            ),
        )
        .where("in_both")
        .select(*READING_KEY, "facility_name", "power_mw", "emissions_t", "lat", "lon")
    )


def raw_by_time(usable: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return ``pair_by_time`` output in the raw reading schema, as a drop-in replacement for ``pair_by_position``."""
    return (
        pair_by_time(usable, facilities)
        .withColumn("timestamp", iso_text("event_time"))
        .select(*READING.names)
    )


def _get_first_series(usable: DataFrame) -> DataFrame:
    """Return each metric's first series and the power series count for facilities with both responses."""

    def get_metric_value(metric: str, value: Column) -> Column:
        return any_value(when(col("metric") == metric, value), True)

    return (
        usable.groupBy("facility_code")
        .agg(
            *(
                get_metric_value(metric, get("series", 0)).alias(metric)
                for metric in METRICS
            ),
            get_metric_value(POWER, array_size("series")).alias("power_series"),
        )
        .dropna(subset=METRICS)
    )


def _point_count(metric: str) -> Column:
    return zeroifnull(array_size(f"{metric}.data"))


def _zipped_points() -> Column:
    zipped = arrays_zip(*(col(f"{metric}.data").alias(metric) for metric in METRICS))
    return F.slice(zipped, 1, least(*map(_point_count, METRICS)))
