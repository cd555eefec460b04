"""Gap backfill: build refetch requests and merge their responses with the original ones."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
)

from gridflow.functions.times import period_number, period_start
from gridflow.market import METRICS, SLOT
from gridflow.operators.responses import explode_points
from gridflow.schemas import MEASURES, READING_KEY

# Gaps separated by at most this interval are merged into one request.
MAX_MERGE_INTERVAL = timedelta(minutes=60)


def build_refetch_requests(
    gaps: DataFrame, max_merge_interval: timedelta = MAX_MERGE_INTERVAL
) -> DataFrame:
    """Merge each facility's unit gaps into request periods, one row per metric. Overlapping slots are counted once."""
    start, end = col("start"), col("end")
    # Keep at most one row per facility and slot, so window size is bounded by the time range, not the unit count.
    intervals = gaps.groupBy(
        "facility_code", period_number("gap_start", SLOT).alias("start")
    ).agg(F.max(period_number("gap_end", SLOT)).alias("end"))
    facility_window = Window.partitionBy("facility_code").orderBy("start")
    previous_max_end = F.max(end).over(
        facility_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_slots = greatest(end - greatest(start, previous_max_end), lit(0))
    return (
        intervals.withColumns(
            {
                "apart": start - previous_max_end > max_merge_interval // SLOT,
                "new_slots": new_slots,
            }
        )
        .withColumn("period", count_if("apart").over(facility_window))
        .groupBy("facility_code", "period")
        .agg(
            F.min(start).alias("start"),
            F.max(end).alias("end"),
            F.sum("new_slots").alias("missing_slots"),
        )
        .select(
            "facility_code",
            explode(lit(list(METRICS))).alias("metric"),
            period_start(start, SLOT).alias("period_start"),
            period_start(end, SLOT).alias("period_end"),
            "missing_slots",
        )
    )


def merge_refetched_readings(parsed: DataFrame) -> DataFrame:
    """Merge original responses and refetches (those with a ``period_start``) into one reading per unit and event time.

    Null values and refetched points outside their request period are ignored. The latest fetch takes precedence,
    then refetches, the higher response ID, and the later position in the body. ``outcome`` compares the result
    with the original responses only.
    """
    event_time = col("event_time")
    is_refetch = isnotnull("period_start")
    usable_responses = parsed.where(
        isnull("reason") & isnotnull("facility_code") & col("metric").isin(*METRICS)
    )
    points = explode_points(usable_responses.drop("body")).dropna(
        subset=["unit_code", "metric_value"]
    )
    valid_points = points.where(
        ~is_refetch
        | ((event_time >= col("period_start")) & (event_time < col("period_end")))
    )
    precedence = struct(
        "fetched_at", is_refetch, "response_id", "series_no", "point_no"
    )

    def get_latest_measures(condition: Column) -> Column:
        ranks = (
            when(condition & (col("metric") == metric), precedence)
            for metric in METRICS
        )
        return struct(
            *(
                max_by("metric_value", rank).alias(name)
                for name, rank in zip(MEASURES, ranks)
            )
        )

    readings = valid_points.groupBy(*READING_KEY).agg(
        get_latest_measures(lit(True)).alias("now"),
        get_latest_measures(~is_refetch).alias("before"),
        bool_and(is_refetch).alias("is_new"),
    )
    outcome = when(col("is_new"), "inserted").when(
        col("now") == col("before"), "unchanged"
    )
    return readings.select(
        *READING_KEY, "now.*", outcome.otherwise("updated").alias("outcome")
    )
