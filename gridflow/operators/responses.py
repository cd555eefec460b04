"""Filter, parse and validate metric responses, and extract their data points."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    get,
    inline,
    max_by,
    posexplode,
    struct,
    when,
)

from gridflow.functions.documents import parse_object
from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.functions.numbers import parse_decimal
from gridflow.functions.times import parse_instant
from gridflow.market import DEFAULT_SELECTION, METRICS, Selection
from gridflow.schemas import METRIC_BODY, METRIC_RESPONSE

# HTTP statuses the API returns for failed requests. For any other status, validity depends on the body.
ERROR_STATUSES = (400, 401, 403, 404, 416, 422, 500)


def filter_by_period(responses: DataFrame, selection: Selection) -> DataFrame:
    """Keep responses requested for exactly the selected period, or all of them if there are no period columns."""
    if "period_start" in responses.columns:
        return responses.where(
            (col("period_start") == selection.start)
            & (col("period_end") == selection.end)
        )
    if "date_start" in responses.columns:
        start, end = selection.local_bounds
        return responses.where((col("date_start") == start) & (col("date_end") == end))
    return responses


def get_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response per facility and metric, whether or not it is usable.

    Grouping by facility alone keeps both metrics in one partition, so pairing them and joining
    the catalogue need no further shuffle.
    """
    response = struct(
        *(name for name in METRIC_RESPONSE.names if name != "facility_code")
    )
    fetch_order = struct("fetched_at", "response_id")
    latest_per_metric = (
        max_by(response, when(col("metric") == metric, fetch_order))
        for metric in METRICS
    )
    return (
        responses.where(col("facility_code").isNotNull() & col("metric").isin(*METRICS))
        .groupBy("facility_code")
        .agg(array_compact(array(*latest_per_metric)).alias("answers"))
        .select("facility_code", inline("answers"))
        .select(*METRIC_RESPONSE.names)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``series``, one per unit, and add a rejection ``reason`` if it is unusable."""
    is_error = col("status_code").isin(*ERROR_STATUSES)
    document = when(is_error, None).otherwise(parse_object("body", METRIC_BODY))
    series = get("document.data", 0)["results"]
    reason = (
        when(is_error, "error_status")
        .when(col("document").isNull(), "bad_body")
        .when(get(series, 0).isNull(), "no_series")
    )
    return with_pushdown_barrier(responses, "document", document).select(
        *responses.columns, series.alias("series"), reason.alias("reason")
    )


def rejected_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNotNull()).drop("series")


def filter_usable_responses(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNull()).select(
        "facility_code", "metric", "series"
    )


def get_latest_series(responses: DataFrame) -> DataFrame:
    """Return the latest ``series`` per ``facility_code`` and ``metric`` if usable, never falling back to older ones."""
    return filter_usable_responses(parse_responses(get_latest_responses(responses)))


def find_unanswered_requests(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Find requests whose latest response is missing or unusable, with the ``reason``.

    Each such request leaves its facility without readings.
    """
    latest_responses = parse_responses(get_latest_responses(responses)).select(
        "facility_code", "metric", "response_id", "reason"
    )
    reason = when(col("response_id").isNull(), "no_response").otherwise(col("reason"))
    return (
        requests.join(latest_responses, ["facility_code", "metric"], "left")
        .select(*requests.columns, reason.alias("reason"))
        .where(col("reason").isNotNull())
    )


def point_time(point: Column) -> Column:
    """Return the timestamp string of a ``[time, value]`` point."""
    return get(point, 0)


def point_value(point: Column) -> Column:
    """Return the value of a ``[time, value]`` point, or null if it is missing or not numeric."""
    return parse_decimal(get(point, 1))


def explode_points(usable_responses: DataFrame) -> DataFrame:
    """Explode ``series`` into one row per point with a parseable timestamp, keeping the other columns.

    Positions are assigned before invalid points are dropped.
    """
    passthrough_cols = [name for name in usable_responses.columns if name != "series"]
    unit_series = usable_responses.select(
        *passthrough_cols, posexplode("series").alias("series_no", "unit")
    ).select(
        *passthrough_cols,
        "series_no",
        "unit.columns.unit_code",
        col("unit.data").alias("points")
    )
    # A facility with many units arrives as one row, so repartition its series before exploding to avoid skew.
    points = unit_series.repartition("facility_code", "unit_code").select(
        *passthrough_cols,
        "series_no",
        "unit_code",
        posexplode("points").alias("point_no", "point")
    )
    return (
        with_pushdown_barrier(
            points, "event_time", parse_instant(point_time(col("point")))
        )
        .where(col("event_time").isNotNull())
        .withColumn("metric_value", point_value(col("point")))
        .select(
            *passthrough_cols,
            "series_no",
            "point_no",
            "unit_code",
            "event_time",
            "metric_value"
        )
    )


def get_points_in_period(
    usable_responses: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the points from all series that fall within the selected period."""
    event_time = col("event_time")
    return explode_points(usable_responses).where(
        (event_time >= selection.start) & (event_time < selection.end)
    )
