"""Build the tables for the map dashboard. All transformations except ``placeholders`` take status rows."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    count_distinct,
    floor,
    inline,
    lit,
    struct,
    when,
)

from gridflow.functions.geo import is_on_globe
from gridflow.functions.numbers import finite_or_null, is_finite, three_decimals
from gridflow.functions.text import format_template, html_text, null_to_empty
from gridflow.functions.times import iso_text
from gridflow.operators.ordering import get_first_rows
from gridflow.operators.status import DISPLAY_ORDER
from gridflow.schemas import FACILITY_COLUMNS, LOG, MEASURES, STATUS_COLUMNS


class DisplayMetric(NamedTuple):
    title: str
    column: str
    unit: str


DISPLAY_METRICS = {
    "power": DisplayMetric("Power", "power_mw", "MW"),
    "emissions": DisplayMetric("Emissions", "emissions_t", "t"),
}

# Display settings: row limits, viewport defaults for populated and empty maps, and marker text templates.
PREVIEW_ROWS = 30
PLACEHOLDER_ROWS = 300
ZOOM = 5
EMPTY_MAP_LAT = -25.0
EMPTY_MAP_LON = 134.0
EMPTY_MAP_ZOOM = 4
NO_VALUE_LABEL = "Waiting for stream"
TOOLTIP = "{name} | {label}"
POPUP = "<b>{name}</b><br>Facility code: {code}<br>Unit code: {unit}<br>Latest time: {time}<br>{metric}: {label}"


def placeholders(facilities: DataFrame, count: int = PLACEHOLDER_ROWS) -> DataFrame:
    """Build status rows with null readings for the first ``count`` facilities, shown until a message arrives."""
    first_facilities = (
        facilities.select(*FACILITY_COLUMNS).orderBy(*FACILITY_COLUMNS).limit(count)
    )
    null_cols = {
        name: lit(None).cast(LOG[name].dataType)
        for name in STATUS_COLUMNS
        if name not in FACILITY_COLUMNS
    }
    return first_facilities.withColumns(null_cols).select(*STATUS_COLUMNS)


def preview(status: DataFrame, count: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``count`` rows ordered by facility name, with a ``position`` column."""
    return get_first_rows(status, DISPLAY_ORDER, count, "position")


def compute_viewport(status: DataFrame) -> DataFrame:
    """Return one row with the map's centre and zoom. Each coordinate is averaged over its finite values."""
    has_rows = F.count("*") > 0
    return status.select(
        when(has_rows, avg(finite_or_null("latitude")))
        .otherwise(EMPTY_MAP_LAT)
        .alias("centre_lat"),
        when(has_rows, avg(finite_or_null("longitude")))
        .otherwise(EMPTY_MAP_LON)
        .alias("centre_lon"),
        when(has_rows, ZOOM).otherwise(EMPTY_MAP_ZOOM).alias("zoom"),
        F.count("*").alias("rows_shown"),
    )


def markers(status: DataFrame, *metrics: str) -> DataFrame:
    """Build a marker (value, ``label``, ``tooltip``, ``popup_html``) per metric for each row with finite coordinates.

    The popup is escaped HTML. The tooltip is plain text.
    """
    labels = array(
        *(_build_metric_label(DISPLAY_METRICS[metric]) for metric in metrics)
    )
    tooltip = format_template(
        TOOLTIP, name=null_to_empty("facility_name"), label="label"
    )
    popup = format_template(
        POPUP,
        name=html_text("facility_name"),
        code=html_text("facility_code"),
        unit=html_text("unit_code"),
        time=null_to_empty(iso_text("event_time")),
        metric="metric",
        label="label",
    )
    labelled = status.where(is_finite("latitude", "longitude")).select(
        "*", inline(labels)
    )
    return labelled.withColumns({"tooltip": tooltip, "popup_html": popup})


def _build_metric_label(metric: DisplayMetric) -> Column:
    text = coalesce(
        concat(three_decimals(metric.column), lit(f" {metric.unit}")),
        lit(NO_VALUE_LABEL),
    )
    value = finite_or_null(metric.column)
    return struct(
        lit(metric.title).alias("metric"),
        value.alias("metric_value"),
        text.alias("label"),
    )


def aggregate_grid_cells(status: DataFrame) -> DataFrame:
    """Deduplicate status rows and aggregate them into one-degree grid cells."""
    return (
        status.where(is_on_globe("latitude", "longitude"))
        .distinct()
        .groupBy(
            floor("latitude").cast("int").alias("cell_lat"),
            floor("longitude").cast("int").alias("cell_lon"),
        )
        .agg(
            F.count("*").alias("markers"),
            count_distinct("facility_code").alias("facilities"),
            avg("latitude").alias("centre_lat"),
            avg("longitude").alias("centre_lon"),
            *(F.sum(finite_or_null(name)).alias(name) for name in MEASURES),
        )
    )
