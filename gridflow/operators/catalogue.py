"""Build the facility catalogue, with one current row per facility, from landed API responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    posexplode,
    struct,
    trim,
    when,
    zeroifnull,
)

from gridflow.functions.documents import parse_object
from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.functions.geo import distance_m, is_on_globe
from gridflow.functions.numbers import nan_to_null
from gridflow.market import DEFAULT_SELECTION, METRICS, Selection
from gridflow.operators.joins import join_aggregate, filter_by_batch_keys
from gridflow.schemas import CATALOGUE_BODY, CATALOGUE_RESPONSE, FACILITY_COLUMNS

LOCATION_TOLERANCE_M = 500.0


def parse_catalogues(
    responses: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Parse the selected responses into ``entries``, setting a rejection ``reason`` on invalid responses."""
    selected = responses.where(
        (col("network_id") == selection.network_id)
        & (col("status_id") == selection.status_id)
    )
    document = col("document")
    return with_pushdown_barrier(
        selected, "document", parse_object("body", CATALOGUE_BODY)
    ).select(
        *CATALOGUE_RESPONSE.names,
        document["data"].alias("entries"),
        when(document.isNull(), "bad_body")
        .when(document["data"].isNull(), "no_data")
        .alias("reason"),
    )


def rejected_catalogues(parsed: DataFrame) -> DataFrame:
    return parsed.where(col("reason").isNotNull()).drop("entries")


def get_latest_entries(parsed: DataFrame) -> DataFrame:
    """Return the latest name and coordinates per facility code. Nulls are not filled from older entries."""
    entries = parsed.select(
        "fetched_at", "response_id", posexplode("entries").alias("position", "entry")
    )
    return (
        entries.where(col("entry.code").isNotNull())
        .groupBy(col("entry.code").alias("facility_code"))
        .agg(
            max_by("entry", struct("fetched_at", "response_id", "position")).alias(
                "entry"
            )
        )
        .select(
            "facility_code",
            col("entry.name").alias("facility_name"),
            nan_to_null("entry.location.lat").alias("lat"),
            nan_to_null("entry.location.lng").alias("lon"),
        )
    )


def get_current_facilities(
    responses: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Return the current catalogue snapshot from all landed responses."""
    return get_latest_entries(parse_catalogues(responses, selection))


def build_metric_requests(
    facilities: DataFrame, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build one request per facility and metric."""
    start, end = selection.local_bounds
    return facilities.select(
        "facility_code",
        explode(lit(list(METRICS))).alias("metric"),
        lit(selection.network_id).alias("network_id"),
        lit(selection.interval).alias("request_interval"),
        lit(start).alias("date_start"),
        lit(end).alias("date_end"),
    )


def coverage(facilities: DataFrame, raw: DataFrame) -> DataFrame:
    """Report whether each trimmed code is in the catalogue, the readings or both, with row and unit counts."""
    code = trim("facility_code").alias("facility_code")
    catalogue_codes = facilities.select(code, lit(True).alias("listed")).distinct()
    reading_counts = (
        raw.where(col("facility_code").isNotNull())
        .groupBy(code)
        .agg(
            count("*").alias("reading_rows"),
            count_distinct(trim("unit_code")).alias("unit_count"),
        )
    )
    status = when(col("listed").isNull(), "unlisted").when(
        col("reading_rows").isNull(), "no_readings"
    )
    return catalogue_codes.join(reading_counts, "facility_code", "full").select(
        "facility_code",
        status.otherwise("covered").alias("coverage"),
        zeroifnull("reading_rows").alias("reading_rows"),
        zeroifnull("unit_count").alias("unit_count"),
    )


def find_location_mismatches(
    facility_dim: DataFrame,
    catalogue: DataFrame,
    tolerance_m: float = LOCATION_TOLERANCE_M,
) -> DataFrame:
    """Return facility dimension rows that are more than ``tolerance_m`` from their catalogue location."""
    locations = catalogue.where(is_on_globe("lat", "lon")).select(
        "facility_code", col("lat").alias("listed_lat"), col("lon").alias("listed_lon")
    )
    return (
        join_aggregate(
            facility_dim.where(is_on_globe("latitude", "longitude")),
            locations,
            ["facility_code"],
        )
        .withColumn(
            "distance_m",
            distance_m("latitude", "longitude", "listed_lat", "listed_lon"),
        )
        .where(col("distance_m") > tolerance_m)
        .select(*FACILITY_COLUMNS, "listed_lat", "listed_lon", "distance_m")
    )


def catalogue_alerts(log: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return log rows whose facility code or name does not match the catalogue, ignoring surrounding spaces."""
    lookup = facilities.select(
        col("facility_code").alias("listed_code"),
        col("facility_name").alias("listed_name"),
    )
    lookup = filter_by_batch_keys(
        lookup, log.select(trim("facility_code").alias("listed_code")), ["listed_code"]
    )
    name_mismatch = trim("facility_name") != trim("listed_name")
    issue = when(col("listed_code").isNull(), "unlisted").when(
        name_mismatch, "other_name"
    )
    return (
        log.join(lookup, trim("facility_code") == col("listed_code"), "left")
        .withColumn("issue", issue)
        .where(col("issue").isNotNull())
        .select(
            "received_at",
            "event_time",
            "facility_code",
            "unit_code",
            "facility_name",
            "listed_name",
            "issue",
        )
    )
