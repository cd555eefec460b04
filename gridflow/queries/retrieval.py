"""Queries that transform landed API responses into readings."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gridflow.execution import run_concurrently, new_scratch_path
from gridflow.market import DEFAULT_SELECTION, Selection
from gridflow.operators import catalogue, cleaning, model, pairing, responses
from gridflow.plans import retrieval
from gridflow.sources import csv, service
from gridflow.sources.datasets import load
from gridflow.sources.model import BY_EVENT_DATE
from gridflow.sources.tables import DailyTable, Table

TWO_WEEKS = DEFAULT_SELECTION, Selection(
    start=DEFAULT_SELECTION.end, end=DEFAULT_SELECTION.end + timedelta(days=7)
)


def load_listed_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest catalogue entry for each operating facility in the network."""
    return catalogue.get_current_facilities(
        load(spark, data_dir, "catalogue_responses")
    )


def _load_latest_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.get_latest_series(load(spark, data_dir, "metric_responses"))


def catalogue_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current operating facilities. Responses without a parseable facility list are quarantined."""
    quarantine = Table(spark, new_scratch_path(spark, "rejected-catalogues"))
    return retrieval.list_facilities(
        load(spark, data_dir, "catalogue_responses"), quarantine
    )


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the catalogue with the readings, flagging facilities that are unlisted or have no readings."""
    return catalogue.coverage(
        load_listed_facilities(spark, data_dir), load(spark, data_dir, "raw_readings")
    )


def misplaced_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facilities whose reported location is over 500 metres from their catalogue location."""
    reported_facilities = model.facilities(load(spark, data_dir, "raw_readings"))
    return catalogue.find_location_mismatches(
        reported_facilities, load_listed_facilities(spark, data_dir)
    )


def fetch_metric_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch both metrics for every listed facility into a landing table by replaying recorded API responses."""
    requests = catalogue.build_metric_requests(load_listed_facilities(spark, data_dir))
    recorded_responses = responses.get_latest_responses(
        load(spark, data_dir, "metric_responses")
    )
    landing_table = Table(spark, new_scratch_path(spark, "metric-responses"))
    retrieval.fetch_and_land_responses(
        service.with_recorded_responses(requests, recorded_responses),
        service.replay_transport,
        token="",
        landing=landing_table,
        connections=spark.sparkContext.defaultParallelism,
    )
    return landing_table.read().select(*requests.columns, "status_code", "body")


def rejected_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine metric responses that cannot produce readings, and return them with their rejection reasons."""
    quarantine = Table(spark, new_scratch_path(spark, "rejected-responses"))
    parsed_responses = responses.parse_responses(
        load(spark, data_dir, "metric_responses")
    )
    quarantine.replace(responses.rejected_responses(parsed_responses))
    return quarantine.read().select(
        "response_id", "facility_code", "metric", "status_code", "reason"
    )


def unanswered_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry because a listed facility's latest response is missing or invalid."""
    requests = catalogue.build_metric_requests(load_listed_facilities(spark, data_dir))
    return responses.find_unanswered_requests(
        requests, load(spark, data_dir, "metric_responses")
    )


def series_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every unit's power and emissions data points in the requested week, one row per point."""
    return responses.get_points_in_period(_load_latest_series(spark, data_dir))


def retrieve_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw readings CSV from the landed responses, and return its rows."""
    output_dir = new_scratch_path(spark, "retrieval")
    catalogues = load(spark, data_dir, "catalogue_responses")
    metrics = load(spark, data_dir, "metric_responses")
    retrieval.retrieve(catalogues, metrics, f"{output_dir}/raw.csv", output_dir)
    return cleaning.well_formed(csv.read_cache(spark, f"{output_dir}/raw.csv"))


def retrieve_period_readings(
    spark: SparkSession, data_dir: str, periods: Sequence[Selection] = TWO_WEEKS
) -> DataFrame:
    """Write one raw readings CSV per period from the responses for that exact period, and return their union."""
    root_dir = new_scratch_path(spark, "periods")
    catalogues = load(spark, data_dir, "catalogue_responses")
    metrics = load(spark, data_dir, "period_responses")

    def retrieve_period(period: Selection) -> DataFrame:
        period_dir = f"{root_dir}/{period.period_name}"
        retrieval.retrieve(
            catalogues, metrics, f"{period_dir}/raw.csv", period_dir, period
        )
        raw_readings = cleaning.well_formed(
            csv.read_cache(spark, f"{period_dir}/raw.csv")
        )
        return raw_readings.select(lit(period.start).alias("period_start"), "*")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark, *(partial(retrieve_period, period) for period in periods)
        ),
    )


def apply_refetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert refetched data into the week's readings, write the result, and return each row with its outcome."""
    output_dir = new_scratch_path(spark, "refetched")
    readings_table = DailyTable(spark, f"{output_dir}/readings", BY_EVENT_DATE)
    originals = load(spark, data_dir, "metric_responses")
    refetched = load(spark, data_dir, "period_responses")
    retrieval.apply_refetches(
        originals,
        refetched,
        readings_table,
        Table(spark, f"{output_dir}/rejected_responses"),
    )
    return readings_table.read()


def pair_all_units_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings for all units, joining each unit's power and emissions on event time."""
    return pairing.pair_by_time(
        _load_latest_series(spark, data_dir), load_listed_facilities(spark, data_dir)
    )


def pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per facility, the data dropped or misaligned when each metric's first series is paired by position."""
    return pairing.audit_positional_pairing(_load_latest_series(spark, data_dir))
