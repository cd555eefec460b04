"""Query the metrics service, land its responses, and convert them to the raw readings CSV."""

import logging
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    lit,
    when,
    xxhash64,
)

from gridflow.execution import cached, run_concurrently
from gridflow.market import DEFAULT_SELECTION, Selection
from gridflow.operators import catalogue, pairing, refetches, responses
from gridflow.sources import csv
from gridflow.sources.scratch import scratch_tables
from gridflow.sources.service import Transport, send_requests
from gridflow.sources.tables import Table

logger = logging.getLogger(__name__)

# Number of concurrent requests to the service.
CONNECTIONS = 8


def build_catalogue_request(
    spark: SparkSession, selection: Selection = DEFAULT_SELECTION
) -> DataFrame:
    """Build the single request for the facility catalogue."""
    return spark.range(1).select(
        lit(selection.network_id).alias("network_id"),
        lit(selection.status_id).alias("status_id"),
    )


def fetch_and_land_responses(
    requests_df: DataFrame,
    transport: Transport,
    token: str,
    landing: Table,
    connections: int | None = None,
) -> None:
    """Send requests and append every response, including errors, to ``landing`` with an ID and fetch timestamp."""
    responses_df = send_requests(requests_df, transport, token, connections)
    request_columns = [
        name for name in responses_df.columns if name in requests_df.columns
    ]
    audit_columns = {
        "response_id": xxhash64(lit(uuid.uuid4().hex), *request_columns),
        "fetched_at": current_timestamp(),
    }
    observation = Observation()
    success_count = count_if(col("status_code").between(200, 299))
    landing.append(
        responses_df.withColumns(audit_columns).observe(
            observation, count("*").alias("asked"), success_count.alias("served")
        )
    )
    logger.info(
        "Sent %(asked)d requests, of which %(served)d were served.", observation.get
    )


def fetch(
    transport: Transport,
    token: str,
    catalogues: Table,
    metrics: Table,
    selection: Selection = DEFAULT_SELECTION,
    connections: int = CONNECTIONS,
) -> None:
    """Fetch and land the catalogue, then the power and emissions metrics for every listed facility."""
    fetch_and_land_responses(
        build_catalogue_request(catalogues.spark, selection),
        transport,
        token,
        catalogues,
    )
    facilities_df = catalogue.get_current_facilities(catalogues.read(), selection)
    fetch_and_land_responses(
        catalogue.build_metric_requests(facilities_df, selection),
        transport,
        token,
        metrics,
        connections,
    )


def retry_unanswered_requests(
    transport: Transport,
    token: str,
    catalogues: Table,
    metrics: Table,
    selection: Selection = DEFAULT_SELECTION,
    connections: int = CONNECTIONS,
) -> None:
    """After a ``fetch``, retry once for each series whose latest response is missing or unusable."""
    requests_df = catalogue.build_metric_requests(
        catalogue.get_current_facilities(catalogues.read(), selection), selection
    )
    unanswered_df = responses.find_unanswered_requests(
        requests_df, responses.filter_by_period(metrics.read(), selection)
    )
    fetch_and_land_responses(
        unanswered_df.drop("reason"), transport, token, metrics, connections
    )


def list_facilities(
    catalogues_df: DataFrame,
    quarantine: Table,
    selection: Selection = DEFAULT_SELECTION,
) -> DataFrame:
    """Return the current facilities, and quarantine responses without a parseable facility list."""
    parsed_df = catalogue.parse_catalogues(catalogues_df, selection)
    quarantine.replace(catalogue.rejected_catalogues(parsed_df))
    return catalogue.get_latest_entries(parsed_df)


def retrieve(
    catalogues_df: DataFrame,
    metrics_df: DataFrame,
    raw_csv: str,
    quarantine_dir: str,
    selection: Selection = DEFAULT_SELECTION,
    by_time: bool = False,
) -> bool:
    """Write the raw readings CSV for the selected period unless it exists. Return whether it was written.

    By default, each facility's first series are paired by position; with ``by_time``, all its units are paired by time.
    Unusable responses do not fail the job; they are written under ``quarantine_dir`` with a rejection reason.
    """
    spark = metrics_df.sparkSession
    rejected_catalogues = Table(spark, f"{quarantine_dir}/rejected_catalogues")
    rejected_responses = Table(spark, f"{quarantine_dir}/rejected_responses")

    def write_raw_csv(output_dir: str) -> None:
        facilities_df = list_facilities(catalogues_df, rejected_catalogues, selection)
        latest_df = responses.parse_responses(
            responses.get_latest_responses(
                responses.filter_by_period(metrics_df, selection)
            )
        )
        with cached(_drop_usable_bodies(latest_df)) as parsed_df:
            pair_series = pairing.raw_by_time if by_time else pairing.pair_by_position
            run_concurrently(
                spark,
                lambda: rejected_responses.replace(
                    responses.rejected_responses(parsed_df)
                ),
                lambda: csv.write_csv(
                    pair_series(
                        responses.filter_usable_responses(parsed_df), facilities_df
                    ),
                    output_dir,
                ),
            )

    return csv.cache_if_absent(spark, raw_csv, write_raw_csv)


def apply_refetches(
    original_df: DataFrame, refetched_df: DataFrame, readings: Table, quarantine: Table
) -> None:
    """Merge the latest original responses with all refetched responses and overwrite ``readings``.

    Unusable responses are written to ``quarantine`` with a rejection reason.
    """
    combined_df = responses.get_latest_responses(original_df).unionByName(
        refetched_df, allowMissingColumns=True
    )
    with scratch_tables(readings.spark, "refetches") as materialize:
        parsed_df = materialize(
            _drop_usable_bodies(responses.parse_responses(combined_df))
        )
        run_concurrently(
            readings.spark,
            lambda: quarantine.replace(responses.rejected_responses(parsed_df)),
            lambda: readings.replace(refetches.merge_refetched_readings(parsed_df)),
        )


def _drop_usable_bodies(parsed_df: DataFrame) -> DataFrame:
    """Null out ``body`` for usable responses. Only the quarantine needs it, and it would double the stored size."""
    return parsed_df.withColumn("body", when(col("reason").isNotNull(), col("body")))
