"""Metrics service client that sends requests from the executors through a caller-supplied transport."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from gridflow.execution import register_module_by_value
from gridflow.schemas import STRING, record

register_module_by_value(__name__)

Request = Mapping[str, Any]
Response = tuple[int | None, str | None]

# Takes a request's columns and the bearer token. Returns status and body, both None if there is no response.
Transport = Callable[[Request, str], Response]

_RECORDED = "recorded"
# Response bodies are large, so limit how many are held in memory at once.
_ANSWERS_PER_BATCH = 256


def send_requests(
    requests: DataFrame,
    transport: Transport,
    token: str,
    connections: int | None = None,
) -> DataFrame:
    """Send each request and add ``status_code`` and ``body`` columns. Error responses are kept and not retried.

    At most ``connections`` requests run concurrently. The token is passed only in the task closure and never appears
    in a column, query plan or config. Every action on the result resends the requests, so materialize it first.
    """
    request_schema = StructType(
        [field for field in requests.schema if field.name != _RECORDED]
    )
    request_columns = request_schema.fieldNames()

    def fetch_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _ANSWERS_PER_BATCH):
                chunk = batch.slice(offset, _ANSWERS_PER_BATCH)
                statuses, bodies = zip(
                    *(transport(request, token) for request in chunk.to_pylist())
                )
                responses = chunk.select(request_columns).append_column(
                    "status_code", pa.array(statuses, pa.int32())
                )
                yield responses.append_column("body", pa.array(bodies, pa.string()))

    if connections is not None:
        requests = requests.repartition(connections)
    return requests.mapInArrow(
        fetch_responses,
        request_schema.add("status_code", "integer").add("body", "string"),
    )


def http_transport(base_url: str, timeout_seconds: float = 60) -> Transport:
    """Return a transport that sends catalogue and metric requests to the service at ``base_url``."""

    def get(request: Request, token: str) -> Response:
        http_request = urllib.request.Request(
            base_url.rstrip("/") + request_target(request)
        )
        http_request.add_unredirected_header("Authorization", f"Bearer {token}")
        try:
            with _open_url(http_request, timeout_seconds) as response:
                return response.status, response.read().decode(errors="replace")
        except (OSError, http.client.HTTPException):
            return None, None

    return get


def _open_url(http_request: urllib.request.Request, timeout_seconds: float):
    try:
        return urllib.request.urlopen(http_request, timeout=timeout_seconds)
    except urllib.error.HTTPError as error_response:
        return error_response


def request_target(request: Request) -> str:
    """Build the URL path and query string for a request."""
    if "metric" not in request:
        return "/facilities/?" + urllib.parse.urlencode(
            {key: request[key] for key in ("network_id", "status_id")}
        )
    query = {
        "metrics": request["metric"],
        "interval": request["request_interval"],
        "facility_code": request["facility_code"],
        "date_start": request["date_start"],
        "date_end": request["date_end"],
    }
    return f"/data/facilities/{urllib.parse.quote(request['network_id'], safe='')}?{urllib.parse.urlencode(query)}"


def read_saved_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read saved response bodies, one per file, into the landed response schema.

    Partition folders hold the request parameters: ``network_id=NEM/status_id=operating/`` for a catalogue,
    and ``facility_code=ALPHA/metric=power/`` for a time series. A file's modification time is used as its fetch time.
    """
    request_columns = spark.read.text(path).drop("value").columns
    # Declare partition columns as strings so that a code such as 007 is not inferred as a number.
    files = spark.read.schema(
        record(**dict.fromkeys(["value", *request_columns], STRING))
    ).text(path, wholetext=True)
    return files.select(
        xxhash64("_metadata.file_path").alias("response_id"),
        *request_columns,
        col("_metadata.file_modification_time").alias("fetched_at"),
        lit(http.client.OK.value).alias("status_code"),
        col("value").alias("body"),
    )


def with_recorded_responses(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Join metric requests to their recorded responses, one per facility and metric, for ``replay_transport``.

    The recordings are as large as the dataset, so a join routes each response to the task that needs it.
    """
    recorded_df = responses.select(
        "facility_code", "metric", struct("status_code", "body").alias(_RECORDED)
    )
    return requests.join(recorded_df, ["facility_code", "metric"], "left")


def replay_transport(request: Request, token: str) -> Response:
    """Return the request's recorded response. Use this transport for backfills and offline work."""
    recorded = request[_RECORDED]
    return (recorded["status_code"], recorded["body"]) if recorded else (None, None)
