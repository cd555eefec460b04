"""Builders for small synthetic test inputs and helpers for comparing results."""

import json
import math
import time
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from gridflow.market import MARKET_TIME
from gridflow.operators.model import measurements
from gridflow.schemas import DELIVERY, LOG, MESSAGE_KEYS, READING

NAN = math.nan
WEEK_START = datetime(2026, 5, 9, tzinfo=MARKET_TIME)
CSV_HEADER = ",".join(READING.names)


def at(minutes: float) -> datetime:
    """Return the UTC datetime ``minutes`` after ``WEEK_START``."""
    return (WEEK_START + timedelta(minutes=minutes)).astimezone(timezone.utc)


def to_iso_timestamp(minutes: float) -> str:
    return at(minutes).astimezone(MARKET_TIME).isoformat()


def reading(minutes: float = 0, **changes) -> dict:
    row = dict(
        facility_name="Alpha",
        facility_code="A",
        unit_code="A1",
        power_mw=10.0,
        emissions_t=1.0,
    )
    return {
        **row,
        "timestamp": to_iso_timestamp(minutes),
        "lat": -33.5,
        "lon": 151.0,
        **changes,
    }


def log_row(minutes: float | None = 0, received_minutes: float = 0, **changes) -> dict:
    row = dict(
        facility_name="Alpha",
        facility_code="A",
        unit_code="A1",
        power_mw=10.0,
        emissions_t=1.0,
    )
    row = {**row, "latitude": -33.5, "longitude": 151.0, **changes}
    has_coordinates = None not in (row["latitude"], row["longitude"])
    return {
        "received_at": at(received_minutes),
        "event_time": None if minutes is None else at(minutes),
        "geometry": (
            {"x": row["longitude"], "y": row["latitude"]} if has_coordinates else None
        ),
        **row,
    }


def payload(minutes: float = 0, without: str | None = None, **changes) -> bytes:
    row = reading(minutes, **changes)
    return json.dumps(
        {key: row[key] for key in (*MESSAGE_KEYS, *changes) if key != without}
    ).encode()


def delivery_rows(payloads, first_id: int = 0) -> list[dict]:
    return [
        {
            "delivery_id": delivery_id,
            "delivered_at": at(10 * delivery_id),
            "payload": content,
        }
        for delivery_id, content in enumerate(payloads, first_id)
    ]


def entry(code, name="Alpha", lat=-33.5, lng=151.0) -> dict:
    return {"code": code, "name": name, "location": {"lat": lat, "lng": lng}}


def catalogue_response(response_id: int, body, fetched: float = 0, **changes) -> dict:
    text = json.dumps({"data": body}) if isinstance(body, list) else body
    row = {"response_id": response_id, "network_id": "NEM", "status_id": "operating"}
    return {**row, "fetched_at": at(fetched), "body": text, **changes}


def series(unit_code, *points) -> dict:
    """Build the time series for one unit. Tuple points are interpreted as (minutes, value)."""
    data = [
        [to_iso_timestamp(point[0]), point[1]] if isinstance(point, tuple) else point
        for point in points
    ]
    return {"columns": {"unit_code": unit_code}, "data": data}


def metric_body(*results) -> str:
    return json.dumps({"data": [{"results": list(results)}]})


def metric_response(
    response_id: int, code, metric: str, body, status: int = 200, fetched: float = 0
) -> dict:
    row = {"response_id": response_id, "facility_code": code, "metric": metric}
    return {**row, "fetched_at": at(fetched), "status_code": status, "body": body}


def period_response(start: float, end: float, *args, **kwargs) -> dict:
    return {
        **metric_response(*args, **kwargs),
        "period_start": at(start),
        "period_end": at(end),
    }


def make_df(spark, schema, rows) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def make_raw_df(spark, rows) -> DataFrame:
    return make_df(spark, READING, rows)


def make_measurement_df(spark, rows) -> DataFrame:
    return measurements(make_raw_df(spark, rows))


def make_log_df(spark, rows) -> DataFrame:
    return make_df(spark, LOG, rows)


def make_delivery_df(spark, payloads) -> DataFrame:
    return make_df(spark, DELIVERY, delivery_rows(payloads))


def write_parquet(path: Path, schema, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows in order as dicts, with timestamps as timezone-aware datetimes."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns) -> list[tuple]:
    return [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]


def values(df: DataFrame, column) -> list:
    return [value for value, in collect_tuples(df, column)]


def collect_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows as a multiset, treating NaN values as equal."""
    return Counter(
        tuple("NaN" if value != value else value for value in row)
        for row in collect_tuples(df, *columns)
    )


def evaluate_column_function(
    spark, function, inputs: list, arrow_type: pa.DataType
) -> list:
    """Apply a column function to each input and collect the results."""
    df = spark.createDataFrame(pa.table({"input": pa.array(inputs, arrow_type)}))
    return values(df, function("input").alias("out"))


def with_row_counter(df: DataFrame):
    """Return an equivalent DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_row(row):
        row_counter.add(1)
        return row

    return (
        df.sparkSession.createDataFrame(df.coalesce(2).rdd.map(count_row), df.schema),
        row_counter,
    )


def list_data_files(directory: Path, suffix: str) -> list[Path]:
    return sorted(directory.rglob(f"[!_.]*{suffix}"))


class Interrupted(Exception):
    """Raised to simulate an external interruption of a job."""


def make_file_backed_topic(directory: Path):
    """Create a fake topic that writes each connection's payloads to a file for ``Feed.read_stream`` to read."""
    directory.mkdir(exist_ok=True)

    @contextmanager
    def connect():
        with open(directory / f"{time.time_ns()}-{uuid.uuid4().hex}.txt", "wb") as file:
            yield lambda content: file.write(content + b"\n")

    return connect


def read_lines(directory: Path) -> list[str]:
    return [
        line
        for file in list_data_files(directory, ".txt")
        for line in file.read_text().splitlines()
    ]


def count_parquet_rows(directory: Path) -> int:
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_data_files(directory, ".parquet")
    )
