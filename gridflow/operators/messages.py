"""Serialize readings to and from JSON messages. Encoding and decoding support both batch and streaming DataFrames."""

from datetime import timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    count,
    count_if,
    from_json,
    isnull,
    lit,
    octet_length,
    regexp_replace,
    size,
    struct,
    to_json,
    when,
)

from gridflow.functions.documents import object_keys, parse_object
from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.functions.geo import point
from gridflow.functions.numbers import is_finite
from gridflow.functions.text import decode_utf8
from gridflow.functions.times import iso_text
from gridflow.market import MARKET_TIME
from gridflow.operators.cleaning import is_complete, parse_times, with_event_time
from gridflow.operators.ordering import get_first_rows, add_row_index, sort_balanced
from gridflow.schemas import (
    DELIVERY,
    LOG,
    MESSAGE_KEYS,
    READING,
    READING_NUMERIC_COLUMNS,
)

EVENT_ORDER = (
    "event_time",
    "facility_code",
    "unit_code",
    "facility_name",
    "power_mw",
    "emissions_t",
    "lat",
    "lon",
)

# Spark serializes infinity as a string. Use a number that overflows a double instead, which parses back to infinity.
_INFINITY_AS_NUMBER = (
    rf'''("(?:{"|".join(READING_NUMERIC_COLUMNS)})":)"(?<sign>-?)Infinity"''',
    "$1${sign}1e999",
)


def has_publishable_fields() -> Column:
    return is_complete() & is_finite(*READING_NUMERIC_COLUMNS)


def filter_publishable(raw_df: DataFrame) -> DataFrame:
    """Keep raw rows with all fields present, finite numbers and a parseable timestamp. Duplicates are preserved."""
    return with_event_time(raw_df.where(has_publishable_fields()))


def payload(timestamp: Column | None = None) -> Column:
    """Serialize a reading as single-line JSON. ``timestamp`` defaults to the event time at the market's UTC offset."""
    timestamp = iso_text("event_time") if timestamp is None else timestamp
    fields = (
        timestamp.alias(key) if key == "timestamp" else key for key in MESSAGE_KEYS
    )
    text = to_json(struct(*fields), {"ignoreNullFields": "false"})
    normalized = when(is_finite(*READING_NUMERIC_COLUMNS), text).otherwise(
        regexp_replace(text, *_INFINITY_AS_NUMBER)
    )
    return normalized.alias("payload")


def encode(df: DataFrame, zone: timezone = MARKET_TIME) -> DataFrame:
    """Return any passthrough columns, followed by the eight message fields and their JSON ``payload``."""
    passthrough_columns = [
        name for name in df.columns if name not in (*MESSAGE_KEYS, "event_time")
    ]
    timestamped_df = df.withColumn("timestamp", iso_text("event_time", zone))
    return timestamped_df.select(
        *passthrough_columns, *MESSAGE_KEYS, payload(col("timestamp"))
    )


def ordered_messages(df: DataFrame) -> DataFrame:
    """Encode rows as messages in event order."""
    return encode(sort_balanced(df, EVENT_ORDER))


def numbered_messages(df: DataFrame, cap: int | None = None) -> DataFrame:
    """Encode messages in event order with a ``seq`` index, limited to the first ``cap`` unless it is None."""
    if cap is not None and cap < 0:
        raise ValueError("cap must not be negative")
    return encode(
        add_row_index(df, EVENT_ORDER, "seq")
        if cap is None
        else get_first_rows(df, EVENT_ORDER, cap, "seq")
    )


def with_payload_fields(feed_df: DataFrame) -> DataFrame:
    """Return the parsed fields followed by ``payload``. Use ``decode`` for payloads not produced by ``encode``."""
    parsed_df = with_pushdown_barrier(feed_df, "fields", from_json("payload", READING))
    return parsed_df.select(*(f"fields.{key}" for key in MESSAGE_KEYS), "payload")


def decode_payloads(deliveries: DataFrame) -> DataFrame:
    """Return each payload's byte length and unvalidated text. The text is null for invalid UTF-8."""
    return deliveries.select(
        "delivery_id",
        octet_length("payload").cast("long").alias("payload_bytes"),
        decode_utf8("payload").alias("payload_text"),
    )


def decode(deliveries: DataFrame) -> DataFrame:
    """Parse deliveries into typed fields and ``event_time``, with the first validation failure, if any, in ``reason``."""
    text_df = deliveries.select(*DELIVERY.names, decode_utf8("payload").alias("text"))
    parsed_df = parse_times(
        with_pushdown_barrier(text_df, "message", parse_object("text", READING)).select(
            "*", "message.*"
        )
    )
    # Inspect the JSON keys only when a field is null, to distinguish a missing key from an explicit null.
    missing_keys = array_except(lit(list(MESSAGE_KEYS)), object_keys("text"))
    reason = (
        when(col("text").isNull(), "bad_utf8")
        .when(col("message").isNull(), "bad_json")
        .when(_any_null(MESSAGE_KEYS) & (size(missing_keys) > 0), "missing_key")
        .when(_any_null(READING_NUMERIC_COLUMNS), "bad_number")
        .when(col("timestamp").isNotNull() & col("event_time").isNull(), "bad_time")
    )
    # Only rejected payloads are needed downstream; keeping the rest would double the size of a cached batch.
    rejected_payload = when(col("reason").isNotNull(), col("payload"))
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("payload", rejected_payload)
        .drop("text", "message")
    )


def _any_null(columns: tuple[str, ...]) -> Column:
    return reduce(or_, map(isnull, columns))


def accepted(decoded_df: DataFrame) -> DataFrame:
    """Return accepted deliveries in the log schema."""
    return (
        decoded_df.where(col("reason").isNull())
        .withColumn("geometry", point("lon", "lat"))
        .withColumnsRenamed(
            {"delivered_at": "received_at", "lat": "latitude", "lon": "longitude"}
        )
        .select(*LOG.names)
    )


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return rejected deliveries with their original bytes and rejection reason."""
    return decoded_df.where(col("reason").isNotNull()).select(*DELIVERY.names, "reason")


def delivery_count_aggregates() -> list[Column]:
    """Return the ``deliveries``, ``accepted`` and ``rejected`` count expressions for decoded deliveries."""
    return [
        count("*").alias("deliveries"),
        count_if(col("reason").isNull()).alias("accepted"),
        count("reason").alias("rejected"),
    ]
