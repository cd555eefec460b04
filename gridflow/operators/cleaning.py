"""Validate and deduplicate raw readings, and report on the dropped rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnan,
    isnotnull,
    lit,
    nullif,
    overlay,
    substring,
    when,
)

from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.functions.numbers import nan_to_null
from gridflow.functions.times import parse_instant
from gridflow.operators.grouping import deduplicate_and_sort, within_clusters
from gridflow.schemas import READING, READING_NUMERIC_COLUMNS, UNIT_KEY


def well_formed(records: DataFrame) -> DataFrame:
    """Return the well-formed CSV records as raw rows."""
    return records.where(col("malformed_line").isNull()).drop(
        "malformed_line", "source_file"
    )


def malformed_lines(records: DataFrame) -> DataFrame:
    return records.where(col("malformed_line").isNotNull()).select(
        "source_file", "malformed_line"
    )


def as_records(raw: DataFrame) -> DataFrame:
    """Convert raw table rows to the CSV record schema that the jobs expect."""
    null_string = lit(None).cast("string")
    return raw.select(
        *READING.names,
        null_string.alias("malformed_line"),
        null_string.alias("source_file")
    )


def rejection_reason() -> Column:
    """Return a record's quarantine reason, or null if there is none. Requires a parsed ``event_time`` column."""
    is_unparseable = col("timestamp").isNotNull() & col("event_time").isNull()
    return when(col("malformed_line").isNotNull(), "malformed_line").when(
        is_unparseable, "bad_time"
    )


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records to quarantine with a ``reason``: malformed lines and unparseable non-null timestamps."""
    reason = rejection_reason()
    return (
        parse_times(records)
        .select(
            *READING.names,
            "malformed_line",
            col("source_file").cast("string"),
            reason.alias("reason")
        )
        .where(col("reason").isNotNull())
    )


def normalize_missing_values(raw: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null."""
    return raw.withColumns(
        {
            name: (
                nan_to_null(name)
                if name in READING_NUMERIC_COLUMNS
                else nullif(name, lit(""))
            )
            for name in READING.names
        }
    )


def is_complete() -> Column:
    """Return a predicate that is true for raw rows with no null or NaN values."""
    condition = lit(True)
    for name in READING.names:
        condition &= col(name).isNotNull()
    for name in READING_NUMERIC_COLUMNS:
        condition &= ~isnan(name)
    return condition


def parse_times(raw: DataFrame) -> DataFrame:
    """Add ``event_time`` (null if unparseable) unless it already exists. Jobs call this once, before caching."""
    return (
        raw
        if "event_time" in raw.columns
        else with_pushdown_barrier(raw, "event_time", parse_instant("timestamp"))
    )


def with_event_time(raw: DataFrame) -> DataFrame:
    """Replace the ``timestamp`` string with the parsed ``event_time``, dropping rows where it is null."""
    columns = (
        "event_time" if name == "timestamp" else name
        for name in raw.columns
        if name != "event_time"
    )
    return parse_times(raw).where(col("event_time").isNotNull()).select(*columns)


def clean(
    raw: DataFrame, order_by: Sequence[str] = (), sample: DataFrame | None = None
) -> DataFrame:
    """Drop incomplete rows, unparseable timestamps and exact duplicates, and sort by ``order_by`` if given.

    Deduplication compares timestamp strings, so rows that format the same instant differently are all kept. If a
    stored ``sample`` of the raw rows is given, it is used to plan the shuffle and avoid extra scans of the input.
    """

    def prepare_for_dedup(df: DataFrame) -> DataFrame:
        complete_rows = df.where(is_complete())
        if order_by:
            complete_rows = parse_times(complete_rows).where(isnotnull("event_time"))
        if "event_time" in complete_rows.columns:
            complete_rows = complete_rows.withColumn(
                "timestamp", _strip_time_of_day("timestamp")
            )
        return complete_rows

    sample_kwargs = {} if sample is None else {"sample": prepare_for_dedup(sample)}
    if order_by:
        return with_event_time(
            deduplicate_and_sort(prepare_for_dedup(raw), order_by, **sample_kwargs)
        )
    unit_and_day = (*UNIT_KEY, substring("timestamp", 1, len("yyyy-MM-dd")))
    return with_event_time(
        within_clusters(
            prepare_for_dedup(raw),
            unit_and_day,
            lambda df: df.distinct(),
            **sample_kwargs
        )
    )


def _strip_time_of_day(timestamp_col: str) -> Column:
    """Remove HH:mm:ss from a timestamp string. It can be derived from the parsed instant and the remaining offset."""
    return overlay(timestamp_col, lit(""), len("yyyy-MM-ddT") + 1, len("HH:mm:ss"))


def cleaning_account(raw: DataFrame) -> DataFrame:
    """Count the rows dropped by each step of ``clean`` and the rows kept, per raw facility code."""
    row_counts = raw.groupBy(*READING.names).agg(count("*").alias("copies"))
    validated = row_counts.select(
        "facility_code",
        "copies",
        is_complete().alias("complete"),
        parse_instant("timestamp").alias("event_time"),
    )
    complete = col("complete")
    copies = col("copies")
    return validated.groupBy("facility_code").agg(
        F.sum(copies).alias("rows_in"),
        F.sum(when(complete, 0).otherwise(copies)).alias("incomplete_rows"),
        F.sum(when(complete, copies - 1).otherwise(0)).alias("repeated_rows"),
        count_if(complete & col("event_time").isNull()).alias("bad_time_rows"),
        count_if(complete & col("event_time").isNotNull()).alias("kept_rows"),
    )
