"""CSV I/O for readings: lossless write-once caches and files landed by external systems.

The readers return *records*: the eight reading columns, plus ``source_file`` and
``malformed_line``. The latter holds the raw text of a malformed line and is null otherwise.
"""

import logging
import uuid
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    get,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gridflow.execution import broadcast_if_small
from gridflow.functions.evaluation import with_pushdown_barrier
from gridflow.functions.numbers import parse_decimal
from gridflow.schemas import READING, READING_NUMERIC_COLUMNS, STRING, record
from gridflow.sources.datasets import GZIP, landing_stream_reader
from gridflow.sources.locations import Location

logger = logging.getLogger(__name__)

# CSV dialects, read by ``read_landed`` and ``read_cache`` respectively.
LANDED = "landed"
CACHE = "cache"

# Values treated as null in landed files, in addition to empty fields.
MISSING_VALUES = ("NA", "N/A", "NaN", "nan", "null", "NULL", "None")

# Quoted line breaks make cache files unsplittable, so cap their size to bound the work per task.
ROWS_PER_CACHE_FILE = 1_000_000

_RECORD = record(
    **{field.name: field.dataType for field in READING}, malformed_line=STRING
)
_HEADER = ",".join(READING.names)
# If unset, charToEscapeQuoteEscaping is NUL, which the reader would then drop from quoted text.
_DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}
_MARK_FINISHED = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Sentinel that disables Spark CSV reader options that require a value. Regenerated in each process.
_NEVER_IN_TEXT = f"\ufffe{uuid.uuid4().hex}"
_WHOLE_LINES = {"header": "true", "sep": _NEVER_IN_TEXT, "quote": "\r"}
# Lines are read as one column, named after the expected header so that Spark warns on a header mismatch.
_LINE = record(**{_HEADER: STRING})
# Matches a comma and the next field. An opening quote extends to the closing quote or the end of the line.
_FIELD = r',((?:"(?:[^"]++|"")*+)?+[^,]*+)'


class LandedFiles(NamedTuple):
    """Landed files as two DataFrames keyed by ``source_file``: one row per ``header`` and one per data ``line``."""

    headers: DataFrame
    lines: DataFrame


def write_csv(readings: DataFrame, path: str, compressed: bool = False) -> None:
    """Write readings as CSV with a header, preserving row order across files. Use gzip if ``compressed``."""
    readings.select(*READING.names).write.options(
        header=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        **(GZIP if compressed else {"maxRecordsPerFile": ROWS_PER_CACHE_FILE}),
        **_DOUBLED_QUOTES,
        **_MARK_FINISHED,
    ).csv(path)


def cache_if_absent(
    spark: SparkSession, path: str, write: Callable[[str], object]
) -> bool:
    """Call ``write`` to populate the cache directory unless the cache exists. Return whether it was written.

    An interrupted write leaves no partial cache. A partial cache left by another program is neither used nor deleted.
    """
    cache = Location(spark, path)
    if cache.create_once(lambda staging: write(staging.path)):
        return True
    if not cache.is_file() and not _has_success_marker(cache):
        raise FileExistsError(
            f"{path} exists but has no _SUCCESS mark, so it may be half-written."
        )
    logger.info("The CSV cache %s exists and is left as it is.", path)
    return False


def write_cache(readings: DataFrame, path: str, compressed: bool = False) -> bool:
    """Cache readings as CSV unless the cache exists. Return whether they were written."""
    return cache_if_absent(
        readings.sparkSession,
        path,
        lambda output_dir: write_csv(readings, output_dir, compressed),
    )


def read_readings(spark: SparkSession, path: str, dialect: str = LANDED) -> DataFrame:
    """Read records from a readings CSV file or directory in the ``LANDED`` or ``CACHE`` dialect."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"No readings CSV at {path}")
    return {LANDED: read_landed, CACHE: read_cache}[dialect](spark, path)


def _has_success_marker(directory: Location) -> bool:
    return not directory.is_file() and (directory / "_SUCCESS").exists()


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """Read records from a CSV cache, where only unquoted empty fields are null and quoted text may span lines."""
    reader = spark.read.schema(_RECORD).options(
        header=True, enforceSchema=False, multiLine=True, **_DOUBLED_QUOTES
    )
    reader = reader.options(
        nullValue=_NEVER_IN_TEXT, columnNameOfCorruptRecord="malformed_line"
    )
    return reader.csv(path).withColumn("source_file", col("_metadata.file_path"))


def read_landed(spark: SparkSession, path: str) -> DataFrame:
    """Read files from external systems as one record per line, treating ``MISSING_VALUES`` as null.

    Each file is parsed using its own header; see ``parse_by_header``.
    """
    return parse_by_header(read_landed_files(spark, path))


def read_landed_files(spark: SparkSession, path: str) -> LandedFiles:
    """Read headers and data lines (one record each) from a file or directory. Large files are split across tasks."""
    first_splits = spark.read.text(path).where(col("_metadata.file_block_start") == 0)
    numbered_lines = first_splits.where(col("value").rlike(r"[^\x00-\x20]")).select(
        col("_metadata.file_path").alias("source_file"),
        "value",
        monotonically_increasing_id().alias("line_no"),
    )
    headers = numbered_lines.groupBy("source_file").agg(
        min_by("value", "line_no").alias("header")
    )
    return LandedFiles(
        headers,
        _with_source_file(spark.read.schema(_LINE).options(**_WHOLE_LINES).csv(path)),
    )


def read_landed_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream records from a landing directory. Each file must be complete when it appears.

    A stream cannot look up a file's header, so the columns must be in schema order.
    """
    return parse_lines(
        _with_source_file(
            landing_stream_reader(spark).schema(_LINE).options(**_WHOLE_LINES).csv(path)
        )
    )


def _with_source_file(lines: DataFrame) -> DataFrame:
    return lines.select(
        col("_metadata.file_path").alias("source_file"), col(_HEADER).alias("line")
    )


def explode_content_lines(files: DataFrame) -> DataFrame:
    """Explode a batch or streaming DataFrame of ``file_id`` and ``content`` into one row per data line."""
    lines = files.select(
        col("file_id").alias("source_file"),
        posexplode(array_remove(split("content", r"\r?\n"), "")).alias(
            "line_no", "line"
        ),
    )
    # Repartition in chunks of a few thousand lines so that large files are parsed in parallel.
    data_lines = lines.where(col("line_no") > 0).repartition(
        "source_file", shiftright("line_no", 12)
    )
    return data_lines.drop("line_no")


def split_file_contents(files: DataFrame) -> LandedFiles:
    """Split rows of ``file_id`` and ``content`` into headers and data lines. The header is the first non-empty line."""
    header = regexp_extract("content", r"\A(?:\r?\n)*+([^\n]*?)(?:\r?\n|\z)", 1)
    headers = files.select(col("file_id").alias("source_file"), header.alias("header"))
    return LandedFiles(headers.where(col("header") != ""), explode_content_lines(files))


def _fields(line: Column) -> Column:
    """Split a CSV line of any length into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = transform(
        regexp_extract_all(concat(lit(","), line), lit(_FIELD)), unquote
    )
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def split_fields(lines: DataFrame) -> DataFrame:
    """Extract the eight reading fields by position as strings (null if missing), and add ``has_all_fields``."""
    return _extract_fields(
        lines,
        {name: lit(index) for index, name in enumerate(READING.names)},
        lit(len(READING)),
    )


def _extract_fields(
    lines: DataFrame, places: Mapping[str, Column], width: Column
) -> DataFrame:
    def null_if_missing(field: Column) -> Column:
        return when(~field.isin("", *MISSING_VALUES), field)

    return with_pushdown_barrier(lines, "fields", _fields(col("line"))).select(
        "source_file",
        "line",
        *(
            null_if_missing(get("fields", index)).alias(name)
            for name, index in places.items()
        ),
        array_size("fields").eqNullSafe(width).alias("has_all_fields"),
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse landed lines into records. A line is malformed unless it has eight fields and its numeric values parse."""
    return _cast_fields(split_fields(lines))


def parse_by_header(files: LandedFiles) -> DataFrame:
    """Like ``parse_lines``, but resolve columns by name from each file's header. Extra columns are ignored.

    A line must have as many fields as its header. If the header is invalid (see ``find_invalid_headers``), every line
    in the file is malformed.
    """
    names = col("names")
    positions = struct(
        *(
            (array_position(names, name) - 1).cast("int").alias(name)
            for name in READING.names
        )
    )
    valid_headers = _parse_headers(files.headers).where("usable")
    layouts = valid_headers.select(
        "source_file", positions.alias("places"), size(names).alias("width")
    )
    joined = files.lines.join(broadcast_if_small(layouts), "source_file", "left")
    return _cast_fields(
        _extract_fields(
            joined, {name: col("places")[name] for name in READING.names}, col("width")
        )
    )


def find_invalid_headers(headers: DataFrame) -> DataFrame:
    """Return the headers with a missing or duplicate reading column."""
    return _parse_headers(headers).where("NOT usable").select(*headers.columns)


def _parse_headers(headers: DataFrame) -> DataFrame:
    known_columns = sort_array(F.filter("names", lambda name: name.isin(READING.names)))
    parsed_headers = with_pushdown_barrier(headers, "names", _fields(col("header")))
    return parsed_headers.withColumn(
        "usable", known_columns == lit(sorted(READING.names))
    )


def _cast_fields(raw_records: DataFrame) -> DataFrame:
    numeric_values = struct(
        *(parse_decimal(name).alias(name) for name in READING_NUMERIC_COLUMNS)
    )
    is_well_formed = col("has_all_fields")
    for name in READING_NUMERIC_COLUMNS:
        is_well_formed &= col(name).isNull() | col("numbers")[name].isNotNull()
    return with_pushdown_barrier(raw_records, "numbers", numeric_values).select(
        *(
            f"numbers.{name}" if name in READING_NUMERIC_COLUMNS else name
            for name in READING.names
        ),
        when(~is_well_formed, col("line")).alias("malformed_line"),
        "source_file",
    )
