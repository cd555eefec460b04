"""Cleaning jobs: load landed files, write the integrated CSV, and preview the result."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, rand, zeroifnull

from gridflow.execution import bounded_tasks, checkpoint_to_scratch, run_concurrently
from gridflow.functions.times import iso_text
from gridflow.operators import cleaning, profiles
from gridflow.operators.grouping import get_sample_fraction
from gridflow.operators.messages import EVENT_ORDER
from gridflow.sources import csv
from gridflow.sources.scratch import scratch_tables
from gridflow.sources.tables import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Preview:
    rows: DataFrame
    row_count: int
    column_types: dict[str, str]


def load_records(records: DataFrame, readings: Table, quarantine: Table) -> None:
    """Write parsed CSV rows to ``readings`` and malformed lines to ``quarantine``, each with its ``source_file``."""
    run_concurrently(
        records.sparkSession,
        lambda: readings.replace(
            records.where(isnull("malformed_line")).drop("malformed_line")
        ),
        lambda: quarantine.replace(cleaning.malformed_lines(records)),
    )


def load_by_header(
    files: csv.LandedFiles, readings: Table, quarantine: Table, rejected_files: Table
) -> None:
    """Load files with varying column order, such as those returned by ``csv.read_landed_files``.

    Files with a missing or duplicate reading column are skipped and listed in ``rejected_files`` with their header.
    """
    headers = checkpoint_to_scratch(files.headers)
    rejected_files.replace(csv.find_invalid_headers(headers))
    load_records(
        csv.parse_by_header(csv.LandedFiles(headers, files.lines)), readings, quarantine
    )
    if rejected_count := rejected_files.read().count():
        logger.warning(
            "%d files were refused for their header; see %s.",
            rejected_count,
            rejected_files.location.path,
        )


def integrate(
    records: DataFrame, output_path: str, quarantine: Table, compressed: bool = False
) -> bool:
    """Clean the records and write them as CSV in event time order, unless ``output_path`` already exists.

    Return whether the CSV was written. Malformed lines and rows with unparseable timestamps go to ``quarantine``.
    """
    write_csv = partial(csv.write_csv, compressed=True) if compressed else csv.write_csv

    def write_clean_readings(output_dir: str) -> None:
        parsed = cleaning.parse_times(records)
        row_count, sample = _quarantine_and_sample(parsed, quarantine)
        with bounded_tasks(records.sparkSession, row_count):
            ordered = cleaning.clean(
                cleaning.well_formed(parsed), EVENT_ORDER, cleaning.well_formed(sample)
            )
            write_csv(
                ordered.withColumn("timestamp", iso_text("event_time")), output_dir
            )

    return csv.cache_if_absent(records.sparkSession, output_path, write_clean_readings)


def _quarantine_and_sample(
    parsed: DataFrame, quarantine: Table
) -> tuple[int, DataFrame]:
    """Quarantine rejected records and return the total record count and a sample, all in a single pass."""
    observation = Observation()
    flagged = parsed.observe(observation, F.count("*").alias("records")).withColumn(
        "sampled", rand(0) < get_sample_fraction()
    )
    with scratch_tables(parsed.sparkSession, "screening") as write_scratch:
        sampled_or_rejected = write_scratch(
            flagged.where(col("sampled") | cleaning.rejection_reason().isNotNull())
        )
        quarantine.replace(cleaning.rejected_records(sampled_or_rejected))
        return observation.get["records"], checkpoint_to_scratch(
            sampled_or_rejected.where("sampled").drop("sampled")
        )


def preview(clean_readings: DataFrame, count: int = 5) -> Preview:
    """Return the first and last ``count`` clean readings in event order, with the total row count and column types."""
    rows = checkpoint_to_scratch(
        profiles.head_and_tail(clean_readings, EVENT_ORDER, count)
    )
    row_count = rows.select(zeroifnull(F.max("seq") + 1)).first()[0]
    logger.info(
        "%d clean readings with the columns %s.",
        row_count,
        clean_readings.schema.toDDL(),
    )
    return Preview(rows, row_count, dict(clean_readings.dtypes))
