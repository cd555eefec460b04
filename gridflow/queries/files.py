"""Queries that ingest landed CSV files and cache readings as CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from gridflow.execution import new_scratch_path
from gridflow.operators import cleaning, quality
from gridflow.plans.cleaning import load_records
from gridflow.schemas import READING
from gridflow.sources import csv
from gridflow.sources.datasets import load, load_stream
from gridflow.sources.tables import Table, create_empty_df


def export_raw_csv(spark: SparkSession, data_dir: str) -> str:
    """Write the raw readings unchanged as the input CSV for batch jobs, and return its path."""
    path = new_scratch_path(spark, "raw-csv")
    csv.write_cache(load(spark, data_dir, "raw_readings"), path, compressed=True)
    return path


def stream_landed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a streaming DataFrame of CSV records parsed from the landed files."""
    return csv.parse_lines(
        csv.explode_content_lines(load_stream(spark, data_dir, "reading_files"))
    )


def csv_scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all landed files into typed rows, quarantining malformed lines with their source file ID."""
    output_dir = new_scratch_path(spark, "landed")
    readings_table = Table(spark, f"{output_dir}/readings")
    records = csv.parse_lines(
        csv.explode_content_lines(load(spark, data_dir, "reading_files"))
    )
    load_records(records, readings_table, Table(spark, f"{output_dir}/malformed_lines"))
    return readings_table.read().drop("source_file")


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed file's malformed lines and unparseable timestamps, for reporting to its sender."""
    rejected = cleaning.rejected_records(
        csv.parse_lines(
            csv.explode_content_lines(load(spark, data_dir, "reading_files"))
        )
    )
    rejected_text = coalesce("malformed_line", "timestamp")
    return rejected.select(
        col("source_file").cast("long").alias("file_id"),
        "reason",
        rejected_text.alias("rejected_text"),
    )


def csv_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count complete, incomplete and malformed lines per landed file, and identify duplicate files."""
    files = load(spark, data_dir, "reading_files")
    return quality.build_load_report(
        files, csv.parse_lines(csv.explode_content_lines(files))
    )


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types from all values in the landed files."""
    return quality.infer_column_types(
        csv.split_fields(
            csv.explode_content_lines(load(spark, data_dir, "reading_files"))
        )
    )


def csv_write_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache the raw readings as CSV and read them back. The second, empty write does not overwrite the cache."""
    path = new_scratch_path(spark, "cache")
    csv.write_cache(
        cleaning.normalize_missing_values(load(spark, data_dir, "raw_readings")), path
    )
    csv.write_cache(create_empty_df(spark, READING), path)
    return cleaning.well_formed(csv.read_cache(spark, path))
