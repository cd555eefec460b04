"""Queries that clean and profile the raw readings."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import bounded_tasks, new_scratch_path
from gridflow.operators import cleaning, model, profiles, quality
from gridflow.plans.cleaning import integrate, preview
from gridflow.queries.files import export_raw_csv
from gridflow.queries.model import measurements
from gridflow.schemas import MEASURES, UNIT_KEY
from gridflow.sources import csv
from gridflow.sources.datasets import load
from gridflow.sources.tables import Table


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw CSV, write the integrated CSV in time order, and return the written rows."""
    scratch_dir = new_scratch_path(spark, "cleaning")
    integrated_csv = f"{scratch_dir}/integrated.csv"
    records_df = csv.read_cache(spark, export_raw_csv(spark, data_dir))
    integrate(
        records_df,
        integrated_csv,
        Table(spark, f"{scratch_dir}/rejected_readings"),
        compressed=True,
    )
    return cleaning.with_event_time(
        cleaning.well_formed(csv.read_cache(spark, integrated_csv))
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that cleaning keeps and drops per facility, broken down by drop reason."""
    return cleaning.cleaning_account(load(spark, data_dir, "raw_readings"))


def readings_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five cleaned readings in event order."""
    raw_df = load(spark, data_dir, "raw_readings")
    with bounded_tasks(spark, raw_df.count()):
        head_and_tail = preview(cleaning.clean(cleaning.parse_times(raw_df)))
    return head_and_tail.rows.select(
        "side", "seq", "event_time", "facility_name", *UNIT_KEY, *MEASURES
    )


def conflicting_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting readings for the same unit and event time, which exact deduplication does not remove."""
    return quality.find_conflicting_readings(
        model.usable(measurements(spark, data_dir))
    )


def emissions_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of raw emissions, in tonnes."""
    profile_df = profiles.compute_exact_profile(
        load(spark, data_dir, "raw_readings"), "emissions_t"
    )
    return profile_df.withColumnsRenamed(
        {name: f"{name}_t" for name in profile_df.columns if name != "value_count"}
    )


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of raw power and emissions."""
    return profiles.estimate_quartiles(load(spark, data_dir, "raw_readings"))


def approx_reporting_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of reporting facilities and units per hour."""
    return profiles.estimate_hourly_distinct_counts(measurements(spark, data_dir))
