"""Queries that build and update the dimensional model of facilities, units and measurements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridflow.execution import bounded_tasks, run_concurrently, new_scratch_path
from gridflow.functions.geo import point_wkt
from gridflow.operators import cleaning, quality
from gridflow.operators import model as derive
from gridflow.operators.grouping import sample_and_estimate_count
from gridflow.plans.model import (
    build,
    build_from_responses,
    replace_tables,
    upsert_logged_readings,
)
from gridflow.queries.files import export_raw_csv, stream_landed_records
from gridflow.schemas import FACILITY_COLUMNS
from gridflow.sources import csv
from gridflow.sources.datasets import load
from gridflow.sources.model import Model
from gridflow.streaming.model import start_model_updates


def create_scratch_model(spark: SparkSession) -> Model:
    """Create an empty model in a scratch directory."""
    return Model(spark, new_scratch_path(spark, "model"))


def measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive typed measurements from the raw readings without writing them to a table."""
    return derive.measurements(load(spark, data_dir, "raw_readings"))


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model from the raw readings CSV, and return row counts for its tables and view."""
    return build(
        export_raw_csv(spark, data_dir), create_scratch_model(spark), dialect=csv.CACHE
    )


def responses_to_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline on the landed responses, and return the stored measurements."""
    model = create_scratch_model(spark)
    catalogues = load(spark, data_dir, "catalogue_responses")
    metrics = load(spark, data_dir, "metric_responses")
    build_from_responses(catalogues, metrics, new_scratch_path(spark, "caches"), model)
    return model.measurements.read()


def facility_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the facility dimension table, and return it with point geometries as well-known text (WKT)."""
    table = create_scratch_model(spark).facilities
    table.replace(derive.facilities(load(spark, data_dir, "raw_readings")))
    return table.read().select(
        *FACILITY_COLUMNS, point_wkt("geometry").alias("geometry_wkt")
    )


def unit_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the unit dimension table."""
    table = create_scratch_model(spark).units
    table.replace(derive.units(load(spark, data_dir, "raw_readings")))
    return table.read()


def measurement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the measurement fact table. Rows with unparseable timestamps are quarantined."""
    model = create_scratch_model(spark)
    raw_readings = load(spark, data_dir, "raw_readings")
    run_concurrently(
        spark,
        lambda: model.measurements.replace(derive.measurements(raw_readings)),
        lambda: model.rejected_readings.replace(
            cleaning.rejected_records(cleaning.as_records(raw_readings))
        ),
    )
    return model.measurements.read()


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find facility and unit codes that are not unique in their dimension."""
    raw_readings = load(spark, data_dir, "raw_readings")
    return quality.find_duplicate_dimension_keys(
        derive.facilities(raw_readings), derive.units(raw_readings)
    )


def facility_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's name and location history with validity periods (SCD Type 2)."""
    return derive.build_facility_history(load(spark, data_dir, "raw_readings"))


def measurement_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one measurement per unit and event time, upsert the logged readings, and label each row's outcome."""
    table = create_scratch_model(spark).measurements
    measurements_df = measurements(spark, data_dir)
    sample, row_count = sample_and_estimate_count(measurements_df)
    with bounded_tasks(spark, row_count):
        table.replace(derive.readings(measurements_df, clustered=True, sample=sample))
    return upsert_logged_readings(
        load(spark, data_dir, "received_log"), table, stored_count=row_count
    )


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model, stream the landed files into it, and return the facilities with an ``is_new`` flag."""
    model = create_scratch_model(spark)
    replace_tables(load(spark, data_dir, "raw_readings"), model)
    existing_facilities = model.facilities.read().select(
        *FACILITY_COLUMNS, lit(True).alias("known")
    )
    start_model_updates(
        stream_landed_records(spark, data_dir), model
    ).awaitTermination()
    facilities = model.facilities.read().join(
        existing_facilities, list(FACILITY_COLUMNS), "left"
    )
    return facilities.select(*FACILITY_COLUMNS, col("known").isNull().alias("is_new"))
