"""Queries that train and apply machine learning models on the readings."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import checkpoint_to_scratch
from gridflow.operators import emissions, forecast, shapes
from gridflow.queries.energy import load_unit_readings
from gridflow.queries.model import measurements

# Models are trained on readings before this timestamp and applied to readings at or after it.
TRAINING_CUTOFF = datetime(2026, 5, 14, tzinfo=timezone.utc)


def unit_emission_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each unit's emission factor and idle emissions."""
    return emissions.emission_factors(load_unit_readings(spark, data_dir))


def estimate_missing_emissions(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate emissions from power, so that readings with missing emissions need not be dropped."""
    readings = checkpoint_to_scratch(
        emissions.finite_power_readings(measurements(spark, data_dir))
    )
    return emissions.estimate_after(readings, cutoff)


def unit_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group units into four clusters by daily output profile, such as steady, daytime or evening peak."""
    return shapes.cluster_profiles(
        shapes.build_daily_profiles(load_unit_readings(spark, data_dir))
    ).drop("profile")


def power_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each unit's five-minute-ahead power forecasts alongside the actual values."""
    return forecast.backtest(load_unit_readings(spark, data_dir), cutoff).forecasts
