"""Energy and emissions reports, and per-unit time series queries."""

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import new_scratch_path
from gridflow.operators import energy, model, refetches, series
from gridflow.queries.model import measurements
from gridflow.sources.datasets import load, load_stream
from gridflow.streaming.followers import HourlyTotals


def load_unit_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one usable reading per unit and event time."""
    return model.readings(measurements(spark, data_dir))


def facility_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute energy, emissions and emissions intensity per facility and market day."""
    return energy.daily_energy(load_unit_readings(spark, data_dir))


def network_interval_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute network-wide power and emissions totals per five-minute interval."""
    return energy.slot_totals(load_unit_readings(spark, data_dir))


def top_emitters_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten emitters per market day, with their share of that day's emissions."""
    return energy.top_emitters(load_unit_readings(spark, data_dir))


def stream_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log stream into hourly totals per facility without double-counting replayed messages."""
    totals = HourlyTotals(spark, new_scratch_path(spark, "hourly-totals"))
    totals.start(load_stream(spark, data_dir, "received_log")).awaitTermination()
    return totals.read()


def unit_rolling_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its unit's trailing one-hour mean power and five-minute ramp."""
    return series.compute_rolling_power(load_unit_readings(spark, data_dir))


def power_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings with over twice the power of both adjacent readings, for review before they inflate totals."""
    return series.detect_spikes(load_unit_readings(spark, data_dir))


def unit_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each unit's data coverage for the requested week."""
    return series.completeness(load(spark, data_dir, "raw_readings"))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each unit's time series so they can be refetched."""
    return series.find_gaps(model.usable(measurements(spark, data_dir)))


def refetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each facility's gaps into a few time ranges and build refetch requests for both metrics."""
    return refetches.build_refetch_requests(reading_gaps(spark, data_dir))


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each unit's series to five-minute intervals, interpolating gaps of up to 30 minutes."""
    return series.resample_readings(load_unit_readings(spark, data_dir))
