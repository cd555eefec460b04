"""Per-unit models of emissions as a function of power, fitted from grouped moments."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    least,
    lit,
    regr_intercept,
    regr_r2,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridflow.execution import broadcast_if_small
from gridflow.functions.numbers import finite_or_null, is_finite
from gridflow.market import SLOTS_PER_HOUR
from gridflow.operators.model import deduplicate_readings
from gridflow.schemas import MEASURES, UNIT_KEY

MIN_TRAINING_ROWS = 12
# Readings more than this many standard deviations from their unit's baseline model are treated as spikes.
SPIKE_DEVIATIONS = 3.0
# Minimum relative reduction in absolute error for the linear model to replace the baseline.
MIN_GAIN = 0.1


def emission_factors(readings: DataFrame) -> DataFrame:
    """Fit a least-squares regression of emissions on energy for each unit whose power varies."""
    emissions = col("emissions_t")
    energy = col("power_mw") / SLOTS_PER_HOUR
    is_constant = F.min(emissions) == F.max(emissions)
    return (
        readings.groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("readings"),
            when(is_constant, 0.0)
            .otherwise(regr_slope(emissions, energy))
            .alias("factor_t_per_mwh"),
            when(is_constant, F.min(emissions))
            .otherwise(regr_intercept(emissions, energy))
            .alias("idle_t"),
            when(~is_constant, regr_r2(emissions, energy)).alias("r_squared"),
            (F.min("power_mw") < F.max("power_mw")).alias("power_varies"),
        )
        .where("power_varies")
        .drop("power_varies")
    )


def finite_power_readings(measurements: DataFrame) -> DataFrame:
    """Return one row with finite power per unit and event time, setting non-finite emissions to null."""
    finite_df = measurements.where(is_finite("power_mw")).withColumn(
        "emissions_t", finite_or_null("emissions_t")
    )
    return deduplicate_readings(finite_df, *MEASURES)


def fit_emission_models(training_df: DataFrame) -> DataFrame:
    """Fit a ``model`` for each unit with enough readings.

    The baseline model is the unit's emissions per MW. A linear model with an intercept for idle emissions
    replaces it only if it reduces the absolute training error, excluding spikes, by more than ``MIN_GAIN``.
    """
    baselines = _fit_baseline_models(training_df)
    candidates = (
        _drop_spikes(training_df, baselines)
        .groupBy(*baselines.columns)
        .agg(_fit_linear_model().alias("line"))
    )
    linear_is_better = F.sum(_absolute_error("line")) < (1 - MIN_GAIN) * F.sum(
        _absolute_error("plain")
    )
    return (
        _drop_spikes(training_df, candidates)
        .groupBy(*UNIT_KEY, "plain", "line")
        .agg(linear_is_better.alias("line_is_better"))
        .select(
            *UNIT_KEY,
            when(col("line_is_better"), col("line"))
            .otherwise(col("plain"))
            .alias("model")
        )
    )


def with_estimate(df: DataFrame, models: DataFrame) -> DataFrame:
    """Add a finite, non-negative ``estimate_t`` column, dropping rows whose unit has no model."""
    return _join_models(df, models).select(
        *df.columns, _estimate_emissions("model").alias("estimate_t")
    )


def estimate_after(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on finite emissions before ``cutoff`` and estimate emissions for rows at or after it."""
    before_cutoff = col("event_time") < cutoff
    return with_estimate(
        df.where(~before_cutoff),
        fit_emission_models(df.where(before_cutoff & is_finite("emissions_t"))),
    )


def _model(slope: Column, intercept: Column, low_mw: Column, high_mw: Column) -> Column:
    """Build a linear model struct. The fit is unreliable outside its training range, so the baseline ratio extrapolates."""
    fields = {
        "slope": slope,
        "intercept": intercept,
        "low_mw": low_mw,
        "high_mw": high_mw,
        "ratio": _emissions_ratio(),
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _emissions_ratio() -> Column:
    return zeroifnull(try_divide(F.sum("emissions_t"), F.sum("power_mw")))


def _fit_linear_model() -> Column:
    slope = zeroifnull(regr_slope("emissions_t", "power_mw"))
    return _model(
        slope,
        avg("emissions_t") - slope * avg("power_mw"),
        F.min("power_mw"),
        F.max("power_mw"),
    )


def _fit_baseline_models(training_df: DataFrame) -> DataFrame:
    """Return the baseline model (``plain``) and its RMSE (``usual_miss``) for each unit with enough readings."""
    power = col("power_mw")
    emissions = col("emissions_t")
    ratio = _emissions_ratio()
    zero = lit(0.0)
    mse = (
        avg(emissions**2)
        - 2 * ratio * avg(emissions * power)
        + ratio**2 * avg(power**2)
    )
    # The lower bound absorbs floating-point error, so a perfectly proportional unit has no spikes.
    rmse = sqrt(greatest(mse, avg(emissions**2) * 1e-12))
    return (
        training_df.groupBy(*UNIT_KEY)
        .agg(
            count("*").alias("rows"),
            _model(zero, zero, zero, zero).alias("plain"),
            rmse.alias("usual_miss"),
        )
        .where(col("rows") >= MIN_TRAINING_ROWS)
    )


def _join_models(df: DataFrame, models: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(models), list(UNIT_KEY))


def _drop_spikes(training_df: DataFrame, models: DataFrame) -> DataFrame:
    """Join training rows to their unit's models and drop outliers relative to the baseline."""
    abs_residual = F.abs(col("emissions_t") - col("plain.ratio") * col("power_mw"))
    return _join_models(training_df, models).where(
        abs_residual <= SPIKE_DEVIATIONS * col("usual_miss")
    )


def _estimate_emissions(model_column: str) -> Column:
    model = col(model_column)
    power = col("power_mw")
    clamped_power = least(greatest(power, model["low_mw"]), model["high_mw"])
    estimate = (
        model["intercept"]
        + model["slope"] * clamped_power
        + model["ratio"] * (power - clamped_power)
    )
    return greatest(finite_or_null(estimate), lit(0.0))


def _absolute_error(model_column: str) -> Column:
    return F.abs(col("emissions_t") - _estimate_emissions(model_column))
