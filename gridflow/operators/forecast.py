"""One-step-ahead power forecasts for each unit.

The forecast is the previous reading plus a coefficient times the recent change. One coefficient is fitted per
*regime*: a movement type and relative magnitude bucket. All units are pooled, so new units get forecasts too.
"""

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    floor,
    greatest,
    least,
    lit,
    log,
    signum,
    try_divide,
    when,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.numbers import finite_or_null, is_finite
from gridflow.market import SLOT
from gridflow.operators.series import assign_time_blocks, lagged_power
from gridflow.schemas import READING_KEY

logger = logging.getLogger(__name__)

# Regimes with fewer training rows fall back to the previous reading as their forecast.
MIN_REGIME_ROWS = 30
# A delta must exceed the previous delta by this factor to count as a jump.
JUMP_FACTOR = 5.0

# Coefficients range from -1 to 1 in steps of 1/_SHARE_STEPS. Relative changes are bucketed by powers of four.
_SHARE_STEPS = 20
_SMALLEST_SIZE = -4


@dataclass(frozen=True)
class PowerModel:
    shares: dict[str, float]

    def forecast(self) -> Column:
        """Build the forecast expression for the output of ``build_lag_features``."""
        coef = lit(0.0)
        for regime, regime_coef in self.shares.items():
            coef = when(col("regime") == regime, regime_coef).otherwise(coef)
        return coalesce(
            finite_or_null(col("previous_mw") + coef * col("change")), "previous_mw"
        )


@dataclass(frozen=True)
class Backtest:
    """Holdout forecasts, with the mean absolute errors of the model and the previous-reading baseline."""

    model: PowerModel
    forecasts: DataFrame
    model_error_mw: float | None
    previous_error_mw: float | None


def build_lag_features(readings: DataFrame) -> DataFrame:
    """Derive ``previous_mw``, ``change`` and ``regime`` from lagged power, dropping rows with no one-slot lag."""
    lag_columns = {f"back_{slots}": lagged_power(slots * SLOT) for slots in (1, 2, 3)}
    lagged_df = assign_time_blocks(readings, 3 * SLOT).withColumns(lag_columns)
    lag_1, lag_2, lag_3 = map(col, lag_columns)
    delta, prev_delta = lag_1 - lag_2, lag_2 - lag_3

    is_jump = (
        (F.abs(delta) > JUMP_FACTOR * F.abs(prev_delta))
        & (F.abs(lag_1) > F.abs(lag_2))
        & (lag_2 != 0)
    )
    movement_type = (
        when(is_jump, "jump")
        .when(delta * prev_delta > 0, "ramp")
        .when(delta * prev_delta < 0, "turn")
    )
    # Except for jumps, use the smaller of the two delta magnitudes to avoid extrapolating a spike.
    change = when(is_jump, delta).otherwise(
        signum(delta) * least(F.abs(delta), F.abs(prev_delta))
    )
    relative_change = try_divide(F.abs(change), greatest(F.abs(lag_1), F.abs(lag_2)))
    magnitude_bucket = greatest(floor(log(4.0, relative_change)), lit(_SMALLEST_SIZE))
    return lagged_df.where(~col("is_context") & lag_1.isNotNull()).select(
        *READING_KEY,
        "power_mw",
        lag_1.alias("previous_mw"),
        change.alias("change"),
        concat(movement_type, lit(":"), magnitude_bucket.cast("string")).alias(
            "regime"
        ),
    )


def fit(training_df: DataFrame) -> PowerModel:
    """Fit each regime's coefficient as the weighted median of its observed values, minimizing absolute error.

    Only a histogram of regimes and coefficients, a few hundred rows at most, is collected to the driver.
    """
    observed_coef = try_divide(col("power_mw") - col("previous_mw"), "change")
    binned_coef = (
        F.round(least(greatest(observed_coef, lit(-1.0)), lit(1.0)) * _SHARE_STEPS)
        / _SHARE_STEPS
    )
    histogram = (
        training_df.where(
            col("regime").isNotNull() & is_finite(observed_coef, "change")
        )
        .groupBy("regime", binned_coef.alias("share"))
        .agg(F.sum(F.abs("change")).alias("weight"), count("*").alias("rows"))
    )
    bins_by_regime = defaultdict(list)
    for row in sorted(histogram.collect()):
        bins_by_regime[row.regime].append(row)

    coefs = {}
    for regime, bins in bins_by_regime.items():
        if sum(row.rows for row in bins) >= MIN_REGIME_ROWS:
            cum_weights = list(accumulate(row.weight for row in bins))
            coefs[regime] = next(
                row.share
                for row, weight in zip(bins, cum_weights)
                if weight >= cum_weights[-1] / 2
            )
    return PowerModel(coefs)


def backtest(readings: DataFrame, cutoff: datetime) -> Backtest:
    """Fit on readings before ``cutoff`` and evaluate forecasts for those at or after it."""
    features = checkpoint_to_scratch(build_lag_features(readings))
    before_cutoff = col("event_time") < cutoff
    model = fit(features.where(before_cutoff))
    forecasts = (
        features.where(~before_cutoff)
        .withColumn("forecast_mw", model.forecast())
        .drop("change", "regime")
    )
    mae_exprs = (
        avg(F.abs(col(name) - col("power_mw")))
        for name in ("forecast_mw", "previous_mw")
    )
    model_mae, baseline_mae = forecasts.select(*mae_exprs).first()
    logger.info(
        "Mean absolute error in MW: %s for the model, %s for the last reading.",
        model_mae,
        baseline_mae,
    )
    return Backtest(model, forecasts, model_mae, baseline_mae)
