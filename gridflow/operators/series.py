"""Per-unit time series operators: rolling statistics, spikes, completeness, gaps and interpolation.

No window runs over a unit's full raw history. Series are either split into overlapping blocks of a few
hours or first reduced to bitmaps with one bit per slot.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from gridflow.functions.numbers import is_finite
from gridflow.functions.times import to_micros, period_number, period_start
from gridflow.market import DEFAULT_SELECTION, HOUR, SLOT, Selection
from gridflow.operators.cleaning import parse_times
from gridflow.operators.model import select_unit_rows
from gridflow.schemas import MEASURES, READING_KEY, UNIT_KEY

MAX_INTERPOLATION_GAP = timedelta(minutes=30)
SPIKE_FACTOR = 2.0
BLOCK_DURATION = timedelta(hours=4)

_BITS_PER_WORD = 64


def assign_time_blocks(
    readings: DataFrame, look_back: timedelta, length: timedelta = BLOCK_DURATION
) -> DataFrame:
    """Assign each reading a time ``block``, and copy into each block the readings from the preceding ``look_back``.

    The copies are flagged with ``is_context``. Drop them after computing over ``block_window``.
    """
    primary_block = period_number("event_time", length)
    return (
        readings.withColumn(
            "block",
            explode(
                sequence(primary_block, period_number("event_time", length, look_back))
            ),
        )
        .withColumn("is_context", col("block") != primary_block)
        .withColumn("elapsed", unix_micros("event_time"))
    )


def block_window() -> WindowSpec:
    return Window.partitionBy(*UNIT_KEY, "block").orderBy("elapsed")


def lagged_power(offset: timedelta) -> Column:
    """Return the unit's power exactly ``offset`` earlier, or null. Requires ``assign_time_blocks``."""
    return F.max("power_mw").over(
        block_window().rangeBetween(-to_micros(offset), -to_micros(offset))
    )


def compute_rolling_power(readings: DataFrame) -> DataFrame:
    """For each reading, compute the unit's trailing one-hour mean power and the change since the previous slot.

    The hour ending at 10:20 is split into the previous clock hour after 9:20 and the current clock hour so far.
    Both are running totals, avoiding a sliding frame, which Spark recomputes per row and is costly on dense series.
    """
    is_context = col("is_context")
    power = col("power_mw")
    offset_in_hour = pmod("elapsed", lit(to_micros(HOUR)))
    remainder_window = (
        block_window()
        .orderBy(offset_in_hour.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_trailing_hour(agg_fn: Callable[[Column], Column]) -> Column:
        previous_hour_remainder = agg_fn(when(is_context, power)).over(remainder_window)
        return zeroifnull(previous_hour_remainder) + agg_fn(
            when(~is_context, power)
        ).over(block_window())

    rolling_stats = {
        "hour_readings": aggregate_trailing_hour(count),
        "hour_sum": aggregate_trailing_hour(F.sum),
        "ramp_mw": power - lagged_power(SLOT),
    }
    return (
        assign_time_blocks(readings, look_back=HOUR, length=HOUR)
        .withColumns(rolling_stats)
        .where(~is_context)
        .withColumn("hour_mean_mw", col("hour_sum") / col("hour_readings"))
        .select(*READING_KEY, "power_mw", "hour_readings", "hour_mean_mw", "ramp_mw")
    )


def detect_spikes(readings: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Find readings that exceed ``factor`` times the power in both adjacent slots, where both are positive."""
    # Use two lags rather than a lag and a lead, so that blocks only need to overlap on one side.
    candidates = assign_time_blocks(readings, 2 * SLOT).select(
        *UNIT_KEY,
        timestamp_micros(col("elapsed") - to_micros(SLOT)).alias("event_time"),
        lagged_power(SLOT).alias("power_mw"),
        lagged_power(2 * SLOT).alias("before_mw"),
        col("power_mw").alias("after_mw"),
        "is_context",
    )
    is_generating = (col("before_mw") > 0) & (col("after_mw") > 0)
    exceeds_threshold = col("power_mw") > factor * greatest("before_mw", "after_mw")
    return candidates.where(
        ~col("is_context") & is_generating & exceeds_threshold
    ).drop("is_context")


def resample_readings(
    readings: DataFrame, max_gap: timedelta = MAX_INTERPOLATION_GAP
) -> DataFrame:
    """Resample to a five-minute grid, interpolating linearly between readings at most ``max_gap`` apart."""
    previous = lag(struct("event_time", "elapsed", *MEASURES)).over(block_window())
    with_previous = (
        assign_time_blocks(readings, max_gap)
        .withColumn("previous", previous)
        .where(~col("is_context"))
    )

    # Each reading emits the grid points since the previous reading. After a long gap, it emits only an exact match.
    gap = col("elapsed") - col("previous.elapsed")
    previous_microsecond = timestamp_micros(col("elapsed") - 1)
    exclusive_start = when(
        gap <= to_micros(max_gap), col("previous.event_time")
    ).otherwise(previous_microsecond)
    grid_points = (
        with_previous.withColumns(
            {
                "first": period_number(exclusive_start, SLOT) + 1,
                "last": period_number("event_time", SLOT),
            }
        )
        .where(col("first") <= col("last"))
        .withColumn("mark", explode(sequence("first", "last")))
    )

    grid_micros = col("mark") * to_micros(SLOT)
    is_interpolated = grid_micros != col("elapsed")

    def resample_measure(name: str) -> Column:
        previous_value = col(f"previous.{name}")
        interpolated_value = previous_value + (col(name) - previous_value) * (
            (grid_micros - col("previous.elapsed")) / gap
        )
        return (
            when(is_interpolated, interpolated_value).otherwise(col(name)).alias(name)
        )

    return grid_points.select(
        *UNIT_KEY,
        period_start(col("mark"), SLOT).alias("event_time"),
        *map(resample_measure, MEASURES),
        is_interpolated.alias("interpolated"),
    )


def _bitmap_word_index(slot: Column) -> Column:
    return shiftright(slot, 6).alias("word")


def _bitmap_bit_mask(slot: Column) -> Column:
    return call_function(
        "shiftleft",
        lit(1).cast("long"),
        slot.bitwiseAND(_BITS_PER_WORD - 1).cast("int"),
    )


def completeness(raw: DataFrame, selection: Selection = DEFAULT_SELECTION) -> DataFrame:
    """Count each unit's reported and usable slots in the selected period, and compute the usable fraction."""
    unit_rows = select_unit_rows(parse_times(raw), "event_time", *MEASURES)
    event_time = col("event_time")
    since_start = timestamp_micros(
        unix_micros(event_time) - unix_micros(lit(selection.start))
    )
    slot = when(
        (event_time >= selection.start) & (event_time < selection.end),
        period_number(since_start, SLOT),
    )
    bitmaps = unit_rows.groupBy(*UNIT_KEY, _bitmap_word_index(slot)).agg(
        bit_or(_bitmap_bit_mask(slot)).alias("reported"),
        bit_or(when(is_finite(*MEASURES), _bitmap_bit_mask(slot))).alias("usable"),
    )
    slots_in_period = -((selection.start - selection.end) // SLOT)
    return (
        bitmaps.groupBy(*UNIT_KEY)
        .agg(
            *(
                zeroifnull(F.sum(bit_count(kind))).alias(f"{kind}_slots")
                for kind in ("reported", "usable")
            )
        )
        .withColumn("completeness", col("usable_slots") / slots_in_period)
    )


def find_gaps(measurements: DataFrame) -> DataFrame:
    """Find each unit's runs of missing slots between two filled slots."""
    slot = period_number("event_time", SLOT)
    bitmaps = measurements.groupBy(*UNIT_KEY, _bitmap_word_index(slot)).agg(
        bit_or(_bitmap_bit_mask(slot)).alias("filled")
    )

    # Only the first and last slot in a run of filled slots can be adjacent to a gap.
    filled = col("filled")
    run_starts = filled.bitwiseAND(bitwise_not(shiftleft(filled, 1)))
    run_ends = filled.bitwiseAND(bitwise_not(shiftrightunsigned(filled, 1)))
    run_boundaries = (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(_BITS_PER_WORD - 1))))
        .where(bit_get(run_starts.bitwiseOR(run_ends), "bit") == 1)
        .select(
            *UNIT_KEY,
            (col("word") * _BITS_PER_WORD + col("bit")).alias("slot"),
            (bit_get(run_starts, "bit") == 1).alias("starts_run"),
        )
    )
    first_empty = lag("slot").over(Window.partitionBy(*UNIT_KEY).orderBy("slot")) + 1
    return (
        run_boundaries.withColumn("first_empty", first_empty)
        .where(col("starts_run") & (col("first_empty") < col("slot")))
        .select(
            *UNIT_KEY,
            period_start(col("first_empty"), SLOT).alias("gap_start"),
            period_start(col("slot"), SLOT).alias("gap_end"),
            (col("slot") - col("first_empty")).alias("missing_slots"),
        )
    )
