"""Energy and emissions totals. All functions take readings, one per unit and instant."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, row_number, try_divide, when

from gridflow.functions.times import calendar_day, floor_time
from gridflow.market import HOUR, MARKET_TIME, SLOT, SLOTS_PER_HOUR
from gridflow.schemas import MEASURES

# Sums that agree to this many decimals rank as equal, whatever order they were added up in.
_RANKING_DECIMALS = 6


def _market_date() -> Column:
    return calendar_day("event_time", MARKET_TIME).alias("market_date")


def hour_start() -> Column:
    return floor_time("event_time", HOUR).alias("hour_start")


def daily_energy(readings: DataFrame) -> DataFrame:
    """Per facility and market day: energy generated and consumed, emissions, and their intensity."""
    power = col("power_mw")
    return (
        readings.groupBy("facility_code", _market_date())
        .agg(
            F.count("*").alias("readings"),
            count_distinct("unit_code").alias("unit_count"),
            (F.sum(when(power > 0, power).otherwise(0.0)) / SLOTS_PER_HOUR).alias(
                "generated_mwh"
            ),
            (F.sum(when(power < 0, -power).otherwise(0.0)) / SLOTS_PER_HOUR).alias(
                "consumed_mwh"
            ),
            F.sum("emissions_t").alias("emissions_t"),
        )
        .withColumn("intensity_t_per_mwh", try_divide("emissions_t", "generated_mwh"))
    )


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Per facility and clock hour: net energy, emissions, and the greatest power of any unit."""
    return readings.groupBy("facility_code", hour_start()).agg(
        F.count("*").alias("readings"),
        (F.sum("power_mw") / SLOTS_PER_HOUR).alias("energy_mwh"),
        F.sum("emissions_t").alias("emissions_t"),
        F.max("power_mw").alias("peak_unit_mw"),
    )


def slot_totals(readings: DataFrame) -> DataFrame:
    """Power and emissions of all facilities together in each five-minute slot."""
    return readings.groupBy(floor_time("event_time", SLOT).alias("slot_start")).agg(
        F.count("*").alias("readings"),
        count_distinct("facility_code").alias("facilities"),
        *(F.sum(name).alias(name) for name in MEASURES),
    )


def top_emitters(readings: DataFrame, count: int = 10) -> DataFrame:
    """Each market day's largest emitters, with their share of all emissions of that day."""
    totals = readings.groupBy(_market_date(), "facility_code").agg(
        F.sum("emissions_t").alias("emissions_t")
    )
    day_totals = totals.groupBy("market_date").agg(
        F.sum("emissions_t").alias("day_total")
    )
    largest_first = F.round("emissions_t", _RANKING_DECIMALS).desc()
    ranking = Window.partitionBy("market_date").orderBy(largest_first, "facility_code")
    # With nothing else in this window, each task passes on only its own leaders.
    leaders = totals.withColumn("place", row_number().over(ranking)).where(
        col("place") <= count
    )
    return leaders.join(day_totals, "market_date").select(
        "market_date",
        "place",
        "facility_code",
        "emissions_t",
        try_divide("emissions_t", "day_total").alias("share"),
    )
