"""The persisted data model: a folder with the raw table, two dimension tables, the fact table and the log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gridflow.sources.log import LOG_NAME, STATUS_VIEW_NAME, ReceivedLog
from gridflow.sources.tables import DailyTable, DayPartition, Table

# Table names, used for both storage folders and SQL views.
RAW_NAME = "raw_power_emissions"
FACILITIES_NAME = "facilities"
UNITS_NAME = "facility_units"
MEASUREMENTS_NAME = "power_emissions_measurements"

BY_EVENT_DATE = DayPartition("event_date", "event_time")


class Model:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.raw = Table(spark, f"{path}/{RAW_NAME}")
        self.facilities = Table(spark, f"{path}/{FACILITIES_NAME}")
        self.units = Table(spark, f"{path}/{UNITS_NAME}")
        self.measurements = DailyTable(
            spark, f"{path}/{MEASUREMENTS_NAME}", BY_EVENT_DATE
        )
        self.log = ReceivedLog(spark, f"{path}/{LOG_NAME}")
        self.rejected_readings = Table(spark, f"{path}/rejected_readings")
        self.rejected_messages = Table(spark, f"{path}/rejected_messages")

    def compact(self) -> None:
        """Compact the small files left by streaming appends. Safe to interrupt and to run while streams are active."""
        streaming_tables = self.log, self.measurements, self.facilities, self.units
        for table in (
            *streaming_tables,
            self.rejected_readings,
            self.rejected_messages,
        ):
            if table.exists():
                table.compact()

    def define_views(self) -> list[str]:
        """Register temp views for the built model in this session and return their names."""
        tables = {
            RAW_NAME: self.raw,
            FACILITIES_NAME: self.facilities,
            UNITS_NAME: self.units,
            MEASUREMENTS_NAME: self.measurements,
        }
        for name, table in tables.items():
            table.read().createOrReplaceTempView(name)
        self.log.define_view()
        self.log.define_status_view()
        return [*tables, LOG_NAME, STATUS_VIEW_NAME]

    def row_counts(self) -> DataFrame:
        """Return the ``table_name`` and ``row_count`` of every table and view."""
        count_dfs = (
            self.spark.table(name).select(
                lit(name).alias("table_name"), count("*").alias("row_count")
            )
            for name in self.define_views()
        )
        return reduce(lambda acc, df: acc.unionByName(df), count_dfs)
