"""Data quality checks for load errors, duplicate keys and conflicting readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count,
    count_if,
    inline,
    lit,
    lower,
    min_by,
    nullif,
    sha2,
    struct,
    when,
)

from gridflow.execution import checkpoint_to_scratch
from gridflow.functions.numbers import is_decimal
from gridflow.functions.times import parse_instant
from gridflow.operators.cleaning import is_complete
from gridflow.operators.joins import join_aggregate
from gridflow.schemas import MEASURES, READING, READING_KEY


def find_duplicate_dimension_keys(facilities: DataFrame, units: DataFrame) -> DataFrame:
    """Find codes with multiple rows in their dimension table, which would cause join fan-out."""
    facility_codes = facilities.select(
        lit("facility").alias("dimension"), col("facility_code").alias("code")
    )
    unit_codes = units.select(
        lit("unit").alias("dimension"), col("unit_code").alias("code")
    )
    return (
        facility_codes.unionByName(unit_codes)
        .groupBy("dimension", "code")
        .agg(count("*").alias("variants"))
        .where(col("variants") > 1)
    )


def find_facility_code_variants(df: DataFrame) -> DataFrame:
    """Find facility codes that differ only in case or padding from the most frequent spelling, ``usual_code``."""
    code_counts = (
        df.where(col("facility_code").isNotNull())
        .groupBy("facility_code")
        .agg(count("*").alias("row_count"))
        .withColumn("folded", lower(btrim("facility_code", lit(" \t"))))
    )
    most_frequent = min_by("facility_code", struct(-col("row_count"), "facility_code"))
    canonical_codes = code_counts.groupBy("folded").agg(
        most_frequent.alias("usual_code")
    )
    return (
        join_aggregate(code_counts, canonical_codes, ["folded"])
        .where(col("facility_code") != col("usual_code"))
        .select("facility_code", "usual_code", "row_count")
    )


def find_conflicting_readings(measurements: DataFrame) -> DataFrame:
    """Find reading keys (unit and event time) with more than one distinct set of measure values."""
    min_max_aggs = []
    for name in MEASURES:
        min_max_aggs += [
            F.min(name).alias(f"min_{name}"),
            F.max(name).alias(f"max_{name}"),
        ]
    return (
        measurements.groupBy(*READING_KEY, *MEASURES)
        .agg(count("*").alias("copies"))
        .groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("versions"),
            *min_max_aggs,
        )
        .where(col("versions") > 1)
    )


def build_load_report(files: DataFrame, records: DataFrame) -> DataFrame:
    """Count each landed file's lines by load outcome. For duplicates, ``copy_of`` is the earliest identical file."""
    is_malformed = col("malformed_line").isNotNull()
    counts = records.groupBy(col("source_file").alias("file_id")).agg(
        count("*").alias("data_lines"),
        count_if(~is_malformed & is_complete()).alias("complete_lines"),
        count_if(~is_malformed & ~is_complete()).alias("incomplete_lines"),
        count_if(is_malformed).alias("malformed_lines"),
    )
    return (
        _find_duplicate_files(files)
        .join(counts, "file_id", "left")
        .fillna(0, counts.columns)
        .select(*counts.columns, "copy_of")
    )


def _find_duplicate_files(files: DataFrame) -> DataFrame:
    digests = checkpoint_to_scratch(
        files.select("file_id", "landed_at", sha2("content", 256).alias("digest"))
    )
    earliest_file_id = F.min(struct("landed_at", "file_id"))["file_id"]
    originals = digests.groupBy("digest").agg(earliest_file_id.alias("original"))
    copy_of = nullif("original", "file_id")
    return join_aggregate(digests, originals, ["digest"]).select(
        "file_id", copy_of.alias("copy_of")
    )


def infer_column_types(fields: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each CSV column, using only lines that have all fields."""
    column_stats = (
        struct(
            lit(name).alias("column_name"),
            count(name).alias("present_values"),
            count_if(is_decimal(name)).alias("numeric_values"),
            count(parse_instant(name)).alias("time_values"),
        )
        for name in READING.names
    )
    non_null_count = col("present_values")
    inferred_type = (
        when(non_null_count == 0, "string")
        .when(col("numeric_values") == non_null_count, "double")
        .when(col("time_values") == non_null_count, "timestamp")
        .otherwise("string")
    )
    summary = fields.where("has_all_fields").select(
        array(*column_stats).alias("columns")
    )
    return summary.select(inline("columns")).withColumn("inferred_type", inferred_type)
