"""Build the persisted data model and keep its measurements up to date."""

import logging

from pyspark.sql import DataFrame

from gridflow.execution import (
    bounded_tasks,
    cached,
    checkpoint_to_scratch,
    run_concurrently,
)
from gridflow.market import DEFAULT_SELECTION, Selection
from gridflow.operators import cleaning
from gridflow.operators import model as derive
from gridflow.operators.joins import broadcast_or_bloom_join
from gridflow.plans.cleaning import integrate
from gridflow.plans.retrieval import retrieve
from gridflow.schemas import MEASURES, READING_KEY
from gridflow.sources import csv
from gridflow.sources.model import Model
from gridflow.sources.tables import DailyTable, Table

logger = logging.getLogger(__name__)


def replace_tables(raw_df: DataFrame, model: Model) -> None:
    """Overwrite the facilities, units and measurements tables with rows derived from ``raw_df``."""
    run_concurrently(
        model.spark,
        lambda: model.measurements.replace(derive.measurements(raw_df)),
        lambda: model.facilities.replace(derive.facilities(raw_df)),
        lambda: model.units.replace(derive.units(raw_df)),
    )


def build(
    csv_path: str, model: Model, keep_log: bool = False, dialect: str = csv.LANDED
) -> DataFrame:
    """Build the model from a readings CSV, register its SQL views, and return the row count of each.

    A missing CSV fails the job before anything is written. The log is reset unless ``keep_log`` is set.
    """
    records_df = csv.read_readings(model.spark, csv_path, dialect)
    run_concurrently(
        model.spark,
        lambda: model.raw.replace(cleaning.well_formed(records_df)),
        lambda: model.rejected_readings.replace(cleaning.rejected_records(records_df)),
    )
    replace_tables(model.raw.read(), model)
    if keep_log:
        model.log.ensure()
    else:
        model.log.reset()
    counts_df = checkpoint_to_scratch(model.row_counts())
    logger.info("Built the model at %s: %s", model.path, dict(counts_df.collect()))
    return counts_df


def build_from_responses(
    catalogues_df: DataFrame,
    metrics_df: DataFrame,
    cache_dir: str,
    model: Model,
    selection: Selection = DEFAULT_SELECTION,
    by_time: bool = False,
) -> DataFrame:
    """Run the full batch pipeline (retrieve, clean, build) and return the model's row counts.

    A rerun reuses any completed CSV caches in ``cache_dir``, so each period needs its own directory.
    The log is preserved.
    """
    spark = model.spark
    raw_csv = f"{cache_dir}/raw.csv"
    integrated_csv = f"{cache_dir}/integrated.csv"
    retrieve(catalogues_df, metrics_df, raw_csv, cache_dir, selection, by_time)
    integrate(
        csv.read_cache(spark, raw_csv),
        integrated_csv,
        Table(spark, f"{cache_dir}/rejected_readings"),
    )
    return build(integrated_csv, model, keep_log=True, dialect=csv.CACHE)


def upsert_logged_readings(
    log_df: DataFrame, target: DailyTable, stored_count: int | None = None
) -> DataFrame:
    """Upsert logged readings into a table keyed by unit and event time.

    Only daily partitions with changes are rewritten, so a rerun rewrites nothing. Return the merged table
    with each row's ``outcome``. Pass the table's approximate row count as ``stored_count`` to skip
    counting it; the value is only used to size tasks.
    """
    trimmed_df = derive.select_unit_rows(log_df, "event_time", "received_at", *MEASURES)
    row_count = log_df.count() + (
        target.read().count() if stored_count is None else stored_count
    )
    with bounded_tasks(log_df.sparkSession, row_count), cached(
        derive.get_latest_logged_readings(trimmed_df)
    ) as latest_df:
        changes_df = checkpoint_to_scratch(
            derive.detect_changes(latest_df, target.read(target.days_of(latest_df)))
        )
    target.upsert(changes_df.drop("outcome"), READING_KEY)
    merged_df = broadcast_or_bloom_join(
        target.read(), changes_df.drop(*MEASURES), READING_KEY, "left"
    )
    return merged_df.fillna({"outcome": "unchanged"})
