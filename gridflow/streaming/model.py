"""Update the model incrementally as readings files land, without a full rebuild."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridflow.execution import cached, run_concurrently
from gridflow.operators import cleaning
from gridflow.operators import model as derive
from gridflow.operators.joins import filter_by_batch_keys
from gridflow.schemas import FACILITY_COLUMNS, UNIT_KEY
from gridflow.sources.model import Model
from gridflow.sources.tables import Table
from gridflow.streaming.runner import start_foreach_batch


def start_model_updates(
    records: DataFrame, model: Model, every: timedelta | None = None
) -> StreamingQuery:
    """Insert new facilities and units and append measurements from a stream of CSV records."""

    def update_model(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            raw_df = cleaning.well_formed(batch_df)
            run_concurrently(
                batch_df.sparkSession,
                lambda: model.rejected_readings.append_any(
                    cleaning.rejected_records(batch_df), label
                ),
                lambda: _insert_new_rows(
                    derive.facilities(raw_df), model.facilities, FACILITY_COLUMNS, label
                ),
                lambda: _insert_new_rows(
                    derive.units(raw_df), model.units, UNIT_KEY, label
                ),
                lambda: model.measurements.append(derive.measurements(raw_df), label),
            )

    return start_foreach_batch(
        cleaning.parse_times(records), update_model, f"{model.path}/_progress", every
    )


def _insert_new_rows(
    df: DataFrame, table: Table, key: Sequence[str], label: str
) -> None:
    new_df = (
        df.join(filter_by_batch_keys(table.read(), df, key), list(key), "left_anti")
        if table.exists()
        else df
    )
    table.append(new_df.select(*df.columns), label)
