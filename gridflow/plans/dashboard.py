"""Publish the dashboard's serving tables as atomic snapshots."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridflow.execution import run_concurrently
from gridflow.operators import dashboard
from gridflow.operators.ordering import add_row_index
from gridflow.operators.status import (
    DISPLAY_ORDER,
    get_latest_event_times,
    filter_by_event_times,
    updated_status,
)
from gridflow.schemas import STATUS, STATUS_COLUMNS
from gridflow.sources.commits import APPEND, GRACE_PERIOD, REPLACE, CommitLog
from gridflow.sources.locations import Location

logger = logging.getLogger(__name__)

# Each update reads all previous updates, so they are compacted into a full refresh sooner than regular table appends.
UPDATES_PER_REFRESH = 30


@dataclass(frozen=True)
class Snapshot:
    """A consistent view of the serving tables: one full refresh plus all subsequent incremental updates."""

    folders: Sequence[Location]

    def shown(self) -> DataFrame:
        """Return all displayed rows."""
        return (
            updated_status(self._stored_rows())
            if len(self.folders) > 1
            else self._stored_rows()
        )

    def numbered(self) -> DataFrame:
        """Return all displayed rows with their ``position``. Sorting happens on read, not on every refresh."""
        return add_row_index(self.shown(), DISPLAY_ORDER, "position")

    def preview(self) -> DataFrame:
        """Return the first rows in display order."""
        return self._spark.read.parquet(self._paths("preview")[-1]).orderBy("position")

    def markers(self, metric: str = "power") -> DataFrame:
        """Return the markers for one display metric. Snapshots store both, so readers can switch at any time."""
        if metric not in dashboard.DISPLAY_METRICS:
            raise ValueError(
                f"metric must be one of {sorted(dashboard.DISPLAY_METRICS)}"
            )
        markers_df = self._spark.read.parquet(*self._paths("markers"))
        metric_df = markers_df.where(
            col("metric") == dashboard.DISPLAY_METRICS[metric].title
        )
        return (
            filter_by_event_times(
                metric_df, get_latest_event_times(self._stored_rows())
            )
            if len(self.folders) > 1
            else metric_df
        )

    def summary(self) -> DataFrame:
        """Return one row with ``centre_lat``, ``centre_lon``, ``zoom``, ``rows_shown`` and ``shows_placeholders``."""
        return self._spark.read.parquet(self._paths("summary")[-1])

    @property
    def _spark(self) -> SparkSession:
        return self.folders[0].spark

    def _paths(self, table_name: str) -> list[str]:
        return [(folder / table_name).path for folder in self.folders]

    def _stored_rows(self) -> DataFrame:
        return self._spark.read.schema(STATUS).parquet(*self._paths("shown"))


class Dashboard:
    """A directory of snapshots for a front end to poll."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._snapshots = CommitLog(Location(spark, path))

    def current(self) -> Snapshot:
        return Snapshot(
            [self._snapshots.folder(commit) for commit in self._snapshots.current()]
        )

    def refresh(self, status_df: DataFrame, facilities_df: DataFrame) -> Snapshot:
        """Publish a full snapshot of the latest status, or placeholders for ``facilities_df`` if the status is empty."""

        def write_snapshot(folder: Location, metadata: dict) -> None:
            _append_parquet(status_df.select(*STATUS_COLUMNS), folder, "shown")
            metadata["placeholders"] = Snapshot([folder]).shown().isEmpty()
            if metadata["placeholders"]:
                logger.warning(
                    "No facility has a status yet; the dashboard shows known locations instead."
                )
                _append_parquet(dashboard.placeholders(facilities_df), folder, "shown")
            self._derive(Snapshot([folder]), metadata["placeholders"])

        previous_commits = self._snapshots.history()
        self._snapshots.add(REPLACE, None, write_snapshot)
        self._snapshots.release(previous_commits, GRACE_PERIOD)
        return self.current()

    def update(self, new_rows_df: DataFrame, facilities_df: DataFrame) -> Snapshot:
        """Apply new log rows incrementally, writing only their status and markers plus the summary and preview."""
        previous_snapshot = self.current()
        updates_df = updated_status(new_rows_df)
        if (
            len(previous_snapshot.folders) > UPDATES_PER_REFRESH
            or self._snapshots.notes(self._snapshots.last())["placeholders"]
        ):
            # Placeholders have no event time, so they are filtered out here.
            return self.refresh(
                updated_status(previous_snapshot.shown().unionByName(updates_df)),
                facilities_df,
            )

        def write_update(folder: Location, _metadata: dict) -> None:
            _append_parquet(updates_df, folder, "shown")
            self._derive(
                Snapshot([*previous_snapshot.folders, folder]), shows_placeholders=False
            )

        self._snapshots.add(APPEND, None, write_update)
        return self.current()

    def _derive(self, snapshot: Snapshot, shows_placeholders: bool) -> None:
        """Write the derived tables to the snapshot's last folder, which must already contain its status rows."""
        folder = snapshot.folders[-1]
        shown_df = snapshot.shown()
        summary_df = dashboard.compute_viewport(shown_df).withColumn(
            "shows_placeholders", lit(shows_placeholders)
        )
        run_concurrently(
            self.spark,
            lambda: _append_parquet(summary_df, folder, "summary"),
            lambda: _append_parquet(dashboard.preview(shown_df), folder, "preview"),
            lambda: _append_parquet(
                dashboard.markers(
                    Snapshot([folder]).shown(), *dashboard.DISPLAY_METRICS
                ),
                folder,
                "markers",
            ),
        )


def _append_parquet(df: DataFrame, folder: Location, table_name: str) -> None:
    df.write.parquet((folder / table_name).path, mode="append")
