"""Queries for the map dashboard."""

from pyspark.sql import Column, DataFrame, SparkSession

from gridflow.execution import new_scratch_path
from gridflow.operators import dashboard, sites, status
from gridflow.operators import model as derive
from gridflow.plans.dashboard import Dashboard, Snapshot
from gridflow.queries.model import create_scratch_model
from gridflow.queries.retrieval import load_listed_facilities
from gridflow.queries.status import latest_status
from gridflow.schemas import READING_KEY, STATUS_COLUMNS, UNIT_KEY
from gridflow.sources.datasets import load, load_stream
from gridflow.streaming.subscriber import start_serving


def _create_dashboard(spark: SparkSession) -> Dashboard:
    return Dashboard(spark, new_scratch_path(spark, "dashboard"))


def _load_known_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return derive.facilities(load(spark, data_dir, "raw_readings"))


def _get_summary_scalars(snapshot: Snapshot, *column_names: str) -> dict[str, Column]:
    summary_df = snapshot.summary()
    return {name: summary_df.select(name).scalar() for name in column_names}


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one snapshot from the log, with markers for both metrics, and return the displayed rows."""
    snapshot = _create_dashboard(spark).refresh(
        latest_status(spark, data_dir), _load_known_facilities(spark, data_dir)
    )
    return snapshot.numbered().withColumns(_get_summary_scalars(snapshot, "rows_shown"))


def dashboard_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a snapshot from a new, empty log and return the fallback placeholder markers."""
    empty_status_df = status.get_latest_status(
        create_scratch_model(spark).log.ensure().read()
    )
    snapshot = _create_dashboard(spark).refresh(
        empty_status_df, _load_known_facilities(spark, data_dir)
    )
    return snapshot.markers().select(*STATUS_COLUMNS, "tooltip")


def stream_dashboard_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a dashboard from the delivery stream and return the status rows of its final snapshot."""
    model = create_scratch_model(spark)
    live_dashboard = _create_dashboard(spark)
    deliveries_df = load_stream(spark, data_dir, "topic_messages")
    facilities_df = _load_known_facilities(spark, data_dir)
    start_serving(
        deliveries_df,
        model.log,
        model.rejected_messages,
        facilities_df,
        live_dashboard,
        every=None,
    ).awaitTermination()
    snapshot = live_dashboard.current()
    return status.filter_dated_rows(snapshot.shown()).withColumns(
        _get_summary_scalars(snapshot, "rows_shown", "centre_lat", "centre_lon")
    )


def stream_switch_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve the existing log plus the delivery stream and return the final snapshot's markers for both metrics."""
    model = create_scratch_model(spark)
    live_dashboard = _create_dashboard(spark)
    model.log.append(load(spark, data_dir, "received_log"))
    deliveries_df = load_stream(spark, data_dir, "topic_messages")
    facilities_df = _load_known_facilities(spark, data_dir)
    start_serving(
        deliveries_df,
        model.log,
        model.rejected_messages,
        facilities_df,
        live_dashboard,
        every=None,
    ).awaitTermination()
    snapshot = live_dashboard.current()
    markers_df = snapshot.markers().unionByName(snapshot.markers("emissions"))
    return markers_df.select(
        "metric",
        *READING_KEY,
        "latitude",
        "longitude",
        "metric_value",
        "label",
        "tooltip"
    )


def status_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 30 rows of the latest status, ordered by facility name."""
    return dashboard.preview(latest_status(spark, data_dir))


def map_viewport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the map's centre and zoom level for the latest status."""
    return dashboard.compute_viewport(latest_status(spark, data_dir))


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build map markers from the latest status for both display metrics."""
    markers_df = dashboard.markers(
        latest_status(spark, data_dir), *dashboard.DISPLAY_METRICS
    )
    return markers_df.select(
        "metric", *UNIT_KEY, "latitude", "longitude", "label", "tooltip", "popup_html"
    )


def map_grid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest status into one-degree grid cells, for maps with too many markers to render."""
    return dashboard.aggregate_grid_cells(latest_status(spark, data_dir))


def marker_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listed facilities into sites so the map can render one marker per site."""
    return sites.cluster_facilities(load_listed_facilities(spark, data_dir))
