"""Command-line interface: ``python -m gridflow COMMAND ...``. Each command runs one job."""

import argparse
import importlib
import logging
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gridflow.market import DEFAULT_SELECTION, Selection
from gridflow.operators.dashboard import DISPLAY_METRICS
from gridflow.plans import cleaning, model, publishing, retrieval
from gridflow.plans.dashboard import Dashboard
from gridflow.session import build_session
from gridflow.sources import broker, csv, service
from gridflow.sources.feed import Feed
from gridflow.sources.model import Model
from gridflow.sources.tables import Table
from gridflow.streaming import followers
from gridflow.streaming.model import start_model_updates
from gridflow.streaming.monitors import start_debug_sink
from gridflow.streaming.publisher import PUBLISH_INTERVAL, start_publisher, start_sender
from gridflow.streaming.runner import stop_gracefully
from gridflow.streaming.subscriber import (
    REFRESH_INTERVAL,
    start_serving,
    start_subscriber,
)

Arguments = argparse.Namespace

_ARGUMENTS = {
    "base_url": {"help": "address of the metrics service"},
    "token_file": {"type": Path, "help": "local file that holds the bearer token"},
    "responses": {"help": "folder of landed responses"},
    "caches": {"help": "folder for each period's raw and integrated CSV"},
    "csv": {"help": "readings CSV, a file or a folder"},
    "integrated_csv": {"help": "CSV folder to write; an existing one is left alone"},
    "landing": {"help": "folder in which readings CSV files arrive"},
    "quarantine": {"help": "folder for rows that cannot be used"},
    "model": {"help": "folder of the stored model"},
    "feed": {"help": "folder of the message feed"},
    "dashboard": {"help": "folder of the dashboard's snapshots"},
    "table": {"choices": ["status", "first-deliveries", "hourly-totals", "sessions"]},
    "target": {"help": "folder of the result"},
    "host": {"help": "MQTT broker"},
    "topic": {"help": "MQTT topic"},
    "work_dir": {"help": "shared folder for outbox, ledger and receipts"},
    "statement": {"help": "SQL over the model's tables and views"},
    "name": {
        "help": "module and function in gridflow.queries, such as energy.top_emitters_daily"
    },
    "data_dir": {"help": "folder of the landed Parquet tables"},
    "--network": {"default": DEFAULT_SELECTION.network_id},
    "--status": {"default": DEFAULT_SELECTION.status_id},
    "--start": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_SELECTION.start,
        "help": "ISO time with offset",
    },
    "--end": {
        "type": datetime.fromisoformat,
        "default": DEFAULT_SELECTION.end,
        "help": "ISO time with offset",
    },
    "--connections": {
        "type": int,
        "default": retrieval.CONNECTIONS,
        "help": "requests under way at once",
    },
    "--by-time": {
        "action": "store_true",
        "help": "keep all units, and pair power with emissions by time",
    },
    "--keep-log": {"action": "store_true", "help": "do not empty an existing log"},
    "--dialect": {
        "choices": [csv.LANDED, csv.CACHE],
        "default": csv.LANDED,
        "help": "cache: written by these jobs",
    },
    "--keep-compacted": {
        "type": lambda hours: timedelta(hours=float(hours)),
        "metavar": "HOURS",
        "help": "remove this run's appends so long after they were compacted",
    },
    "--missing-from": {
        "metavar": "MODEL",
        "help": "publish only the readings that this model's log lacks",
    },
    "--cap": {"type": int, "help": "publish only the first messages"},
    "--port": {"type": int, "default": broker.MQTT_PORT},
    "--metric": {"choices": sorted(DISPLAY_METRICS), "default": "power"},
    "--once": {
        "action": "store_true",
        "help": "work through what has arrived, then stop",
    },
    "--output": {
        "help": "write the result to this new Parquet folder instead of showing its first rows"
    },
}
_SELECTION = ("--network", "--status", "--start", "--end")


def _build_selection(args: Arguments) -> Selection:
    return Selection(
        network_id=args.network, status_id=args.status, start=args.start, end=args.end
    )


def _open_response_tables(spark: SparkSession, args: Arguments) -> tuple[Table, Table]:
    return Table(spark, f"{args.responses}/catalogues"), Table(
        spark, f"{args.responses}/metrics"
    )


def _read_csv_records(spark: SparkSession, args: Arguments) -> DataFrame:
    return csv.read_readings(spark, args.csv, args.dialect)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _await_termination(streaming_query: StreamingQuery) -> None:
    """Block until the streaming query terminates, stopping it gracefully on SIGINT or SIGTERM."""
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        while not streaming_query.awaitTermination(1):
            if stop_event.is_set():
                stop_gracefully(streaming_query)
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)


def fetch(spark: SparkSession, args: Arguments) -> None:
    """Fetch the catalogue and each facility's time series from the metrics service, and store the responses."""
    transport = service.http_transport(args.base_url)
    token = args.token_file.read_text().strip()
    retrieval.fetch(
        transport,
        token,
        *_open_response_tables(spark, args),
        _build_selection(args),
        args.connections,
    )


def retry(spark: SparkSession, args: Arguments) -> None:
    """Retry time series requests whose latest response is missing or invalid."""
    transport = service.http_transport(args.base_url)
    token = args.token_file.read_text().strip()
    retrieval.retry_unanswered_requests(
        transport,
        token,
        *_open_response_tables(spark, args),
        _build_selection(args),
        args.connections,
    )


def batch(spark: SparkSession, args: Arguments) -> None:
    """Build the raw CSV, the integrated CSV and the model from landed responses."""
    catalogues_df, metrics_df = (
        table.read() for table in _open_response_tables(spark, args)
    )
    stored_model = Model(spark, args.model)
    cache_dir = f"{args.caches}/{_build_selection(args).period_name}"
    model.build_from_responses(
        catalogues_df,
        metrics_df,
        cache_dir,
        stored_model,
        _build_selection(args),
        args.by_time,
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of readings files using each file's header, and quarantine rejected files and malformed lines."""
    tables = (
        Table(spark, f"{args.target}/{name}")
        for name in ("readings", "malformed_lines", "refused_files")
    )
    cleaning.load_by_header(csv.read_landed_files(spark, args.landing), *tables)


def clean(spark: SparkSession, args: Arguments) -> None:
    """Clean a raw readings CSV and write the integrated CSV."""
    cleaning.integrate(
        _read_csv_records(spark, args),
        args.integrated_csv,
        Table(spark, args.quarantine),
    )


def build(spark: SparkSession, args: Arguments) -> None:
    """Build the model from a readings CSV."""
    model.build(args.csv, Model(spark, args.model), args.keep_log, args.dialect)


def update_model(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update the model as readings files arrive."""
    records_df = csv.read_landed_stream(spark, args.landing)
    _await_termination(
        start_model_updates(
            records_df,
            Model(spark, args.model),
            None if args.once else PUBLISH_INTERVAL,
        )
    )


def publish(spark: SparkSession, args: Arguments) -> None:
    """Append a readings CSV to the feed, in event order."""
    log_df = Model(spark, args.missing_from).log.read() if args.missing_from else None
    feed = Feed(spark, args.feed)
    quarantine = Table(spark, args.quarantine)
    publishing.publish_cycle(
        _read_csv_records(spark, args), feed, quarantine, args.cap, log_df
    )


def publish_files(spark: SparkSession, args: Arguments) -> None:
    """Append incoming readings files to the feed in one-minute micro-batches."""
    records_df = csv.read_landed_stream(spark, args.landing)
    feed = Feed(spark, args.feed)
    _await_termination(
        start_publisher(
            records_df,
            feed,
            Table(spark, args.quarantine),
            None if args.once else PUBLISH_INTERVAL,
        )
    )


def send(spark: SparkSession, args: Arguments) -> None:
    """Send a readings CSV to an MQTT topic with at-most-once delivery."""
    topic = broker.mqtt_topic(args.host, args.topic, args.port)
    publishing.send_to_broker(
        _read_csv_records(spark, args), topic, args.work_dir, args.cap
    )


def send_files(spark: SparkSession, args: Arguments) -> None:
    """Send incoming readings files to an MQTT topic in one-minute micro-batches."""
    records_df = csv.read_landed_stream(spark, args.landing)
    topic = broker.mqtt_topic(args.host, args.topic, args.port)
    receipts, quarantine = (
        Table(spark, f"{args.work_dir}/{name}")
        for name in ("receipts", "rejected_readings")
    )
    _await_termination(
        start_sender(
            records_df,
            topic,
            receipts,
            quarantine,
            None if args.once else PUBLISH_INTERVAL,
        )
    )


def tap(spark: SparkSession, args: Arguments) -> None:
    """Print the feed's payloads to the console."""
    _await_termination(
        start_debug_sink(
            Feed(spark, args.feed).read_stream(),
            every=None if args.once else REFRESH_INTERVAL,
        )
    )


def subscribe(spark: SparkSession, args: Arguments) -> None:
    """Validate the feed's messages and append them to the model's log."""
    stored_model = Model(spark, args.model)
    messages_df = Feed(spark, args.feed).read_stream()
    trigger_interval = None if args.once else REFRESH_INTERVAL
    _await_termination(
        start_subscriber(
            messages_df,
            stored_model.log,
            stored_model.rejected_messages,
            trigger_interval,
            args.keep_compacted,
        )
    )


def serve(spark: SparkSession, args: Arguments) -> None:
    """Subscribe to the feed and keep the dashboard tables up to date."""
    stored_model = Model(spark, args.model)
    messages_df = Feed(spark, args.feed).read_stream()
    serving_args = (
        stored_model.log,
        stored_model.rejected_messages,
        stored_model.facilities.read(),
        Dashboard(spark, args.dashboard),
    )
    _await_termination(
        start_serving(
            messages_df,
            *serving_args,
            None if args.once else REFRESH_INTERVAL,
            args.keep_compacted,
        )
    )


def markers(spark: SparkSession, args: Arguments) -> None:
    """Read the dashboard's current markers for one metric."""
    _write_or_show(
        Dashboard(spark, args.dashboard).current().markers(args.metric), args
    )


def follow(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update a derived table from the model's log."""
    log_df = Model(spark, args.model).log.read_stream(follower=args.target)
    trigger_interval = None if args.once else PUBLISH_INTERVAL
    match args.table:
        case "status":
            _await_termination(
                followers.LatestStatus(spark, args.target).start(
                    log_df, trigger_interval
                )
            )
        case "first-deliveries":
            _await_termination(
                followers.start_deduplication(
                    log_df, Table(spark, args.target), trigger_interval
                )
            )
        case "hourly-totals":
            _await_termination(
                followers.HourlyTotals(spark, args.target).start(
                    log_df, trigger_interval
                )
            )
        case "sessions":
            _await_termination(
                followers.ReportingSessions(spark, args.target).start(
                    log_df, trigger_interval
                )
            )


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact small files in the log and the model's other tables."""
    Model(spark, args.model).compact()


def reset_log(spark: SparkSession, args: Arguments) -> None:
    """Truncate the log and reset the subscriber's checkpoint."""
    Model(spark, args.model).log.reset()


def sql(spark: SparkSession, args: Arguments) -> None:
    """Run SQL against an existing model."""
    Model(spark, args.model).define_views()
    _write_or_show(spark.sql(args.statement), args)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query against a data folder."""
    module_name, _, function_name = f"gridflow.queries.{args.name}".rpartition(".")
    _write_or_show(
        getattr(importlib.import_module(module_name), function_name)(
            spark, args.data_dir
        ),
        args,
    )


_COMMANDS: dict[Callable[[SparkSession, Arguments], None], Sequence[str]] = {
    fetch: ("base_url", "token_file", "responses", "--connections", *_SELECTION),
    retry: ("base_url", "token_file", "responses", "--connections", *_SELECTION),
    batch: ("responses", "caches", "model", "--by-time", *_SELECTION),
    load: ("landing", "target"),
    clean: ("csv", "integrated_csv", "quarantine", "--dialect"),
    build: ("csv", "model", "--keep-log", "--dialect"),
    update_model: ("landing", "model", "--once"),
    publish: ("csv", "feed", "quarantine", "--cap", "--missing-from", "--dialect"),
    publish_files: ("landing", "feed", "quarantine", "--once"),
    send: ("csv", "host", "topic", "work_dir", "--port", "--cap", "--dialect"),
    send_files: ("landing", "host", "topic", "work_dir", "--port", "--once"),
    tap: ("feed", "--once"),
    subscribe: ("feed", "model", "--keep-compacted", "--once"),
    serve: ("feed", "model", "dashboard", "--keep-compacted", "--once"),
    markers: ("dashboard", "--metric", "--output"),
    follow: ("model", "table", "target", "--once"),
    compact: ("model",),
    reset_log: ("model",),
    sql: ("model", "statement", "--output"),
    query: ("name", "data_dir", "--output"),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Arguments:
    """Parse command-line arguments. Call ``run(spark, args)`` on the result to start the selected job."""
    parser = argparse.ArgumentParser(prog="gridflow")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for run, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in arg_names:
            subparser.add_argument(name, **_ARGUMENTS[name])
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridflow").setLevel(logging.INFO)
    args.run(build_session(), args)
