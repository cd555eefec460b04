"""The received-message log table and its SQL views."""

from collections.abc import Callable
from datetime import timedelta
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from gridflow.schemas import LOG, STATUS_COLUMNS
from gridflow.sources.commits import (
    APPEND,
    FOLDER_PREFIX,
    GRACE_PERIOD,
    NUMBER_DIGITS,
    REPLACE,
)
from gridflow.sources.datasets import file_stream_reader
from gridflow.sources.locations import Location
from gridflow.sources.tables import NO_DAY, DailyTable, DayPartition, create_empty_df

LOG_NAME = "mqtt_received_measurements"
STATUS_VIEW_NAME = "latest_facility_status"


class ReceivedLog(DailyTable):
    """Table of all accepted deliveries, partitioned by arrival date."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, DayPartition("arrival_date", "received_at"))
        self._views: dict[str, Callable[[str], None]] = {}

    def ensure(self) -> "ReceivedLog":
        """Create the log if it does not exist, leaving any existing rows intact."""
        if not self.exists():
            self.reset()
        return self

    def reset(self) -> None:
        """Replace the log with an empty table that has the log schema and no ingest checkpoint."""

        def write_empty_table(folder: Location, metadata: dict) -> None:
            create_empty_df(self.spark, LOG).write.parquet(
                (folder / f"{self.partition.name}={NO_DAY}").path
            )
            metadata["schema"] = LOG.jsonValue()

        self._commits.add(REPLACE, None, write_empty_table)
        self._define_views_anew()

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        self.ensure()
        return super().append(rows.select(*LOG.names), label)

    def expire(self, grace: timedelta = GRACE_PERIOD) -> None:
        """Like ``Table.expire``. ``grace`` must cover the maximum lag of stream consumers and other sessions' views."""
        super().expire(grace)
        self._define_views_anew()

    def progress_path(self) -> str:
        """Return the subscriber's checkpoint location. Each reset switches to a new, empty location."""
        self.ensure()
        return f"{super().progress_path()}/{self._commits.notes(self._commits.last())['base']}"

    def read_stream(self, follower: str) -> DataFrame:
        """Stream a snapshot of the log as of the consumer's first call, followed by all later appends.

        The starting point is persisted per consumer name (``follower``), so compaction never redelivers a row.
        """
        start_dir = Location(
            self.spark,
            f"{self.progress_path()}-followers/{sha256(follower.encode()).hexdigest()}",
        )
        start_dir.create_once(
            lambda folder: (folder / "folders").write_text(self._folders_from_now())
        )
        source_glob = self.location / (start_dir / "folders").read_text()
        return (
            file_stream_reader(self.spark)
            .schema(LOG)
            .options(recursiveFileLookup=True)
            .parquet(source_glob.path)
        )

    def define_view(self, name: str = LOG_NAME) -> None:
        """Register the log as a temp view that reflects later appends by any process and resets by this instance."""
        self._views[name] = self.define_view
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {self._as_sql()}"
        )

    def define_status_view(self, name: str = STATUS_VIEW_NAME) -> None:
        """Register a temp view of each facility's latest rows and their geometry. The view reflects later appends.

        Unlike ``get_latest_rows``, a view cannot check the data size to choose a broadcast. Instead, each
        task first filters to its own latest rows, so only those are shuffled.
        """
        self._views[name] = self.define_status_view
        self.spark.sql(f"""
            CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS
            WITH logged AS ({self._as_sql()}),
            ranked AS (
                SELECT *, rank() OVER (PARTITION BY facility_code, task ORDER BY event_time DESC) AS place
                FROM (SELECT *, spark_partition_id() AS task FROM logged)
            )
            SELECT {", ".join(STATUS_COLUMNS)}, geometry
            FROM ranked
            WHERE place = 1
                AND (facility_code, event_time) IN (SELECT facility_code, max(event_time) FROM logged GROUP BY ALL)
        """)

    def _define_views_anew(self) -> None:
        for name, register_view in self._views.items():
            register_view(name)

    def _as_sql(self) -> str:
        """Return a SQL query over the log's files. Unlike a DataFrame, it refreshes the file listing on every use."""
        return f"SELECT {', '.join(LOG.names)} FROM parquet.{_quote_identifier((self.location / self._folders_from_now()).path)}"

    def _folders_from_now(self) -> str:
        """Return a glob matching the active partition folders up to the last compaction, plus all later appends."""
        commits = self._commits.current()
        base_version = max(commit.number for commit in commits if commit.mode != APPEND)
        folders = [
            self._day_folder(commits[0], NO_DAY),
            _glob_appends_after(base_version),
        ]
        for day, day_commits in self._commits_by_day(commits).items():
            folders += [
                self._day_folder(commit, day)
                for commit in day_commits
                if commit.number <= base_version
            ]
        return f"{{{','.join(folders)}}}"


def _glob_appends_after(version: int) -> str:
    """Return a glob for partitions appended after ``version``, with one alternative per first differing digit."""
    digits = str(version).zfill(NUMBER_DIGITS)
    patterns = (
        f"{digits[:index]}[{int(digit) + 1}-9]" + "?" * (NUMBER_DIGITS - index - 1)
        for index, digit in enumerate(digits)
        if digit != "9"
    )
    return f"{FOLDER_PREFIX}{{{','.join(patterns)}}}-{APPEND}/*=*"


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
