"""Parquet tables with atomic, idempotent versions of Spark's three write modes.

The modes are full overwrite, append and partition overwrite.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, raise_error
from pyspark.sql.types import StructType

from gridflow.functions.times import calendar_day
from gridflow.operators.joins import broadcast_or_bloom_join
from gridflow.sources.commits import (
    APPEND,
    FOLDER_PREFIX,
    GRACE_PERIOD,
    REPLACE,
    REWRITE,
    CLEANUP,
    Commit,
    CommitLog,
)
from gridflow.sources.locations import Location

# Spark's folder name for a null partition value.
NO_DAY = "__HIVE_DEFAULT_PARTITION__"
# Number of commits between compactions of a stream's micro-batch appends.
FOLD_EVERY = 100

CombineFn = Callable[[DataFrame], DataFrame]


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(lit(None).cast(schema).alias("row")).select("row.*")


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class Table:
    """A table stored as a folder of Parquet commits: the latest full overwrite and all later commits.

    Writes are atomic: readers never see partial results, and a failed write leaves the table unchanged. New rows may
    be derived from the table itself. Every write takes a ``label`` as an idempotency key; if it was already used, the
    write is skipped and returns False. Only one writer is supported at a time, apart from compaction.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._commits = CommitLog(self.location)

    def version(self) -> int:
        """Return the number of writes that have changed the table's rows."""
        last_commit = self._commits.last()
        return last_commit.number if last_commit else 0

    def exists(self) -> bool:
        return self.version() > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not change the result."""
        return self._read(self._commits.current())

    def replace(self, rows: DataFrame, label: str | None = None) -> bool:
        return self._commit(REPLACE, rows, label)

    def append(self, rows: DataFrame, label: str | None = None) -> bool:
        return self._commit(APPEND, rows, label)

    def append_any(self, rows: DataFrame, label: str | None = None) -> bool:
        """Like ``append``, but skip the commit if ``rows`` is empty and the table already exists."""
        return not (self.exists() and rows.isEmpty()) and self.append(rows, label)

    def fold(
        self, rows: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> bool:
        """Overwrite the table with ``combine_fn`` applied to the union of its existing rows and the new ones."""
        committed = self.replace(
            combine_fn(self.read().unionByName(rows) if self.exists() else rows), label
        )
        self.expire()
        return committed

    def accumulate(
        self, rows: DataFrame, combine_fn: CombineFn, label: str | None = None
    ) -> None:
        """Append rows and periodically compact with ``combine_fn``. Readers must also apply it (merge-on-read)."""
        if self.append(rows, label) and self.version() % FOLD_EVERY == 0:
            self.compact(combine_fn)
            self.expire()

    def compact(self, combine_fn: CombineFn = _identity) -> None:
        """Compact the table into fewer files if it has new appends. Concurrent appends are safe."""
        commits = self._commits.current()
        if commits[-1].mode == APPEND:
            self._commit(
                REPLACE,
                combine_fn(self._read(commits)).hint("rebalance"),
                None,
                behind=commits[-1],
            )

    def expire(self, grace: timedelta = GRACE_PERIOD) -> None:
        """Delete commits written by this instance once ``grace`` has passed since it first found them superseded."""
        self._commits.release(self._superseded(), grace)

    def superseded_paths(self) -> list[str]:
        """Return the folders of superseded commits. A job deletes only its own; the rest may be deleted separately."""
        return [self._commits.folder(commit).path for commit in self._superseded()]

    def progress_path(self) -> str:
        """Return the checkpoint location of the stream that writes to this table."""
        return f"{self.location.path}/_progress"

    def _superseded(self) -> list[Commit]:
        history = self._commits.history()
        active_commits = self._in_effect(self._commits.current())
        return [commit for commit in history if commit not in active_commits]

    def _in_effect(self, commits: Sequence[Commit]) -> set[Commit]:
        return set(commits)

    def _schema(self, commits: Sequence[Commit]) -> StructType:
        return StructType.fromJson(self._commits.notes(commits[-1])["schema"])

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        return self._scan(
            [self._commits.folder(commit) for commit in commits], self._schema(commits)
        )

    def _scan(self, folders: Sequence[Location], schema: StructType) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.location.path)
        return reader.parquet(*(folder.path for folder in folders)).select(
            *schema.names
        )

    def _commit(
        self,
        mode: str,
        rows: DataFrame,
        label: str | None,
        behind: Commit | None = None,
    ) -> bool:
        def validate_and_write(folder: Location, metadata: dict) -> None:
            expected_schema = (
                StructType.fromJson(metadata["schema"])
                if mode != REPLACE and "schema" in metadata
                else rows.schema
            )
            if expected_schema.simpleString() != rows.schema.simpleString():
                raise ValueError(
                    f"{self.location.path} holds {expected_schema.toDDL()}, not {rows.schema.toDDL()}"
                )
            self._write_files(mode, rows, folder)
            metadata["schema"] = rows.schema.jsonValue()

        return self._commits.add(mode, label, validate_and_write, behind)

    def _write_files(self, mode: str, rows: DataFrame, folder: Location) -> None:
        rows.write.parquet(folder.path)


class DayPartition(NamedTuple):
    """A partition column that holds the UTC date of a timestamp column."""

    name: str
    time_column: str

    def value(self) -> Column:
        null_time_error = raise_error(
            f"A row without {self.time_column} belongs to no day."
        )
        return coalesce(calendar_day(self.time_column), null_time_error).alias(
            self.name
        )


class DailyTable(Table):
    """A date-partitioned table whose updates read and rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, path: str, partition: DayPartition):
        super().__init__(spark, path)
        self.partition = partition
        self._days_in: dict[Commit, list[str]] = {}

    def read(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Read the given date partitions, or all partitions by default."""
        return self.read_with_day(days).drop(self.partition.name)

    def read_with_day(self, days: Collection[date | str] | None = None) -> DataFrame:
        """Like ``read``, with the partition column as the last column."""
        return self._read_days(self._commits.current(), days)

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct partition dates of ``rows`` as strings, since Spark dates can exceed Python's range.

        The collect is bounded by the number of calendar days.
        """
        days = rows.select(self.partition.value()).distinct()
        return {
            row[0]
            for row in days.select(col(self.partition.name).cast("string")).collect()
        }

    def upsert(
        self, rows: DataFrame, key: Sequence[str], label: str | None = None
    ) -> bool:
        """Insert rows, replacing existing rows with the same key. The key must include the time column."""
        existing_df = (
            self.read(self.days_of(rows))
            if self.exists()
            else create_empty_df(self.spark, rows.schema)
        )
        unmatched_df = broadcast_or_bloom_join(
            existing_df, rows.select(*key), key, "left_anti"
        )
        return self._commit(
            REWRITE, unmatched_df.unionByName(rows).select(*rows.columns), label
        )

    def compact(self, combine_fn: CombineFn = _identity) -> None:
        """Compact the partitions that have new appends into fewer files. Concurrent appends are safe."""
        commits = self._commits.current()
        days = [
            day
            for day, day_commits in self._commits_by_day(commits).items()
            if day_commits[-1].mode == APPEND
        ]
        if days:
            self._commit(
                CLEANUP,
                combine_fn(self._read_days(commits, days).drop(self.partition.name)),
                None,
                commits[-1],
            )

    def _in_effect(self, commits: Sequence[Commit]) -> set[Commit]:
        # Keep these even if they hold no rows: an overwrite masks earlier commits, and the last commit has the metadata.
        required_commits = {commit for commit in commits if commit.mode == REPLACE} | {
            commits[-1]
        }
        return required_commits.union(*self._commits_by_day(commits).values())

    def _commits_by_day(self, commits: Sequence[Commit]) -> dict[str, list[Commit]]:
        """Map each partition date to the commits that hold its rows: its last rewrite and all later appends."""
        compacted_version = max(
            (commit.number for commit in commits if commit.mode == CLEANUP), default=0
        )
        self._days_in = days_by_commit = {
            commit: self._days_in.get(commit)
            or self._commits.folder(commit).names(f"{self.partition.name}=")
            for commit in commits
            if commit.mode != APPEND or commit.number > compacted_version
        }
        commits_by_day: dict[str, list[Commit]] = {}
        for commit, days in days_by_commit.items():
            for day in set(days) - {NO_DAY}:
                if commit.mode != APPEND:
                    commits_by_day.pop(day, None)
                commits_by_day.setdefault(day, []).append(commit)
        return commits_by_day

    def _day_folder(self, commit: Commit, day: str) -> str:
        return f"{FOLDER_PREFIX}{commit.name}/{self.partition.name}={day}"

    def _read_days(
        self, commits: Sequence[Commit], days: Collection[date | str] | None
    ) -> DataFrame:
        requested_days = None if days is None else set(map(str, days))
        folders = [
            self.location / self._day_folder(commit, day)
            for day, day_commits in self._commits_by_day(commits).items()
            if requested_days is None or day in requested_days
            for commit in day_commits
        ]
        return self._scan(
            folders, self._schema(commits).add(self.partition.name, "date")
        )

    def _write_files(self, mode: str, rows: DataFrame, folder: Location) -> None:
        output_df = rows.select("*", self.partition.value())
        if mode != APPEND:
            # Rebalance to write a small partition as one file and split a large one. Appends skip this shuffle.
            output_df = output_df.hint("rebalance", self.partition.name)
        if mode == CLEANUP:
            # Sort by time so that time-range queries can use Parquet statistics to skip the rest of the day.
            output_df = output_df.sortWithinPartitions(*self.partition)
        output_df.write.partitionBy(self.partition.name).parquet(folder.path)
