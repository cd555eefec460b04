"""A commit log of numbered directories for atomic, idempotent writes."""

import json
import time
from collections.abc import Callable, Iterable
from contextlib import suppress
from datetime import timedelta
from typing import NamedTuple

from py4j.protocol import Py4JJavaError

from gridflow.sources.locations import Location

# Commit modes. Commits with the same number sort in the order listed here.
APPEND = "append"
REPLACE = "replace"
REWRITE = "rewrite"
CLEANUP = "tidy"

# Commit directories are named like partitions, so that Spark can read day partitions across several commits at once.
FOLDER_PREFIX = "commit="
NUMBER_DIGITS = 10

# How long a superseded commit is retained so that active readers can finish.
GRACE_PERIOD = timedelta(minutes=30)

_METADATA_FILE = "_commit.json"
_LAST_COMMIT_FILE = "_last"


class Commit(NamedTuple):
    number: int
    mode: str

    @classmethod
    def parse(cls, name: str) -> "Commit":
        number, mode = name.split("-")
        return cls(int(number), mode)

    @property
    def name(self) -> str:
        """The commit name, zero-padded so that names sort in commit order."""
        return f"{self.number:0{NUMBER_DIGITS}d}-{self.mode}"


class CommitLog:
    """A log of immutable commits stored under one path.

    A label is an idempotency key identifying a commit's input: a second write with the same label is skipped. Streaming
    labels have the form ``<source>.<batch ID>``, so only the highest batch ID per source is tracked. Every commit
    carries these high-water marks forward in its metadata, so write cost does not grow with the commit history.
    """

    def __init__(self, location: Location):
        self._location = location
        self._written_here: dict[Commit, Location] = {}
        self._superseded_since: dict[Commit, float] = {}

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [Commit.parse(name) for name in self._location.names(FOLDER_PREFIX)]

    def current(self) -> list[Commit]:
        """Return the latest ``REPLACE`` commit and all later commits, or the full history if there is none."""
        history = self.history()
        if not history:
            raise FileNotFoundError(f"Nothing is stored at {self._location.path}")
        return history[
            max(
                (
                    index
                    for index, commit in enumerate(history)
                    if commit.mode == REPLACE
                ),
                default=0,
            ) :
        ]

    def last(self) -> Commit | None:
        """Return the latest commit from the pointer file, falling back to a full listing after an interrupted write."""
        pointer = self._location / _LAST_COMMIT_FILE
        with suppress(Py4JJavaError, ValueError):
            if (
                pointer.exists()
                and self.folder(
                    last_commit := Commit.parse(pointer.read_text())
                ).exists()
            ):
                return last_commit
        return max(self.history(), default=None)

    def folder(self, commit: Commit) -> Location:
        return self._location / f"{FOLDER_PREFIX}{commit.name}"

    def notes(self, commit: Commit | None) -> dict:
        """Return the cumulative metadata as of a commit, such as ``base``, the latest ``REPLACE`` commit number."""
        return (
            json.loads((self.folder(commit) / _METADATA_FILE).read_text())
            if commit
            else {"applied": {}}
        )

    def add(
        self,
        mode: str,
        label: str | None,
        write: Callable[[Location, dict], object],
        after: Commit | None = None,
    ) -> bool:
        """Create a commit, calling ``write`` to add its data and metadata. Return False if ``label`` is already applied.

        A commit that only reorganises rows passes the last commit it read as ``after``. It is ordered directly after
        that commit, so concurrent writers can continue.
        """
        previous = after or self.last()
        metadata = self.notes(previous)
        if label is not None:
            source, _, batch_id = label.rpartition(".")
            source, batch_id = (
                (source, int(batch_id))
                if source and batch_id.isdecimal()
                else (label, 0)
            )
            if batch_id <= metadata["applied"].get(source, -1):
                return False
            metadata["applied"][source] = batch_id
        commit = Commit(
            after.number if after else previous.number + 1 if previous else 1, mode
        )
        if mode == REPLACE and not after:
            metadata["base"] = commit.number

        def write_commit(staging: Location) -> None:
            write(staging, metadata)
            (staging / _METADATA_FILE).write_text(json.dumps(metadata))
            if not after:
                (self._location / _LAST_COMMIT_FILE).write_text(
                    commit.name, overwrite=True
                )

        commit_dir = self.folder(commit)
        if created := commit_dir.create_once(write_commit):
            self._written_here[commit] = commit_dir
        elif not after:
            raise FileExistsError(
                f"{commit_dir.path} has just appeared; is another job writing to this table?"
            )
        return created

    def release(self, superseded: Iterable[Commit], grace_period: timedelta) -> None:
        """Delete commits written by this instance once it has seen them as superseded for ``grace_period``."""
        now = time.monotonic()
        for commit in self._written_here.keys() & set(superseded):
            if (
                now - self._superseded_since.setdefault(commit, now)
                >= grace_period.total_seconds()
            ):
                self._written_here.pop(commit).discard()
                del self._superseded_since[commit]
