"""Path operations and atomic directory creation on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or directory path. Handles only paths and small text files, never row data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._created_here = False

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI for Arrow file systems, which use ``s3:`` instead of Hadoop's ``s3a:``."""
        return re.sub(
            "^s3a:",
            "s3:",
            self._files.makeQualified(self._hadoop_path).toUri().toString(),
        )

    def exists(self) -> bool:
        return self._files.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._files.isFile(self._hadoop_path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of directory entries that start with ``prefix``, with the prefix removed."""
        if not self.exists():
            return []
        # Fetch the listing as one "{path,path}" string to avoid several JVM calls per entry; there may be thousands.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = re.findall(r"/([^/]+)(?:,[a-z0-9]+:|\}$)", listing)
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read_text(self) -> str:
        with closing(self._files.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        with closing(self._files.create(self._hadoop_path, overwrite)) as stream:
            stream.write(text.encode())

    def create_once(self, write: Callable[[Location], object]) -> bool:
        """Atomically create this directory unless it exists. Return whether it was created.

        ``write`` populates a hidden sibling staging directory, which is then renamed to this path.
        If the job is interrupted at any point, readers see either the complete directory or nothing.
        """
        if self.exists():
            return False
        parent = Location(
            self.spark,
            self._files.makeQualified(self._hadoop_path).getParent().toString(),
        )
        staging = parent / f"_staging-{uuid.uuid4().hex}"
        staging._created_here = True
        try:
            write(staging)
            if self.exists() or not self._files.rename(
                staging._hadoop_path, self._hadoop_path
            ):
                raise OSError(
                    f"Could not publish {self.path}; is another job writing to it?"
                )
        except BaseException:
            staging.discard()
            raise
        self._created_here = True
        return True

    def discard(self) -> None:
        """Delete the directory if this instance created it; otherwise raise ``PermissionError``."""
        if not self._created_here:
            raise PermissionError(
                f"{self.path} was not created by this run and is not removed."
            )
        self._files.delete(self._hadoop_path, True)
        self._created_here = False
