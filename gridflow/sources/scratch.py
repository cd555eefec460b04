"""Materialize intermediate results as Parquet tables on shared storage, so they survive executor loss.

Unlike a cache, a scratch table uses no executor memory or disk, and downstream steps read only the columns they need.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gridflow.execution import new_scratch_path, with_defaults
from gridflow.sources.locations import Location

Store = Callable[[DataFrame], DataFrame]

# Upstream shuffle files are no longer needed once the table is written.
_FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table and return a DataFrame that reads from it."""
    return _written(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like ``materialize`` for intermediate results. Its tables are deleted on exit."""
    scratch_dir = Location(spark, new_scratch_path(spark, purpose))
    scratch_dir.create_once(lambda staging: (staging / "_scratch").write_text(purpose))
    table_ids = count()
    try:
        yield lambda rows: _written(rows, f"{scratch_dir.path}/{next(table_ids)}")
    finally:
        scratch_dir.discard()


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with with_defaults(spark, _FREE_SHUFFLES):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
