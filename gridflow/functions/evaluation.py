"""Helpers for building and evaluating column expressions efficiently."""

from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    explode,
    lit,
    split,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def array_literal(values: Iterable[int | date], element_type: str) -> Column:
    """Build an array of numbers or dates. Passing Spark one string is much cheaper than thousands of literals."""
    return array_remove(split(lit(",".join(map(str, values))), ","), "").cast(
        f"array<{element_type}>"
    )


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column behind a predicate pushdown barrier so downstream filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expression, which would
    run a parser twice. It does not push a filter below the generator that produces the column.
    """
    return df.withColumn(col_name, explode(array(expr)))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how often ``body`` references it."""
    return transform(array(value), body)[0]
