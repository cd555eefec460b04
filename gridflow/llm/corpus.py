"""Shared Spark utilities for corpus operators: row keys, batched text UDFs and per-worker model caching."""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64

from gridflow.llm.arrays import Ragged

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def text_bytes(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a document join key that tolerates null or duplicate ids. Spark compares struct fields null-safely.

    Rows with the same id and text share a key and therefore get the same results.
    """
    # Match the stored key type exactly so that joins need no cast and their partitioning can be reused.
    return struct("doc_id", xxhash64(text_bytes())).cast(KEY_TYPE).alias("key")


def pack_with_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``key`` and a ``row`` struct to avoid name collisions with intermediate columns."""
    return docs.select(row_key(), struct("*").alias("row"))


def unpack_row(packed: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``columns``, replacing any fields with the same name."""
    fields = {
        name.lower(): col("row")[name].alias(name)
        for name in packed.schema["row"].dataType.names
    }
    return packed.select(
        *(
            fields | {name: value.alias(name) for name, value in columns.items()}
        ).values()
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column, replacing any column with the same name."""
    packed = docs.select(struct("*").alias("row"), struct_col.alias("record"))
    return unpack_row(
        packed,
        **{name: col("record")[name] for name in packed.schema["record"].dataType.names}
    )


def of_texts(
    func: Callable[[Ragged], pa.Array], return_type: str, bytes_at_once: int = 2 << 20
) -> Column:
    """Apply ``func`` to the ``text`` column in batches of whole texts, about ``bytes_at_once`` each to bound memory."""

    def measure_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, Ragged.of_binary(batch).parts(bytes_at_once))

    return arrow_udf(measure_texts, return_type)(text_bytes())


class WorkerSingleton:
    """A model built lazily from broadcast arguments, once per Python worker, and cached across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *args):
        self._shared = spark.sparkContext.broadcast(
            {"recipe": cloudpickle.dumps(partial(factory, *args))}
        )

    def get(self):
        cache = self._shared.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache["recipe"])()
        return cache["model"]
