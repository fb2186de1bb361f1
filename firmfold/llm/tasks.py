"""Helpers for running Python code over Arrow batches in Spark tasks with bounded memory."""

import ctypes
from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Model = TypeVar("Model")

# Maximum number of rows in a batch that are materialized as Python objects at once.
SLICE_ROWS = 256

# Each batch has several off-heap copies: in Arrow vectors, in the socket buffer and in the Python worker.
SMALL_BATCH_BYTES = 2 << 20


def configure_small_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless a limit is already set. Does not affect results."""
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if config_key not in spark.conf.getAll:
        spark.conf.set(config_key, SMALL_BATCH_BYTES)


def slice_batches(
    batches: Iterator[pa.Array | pa.RecordBatch], rows: int = SLICE_ROWS
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Yield each batch in slices of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
        _release_free_memory()


def _release_free_memory() -> None:
    """Return unused memory to the OS, since workers are reused across jobs and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of the batches as tuples."""
    for chunk in slice_batches(batches):
        yield from zip(*(column.to_pylist() for column in chunk.columns), strict=True)


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    rows: int = SLICE_ROWS,
) -> Column:
    """Apply ``func`` as a vectorized UDF, passing it one Arrow array per input column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in slice_batches(batches, rows):
            yield func(*chunk.flatten())

    args_struct = F.struct(
        *(column.alias(f"argument_{index}") for index, column in enumerate(columns))
    )
    # The UDF is deterministic; the flag only stops Catalyst from duplicating the call wherever its result is used.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(args_struct)


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as a row-wise UDF, passing it one Python value per input column."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_arrow_udf(map_rows, return_type, *columns)


def cache_per_worker(
    spark: SparkSession, factory: Callable[[Any], Model], settings: Any
) -> Callable[[], Model]:
    """Broadcast ``settings`` and return a getter that lazily builds the model from them once per worker."""
    broadcast = spark.sparkContext.broadcast({"settings": settings})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = factory(cache["settings"])
        return cache["model"]

    return get_model


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges, in order, into two parallel arrays: each element's range index and its value."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - (np.cumsum(sizes) - sizes))[range_indices],
    )
