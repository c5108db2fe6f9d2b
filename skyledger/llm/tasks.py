"""Helpers for running vectorised Python in Spark tasks with bounded memory."""

import gc
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB unless a size is already configured.

    Spark's default is 64 MB, and a task holds several copies of each batch outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, _MAX_BATCH_BYTES)


def iter_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary column into consecutive slices of up to ``max_bytes`` plus one row."""
    sizes = pc.binary_length(column).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(column)])


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that calls ``func`` on about 1 MB of text at a time."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield func(texts[row_slice])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(SparkSession.active())
    return arrow_udf(apply, return_type)


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map ``func`` over ``df`` in record batches holding about ``max_bytes`` of ``column`` each."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch[column], max_bytes):
                yield from func(batch[row_slice])
        pa.default_memory_pool().release_unused()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


class WorkerSingleton:
    """An object built once per Python worker from broadcast data and reused across its tasks.

    The data must be of built-in, numpy or Arrow types, and the caller must bound its size.
    """

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *data: Any):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        cache = self._slot.value
        if "built" not in cache:
            # Free objects from earlier jobs on this worker that reference cycles keep alive.
            gc.collect()
            cache["built"] = self._build(*cache["data"])
        return cache["built"]
