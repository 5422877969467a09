"""Limit Python worker memory. Spark reuses workers, and idle ones still consume executor memory."""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module with the tasks that use it, so workers need not import this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ArrowTask = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Return unused memory to the OS from both Arrow's pool and the C heap, which backs NumPy
    arrays. Neither allocator can reuse memory retained by the other."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def with_memory_release(task: ArrowTask) -> ArrowTask:
    """Wrap a ``mapInArrow`` function to release unused worker memory when it finishes."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        release_memory()

    return wrapper


def chunk_list_array(
    list_array: pa.ListArray, max_elements: int
) -> Iterator[pa.ListArray]:
    """Yield consecutive slices of up to ``max_elements`` elements; a longer list is yielded alone."""
    end_offsets = np.cumsum(list_array.value_lengths().fill_null(0).to_numpy())
    start = 0
    while True:
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_elements, "right")),
        )
        yield list_array[start:stop]
        if (start := stop) >= len(list_array):
            return
