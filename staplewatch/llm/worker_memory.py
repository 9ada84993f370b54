"""Release a Python worker's unused memory to the operating system.

Spark reuses workers across tasks, and their allocators retain memory up to the peak usage of any
task. This counts against executor memory even in stages that run no Python.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]


def release_memory() -> None:
    """Release free pages from the Arrow memory pool and, where supported, the C heap."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to release memory before and after each task."""

    def wrapper(batches: Batches) -> Batches:
        release_memory()
        yield from func(batches)
        release_memory()

    return wrapper
