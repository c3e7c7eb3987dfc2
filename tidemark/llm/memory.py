"""Giving a Python worker's memory back between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa


def then_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass a task's results on and, after the last one, return what it freed to the system.

    Spark keeps a worker for later tasks. Without this, the worker holds on to the memory
    of its largest task while other steps run beside it. Where the C library cannot trim
    its memory, only Arrow's is returned.
    """
    yield from batches
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
