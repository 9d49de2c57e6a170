"""Python workers that outlive their tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

#: Documents that a Python worker gets at a time.
ROWS = 1000


def small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python workers ``ROWS`` at a time, or fewer if it does so already.

    Spark counts rows, not bytes, and keeps whole batches outside the heap on both sides.  Its default of
    10,000 suits numbers, not documents.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS:
        spark.conf.set(name, str(ROWS))


def tidy(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """``work``, a generator that handles one task's batches, with its memory given back to the system at the end.

    Spark keeps idle Python workers for later tasks, and allocators keep what was freed.  Without this an
    executor's workers together hold the most that each of them ever needed.
    """

    @wraps(work)
    def run(*args):
        try:
            yield from work(*args)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return run
