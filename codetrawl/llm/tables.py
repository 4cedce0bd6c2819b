"""Reading the corpus tables and keeping results, on shared storage or in a worker."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from codetrawl.session import keep

__all__ = ["keep", "per_worker", "read_table", "text_runs"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def per_worker(key: str, make: Callable[[], Any]) -> Any:
    """What ``make`` returns, made once in each Python worker and shared by its tasks.

    Spark hands the tasks of a stage to the same few worker processes, so what
    one task has loaded or worked out about common words serves the next.  A
    worker holds one such thing at a time: another ``key`` replaces it.
    """
    held = vars(sys.modules.setdefault("_held_by_worker", types.ModuleType("_held_by_worker")))
    if held.get("key") != key:
        for old in ("key", "value"):  # their memory is free before the next is made
            held.pop(old, None)
        held.update(key=key, value=make())
    return held["value"]


def text_runs(batches: Iterable[pa.RecordBatch], size: int, column: int = 1) -> Iterator[pa.RecordBatch]:
    """Cut ``batches`` into runs of rows whose texts hold about ``size`` bytes together.

    A longer text is a run of its own, so what a task works on at once is
    bounded by ``size`` or the longest text, however many rows come together.
    """
    for batch in batches:
        ends = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().cumsum(dtype="int64")
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(int(ends.searchsorted(before + size, "right")), start + 1)
            yield batch.slice(start, stop - start)
            start = stop
