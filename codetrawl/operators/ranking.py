"""Dense 1-based positions over a total order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-partitioned on the order keys and sorted inside
each partition; a row's position is its index within its partition plus the
number of rows in all earlier partitions.  The per-partition counts form a
table with one row per partition, which is broadcast back.

Range bounds come from sampling, and Spark seeds that sample per execution,
so two executions of the same sort may split the rows differently.  The
sorted rows are therefore written once as a reliable checkpoint, with their
partition id and position fixed, and both the counts and the output read
that one copy.

The order must be total (end with a unique key) for positions to be stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from codetrawl.session import checkpoint_dir

_PID = "__rank_pid"
_POS = "__rank_pos"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_position(df: DataFrame, order: list[Column], name: str = "rank",
                  partitions: int | None = None) -> DataFrame:
    """Add column ``name``: the 1-based position of each row in ``order``."""
    n = partitions or _partitions(df)
    checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(n, *order)
               .sortWithinPartitions(*order)
               .withColumn(_PID, F.spark_partition_id())
               .withColumn(_POS, F.monotonically_increasing_id())
               .checkpoint(eager=True))
    counts = ordered.groupBy(_PID).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local = F.col(_POS) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), _PID, "inner")
            .withColumn(name, (F.col("__offset") + local + 1).cast("bigint"))
            .drop(_PID, _POS, "__offset"))
