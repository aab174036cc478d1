"""Gap-free row numbers over a global order, without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into one
task. Here the rows are range-partitioned and sorted by ``orderBy`` (a
distributed sort); each row's position inside its partition comes from
``monotonically_increasing_id``, and each partition's starting offset from a
per-partition count. The offsets table has one row per partition, a size bound
fixed by the plan, so it is safely broadcast. The placed rows are checkpointed
first: a second evaluation could cut the ranges elsewhere, and the offsets would
no longer belong to them.

The order must be total (end it with a unique key) so the numbering is
repeatable when a lost partition is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number") -> DataFrame:
    """Add ``out`` = 1, 2, ... in the order given by ``order`` (a total order)."""
    placed = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33))
        .checkpoint()
    )
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        placed.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("bigint"))
        .drop("_part", "_pos", "_offset")
    )
