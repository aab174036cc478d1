"""Shares of a total, scalar attachment and top-k.

A share needs the grand total next to every group. Two strategies:

* ``share_of_total`` is for aggregated results with few groups (statuses,
  payment types, scores, states). It takes the total with ``sum() OVER ()`` on
  the already aggregated rows, so the source is scanned once; the window runs
  in one task, over one row per group.
* ``with_scalars`` is for results with many groups (sellers). The total is a
  one-row global aggregate broadcast to every group; one row is a proven size
  bound. Spark computes that branch with its own pruned scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.rounding import div_half_up


def with_scalars(df: DataFrame, totals: dict[str, Column]) -> DataFrame:
    """Attach global aggregates of ``df``, named by ``totals``, as extra columns on every row."""
    one_row = df.agg(*[agg.alias(name) for name, agg in totals.items()])
    return df.crossJoin(F.broadcast(one_row))


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame (a global aggregate) to every row."""
    return df.crossJoin(F.broadcast(one_row))


def share_of_total(df: DataFrame, part: str, out: str = "pct", places: int = 2) -> DataFrame:
    """Add ``out = 100 * part / sum(part)`` over an aggregated result with few groups, rounded exactly."""
    total = F.sum(F.col(part)).over(Window.partitionBy())
    return df.withColumn(out, div_half_up(F.col(part).cast("decimal(38,0)") * 100, total, places))


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """Order by ``order``; keep the first ``k`` rows when ``k`` is given.

    ``orderBy`` directly followed by ``limit`` plans as a per-partition top-k
    with a final merge of at most k rows per partition.
    """
    ordered = df.orderBy(*order)
    return ordered.limit(k) if k is not None else ordered
