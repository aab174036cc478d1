"""One row per key, chosen deterministically, as an aggregate rather than a sort.

``dropDuplicates`` keeps an arbitrary row of each key, which may differ when a
lost partition is recomputed. Here the kept row is the greatest struct of the
ordering columns followed by the other values, so the choice is repeatable;
exact copies collapse already in the partial aggregate, and no key's rows are
sorted together in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column] = ()) -> DataFrame:
    """One row per ``keys``: the greatest by ``order`` (NULL sorts first), then by its other values."""
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])
    return df.groupBy(*keys).agg(F.max(ranked).alias("_best")).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in rest])
