"""Least squares with a constant for each group, from sums added up across tasks.

Taking each group's means off every column leaves the same slopes as a constant
per group would, however many groups there are. So one aggregate per group gives
the co-moments of all columns around the group's means, their sums over groups
are a small matrix, and only that matrix is solved outside Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slopes(moments: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Slopes from the features' co-moments and those with the target, whatever the features' units.

    A feature that doesn't vary within any group, or only along with others, takes no slope of its own.
    """
    scale = np.sqrt(np.diag(moments))
    scale[scale == 0] = 1
    return np.linalg.lstsq(moments / np.outer(scale, scale), target / scale, rcond=1e-12)[0] / scale


def fitted_within_groups(df: DataFrame, group: str, target: str, features: Sequence[str], out: str = "fitted") -> DataFrame:
    """Add ``out``: the least-squares value of ``target`` on a constant per ``group`` and all ``features``, linear.

    Every row weighs the same; none of the columns may be NULL. ``df`` is read twice, so it should be stored if
    it is costly.
    """
    columns = [*features, target]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    n = F.count(F.lit(1))
    by_group = df.groupBy(group).agg(
        *[F.avg(c).alias(f"_mean{i}") for i, c in enumerate(columns)],
        *[(F.covar_pop(columns[i], columns[j]) * n).alias(f"_m{i}_{j}") for i, j in pairs])
    found = by_group.agg(*[F.sum(f"_m{i}_{j}") for i, j in pairs]).first()
    moments = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, found):
        moments[i, j] = moments[j, i] = value or 0.0
    found = slopes(moments[:-1, :-1], moments[:-1, -1])
    means = by_group.select(F.col(group).alias("_group"), *[f"_mean{i}" for i in range(len(columns))])
    value = F.col(f"_mean{len(features)}")
    for i, (feature, slope) in enumerate(zip(features, found)):
        value = value + F.lit(float(slope)) * (F.col(feature) - F.col(f"_mean{i}"))
    joined = df.join(means, df[group].eqNullSafe(means["_group"]))
    return joined.select(*df.columns, value.alias(out))
