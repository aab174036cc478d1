"""Repeatable fixed-size sampling without replacement.

Each row gets a pseudo-random key: a 64-bit hash of the seed and the row's own
values. Taking the ``n`` smallest keys gives exactly ``min(n, rows)`` rows, each
input row with the same chance, and the same rows whatever the partitioning or
arrival order, because the key depends only on the row. Ties (identical rows)
are broken by the values themselves, which makes the chosen bag unique. The
plan is a per-partition top-n with a final merge of at most ``n`` rows per
partition; no partition or group is gathered whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, n: int, seed: int, keys: Sequence[str] = ()) -> DataFrame:
    """Exactly ``min(n, rows)`` rows of ``df``, chosen by a seeded hash of each row.

    ``keys`` tell rows apart whose other values are equal; they are dropped from the result.
    """
    cols = df.columns
    key = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in cols])
    return (
        df.withColumn("_sample_key", key)
        .orderBy(F.col("_sample_key"), *[F.col(c).asc_nulls_first() for c in cols])
        .limit(int(n))
        .drop("_sample_key", *keys)
    )
