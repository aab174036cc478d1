"""Descriptive statistics computed on the cluster and returned as DataFrames.

Summary numbers, trimming at a quantile, equal-width histograms, box-plot
statistics, correlation and a least-squares line. Global numbers are one-row
aggregates that are broadcast back when rows need them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.shares import attach


def _column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Aggregate: Pearson's r over complete pairs; NULL for fewer than two pairs or a constant side.

    ``corr`` can fail on a constant column, so r is written as covariance over
    the product of deviations with a division that yields NULL on zero.
    """
    xc, yc = _column(x).cast("double"), _column(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    xp, yp = F.when(both, xc), F.when(both, yc)
    return F.try_divide(F.covar_samp(xp, yp), F.stddev_samp(xp) * F.stddev_samp(yp))


def trim_at_quantile(df: DataFrame, value: str, q: float) -> DataFrame:
    """Rows whose ``value`` is at or below its interpolated ``q`` quantile; NULL values dropped."""
    cut = value_counts(df, value).agg(F.percentile("_v", [float(q)], F.col("_n"))[0].alias("_cut"))
    return attach(df, cut).where(F.col(value) <= F.col("_cut")).drop("_cut")


def value_counts(df: DataFrame, value: str) -> DataFrame:
    """The distribution of a column: ``_v`` (non-NULL value as double) and ``_n`` (rows holding it)."""
    return df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))


def distribution_mean_median(dist: DataFrame) -> DataFrame:
    """One row, ``mean, median``, from a ``value_counts`` distribution."""
    return dist.agg((F.sum(F.col("_v") * F.col("_n")) / F.sum("_n")).alias("mean"),
                    F.percentile(F.col("_v"), [0.5], F.col("_n"))[0].alias("median"))


def histogram(spark: SparkSession, df: DataFrame, value: str, bins: int, trim_quantile: float | None = None,
              dist: DataFrame | None = None) -> DataFrame:
    """Equal-width bins over [min, max] of ``value``: ``bin, lower, upper, total``.

    Bins are [a, b) except the last, which also takes the maximum. When every
    value is equal the range is widened by 0.5 on both sides. Empty bins are
    present with 0, so there are always ``bins`` rows. With ``trim_quantile``
    only values at or below that interpolated quantile are binned.

    The rows are first reduced to their value distribution (value -> count),
    one scan; the quantile, the range and the bin counts are computed from it.
    A distribution from ``value_counts`` may be passed in to share that scan.
    """
    dist = value_counts(df, value) if dist is None else dist
    if trim_quantile is not None:
        cut = dist.agg(F.percentile(F.col("_v"), [float(trim_quantile)], F.col("_n"))[0].alias("_cut"))
        dist = attach(dist, cut).where(F.col("_v") <= F.col("_cut")).drop("_cut")
    rng = dist.agg(F.min("_v").alias("_mn"), F.max("_v").alias("_mx")).select(
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    binned = attach(dist, rng).select(
        F.least(F.floor(F.lit(bins) * (F.col("_v") - F.col("_lo")) / (F.col("_hi") - F.col("_lo"))) + 1,
                F.lit(bins)).cast("int").alias("bin"), "_n")
    counts = binned.groupBy("bin").agg(F.sum("_n").alias("total"))
    frame = attach(spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")), rng)
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    return frame.join(counts, "bin", "left").select(
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        (F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    )


def box_stats(df: DataFrame, group: str, value: str, k: float = 1.5) -> DataFrame:
    """Per group: ``q1, median, q3, whisker_low, whisker_high, outliers`` over non-NULL values.

    Whiskers are the extreme values within ``k`` IQR of the quartiles; outliers
    are the values beyond the whiskers. Computed from the per-group value
    distribution (value -> count): quartiles weighted by the counts through a
    window over the group, so one task holds one group's distinct values.
    """
    dist = df.where(F.col(value).isNotNull()).groupBy(F.col(group), F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_n"))
    q = F.percentile(F.col("_v"), [0.25, 0.5, 0.75], F.col("_n")).over(Window.partitionBy(group))
    d = dist.select("*", q.alias("_q"))
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo_fence, hi_fence = q1 - F.lit(k) * (q3 - q1), q3 + F.lit(k) * (q3 - q1)
    v = F.col("_v")
    return d.groupBy(group).agg(
        F.first(q1).alias("q1"), F.first(F.col("_q")[1]).alias("median"), F.first(q3).alias("q3"),
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
        F.sum(F.when((v < lo_fence) | (v > hi_fence), F.col("_n")).otherwise(0)).cast("bigint").alias("outliers"),
    )


def linear_fit(x: str | Column, y: str | Column) -> tuple[Column, Column]:
    """Aggregates: least-squares slope and intercept of ``y = a + b x`` (NULL when x is constant)."""
    xc, yc = _column(x).cast("double"), _column(y).cast("double")
    return F.regr_slope(yc, xc), F.regr_intercept(yc, xc)
