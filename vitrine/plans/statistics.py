"""Price statistics and price-against-review analysis, computed on the cluster.

These numbers are the inputs of the exploratory charts: a price summary, the
distribution without its tail, box-plot statistics, and the relation between
item price and review score. Nothing is pulled to the driver; each result is a
small DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.bands import band_index, band_label, tier
from vitrine.functions.parsing import number
from vitrine.operators.quantiles import exact_quantile_array
from vitrine.operators.sampling import seeded_sample
from vitrine.operators.shares import attach
from vitrine.operators.stats import (box_stats, distribution_mean_median, histogram, linear_fit, pearson,
                                     trim_at_quantile, value_counts)
from vitrine.plans.common import CATEGORY

# Price bands for satisfaction analysis: edges in currency units and their labels.
PRICE_BAND_EDGES = [0, 50, 100, 200, 500, 1000, 10000]
PRICE_BAND_LABELS = ["R$0-50", "R$50-100", "R$100-200", "R$200-500", "R$500-1k", "R$1k+"]

# Satisfaction tiers of a band's mean score: 4.0 or more is high, 3.5 or more medium.
SATISFACTION_CUTS = [(4.0, "high"), (3.5, "medium")]

SAMPLE_SIZE, SAMPLE_SEED = 5000, 42
TREND_STEPS = 100


def price_summary(typed: DataFrame) -> DataFrame:
    """Rows, and min, max, mean, median and sample deviation of price, with mean freight (unrounded)."""
    median = distribution_mean_median(value_counts(typed, "price")).select(F.col("median").alias("price_median"))
    return attach(typed.agg(
        F.count(F.lit(1)).alias("total"),
        F.min("price").alias("price_min"), F.max("price").alias("price_max"),
        F.avg("price").alias("price_mean"),
        F.stddev_samp("price").alias("price_stddev"),
        F.avg("freight_value").alias("freight_mean"),
    ), median).select("total", "price_min", "price_max", "price_mean", "price_median", "price_stddev", "freight_mean")


def price_trim_p95(typed: DataFrame, q: float = 0.95) -> DataFrame:
    """Item rows whose price is at or below the interpolated 95th percentile of all prices."""
    return trim_at_quantile(typed, "price", q).select("price", "freight_value")


def price_histogram(spark: SparkSession, typed: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins over the trimmed prices, with the untrimmed mean and median as markers."""
    dist = value_counts(typed, "price")
    h = histogram(spark, typed, "price", bins, trim_quantile=0.95, dist=dist)
    markers = distribution_mean_median(dist).select(F.col("mean").alias("mean_price"),
                                                    F.col("median").alias("median_price"))
    return attach(h, markers).orderBy("bin")


def price_freight_unpivot(typed: DataFrame) -> DataFrame:
    """Trimmed price and freight as (measure, value) rows; NULL freight kept as a row."""
    return price_trim_p95(typed).unpivot([], ["price", "freight_value"], "measure", "value")


def price_freight_box_stats(typed: DataFrame) -> DataFrame:
    """Quartiles, whiskers and outlier counts of trimmed price and freight."""
    return box_stats(price_freight_unpivot(typed), "measure", "value")


def item_review_fact(items: DataFrame, reviews: DataFrame, products: DataFrame,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Every item paired with every review of its order and with its product's category.

    Pairs without a review score or a known category are dropped. Repeated items
    or reviews multiply the pairs, as the pairing is many-to-many by design.
    ``keep`` names id columns to carry along.
    """
    i = items.select("order_id", "order_item_id", "product_id", number("price").alias("price"),
                     number("freight_value").alias("freight_value"))
    r = reviews.select("order_id", "review_id", number("review_score").alias("review_score")).where(
        F.col("review_score").isNotNull())
    p = products.select("product_id", CATEGORY).where(F.col(CATEGORY).isNotNull())
    j = i.join(r, "order_id", "inner").join(p, "product_id", "inner")
    cols = ["price", "review_score", CATEGORY, "freight_value"]
    return j.select(*keep, *cols)


def price_review_correlation(fact: DataFrame) -> DataFrame:
    """Pearson's r of price and review score over all pairs (NULL when undefined)."""
    return fact.agg(pearson("price", "review_score").alias("r"))


def price_band_satisfaction(fact: DataFrame) -> DataFrame:
    """Mean review score and pair count per price band, cheapest first; empty bands absent."""
    b = fact.select(band_index("price", PRICE_BAND_EDGES).alias("band"), "review_score").where(
        F.col("band").isNotNull())
    g = b.groupBy("band").agg(F.avg("review_score").alias("avg_score"), F.count(F.lit(1)).alias("total"))
    return g.select(F.col("band").cast("int").alias("band"), band_label("band", PRICE_BAND_LABELS).alias("price_range"),
                    "avg_score", "total").orderBy("band")


def satisfaction_tiers(bands: DataFrame) -> DataFrame:
    """Each band's mean score labelled high (>= 4.0), medium (>= 3.5) or low."""
    return bands.withColumn("tier", tier("avg_score", SATISFACTION_CUTS, "low", strict=False))


# The ids that make an item-review pair.
PAIR_KEYS = ("order_id", "order_item_id", "review_id")


def sample_pairs(fact: DataFrame, n: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED) -> DataFrame:
    """A repeatable sample of at most ``n`` item-review pairs without replacement, given with their ids."""
    return seeded_sample(fact, n, seed, PAIR_KEYS)


def price_review_trend(spark: SparkSession, sample: DataFrame, steps: int = TREND_STEPS) -> DataFrame:
    """Least-squares line of score on price over the sample, evaluated at evenly spaced prices."""
    slope, intercept = linear_fit("price", "review_score")
    fit = sample.agg(
        slope.alias("slope"), intercept.alias("intercept"),
        exact_quantile_array("price", [0.95])[0].alias("price_p95"),
        F.min("price").alias("_mn"), F.max("price").alias("_mx"))
    grid = attach(spark.range(steps).select(F.col("id").cast("int").alias("step")), fit)
    x = F.col("_mn") + F.col("step") * (F.col("_mx") - F.col("_mn")) / F.lit(steps - 1)
    return grid.select("step", x.alias("x"), (F.col("intercept") + F.col("slope") * x).alias("y"),
                       "slope", "intercept", "price_p95").orderBy("step")


def low_score_high_price_flags(fact_with_product: DataFrame) -> DataFrame:
    """Products with a score-1 review on an order where they sold above their category's upper quartile."""
    prices = fact_with_product.groupBy(CATEGORY, "price").agg(F.count(F.lit(1)).alias("_n"))
    q3 = prices.groupBy(CATEGORY).agg(F.percentile("price", [0.75], F.col("_n"))[0].alias("category_q3"))
    j = fact_with_product.join(q3, CATEGORY, "inner").where(
        (F.col("review_score") == 1) & (F.col("price") > F.col("category_q3")))
    return j.groupBy("product_id").agg(
        F.first(CATEGORY).alias(CATEGORY), F.count(F.lit(1)).alias("flagged_pairs"),
        F.max("price").alias("max_flagged_price"), F.first("category_q3").alias("category_q3"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

_TYPED = "SELECT CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value FROM raw_order_items"

PRICE_SUMMARY_SQL = f"""
WITH t AS ({_TYPED})
SELECT count(*) AS total, min(price) AS price_min, max(price) AS price_max, avg(price) AS price_mean,
       quantile_cont(price, 0.5) AS price_median, stddev_samp(price) AS price_stddev,
       avg(freight_value) AS freight_mean FROM t
"""

PRICE_TRIM_P95_SQL = f"""
WITH t AS ({_TYPED})
SELECT price, freight_value FROM t WHERE price <= (SELECT quantile_cont(price, 0.95) FROM t)
"""

PRICE_HISTOGRAM_SQL = f"""
WITH t AS ({_TYPED}), k AS ({PRICE_TRIM_P95_SQL}),
r AS (SELECT CASE WHEN min(price) = max(price) THEN min(price) - 0.5 ELSE min(price) END AS lo,
             CASE WHEN min(price) = max(price) THEN max(price) + 0.5 ELSE max(price) END AS hi FROM k),
b AS (SELECT least(floor(50 * (price - lo) / (hi - lo)) + 1, 50)::INTEGER AS bin, count(*) AS n
      FROM k, r GROUP BY 1),
m AS (SELECT avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price FROM t)
SELECT g.bin::INTEGER AS bin, lo + (g.bin - 1) * (hi - lo) / 50 AS lower, lo + g.bin * (hi - lo) / 50 AS upper,
       coalesce(b.n, 0) AS total, mean_price, median_price
FROM range(1, 51) g(bin) CROSS JOIN r CROSS JOIN m LEFT JOIN b ON b.bin = g.bin ORDER BY bin
"""

PRICE_FREIGHT_UNPIVOT_SQL = f"""
WITH k AS ({PRICE_TRIM_P95_SQL})
SELECT 'price' AS measure, price AS value FROM k UNION ALL SELECT 'freight_value', freight_value FROM k
"""

PRICE_FREIGHT_BOX_STATS_SQL = f"""
WITH u AS ({PRICE_FREIGHT_UNPIVOT_SQL}),
q AS (SELECT measure AS m, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM u WHERE value IS NOT NULL GROUP BY measure)
SELECT measure, any_value(q1) AS q1, any_value(median) AS median, any_value(q3) AS q3,
       min(CASE WHEN value >= q1 - 1.5 * (q3 - q1) THEN value END) AS whisker_low,
       max(CASE WHEN value <= q3 + 1.5 * (q3 - q1) THEN value END) AS whisker_high,
       count(CASE WHEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM u JOIN q ON u.measure = q.m WHERE value IS NOT NULL GROUP BY measure
"""

ITEM_REVIEW_FACT_SQL = """
SELECT CAST(i.price AS DOUBLE) AS price, CAST(r.review_score AS DOUBLE) AS review_score,
       p.product_category_name, CAST(i.freight_value AS DOUBLE) AS freight_value
FROM raw_order_items i JOIN raw_order_reviews r ON i.order_id = r.order_id
JOIN raw_products p ON i.product_id = p.product_id
WHERE r.review_score IS NOT NULL AND p.product_category_name IS NOT NULL
"""

PRICE_REVIEW_CORRELATION_SQL = f"""
WITH f AS ({ITEM_REVIEW_FACT_SQL})
SELECT CASE WHEN stddev_samp(price) = 0 OR stddev_samp(review_score) = 0 THEN NULL
            ELSE covar_samp(price, review_score) / (stddev_samp(price) * stddev_samp(review_score)) END AS r
FROM f
"""

_BANDS_CASE = " ".join(
    f"WHEN price > {PRICE_BAND_EDGES[i - 1]} AND price <= {PRICE_BAND_EDGES[i]} THEN {i}"
    for i in range(1, len(PRICE_BAND_EDGES)))
_LABELS_ARRAY = "[" + ", ".join(f"'{x}'" for x in PRICE_BAND_LABELS) + "]"

PRICE_BAND_SATISFACTION_SQL = f"""
WITH f AS ({ITEM_REVIEW_FACT_SQL}), b AS (SELECT CASE {_BANDS_CASE} END AS band, review_score FROM f)
SELECT band::INTEGER AS band, {_LABELS_ARRAY}[band] AS price_range, avg(review_score) AS avg_score,
       count(*) AS total
FROM b WHERE band IS NOT NULL GROUP BY band ORDER BY band
"""

SATISFACTION_TIERS_SQL = f"""
WITH b AS ({PRICE_BAND_SATISFACTION_SQL})
SELECT *, CASE WHEN avg_score >= 4.0 THEN 'high' WHEN avg_score >= 3.5 THEN 'medium' ELSE 'low' END AS tier
FROM b ORDER BY band
"""

LOW_SCORE_HIGH_PRICE_FLAGS_SQL = """
WITH f AS (SELECT i.product_id, CAST(i.price AS DOUBLE) AS price, CAST(r.review_score AS DOUBLE) AS review_score,
                  p.product_category_name
           FROM raw_order_items i JOIN raw_order_reviews r ON i.order_id = r.order_id
           JOIN raw_products p ON i.product_id = p.product_id
           WHERE r.review_score IS NOT NULL AND p.product_category_name IS NOT NULL),
q AS (SELECT product_category_name AS c, quantile_cont(price, 0.75) AS q3 FROM f GROUP BY 1)
SELECT product_id, any_value(product_category_name) AS product_category_name, count(*) AS flagged_pairs,
       max(price) AS max_flagged_price, any_value(q3) AS category_q3
FROM f JOIN q ON f.product_category_name = q.c
WHERE review_score = 1 AND price > q3 GROUP BY product_id
"""
