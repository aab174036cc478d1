"""Models of prices: what a product should cost, and how its sales react to its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import integer, number
from vitrine.operators.regression import fitted_within_groups
from vitrine.plans.common import CATEGORY, typed_items
from vitrine.plans.staging import STAGING_ORDERS_SQL, categorized_items, staging_orders

SIZES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty"]


def product_review_scores(items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product the sum ``_scores`` and number ``_scored`` of the reviews of orders that contain it, each once."""
    each = reviews.groupBy("review_id", "order_id").agg(F.max(integer("review_score")).alias("score"))
    per_order = each.groupBy("order_id").agg(F.sum("score").alias("_s"), F.count("score").alias("_n"))
    held = items.select("order_id", "product_id").distinct()
    return held.join(per_order, "order_id").groupBy("product_id").agg(F.sum("_s").alias("_scores"), F.sum("_n").alias("_scored"))


def product_price_model(items: DataFrame, reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Every sold product's mean price beside the price expected of its category, size, photos and reviews.

    The logarithm of the mean price is fitted by least squares on a constant per category and the six other
    values, where a missing value counts as the mean of those present. Only products with a category and an item
    priced above 0 take part.
    """
    priced = typed_items(items).where("price > 0").groupBy("product_id").agg(
        F.sum("price").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    known = products.where(F.col(CATEGORY).isNotNull()).select(
        "product_id", CATEGORY, *[number(c).alias(c) for c in SIZES])
    rows = known.join(priced, "product_id").join(product_review_scores(items, reviews), "product_id", "left").select(
        "product_id", CATEGORY, *SIZES, (F.col("_sum").cast("double") / F.col("_n")).alias("avg_price"),
        F.when(F.col("_scored") > 0, F.col("_scores") / F.col("_scored")).alias("avg_review_score")).checkpoint()
    features = [*SIZES, "avg_review_score"]
    present = rows.agg(*[F.coalesce(F.avg(c), F.lit(0.0)).alias(f"_mean_{c}") for c in features])
    filled = rows.crossJoin(F.broadcast(present)).select(
        "product_id", CATEGORY, "avg_price", "avg_review_score", F.log("avg_price").alias("_log"),
        *[F.coalesce(c, f"_mean_{c}").alias(f"_{c}") for c in features])
    fitted = fitted_within_groups(filled, CATEGORY, "_log", [f"_{c}" for c in features])
    return fitted.select("product_id", CATEGORY, "avg_price", "avg_review_score", F.exp("fitted").alias("expected_price"))


def monthly_product_prices(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product and month of purchase: delivered ``units`` and their mean ``price``, for items priced above 0."""
    bought = staging_orders(orders).where(F.col("order_purchase_timestamp").isNotNull()).select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
    sold = categorized_items(items, products).where("price > 0").select(
        "order_id", "product_id", CATEGORY, F.col("price").cast("decimal(18,2)").alias("price"))
    # The quotient of exact sums is the same for equal mean prices, however many items they come from.
    return sold.join(bought, "order_id").groupBy("product_id", CATEGORY, "month").agg(
        F.count(F.lit(1)).alias("units"), (F.sum("price") / F.count(F.lit(1))).alias("price"))


def category_price_elasticity(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category, how a product's monthly units react to its own mean price: a slope between logarithms.

    Each product is compared with itself: both logarithms are taken as deviations from their means over the
    months in which the product sold. Delivered orders only, and products sold in two months or more.
    """
    monthly = monthly_product_prices(orders, items, products)
    own = Window.partitionBy("product_id", CATEGORY)
    varied = F.min("price").over(own) != F.max("price").over(own)
    log_price, log_units = F.log(F.col("price").cast("double")), F.log("units")
    apart = monthly.select(
        "product_id", CATEGORY, F.count(F.lit(1)).over(own).alias("months"),
        F.when(varied, log_price - F.avg(log_price).over(own)).otherwise(0.0).alias("x"),
        (log_units - F.avg(log_units).over(own)).alias("y")).where("months > 1")
    return apart.groupBy(CATEGORY).agg(
        F.count_distinct("product_id").alias("products"), F.count(F.lit(1)).alias("product_months"),
        F.round(F.try_divide(F.sum(F.col("x") * F.col("y")), F.sum(F.col("x") * F.col("x"))), 4).alias("elasticity"))


def category_price_index(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category and month with sales: how prices stand against the category's first month, which is 100.

    A month is compared with the category's previous one through the products sold in both, each with the same
    weight, so neither a new range nor more sales of a dear product moves the index.
    """
    monthly = monthly_product_prices(orders, items, products)
    # One product's months in order: few rows, whatever it sells.
    own = Window.partitionBy("product_id", CATEGORY).orderBy("month")
    price = F.col("price").cast("double")
    lagged = monthly.select(CATEGORY, "month", F.lag("month").over(own).alias("before"),
                            F.log(price / F.lag(price).over(own)).alias("change"))
    # Per month and the month each product sold in before, so that what follows handles one row for each such pair.
    steps = lagged.groupBy(CATEGORY, "month", "before").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change"))
    months = steps.groupBy(CATEGORY, "month").agg(
        F.sum("n").alias("products"), F.max("before").alias("latest"),
        F.max_by(F.struct("n", "change"), "before").alias("step"))
    time = Window.partitionBy(CATEGORY).orderBy("month")
    matched = F.col("latest") == F.lag("month").over(time)
    moved = months.select(CATEGORY, "month", "products", F.when(matched, F.col("step")).alias("step"))
    return moved.select(
        CATEGORY, "month", "products", F.coalesce("step.n", F.lit(0)).alias("matched_products"),
        (100 * F.exp(F.sum(F.coalesce(F.col("step.change") / F.col("step.n"), F.lit(0.0))).over(time))).alias("price_index"))


_MONTHLY_PRODUCTS_SQL = f"""
WITH o AS (SELECT order_id, order_purchase_timestamp AS bought FROM ({STAGING_ORDERS_SQL})),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, CAST(price AS DECIMAL(18,2)) AS price FROM raw_order_items),
m AS (SELECT i.product_id, coalesce(p.product_category_name, 'uncategorized') AS product_category_name,
             date_trunc('month', bought) AS month, count(*) AS units, sum(price) AS total
      FROM i JOIN o ON i.order_id = o.order_id LEFT JOIN raw_products p ON i.product_id = p.product_id
      WHERE price > 0 AND bought IS NOT NULL GROUP BY 1, 2, 3)"""

CATEGORY_PRICE_ELASTICITY_SQL = f"""{_MONTHLY_PRODUCTS_SQL},
d AS (SELECT *, ln(total::DOUBLE / units) - avg(ln(total::DOUBLE / units)) OVER w AS x, ln(units) - avg(ln(units)) OVER w AS y,
             count(*) OVER w AS months
      FROM m WINDOW w AS (PARTITION BY product_id, product_category_name))
SELECT product_category_name, count(DISTINCT product_id) AS products, count(*) AS product_months,
       CASE WHEN sum(x * x) > 1e-18 THEN round(sum(x * y) / sum(x * x), 4) END AS elasticity
FROM d WHERE months > 1 GROUP BY 1
"""

CATEGORY_PRICE_INDEX_SQL = f"""{_MONTHLY_PRODUCTS_SQL},
c AS (SELECT product_category_name AS cat, month, count(*) AS products,
             lag(month) OVER (PARTITION BY product_category_name ORDER BY month) AS before FROM m GROUP BY 1, 2),
r AS (SELECT cat, c.month, count(*) AS matched, avg(ln((n.total::DOUBLE / n.units) / (b.total::DOUBLE / b.units))) AS change
      FROM c JOIN m n ON n.product_category_name = cat AND n.month = c.month
             JOIN m b ON b.product_category_name = cat AND b.month = c.before AND b.product_id = n.product_id GROUP BY 1, 2)
SELECT c.cat AS product_category_name, c.month::DATE AS month, products, coalesce(matched, 0) AS matched_products,
       100 * exp(sum(coalesce(change, 0)) OVER (PARTITION BY c.cat ORDER BY c.month)) AS price_index
FROM c LEFT JOIN r ON c.cat = r.cat AND c.month = r.month
"""
