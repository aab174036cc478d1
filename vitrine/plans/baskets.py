"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every ordered pair of different products that share an order, with support, confidence and lift.

    An order's basket is its set of products. Single-product baskets count in the totals but are left out before
    baskets meet themselves, which leaves a small part of all items, and each pair is counted once for both
    directions.
    """
    held = items.select("order_id", "product_id").where(F.col("product_id").isNotNull()).distinct()
    baskets = items.select("order_id").distinct().agg(F.count(F.lit(1)).alias("_baskets"))
    several = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("order_id")
    shared = held.join(several, "order_id")
    pairs = shared.withColumnRenamed("product_id", "a").join(shared.withColumnRenamed("product_id", "b"), "order_id").where(
        "a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders_together"))
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_with"))
    both = pairs.join(sold.toDF("a", "_a"), "a").join(sold.toDF("b", "_b"), "b").crossJoin(F.broadcast(baskets))
    directions = F.explode(F.array(F.struct(F.col("a").alias("x"), F.col("b").alias("y"), F.col("_a").alias("with_x"), F.col("_b").alias("with_y")),
                                   F.struct(F.col("b").alias("x"), F.col("a").alias("y"), F.col("_b").alias("with_x"), F.col("_a").alias("with_y"))))
    return both.select("orders_together", "_baskets", directions.alias("p")).select(
        F.col("p.x").alias("product_id"), F.col("p.y").alias("other_product_id"), "orders_together",
        (F.col("orders_together") / F.col("_baskets")).alias("support"),
        (F.col("orders_together") / F.col("p.with_x")).alias("confidence"),
        # Formed alike for both directions, so that both give the same number.
        (F.col("orders_together") * F.col("_baskets") / (F.col("p.with_x") * F.col("p.with_y"))).alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM raw_order_items WHERE product_id IS NOT NULL),
n AS (SELECT count(DISTINCT order_id) AS n FROM raw_order_items),
s AS (SELECT product_id, count(*) AS c FROM h GROUP BY 1),
p AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2)
SELECT p.product_id, p.other_product_id, orders_together, orders_together / n.n AS support,
       orders_together / x.c AS confidence, orders_together * n.n / (x.c * y.c) AS lift
FROM p JOIN s x ON p.product_id = x.product_id JOIN s y ON p.other_product_id = y.product_id, n
"""
