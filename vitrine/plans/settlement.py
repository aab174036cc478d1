"""What customers paid for an order against what its items cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.plans.common import SQL_MONEY
from vitrine.plans.staging import STAGING_ORDER_PAYMENTS_SQL, single_items, staging_order_payments


def order_settlement(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order found in any of the three tables: price and freight charged, amount paid and the difference.

    Both sides are stacked and summed in one pass by order, so several items and several payments never
    multiply each other. A side without rows is NULL and counts as 0 in the difference.
    """
    def amount(value: str) -> Column:
        return F.coalesce(F.col(value).cast("decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    none = F.lit(None).cast("decimal(19,2)")
    stacked = (
        single_items(items).select("order_id", (amount("price") + amount("freight_value")).alias("charged"), none.alias("paid"))
        .unionByName(staging_order_payments(payments).select(
            "order_id", none.alias("charged"), amount("payment_value").cast("decimal(19,2)").alias("paid")))
        .unionByName(orders.select("order_id", none.alias("charged"), none.alias("paid"))))
    sums = stacked.groupBy("order_id").agg(F.sum("charged").alias("_charged"), F.sum("paid").alias("_paid"))
    return sums.select(
        "order_id", F.col("_charged").cast("double").alias("charged"), F.col("_paid").cast("double").alias("paid"),
        (F.coalesce("_paid", F.lit(0)) - F.coalesce("_charged", F.lit(0))).cast("double").alias("difference"))


ORDER_SETTLEMENT_SQL = f"""
WITH i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight, 0)) AS charged
           FROM (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, CAST(price AS {SQL_MONEY}) AS price,
                        CAST(freight_value AS {SQL_MONEY}) AS freight FROM raw_order_items) GROUP BY 1),
p AS (SELECT order_id, sum(coalesce(CAST(payment_value AS {SQL_MONEY}), 0)) AS paid FROM ({STAGING_ORDER_PAYMENTS_SQL}) GROUP BY 1),
k AS (SELECT order_id FROM raw_orders UNION SELECT order_id FROM i UNION SELECT order_id FROM p)
SELECT k.order_id, charged::DOUBLE AS charged, paid::DOUBLE AS paid,
       (coalesce(paid, 0) - coalesce(charged, 0))::DOUBLE AS difference
FROM k LEFT JOIN i ON k.order_id IS NOT DISTINCT FROM i.order_id LEFT JOIN p ON k.order_id IS NOT DISTINCT FROM p.order_id
"""
