"""Typed views of the raw tables shared by the reports, and SQL fragments for their reference queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import money, number, timestamp

CATEGORY = "product_category_name"


def typed_items(items: DataFrame) -> DataFrame:
    """Order items with money parsed: ``order_id, order_item_id, product_id, seller_id, price, freight_value``."""
    return items.select(
        "order_id", "order_item_id", "product_id", "seller_id",
        money("price").alias("price"), money("freight_value").alias("freight_value"),
    )


def items_with_category(items: DataFrame, products: DataFrame, named_only: bool = False,
                        missing_as: str | None = None) -> DataFrame:
    """Typed items with the category of their product (exact ``product_id`` match).

    With ``named_only`` items whose product is unknown or uncategorised are left
    out; otherwise they fall in the NULL category, or in ``missing_as`` when given.
    Products are one row per ``product_id``, so the join does not fan out; Spark
    broadcasts them when small and shuffles otherwise.
    """
    cats = products.select("product_id", CATEGORY)
    typed = typed_items(items)
    if named_only:
        return typed.join(cats.where(F.col(CATEGORY).isNotNull()), "product_id", "inner")
    joined = typed.join(cats, "product_id", "left")
    if missing_as is not None:
        joined = joined.withColumn(CATEGORY, F.coalesce(F.col(CATEGORY), F.lit(missing_as)))
    return joined


def items_per_order(items: DataFrame) -> DataFrame:
    """Items pre-aggregated per order: ``order_id, _n, _ps, _pn, _fs, _fn``.

    Reports that pair orders or reviews with every item of their order only need
    these sums; aggregating first keeps the join one row per order instead of
    fanning out, and the partial aggregate collapses large orders before the
    shuffle.
    """
    t = typed_items(items)
    return t.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price").alias("_ps"), F.count("price").alias("_pn"),
        F.sum("freight_value").alias("_fs"), F.count("freight_value").alias("_fn"),
    )


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Order rows whose status is exactly 'delivered' and that have a purchase time, with ``month``."""
    ts = timestamp("order_purchase_timestamp")
    return (
        orders.where(F.col("order_status") == "delivered")
        .select("order_id", "customer_id", ts.alias("purchased_at"))
        .where(F.col("purchased_at").isNotNull())
        .withColumn("month", F.trunc(F.to_date("purchased_at"), "month"))
    )


def review_scores(reviews: DataFrame) -> DataFrame:
    return reviews.select("review_id", "order_id", number("review_score").alias("review_score"))


# --- SQL fragments for the DuckDB reference queries -----------------------------------------

def sql_half_up(num: str, den: str, places: int = 2) -> str:
    """DuckDB: ``num / den`` (integral values) rounded half away from zero, exactly, as a double."""
    s = 10**places
    n = f"(({num})::HUGEINT * {s})"
    d = f"(({den})::HUGEINT)"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE "
            f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // (2 * abs({d}))))::DOUBLE / {s} END)")


def sql_cents(expr: str) -> str:
    return f"(({expr}) * 100)::HUGEINT"


def sql_money_avg(total: str, count: str) -> str:
    return sql_half_up(sql_cents(total), f"({count}) * 100")


def sql_pct(part: str, whole: str) -> str:
    return sql_half_up(f"({part}) * 100", whole)


SQL_MONEY = "DECIMAL(18,2)"


def sql_round2(expr: str) -> str:
    """DuckDB: a computed double fixed to eight decimals, then rounded half up to two."""
    return f"round(({expr})::DECIMAL(38,8), 2)::DOUBLE"
