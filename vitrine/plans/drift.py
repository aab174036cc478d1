"""Month-over-month drift of raw columns, to notice an extract that arrives broken early."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import number, timestamp

_SERIES = ["table_name", "column_name"]
_MONTH = [*_SERIES, "month"]


def _values(df: DataFrame, table: str, dated_by: str, columns: dict[str, tuple[str, Column]]) -> DataFrame:
    """How often each value of some columns occurs in each month, from one scan.

    ``columns`` maps a column's name to its kind, 'text' or 'number', and its value.
    """
    rows = F.array(*[
        F.struct(F.lit(name).alias("column_name"),
                 (value if kind == "text" else F.lit(None)).cast("string").alias("text"),
                 (value if kind == "number" else F.lit(None)).cast("double").alias("number"))
        for name, (kind, value) in columns.items()])
    return (
        df.select(F.lit(table).alias("table_name"), F.trunc(F.to_date(timestamp(dated_by)), "month").alias("month"),
                  F.inline(rows))
        .where(F.col("month").isNotNull())
        .groupBy(*_MONTH, "text", "number").agg(F.count(F.lit(1)).alias("n"))
    )


def monthly_data_drift(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Rows, NULLs and drift of five columns per month.

    ``drift`` compares the values of a month with those of the latest earlier month that has any, from
    0 (same shares) to 1 (nothing in common): half the sum of differences between the shares of each
    order status; for numbers, the greatest difference between the shares of values up to any number.
    Messages are compared by length. Without values on either side it is NULL. Undated rows are left out.

    Rows are counted per distinct value first, so a month is compared by its distinct values, not its rows.
    """
    counts = reduce(DataFrame.unionByName, [
        _values(orders, "orders", "order_purchase_timestamp", {"order_status": ("text", F.col("order_status"))}),
        _values(items, "order_items", "shipping_limit_date", {
            "price": ("number", number("price")), "freight_value": ("number", number("freight_value"))}),
        _values(reviews, "order_reviews", "review_creation_date", {
            "review_score": ("number", number("review_score")),
            "review_comment_message": ("number", F.char_length("review_comment_message"))}),
    ])
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    months = counts.groupBy(*_MONTH).agg(
        F.sum("n").alias("total"), F.sum(F.when(present, F.col("n")).otherwise(0)).alias("filled"))
    # One row per column and month: small enough for a window per column.
    by_month = Window.partitionBy(*_SERIES).orderBy("month")
    filled = months.where("filled > 0").select(
        *_MONTH, "filled", F.lag("filled").over(by_month).alias("filled_before"),
        F.lead("month").over(by_month).alias("next_month"))

    # Each count stands for its own month and, as the one before, for the next month with values.
    sides = F.array(F.struct(F.col("month").alias("month"), F.col("n").alias("here"), F.lit(0).cast("long").alias("before")),
                    F.struct(F.col("next_month").alias("month"), F.lit(0).cast("long").alias("here"), F.col("n").alias("before")))
    compared = (
        counts.where(present).join(filled.select(*_MONTH, "next_month"), _MONTH)
        .select(*_SERIES, "text", "number", F.inline(sides)).where(F.col("month").isNotNull())
        .groupBy(*_MONTH, "text", "number").agg(F.sum("here").alias("here"), F.sum("before").alias("before"))
        .join(filled.where(F.col("filled_before").isNotNull()).select(*_MONTH, "filled", "filled_before"), _MONTH)
    )
    up_to = Window.partitionBy(*_MONTH).orderBy("number", "text").rowsBetween(Window.unboundedPreceding, 0)

    def apart(here: Column, before: Column) -> Column:
        return F.abs(here / F.col("filled") - before / F.col("filled_before"))

    drift = compared.select(
        *_MONTH, "text", apart(F.col("here"), F.col("before")).alias("share"),
        apart(F.sum("here").over(up_to), F.sum("before").over(up_to)).alias("share_up_to"),
    ).groupBy(*_MONTH).agg(
        F.when(F.count("text") > 0, F.least(F.sum("share") / 2, F.lit(1.0))).otherwise(F.max("share_up_to")).alias("drift"))
    return months.join(drift, _MONTH, "left").select(
        *_MONTH, "total", (100 * (F.col("total") - F.col("filled")) / F.col("total")).alias("null_pct"), "drift")


# DuckDB: rows, NULLs and drift of five columns per month, with every pair of values compared.
MONTHLY_DATA_DRIFT_SQL = """
WITH given AS (
    SELECT 'orders' AS table_name, 'order_status' AS column_name, order_purchase_timestamp AS dated,
           order_status AS text, NULL::DOUBLE AS number FROM raw_orders
    UNION ALL SELECT 'order_items', 'price', shipping_limit_date, NULL, price::DOUBLE FROM raw_order_items
    UNION ALL SELECT 'order_items', 'freight_value', shipping_limit_date, NULL, freight_value::DOUBLE FROM raw_order_items
    UNION ALL SELECT 'order_reviews', 'review_score', review_creation_date, NULL, review_score::DOUBLE FROM raw_order_reviews
    UNION ALL SELECT 'order_reviews', 'review_comment_message', review_creation_date, NULL,
                     length(review_comment_message)::DOUBLE FROM raw_order_reviews),
counts AS (
    SELECT table_name, column_name, date_trunc('month', dated::TIMESTAMP)::DATE AS month, text, number, count(*) AS n
    FROM given WHERE dated IS NOT NULL GROUP BY ALL),
months AS (
    SELECT table_name, column_name, month, sum(n) AS total,
           coalesce(sum(n) FILTER (text IS NOT NULL OR number IS NOT NULL), 0) AS filled FROM counts GROUP BY ALL),
pairs AS (
    SELECT *, lag(month) OVER earlier AS month_before, lag(filled) OVER earlier AS filled_before FROM months WHERE filled > 0
    WINDOW earlier AS (PARTITION BY table_name, column_name ORDER BY month)),
points AS (
    SELECT DISTINCT p.*, v.text, v.number FROM pairs p JOIN counts v
    ON v.table_name = p.table_name AND v.column_name = p.column_name AND v.month IN (p.month, p.month_before)
    WHERE v.text IS NOT NULL OR v.number IS NOT NULL),
shares AS (
    SELECT p.table_name, p.column_name, p.month, p.text, p.number,
           abs(coalesce(sum(o.n) FILTER (o.month = p.month), 0) / p.filled
               - coalesce(sum(o.n) FILTER (o.month = p.month_before), 0) / p.filled_before) AS apart
    FROM points p JOIN counts o ON o.table_name = p.table_name AND o.column_name = p.column_name
         AND o.month IN (p.month, p.month_before) AND (o.text = p.text OR o.number <= p.number)
    GROUP BY p.table_name, p.column_name, p.month, p.text, p.number, p.filled, p.filled_before),
drifts AS (
    SELECT table_name, column_name, month, CASE WHEN count(text) > 0 THEN sum(apart) / 2 ELSE max(apart) END AS drift
    FROM shares GROUP BY ALL)
SELECT table_name, column_name, month, total::BIGINT AS total, 100.0 * (total - filled) / total AS null_pct, drift
FROM months LEFT JOIN drifts USING (table_name, column_name, month)
"""
