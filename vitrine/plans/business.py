"""Order, payment, review, seller and seasonality reports.

Reports that pair a parent (order, review, seller) with every item of its order
pre-aggregate the items per key first; the pairing then stays one row per
parent, and the numbers are the same as over the fanned-out join: a parent
stands for as many pairs as it has items, or one pair without a price when it
has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import integer, money
from vitrine.functions.rounding import cents, div_half_up, money_avg, money_double
from vitrine.functions.text import title_case
from vitrine.operators.shares import share_of_total, top_k, with_scalars
from vitrine.plans.common import (SQL_MONEY, delivered_orders, items_per_order, review_scores, typed_items,
                                  sql_cents, sql_half_up, sql_money_avg, sql_pct)

# Statuses left out of the minority-status view.
MAJOR_STATUSES = ["delivered", "approved", "created"]


def order_status_share(orders: DataFrame) -> DataFrame:
    """Orders and their percent per exact status text, largest first."""
    counts = orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("total"))
    return share_of_total(counts, "total", "pct").orderBy(F.col("total").desc(), F.col("order_status").asc_nulls_last())


def minority_statuses(orders: DataFrame, major: list[str] | None = None) -> DataFrame:
    """Statuses other than the major ones, with their share of all orders and among themselves."""
    major = MAJOR_STATUSES if major is None else major
    share = order_status_share(orders)
    kept = share.where(F.col("order_status").isNull() | ~F.col("order_status").isin(major))
    rest = share_of_total(kept, "total", "share_of_rest")
    return rest.select("order_status", "total", "pct", "share_of_rest").orderBy(
        F.col("total").desc(), F.col("order_status").asc_nulls_last())


def payment_mix(payments: DataFrame, defined_only: bool = False) -> DataFrame:
    """Payments per exact type: count, percent of payments, mean and total value.

    With ``defined_only`` NULL and 'not_defined' types are removed before anything
    is computed, and the mean column is named ``avg_ticket``.
    """
    p = payments.select("payment_type", money("payment_value").alias("v"))
    if defined_only:
        p = p.where(F.col("payment_type") != "not_defined")
    g = p.groupBy("payment_type").agg(F.count(F.lit(1)).alias("total"), F.sum("v").alias("_s"),
                                      F.count("v").alias("_n"))
    g = share_of_total(g, "total", "pct")
    avg_name = "avg_ticket" if defined_only else "avg_payment_value"
    return g.select("payment_type", "total", "pct", money_avg("_s", "_n").alias(avg_name),
                    money_double("_s").alias("total_revenue")).orderBy(
        F.col("total").desc(), F.col("payment_type").asc_nulls_last())


def review_score_profile(reviews: DataFrame, items: DataFrame) -> DataFrame:
    """Review-item pairs per review score (as text): count, percent, mean price and freight."""
    per_order = items_per_order(items)
    j = reviews.select("order_id", "review_score").join(per_order, "order_id", "left")
    g = j.groupBy("review_score").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(1))).alias("total"),
        F.sum("_ps").alias("_ps"), F.sum("_pn").alias("_pn"), F.sum("_fs").alias("_fs"), F.sum("_fn").alias("_fn"))
    g = share_of_total(g, "total", "pct")
    return g.select(F.col("review_score"), F.col("total").cast("bigint").alias("total"), "pct",
                    money_avg("_ps", "_pn").alias("avg_price"), money_avg("_fs", "_fn").alias("avg_freight")
                    ).orderBy(F.col("review_score").desc_nulls_last())


def _seller_sums(items: DataFrame) -> DataFrame:
    t = typed_items(items)
    return t.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("_orders"), F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_ps"), F.count("price").alias("_pn"))


def seller_revenue(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Every seller row with its items' orders, count, revenue, mean price and share of all revenue.

    Items are aggregated per seller before meeting the sellers table, so a seller
    with a tenth of all items is one pre-aggregated row, not a hot join key.
    """
    s = sellers.select("seller_id", "seller_city", "seller_state").join(_seller_sums(items), "seller_id", "left")
    s = with_scalars(s, {"_all": F.sum("_ps")})
    return s.select(
        "seller_id", "seller_city", "seller_state",
        F.coalesce(F.col("_orders"), F.lit(0)).alias("total_orders"),
        F.coalesce(F.col("_items"), F.lit(0)).alias("total_items"),
        money_double("_ps").alias("total_revenue"), money_avg("_ps", "_pn").alias("avg_price"),
        div_half_up(cents("_ps") * 100, cents("_all")).alias("revenue_share_pct"),
    )


def top_sellers(sellers: DataFrame, items: DataFrame, k: int | None = 20) -> DataFrame:
    """The sellers with the largest item revenue, with their share of all sellers' revenue."""
    return top_k(seller_revenue(sellers, items), k,
                 [F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last()])


def seller_label(city, state):
    """'City/ST': the city in title case and the state as given; NULL if either is NULL."""
    return F.concat(title_case(city), F.lit("/"), state)


def seller_premium_flags(sellers: DataFrame, items: DataFrame, k: int = 8) -> DataFrame:
    """The top sellers labelled City/ST and flagged when their mean price beats the mean of the top."""
    top = top_sellers(sellers, items, k)
    top = top.withColumn("seller_label", seller_label(F.col("seller_city"), F.col("seller_state")))
    # The mean over the k limited rows: a window over k rows, not a second top-k pass.
    top = top.withColumn("avg_price_mean", F.avg("avg_price").over(Window.partitionBy()))
    return top.withColumn("above_mean", F.coalesce(F.col("avg_price") > F.col("avg_price_mean"), F.lit(False))
                          ).orderBy(F.col("total_revenue").desc_nulls_last(), F.col("seller_id").asc_nulls_last())


def seller_state_revenue_share(sellers: DataFrame, items: DataFrame) -> DataFrame:
    """Sellers, items and revenue per seller state, with the state's share of all seller revenue."""
    per_seller = typed_items(items).groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"),
                                                            F.sum("price").alias("_ps"))
    j = sellers.select("seller_id", "seller_state").join(per_seller, "seller_id", "left")
    g = j.groupBy("seller_state").agg(F.count(F.lit(1)).alias("sellers"),
                                      F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_items"),
                                      F.sum("_ps").alias("_ps"))
    g = g.withColumn("_all", F.sum("_ps").over(Window.partitionBy()))
    return g.select("seller_state", "sellers", "total_items", money_double("_ps").alias("total_revenue"),
                    div_half_up(cents("_ps") * 100, cents("_all")).alias("revenue_share_pct")).orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("seller_state").asc_nulls_last())


def monthly_seasonality(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Delivered orders, paired items, revenue and mean item price per purchase month."""
    d = delivered_orders(orders).join(items_per_order(items), "order_id", "left")
    g = d.groupBy("month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_items"),
        F.sum("_ps").alias("_ps"), F.sum("_pn").alias("_pn"))
    return g.select("month", "total_orders", "total_items", money_double("_ps").alias("total_revenue"),
                    money_avg("_ps", "_pn").alias("avg_price")).orderBy("month")


def seasonality_summary(monthly: DataFrame) -> DataFrame:
    """Peak revenue month (earliest on a tie) and the plain mean of the monthly mean prices."""
    rev = F.col("total_revenue")
    return monthly.agg(
        F.min_by("month", F.when(rev.isNotNull(), F.struct((-rev).alias("r"), F.col("month").alias("m"))))
        .alias("peak_month"),
        F.max(rev).alias("peak_revenue"),
        F.avg("avg_price").alias("avg_monthly_price"),
    )


def monthly_review_scores(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per month of delivered orders: distinct scored (review, order) pairs and their mean score."""
    months = delivered_orders(orders).select("order_id", "month").distinct()
    pairs = review_scores(reviews).where(F.col("review_score").isNotNull()).groupBy("review_id", "order_id").agg(
        F.max("review_score").alias("review_score"))
    j = pairs.join(months, "order_id", "inner")
    # Scores are summed as exact decimals so the two-place mean rounds exactly.
    g = j.groupBy("month").agg(F.count(F.lit(1)).alias("reviews"),
                               F.sum(F.col("review_score").cast("decimal(20,6)")).alias("_ss"))
    return g.select("month", "reviews", div_half_up((F.col("_ss") * 1000000).cast("decimal(38,0)"),
                                                    F.col("reviews") * 1000000).alias("avg_review_score"))


def monthly_kpi(orders: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """The monthly seasonality table plus scored reviews and their mean score per month."""
    m = monthly_seasonality(orders, items)
    r = monthly_review_scores(orders, reviews)
    return m.join(r, "month", "left").select(
        "month", "total_orders", "total_items", "total_revenue", "avg_price",
        F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"), "avg_review_score").orderBy("month")


def payment_installments_profile(payments: DataFrame) -> DataFrame:
    """Per exact payment type: payments, mean and greatest installments, share paid at once, total value.

    Installments are whole numbers from text (a present non-integer fails the
    job); the mean is exact and rounded half up, the share is of payments with
    exactly one installment. Ordered by payments descending, then type, NULL last.
    """
    p = payments.select("payment_type", integer("payment_installments").alias("n"),
                        money("payment_value").alias("v"))
    g = p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"), F.sum("n").alias("_ns"), F.count("n").alias("_nc"),
        F.max("n").alias("max_installments"), F.count_if(F.col("n") == 1).alias("_single"),
        F.sum("v").alias("_v"))
    return g.select("payment_type", "payments", div_half_up("_ns", "_nc").alias("avg_installments"),
                    "max_installments", div_half_up(F.col("_single") * 100, "payments").alias("single_payment_pct"),
                    money_double("_v").alias("total_value")).orderBy(
        F.col("payments").desc(), F.col("payment_type").asc_nulls_last())


# --- reference SQL (DuckDB) -------------------------------------------------------------------

ORDER_STATUS_SHARE_SQL = f"""
SELECT order_status, count(*) AS total, {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct
FROM raw_orders GROUP BY order_status ORDER BY total DESC, order_status ASC NULLS LAST
"""

MINORITY_STATUSES_SQL = f"""
WITH s AS ({ORDER_STATUS_SHARE_SQL}), k AS (SELECT * FROM s WHERE order_status IS NULL
        OR order_status NOT IN ('delivered', 'approved', 'created'))
SELECT order_status, total, pct, {sql_pct('total', 'sum(total) OVER ()')} AS share_of_rest
FROM k ORDER BY total DESC, order_status ASC NULLS LAST
"""


def _payment_sql(defined: bool) -> str:
    where = "WHERE payment_type <> 'not_defined'" if defined else ""
    avg = "avg_ticket" if defined else "avg_payment_value"
    return f"""
WITH p AS (SELECT payment_type, CAST(payment_value AS {SQL_MONEY}) AS v FROM raw_order_payments {where})
SELECT payment_type, count(*) AS total, {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct,
       {sql_money_avg('sum(v)', 'count(v)')} AS {avg}, sum(v)::DOUBLE AS total_revenue
FROM p GROUP BY payment_type ORDER BY total DESC, payment_type ASC NULLS LAST
"""


PAYMENT_MIX_SQL = _payment_sql(False)
PAYMENT_MIX_DEFINED_SQL = _payment_sql(True)

REVIEW_SCORE_PROFILE_SQL = f"""
WITH j AS (SELECT r.review_score, CAST(i.price AS {SQL_MONEY}) AS price,
                  CAST(i.freight_value AS {SQL_MONEY}) AS freight
           FROM raw_order_reviews r LEFT JOIN raw_order_items i ON r.order_id = i.order_id)
SELECT review_score, count(*) AS total, {sql_pct('count(*)', 'sum(count(*)) OVER ()')} AS pct,
       {sql_money_avg('sum(price)', 'count(price)')} AS avg_price,
       {sql_money_avg('sum(freight)', 'count(freight)')} AS avg_freight
FROM j GROUP BY review_score ORDER BY review_score DESC NULLS LAST
"""

_SELLERS_SQL = f"""
WITH j AS (SELECT s.seller_id, s.seller_city, s.seller_state, i.order_id, i.order_item_id,
                  CAST(i.price AS {SQL_MONEY}) AS price
           FROM raw_sellers s LEFT JOIN raw_order_items i ON s.seller_id = i.seller_id),
g AS (SELECT seller_id, seller_city, seller_state, count(DISTINCT order_id) AS total_orders,
             count(order_id) AS total_items, sum(price) AS rev, count(price) AS n
      FROM j GROUP BY seller_id, seller_city, seller_state)
SELECT seller_id, seller_city, seller_state, total_orders, total_items, rev::DOUBLE AS total_revenue,
       {sql_money_avg('rev', 'n')} AS avg_price,
       {sql_half_up(sql_cents('rev') + ' * 100', sql_cents('sum(rev) OVER ()'))} AS revenue_share_pct
FROM g"""

TOP_SELLERS_SQL = f"{_SELLERS_SQL}\nORDER BY total_revenue DESC NULLS LAST, seller_id ASC LIMIT 20"


def sql_title_case(expr: str) -> str:
    """DuckDB: upper-case the first letter of every run of letters, lower-case the rest."""
    return (f"array_to_string(list_transform(range(1, length({expr}) + 1), lambda i: CASE WHEN i = 1 OR NOT "
            f"regexp_matches(substr({expr}, i - 1, 1), '\\p{{L}}') THEN upper(substr({expr}, i, 1)) "
            f"ELSE lower(substr({expr}, i, 1)) END), '')")


SELLER_PREMIUM_FLAGS_SQL = f"""
WITH t AS ({_SELLERS_SQL} ORDER BY total_revenue DESC NULLS LAST, seller_id ASC LIMIT 8)
SELECT *, {sql_title_case('seller_city')} || '/' || seller_state AS seller_label,
       avg(avg_price) OVER () AS avg_price_mean, coalesce(avg_price > avg(avg_price) OVER (), false) AS above_mean
FROM t ORDER BY total_revenue DESC NULLS LAST, seller_id ASC
"""

SELLER_PERFORMANCE_MART_SQL = f"""
WITH t AS ({_SELLERS_SQL})
SELECT seller_id, seller_city, seller_state, {sql_title_case('seller_city')} || '/' || seller_state AS seller_label,
       total_orders, total_items, total_revenue, avg_price, revenue_share_pct,
       row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, seller_id ASC) AS revenue_rank
FROM t
"""

SELLER_STATE_REVENUE_SHARE_SQL = f"""
WITH j AS (SELECT s.seller_state, s.seller_id, i.order_item_id, CAST(i.price AS {SQL_MONEY}) AS price
           FROM raw_sellers s LEFT JOIN raw_order_items i ON s.seller_id = i.seller_id),
g AS (SELECT seller_state, count(DISTINCT seller_id) AS sellers, count(order_item_id) AS total_items,
             sum(price) AS rev FROM j GROUP BY seller_state)
SELECT seller_state, sellers, total_items, rev::DOUBLE AS total_revenue,
       {sql_half_up(sql_cents('rev') + ' * 100', sql_cents('sum(rev) OVER ()'))} AS revenue_share_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, seller_state ASC NULLS LAST
"""

MONTHLY_SEASONALITY_SQL = f"""
WITH o AS (SELECT order_id, date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP))::DATE AS month
           FROM raw_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL),
j AS (SELECT o.month, o.order_id, CAST(i.price AS {SQL_MONEY}) AS price, i.order_id AS item_order
      FROM o LEFT JOIN raw_order_items i ON o.order_id = i.order_id)
SELECT month, count(DISTINCT order_id) AS total_orders, count(item_order) AS total_items,
       sum(price)::DOUBLE AS total_revenue, {sql_money_avg('sum(price)', 'count(price)')} AS avg_price
FROM j GROUP BY month ORDER BY month
"""

SEASONALITY_SUMMARY_SQL = f"""
WITH m AS ({MONTHLY_SEASONALITY_SQL})
SELECT (SELECT month FROM m WHERE total_revenue IS NOT NULL ORDER BY total_revenue DESC, month LIMIT 1)
         AS peak_month,
       (SELECT max(total_revenue) FROM m) AS peak_revenue,
       (SELECT avg(avg_price) FROM m) AS avg_monthly_price
"""

MONTHLY_KPI_SQL = f"""
WITH m AS ({MONTHLY_SEASONALITY_SQL}),
o AS (SELECT DISTINCT order_id, date_trunc('month', CAST(order_purchase_timestamp AS TIMESTAMP))::DATE AS month
      FROM raw_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL),
r AS (SELECT review_id, order_id, max(CAST(review_score AS DOUBLE)) AS s FROM raw_order_reviews
      WHERE review_score IS NOT NULL GROUP BY review_id, order_id),
rm AS (SELECT o.month, count(*) AS reviews,
              {sql_half_up('sum(r.s::DECIMAL(20,6)) * 1000000', 'count(*) * 1000000')} AS avg_review_score
       FROM r JOIN o ON r.order_id = o.order_id GROUP BY o.month)
SELECT m.month, total_orders, total_items, total_revenue, avg_price, coalesce(reviews, 0) AS reviews,
       avg_review_score
FROM m LEFT JOIN rm ON m.month = rm.month ORDER BY m.month
"""

PAYMENT_INSTALLMENTS_PROFILE_SQL = f"""
WITH p AS (SELECT payment_type, CAST(payment_installments AS INTEGER) AS n,
                  CAST(payment_value AS {SQL_MONEY}) AS v FROM raw_order_payments)
SELECT payment_type, count(*) AS payments, {sql_half_up('sum(n)', 'count(n)')} AS avg_installments,
       max(n) AS max_installments, {sql_pct('count(CASE WHEN n = 1 THEN 1 END)', 'count(*)')} AS single_payment_pct,
       sum(v)::DOUBLE AS total_value
FROM p GROUP BY payment_type ORDER BY payments DESC, payment_type ASC NULLS LAST
"""
