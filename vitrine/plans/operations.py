"""Delivery, seller satisfaction and customer retention reports.

These extend the pricing analysis to the other questions a marketplace team
asks of the same extracts: how late deliveries run per region, how each
seller's customers rate them, and how many new customers come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.bands import band_label
from vitrine.functions.parsing import money, number, timestamp
from vitrine.functions.rounding import cents, div_half_up, money_avg, pct, round2
from vitrine.functions.time import seconds_between
from vitrine.plans.common import SQL_MONEY, sql_cents, sql_half_up, sql_money_avg, sql_pct, sql_round2
from vitrine.plans.profiling import LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN

DAY_SECONDS = 86400
REPEAT_WINDOW_DAYS = 90


def delivery_delay_profile(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state and purchase month: delivered orders, mean delivery days, days against the estimate, late share.

    Order rows count as they come (repeats included); means are over whole
    seconds and rounded half up to two places of a day. A customer id listed
    twice keeps one state (the greatest), so repeats in the customer extract
    never multiply orders.
    """
    states = customers.groupBy("customer_id").agg(F.max("customer_state").alias("customer_state"))
    o = orders.where(F.col("order_status") == "delivered").select(
        "customer_id", timestamp("order_purchase_timestamp").alias("p"),
        timestamp("order_delivered_customer_date").alias("d"),
        timestamp("order_estimated_delivery_date").alias("e"),
    ).where(F.col("p").isNotNull() & F.col("d").isNotNull())
    j = o.join(states, "customer_id", "left").withColumn("month", F.trunc(F.to_date("p"), "month"))
    g = j.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(seconds_between(F.col("p"), F.col("d"))).alias("_deliver"),
        F.sum(seconds_between(F.col("e"), F.col("d"))).alias("_vs_est"), F.count("e").alias("_ne"),
        F.count_if(F.col("d") > F.col("e")).alias("_late"),
    )
    return g.select(
        "customer_state", "month", "orders",
        div_half_up("_deliver", F.col("orders") * DAY_SECONDS).alias("avg_delivery_days"),
        div_half_up("_vs_est", F.col("_ne") * DAY_SECONDS).alias("avg_days_vs_estimate"),
        pct("_late", "_ne").alias("late_pct"),
    ).orderBy(F.col("customer_state").asc_nulls_last(), "month")


def seller_review_scores(sellers: DataFrame, items: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: scored reviews of orders it sold items in, their mean score and the share of score 1.

    A review counts once per seller however many of that seller's items its
    order holds: (seller, order) pairs are made distinct before meeting the
    reviews, which also keeps a large order from fanning out.
    """
    seller_orders = items.select("seller_id", "order_id").distinct()
    scored = reviews.select("review_id", "order_id", number("review_score").alias("s")).where(F.col("s").isNotNull())
    per_review = scored.groupBy("review_id", "order_id").agg(F.max("s").alias("s"))
    j = seller_orders.join(per_review, "order_id", "inner")
    g = j.groupBy("seller_id").agg(F.count(F.lit(1)).alias("reviews"),
                                   F.sum(F.col("s").cast("decimal(20,6)")).alias("_ss"),
                                   F.count_if(F.col("s") == 1).alias("_low"))
    # Known sellers are looked up once each, so a seller with very many orders is aggregated before any join on it.
    g = g.join(sellers.select("seller_id"), "seller_id", "left_semi")
    return g.select(
        "seller_id", "reviews",
        div_half_up((F.col("_ss") * 1000000).cast("decimal(38,0)"), F.col("reviews") * 1000000).alias("avg_score"),
        pct("_low", "reviews").alias("low_score_pct"),
    ).orderBy(F.col("reviews").desc(), "seller_id")


def customer_repeat_cohorts(orders: DataFrame, customers: DataFrame, days: int = REPEAT_WINDOW_DAYS) -> DataFrame:
    """Per month of first delivered purchase: persons, persons with another order within ``days``, and their share.

    A person repeats when at least two distinct delivered orders fall between
    their first purchase and ``days`` days after it (ends included). First
    purchases are found by aggregation and joined back, so a person with very
    many orders is never gathered into one window task.
    """
    people = customers.groupBy("customer_id").agg(F.max("customer_unique_id").alias("uid"))
    o = orders.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", timestamp("order_purchase_timestamp").alias("p")).where(F.col("p").isNotNull())
    po = o.join(people, "customer_id", "inner").groupBy("uid", "order_id").agg(F.min("p").alias("p"))
    first = po.groupBy("uid").agg(F.min("p").alias("first"))
    horizon = F.col("first") + F.make_dt_interval(F.lit(days))
    within = po.join(first, "uid").where(F.col("p") <= horizon).groupBy("uid").agg(
        F.first("first").alias("first"), F.count(F.lit(1)).alias("_n"))
    g = within.groupBy(F.trunc(F.to_date("first"), "month").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_n") >= 2).alias("repeat_customers"))
    return g.select("cohort_month", "customers", "repeat_customers",
                    pct("repeat_customers", "customers").alias("repeat_pct")).orderBy("cohort_month")


# Distance bands in kilometres: [0, 100), [100, 500), [500, 1000), [1000, ...).
DISTANCE_EDGES_KM = [0, 100, 500, 1000]
DISTANCE_LABELS = ["0-100 km", "100-500 km", "500-1000 km", "1000+ km"]
EARTH_RADIUS_KM = 6371.0


def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean coordinates per zip prefix over points inside the country's bounding box."""
    lat, lng = number("geolocation_lat"), number("geolocation_lng")
    pts = geo.select("geolocation_zip_code_prefix", lat.alias("lat"), lng.alias("lng")).where(
        F.col("lat").between(LAT_MIN, LAT_MAX) & F.col("lng").between(LNG_MIN, LNG_MAX))
    return pts.groupBy(F.col("geolocation_zip_code_prefix").alias("zip")).agg(
        F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in kilometres between two points given in degrees."""
    dlat, dlng = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def freight_by_distance(items: DataFrame, orders: DataFrame, customers: DataFrame, sellers: DataFrame,
                        geo: DataFrame) -> DataFrame:
    """Per customer-seller distance band: items, mean distance, mean price and freight, freight burden.

    Each item is placed at its seller's and its customer's zip prefix (the mean
    of the prefix's valid coordinate points); items whose either end has no
    coordinates are left out. Orders and customers are reduced to one row per
    key first, so repeated extract rows never multiply items, and the zip
    centroids are a per-prefix aggregate (a prefix with a tenth of all points is
    one row).
    """
    cent = zip_centroids(geo)
    order_customer = orders.groupBy("order_id").agg(F.max("customer_id").alias("customer_id"))
    customer_zip = customers.groupBy("customer_id").agg(F.max("customer_zip_code_prefix").alias("c_zip"))
    seller_zip = sellers.groupBy("seller_id").agg(F.max("seller_zip_code_prefix").alias("s_zip"))
    t = items.select("order_id", "seller_id", money("price").alias("price"), money("freight_value").alias("freight"))
    j = (t.join(order_customer, "order_id").join(customer_zip, "customer_id").join(seller_zip, "seller_id")
         .join(cent.select(F.col("zip").alias("c_zip"), F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng")), "c_zip")
         .join(cent.select(F.col("zip").alias("s_zip"), F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng")), "s_zip"))
    d = j.withColumn("km", haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")))
    band = None
    for i, edge in reversed(list(enumerate(DISTANCE_EDGES_KM, start=1))):
        band = F.when(F.col("km") >= edge, F.lit(i)) if band is None else band.when(F.col("km") >= edge, F.lit(i))
    g = d.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("total_items"), F.avg("km").alias("_km"),
        F.sum("price").alias("_ps"), F.count("price").alias("_pn"),
        F.sum("freight").alias("_fs"), F.count("freight").alias("_fn"))
    ratio = div_half_up(F.lit(100).cast("decimal(38,0)") * cents("_fs") * F.col("_pn").cast("decimal(38,0)"),
                        F.col("_fn").cast("decimal(38,0)") * cents("_ps"))
    return g.select(F.col("band").cast("int").alias("band"), band_label("band", DISTANCE_LABELS).alias("distance_range"),
                    "total_items", round2("_km").alias("avg_distance_km"), money_avg("_ps", "_pn").alias("avg_price"),
                    money_avg("_fs", "_fn").alias("avg_freight"), ratio.alias("freight_ratio_pct")).orderBy("band")


# --- reference SQL (DuckDB) -------------------------------------------------------------------

DELIVERY_DELAY_PROFILE_SQL = f"""
WITH s AS (SELECT customer_id, max(customer_state) AS customer_state FROM raw_customers GROUP BY customer_id),
o AS (SELECT customer_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS p,
             CAST(order_delivered_customer_date AS TIMESTAMP) AS d,
             CAST(order_estimated_delivery_date AS TIMESTAMP) AS e
      FROM raw_orders WHERE order_status = 'delivered'),
j AS (SELECT s.customer_state, date_trunc('month', p)::DATE AS month, p, d, e
      FROM o LEFT JOIN s ON o.customer_id = s.customer_id WHERE p IS NOT NULL AND d IS NOT NULL)
SELECT customer_state, month, count(*) AS orders,
       {sql_half_up("sum(date_diff('second', p, d))", f"count(*) * {DAY_SECONDS}")} AS avg_delivery_days,
       {sql_half_up("sum(date_diff('second', e, d))", f"count(e) * {DAY_SECONDS}")} AS avg_days_vs_estimate,
       {sql_pct('count(CASE WHEN d > e THEN 1 END)', 'count(e)')} AS late_pct
FROM j GROUP BY customer_state, month ORDER BY customer_state ASC NULLS LAST, month
"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH so AS (SELECT DISTINCT seller_id, order_id FROM raw_order_items),
r AS (SELECT review_id, order_id, max(CAST(review_score AS DOUBLE)) AS s FROM raw_order_reviews
      WHERE review_score IS NOT NULL GROUP BY review_id, order_id),
j AS (SELECT so.seller_id, r.s FROM so JOIN r ON so.order_id = r.order_id
      WHERE so.seller_id IN (SELECT seller_id FROM raw_sellers))
SELECT seller_id, count(*) AS reviews,
       {sql_half_up('sum(s::DECIMAL(20,6)) * 1000000', 'count(*) * 1000000')} AS avg_score,
       {sql_pct('count(CASE WHEN s = 1 THEN 1 END)', 'count(*)')} AS low_score_pct
FROM j GROUP BY seller_id ORDER BY reviews DESC, seller_id
"""

CUSTOMER_REPEAT_COHORTS_SQL = f"""
WITH people AS (SELECT customer_id, max(customer_unique_id) AS uid FROM raw_customers GROUP BY customer_id),
o AS (SELECT order_id, customer_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS p FROM raw_orders
      WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL),
po AS (SELECT uid, order_id, min(p) AS p FROM o JOIN people USING (customer_id) GROUP BY uid, order_id),
f AS (SELECT uid, min(p) AS first FROM po GROUP BY uid),
w AS (SELECT po.uid, any_value(f.first) AS first, count(*) AS n FROM po JOIN f USING (uid)
      WHERE po.p <= f.first + INTERVAL {REPEAT_WINDOW_DAYS} DAY GROUP BY po.uid)
SELECT date_trunc('month', first)::DATE AS cohort_month, count(*) AS customers,
       count(CASE WHEN n >= 2 THEN 1 END) AS repeat_customers,
       {sql_pct('count(CASE WHEN n >= 2 THEN 1 END)', 'count(*)')} AS repeat_pct
FROM w GROUP BY 1 ORDER BY 1
"""

FREIGHT_BY_DISTANCE_SQL = f"""
WITH cent AS (SELECT geolocation_zip_code_prefix AS zip, avg(lat) AS lat, avg(lng) AS lng FROM (
                SELECT geolocation_zip_code_prefix, CAST(geolocation_lat AS DOUBLE) AS lat,
                       CAST(geolocation_lng AS DOUBLE) AS lng FROM raw_geolocation)
              WHERE lat BETWEEN {LAT_MIN} AND {LAT_MAX} AND lng BETWEEN {LNG_MIN} AND {LNG_MAX} GROUP BY 1),
oc AS (SELECT order_id, max(customer_id) AS customer_id FROM raw_orders GROUP BY 1),
cz AS (SELECT customer_id, max(customer_zip_code_prefix) AS c_zip FROM raw_customers GROUP BY 1),
sz AS (SELECT seller_id, max(seller_zip_code_prefix) AS s_zip FROM raw_sellers GROUP BY 1),
j AS (SELECT CAST(i.price AS {SQL_MONEY}) AS price, CAST(i.freight_value AS {SQL_MONEY}) AS freight,
             c.lat AS c_lat, c.lng AS c_lng, s.lat AS s_lat, s.lng AS s_lng
      FROM raw_order_items i JOIN oc USING (order_id) JOIN cz USING (customer_id) JOIN sz USING (seller_id)
      JOIN cent c ON c.zip = cz.c_zip JOIN cent s ON s.zip = sz.s_zip),
d AS (SELECT *, {2 * EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(s_lat - c_lat) / 2), 2)
             + cos(radians(c_lat)) * cos(radians(s_lat)) * pow(sin(radians(s_lng - c_lng) / 2), 2))) AS km FROM j),
b AS (SELECT *, CASE WHEN km >= 1000 THEN 4 WHEN km >= 500 THEN 3 WHEN km >= 100 THEN 2 WHEN km >= 0 THEN 1 END
             AS band FROM d)
SELECT band::INTEGER AS band, ['0-100 km', '100-500 km', '500-1000 km', '1000+ km'][band] AS distance_range,
       count(*) AS total_items, {sql_round2('avg(km)')} AS avg_distance_km,
       {sql_money_avg('sum(price)', 'count(price)')} AS avg_price,
       {sql_money_avg('sum(freight)', 'count(freight)')} AS avg_freight,
       {sql_half_up(f"100 * {sql_cents('sum(freight)')} * count(price)", f"count(freight) * {sql_cents('sum(price)')}")}
         AS freight_ratio_pct
FROM b GROUP BY band ORDER BY band
"""
