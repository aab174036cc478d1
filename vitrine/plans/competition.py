"""Sellers beside the nearest other seller of the same category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.rounding import money_avg, round2
from vitrine.operators.ranking import global_row_number
from vitrine.plans.common import CATEGORY, SQL_MONEY, sql_money_avg, sql_round2
from vitrine.plans.operations import EARTH_RADIUS_KM, haversine_km, zip_centroids
from vitrine.plans.profiling import LAT_MAX, LAT_MIN, LNG_MAX, LNG_MIN
from vitrine.plans.staging import UNCATEGORIZED, categorized_items

# Cell sizes in degrees, searched one after the other. The last one spans the whole country.
GRID_DEGREES = (0.0005, 0.002, 0.01, 0.05, 0.25, 1.25, 6.25, 64.0)
# The search starts with the largest of the first cells in which a spot meets no more than so many on average.
CROWD = 4
FIRST_SIZES = 4
# Between the country's latitudes, whatever lies nearer than 0.75 cells is in the same cell or in one that touches it.
SURE_KM_PER_DEGREE = 0.75 * 111.19
# A distance in hundredths of a kilometre and a seller's number in one long, ordered by distance first.
SELLERS = 1 << 41


def _cell(size: float) -> tuple[Column, Column]:
    return F.floor(F.col("lat") / size), F.floor(F.col("lng") / size)


def _first_size(spots: DataFrame) -> int:
    """Where in ``GRID_DEGREES`` to start: in crowded places, large cells would pair everyone with everyone."""
    for k in range(FIRST_SIZES - 1, 0, -1):
        x, y = _cell(GRID_DEGREES[k])
        n = F.col("count").cast("double")
        crowd = spots.groupBy(CATEGORY, x.alias("x"), y.alias("y")).count().agg(F.sum(n * n) / F.sum(n)).first()[0]
        if crowd is None or crowd <= CROWD:
            return k
    return 0


def _nearest_elsewhere(spots: DataFrame) -> DataFrame:
    """Each spot with ``near``: distance and least seller of the nearest other spot of its category, or NULL.

    ``spots`` are numbered in the order of their least sellers. A spot looks at its own grid cell and the eight
    around it. Those that can't be sure of their nearest one yet go on to larger cells. They are far apart from
    each other, so few of them share a cell at any size and the pairs looked at grow with the spots, not with
    their square. Distance and number make one long, whose least value needs no sorting of the pairs.
    """
    distance = F.expr(f"near div {SELLERS}") / F.lit(100.0)
    found, waiting = None, spots.select("number", CATEGORY, "lat", "lng", F.col("second").isNotNull().alias("shared"))
    for size in GRID_DEGREES[_first_size(spots):]:
        x, y = _cell(size)
        around = F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
        others = spots.select(CATEGORY, F.struct(x.alias("x"), y.alias("y")).alias("cell"), F.col("number").alias("_number"),
                              F.col("lat").alias("_lat"), F.col("lng").alias("_lng"))
        km = round2(haversine_km(F.col("lat"), F.col("lng"), F.col("_lat"), F.col("_lng")))
        near = waiting.select(CATEGORY, "number", "lat", "lng", F.explode(around).alias("cell")).join(
            others, [CATEGORY, "cell"]).where("number != _number").groupBy("number").agg(
            F.min(F.round(km * 100).cast("long") * SELLERS + F.col("_number")).alias("near"))
        # Distances that round alike are ties, so all of them must have been in sight.
        sure = (F.lit(size == GRID_DEGREES[-1]) | F.col("shared")
                | F.coalesce(distance + 0.01 < size * SURE_KM_PER_DEGREE, F.lit(False)))
        seen = waiting.join(near, "number", "left").withColumn("sure", sure).checkpoint()
        settled = seen.where("sure").select("number", "near")
        found = settled if found is None else found.unionByName(settled)
        waiting = seen.where("NOT sure").drop("sure", "near")
        if waiting.isEmpty():
            break
    names = spots.select(F.col("number").alias("_number"), F.col("least").alias("competitor_id"))
    named = found.withColumn("_number", F.col("near") % SELLERS).join(names, "_number", "left")
    return spots.join(named.select("number", F.when(F.col("near").isNotNull(), F.struct(
        distance.alias("distance_km"), "competitor_id")).alias("near")), "number")


def nearest_competitor_prices(items: DataFrame, products: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Per seller and category: its mean price, the nearest other seller of the category, distance and mean price.

    Sellers stand at the mean of their zip prefix's valid coordinates, those without coordinates take no part.
    Of competitors at the same rounded distance the one with the least id counts. Sellers of one prefix share a
    spot, of which only the two least ids can be anyone's competitor; the search runs over spots.
    """
    located = sellers.groupBy("seller_id").agg(F.max("seller_zip_code_prefix").alias("zip")).join(zip_centroids(geo), "zip")
    sold = categorized_items(items, products).where(F.col(CATEGORY) != UNCATEGORIZED).select(
        "seller_id", CATEGORY, F.col("price").cast("decimal(18,2)").alias("price"))
    means = sold.groupBy("seller_id", CATEGORY).agg(money_avg(F.sum("price"), F.count("price")).alias("avg_price"))
    offers = means.join(located, "seller_id").checkpoint()
    first = offers.groupBy(CATEGORY, "zip").agg(
        F.first("lat").alias("lat"), F.first("lng").alias("lng"), F.min("seller_id").alias("least"))
    second = offers.join(first.select(CATEGORY, "zip", "least"), [CATEGORY, "zip"]).where("seller_id != least").groupBy(
        CATEGORY, "zip").agg(F.min("seller_id").alias("second"))
    numbered = global_row_number(first.join(second, [CATEGORY, "zip"], "left"), [F.col("least"), F.col(CATEGORY), F.col("zip")], "number")
    spots = _nearest_elsewhere(numbered.checkpoint())
    neighbour = F.when(F.col("seller_id") == F.col("least"), F.col("second")).otherwise(F.col("least"))
    here = F.when(neighbour.isNotNull(), F.struct(F.lit(0.0).alias("distance_km"), neighbour.alias("competitor_id")))
    chosen = offers.select("seller_id", CATEGORY, "zip", "avg_price").join(
        spots.select(CATEGORY, "zip", "least", "second", "near"), [CATEGORY, "zip"]).select(
        "seller_id", CATEGORY, "avg_price", F.array_min(F.array(here, "near")).alias("c")).select(
        "seller_id", CATEGORY, "avg_price", "c.competitor_id", "c.distance_km")
    prices = offers.select(F.col("seller_id").alias("competitor_id"), CATEGORY, F.col("avg_price").alias("competitor_avg_price"))
    return chosen.join(prices, ["competitor_id", CATEGORY], "left").select(
        "seller_id", CATEGORY, "avg_price", "competitor_id", "distance_km", "competitor_avg_price")


# Compares every two sellers of a category.
NEAREST_COMPETITOR_PRICES_SQL = f"""
WITH g AS (SELECT geolocation_zip_code_prefix AS zip, CAST(geolocation_lat AS DOUBLE) AS lat,
                  CAST(geolocation_lng AS DOUBLE) AS lng FROM raw_geolocation),
c AS (SELECT zip, avg(lat) AS lat, avg(lng) AS lng FROM g
      WHERE lat BETWEEN {LAT_MIN} AND {LAT_MAX} AND lng BETWEEN {LNG_MIN} AND {LNG_MAX} GROUP BY 1),
s AS (SELECT seller_id, lat, lng FROM (SELECT seller_id, max(seller_zip_code_prefix) AS zip FROM raw_sellers GROUP BY 1)
      JOIN c USING (zip)),
i AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id, CAST(price AS {SQL_MONEY}) AS price FROM raw_order_items),
o AS (SELECT seller_id, product_category_name, any_value(lat) AS lat, any_value(lng) AS lng,
             {sql_money_avg('sum(price)', 'count(price)')} AS avg_price
      FROM i JOIN s USING (seller_id) JOIN raw_products USING (product_id)
      WHERE product_category_name <> 'uncategorized' GROUP BY 1, 2),
d AS (SELECT a.seller_id, a.product_category_name, b.seller_id AS competitor_id, b.avg_price AS competitor_avg_price,
             {sql_round2(f'''{2 * EARTH_RADIUS_KM} * asin(sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
             + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lng - a.lng) / 2), 2)))''')} AS distance_km
      FROM o a JOIN o b ON a.product_category_name = b.product_category_name AND a.seller_id <> b.seller_id),
n AS (SELECT * FROM d QUALIFY row_number() OVER (
          PARTITION BY seller_id, product_category_name ORDER BY distance_km, competitor_id) = 1)
SELECT o.seller_id, o.product_category_name, o.avg_price, competitor_id, distance_km, competitor_avg_price
FROM o LEFT JOIN n ON o.seller_id = n.seller_id AND o.product_category_name = n.product_category_name
"""
