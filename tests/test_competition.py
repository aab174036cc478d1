"""The nearest other seller of a category, where many stand close together and some far away."""

import math
import random

from vitrine.plans import competition
from vitrine.sources.raw import RAW_COLUMNS, raw_schema

from .conftest import rows


def test_crowded_sellers_equal_brute_force_and_start_in_small_cells(spark):
    def table(name, records):
        return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS[name]) for r in records], raw_schema(name))

    rnd = random.Random(5)
    # Made-up sellers: a crowd within some hundred metres, where rounded distances tie, and a few far away.
    places = {f"{i:05d}": (-23 + rnd.gauss(0, 0.002), -47 + rnd.gauss(0, 0.002)) for i in range(300)}
    places |= {f"{i:05d}": (rnd.uniform(-30, 0), rnd.uniform(-60, -40)) for i in range(300, 320)}
    zips = {f"s{rnd.random()}": z for z in [*places, "00007", "00007"]}
    got = rows(competition.nearest_competitor_prices(
        table("order_items", [{"order_id": s, "order_item_id": "1", "product_id": "p", "seller_id": s, "price": "2.00",
                               "freight_value": "1.00", "shipping_limit_date": "2018-01-01 00:00:00"} for s in zips]),
        table("products", [{"product_id": "p", "product_category_name": "c"}]),
        table("sellers", [{"seller_id": s, "seller_zip_code_prefix": z} for s, z in zips.items()]),
        table("geolocation", [{"geolocation_zip_code_prefix": z, "geolocation_lat": repr(a), "geolocation_lng": repr(b)}
                              for z, (a, b) in places.items()])))

    def km(one, other):
        (a, b), (c, d) = ([math.radians(x) for x in places[zips[s]]] for s in (one, other))
        h = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
        return math.floor(2 * 6371 * math.asin(math.sqrt(h)) * 100 + 0.5) / 100

    assert {r[0]: (r[4], r[3]) for r in got} == {s: min((km(s, o), o) for o in zips if o != s) for s in zips}

    def first_size(chosen):
        spots = [("c", *places[z]) for z in chosen]
        return competition.GRID_DEGREES[competition._first_size(spark.createDataFrame(
            spots, "product_category_name string, lat double, lng double"))]

    assert first_size(list(places)[300:]) == 0.05 and first_size(list(places)[:300]) < 0.005
