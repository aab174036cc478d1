"""Reports on small hand-built raw tables: grains, NULL groups, ties and rounding."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from vitrine.plans import business, drift, profiling, statistics
from vitrine.sources.raw import RAW_COLUMNS, raw_schema

from .conftest import rows


def raw(spark, table, records):
    """A raw table from dicts; absent columns are NULL, every value is text."""
    cols = RAW_COLUMNS[table]
    data = [tuple(None if r.get(c) is None else str(r[c]) for c in cols) for r in records]
    return spark.createDataFrame(data, raw_schema(table))


def item(order, price, freight="1.00", product="p1", seller="s1", n=1):
    return {"order_id": order, "order_item_id": n, "product_id": product, "seller_id": seller,
            "shipping_limit_date": "2018-01-01 00:00:00", "price": price, "freight_value": freight}


def test_missing_category_impact_grain(spark):
    products = raw(spark, "products", [{"product_id": "u"}, {"product_id": "c", "product_category_name": "toys"}])
    items = raw(spark, "order_items", [item("o1", "10.00", product="u"), item("o2", "20.00", product="u")])
    r = profiling.missing_category_impact(products, items).first()
    assert tuple(r) == (3, 2, 66.67, 15.0, None, 2, 30.0)


def test_price_range_counts_non_positive_price_and_negative_freight(spark):
    items = raw(spark, "order_items", [item("o1", "0.00", "0.00"), item("o2", "5.00", "-1.00")])
    r = profiling.price_range_profile(items).first()
    assert (r["total"], r["price_non_positive"], r["freight_negative"], r["price_min"], r["freight_min"]) == \
        (2, 1, 1, 0.0, -1.0)
    empty = profiling.price_range_profile(raw(spark, "order_items", [])).first()
    assert (empty["total"], empty["price_non_positive"], empty["freight_negative"], empty["price_avg"]) == (0, 0, 0, None)


def test_payment_mix_and_defined(spark):
    pays = raw(spark, "order_payments", [
        {"order_id": "a", "payment_sequential": 1, "payment_type": t, "payment_installments": 1, "payment_value": "10.00"}
        for t in ["credit_card", "credit_card", "not_defined", None]])
    mix = {r["payment_type"]: r["pct"] for r in business.payment_mix(pays).collect()}
    defined = {r["payment_type"]: r["pct"] for r in business.payment_mix(pays, defined_only=True).collect()}
    assert mix["credit_card"] == 50.0 and defined == {"credit_card": 100.0}


def test_review_profile_fans_out_per_item(spark):
    reviews = raw(spark, "order_reviews", [{"review_id": "r1", "order_id": "o1", "review_score": 5},
                                           {"review_id": "r2", "order_id": "o2", "review_score": 1}])
    items = raw(spark, "order_items", [item("o1", "10.00", n=i) for i in (1, 2, 3)])
    got = rows(business.review_score_profile(reviews, items))
    assert got == [("5", 3, 75.0, 10.0, 1.0), ("1", 1, 25.0, None, None)]


def test_top_sellers_share_taken_before_limit(spark):
    sellers = raw(spark, "sellers", [{"seller_id": s, "seller_city": "sao paulo", "seller_state": "SP"}
                                     for s in ["s1", "s2", "s3"]])
    items = raw(spark, "order_items", [item("o1", "60.00", seller="s1"), item("o2", "40.00", seller="s2")])
    got = rows(business.top_sellers(sellers, items, k=1))
    assert got == [("s1", "sao paulo", "SP", 1, 1, 60.0, 60.0, 60.0)]
    every = {r["seller_id"]: tuple(r)[3:] for r in business.seller_revenue(sellers, items).collect()}
    assert every["s3"] == (0, 0, None, None, None)


def test_seller_labels_and_premium_flag(spark):
    sellers = raw(spark, "sellers", [{"seller_id": "s1", "seller_city": "mogi-guacu", "seller_state": "SP"},
                                     {"seller_id": "s2", "seller_city": "santa barbara d'oeste", "seller_state": "SP"}])
    items = raw(spark, "order_items", [item("o1", "100.00", seller="s1"), item("o2", "10.00", seller="s2")])
    got = rows(business.seller_premium_flags(sellers, items).select("seller_label", "avg_price_mean", "above_mean"))
    assert got == [("Mogi-Guacu/SP", 55.0, True), ("Santa Barbara D'Oeste/SP", 55.0, False)]


def test_date_validation_is_strict_and_null_safe(spark):
    orders = raw(spark, "orders", [
        {"order_id": "a", "order_purchase_timestamp": "2018-01-02 00:00:00", "order_delivered_customer_date": "2018-01-01 00:00:00"},
        {"order_id": "b", "order_purchase_timestamp": "2018-01-02 00:00:00", "order_delivered_customer_date": "2018-01-02 00:00:00"},
        {"order_id": "c", "order_purchase_timestamp": "2018-01-02 00:00:00", "order_delivered_customer_date": "2018-01-03 00:00:00"},
        {"order_id": "d", "order_purchase_timestamp": "2030-01-02 00:00:00"},
        {"order_id": "e"}])
    r = profiling.date_validation(orders, datetime(2019, 1, 1)).first()
    assert tuple(r) == (datetime(2018, 1, 2), datetime(2030, 1, 2), 1, 1, 0)
    bad = raw(spark, "orders", [{"order_id": "x", "order_purchase_timestamp": "not a date"}])
    with pytest.raises(Exception):
        profiling.date_validation(bad, datetime(2019, 1, 1)).collect()


def test_geolocation_validation_keeps_null_when_nothing_invalid(spark):
    geo = raw(spark, "geolocation", [
        {"geolocation_zip_code_prefix": "01000", "geolocation_lat": lat, "geolocation_lng": "-46.6",
         "geolocation_city": "sao paulo", "geolocation_state": st}
        for lat, st in [("5.27", "SP"), ("5.28", "SP"), (None, None)]])
    r = profiling.geolocation_validation(geo).first()
    assert (r["total"], r["total_states"], r["invalid_lat"], r["invalid_lng"], r["invalid_states"]) == (3, 1, 1, None, None)


def test_monthly_seasonality_and_summary_tie(spark):
    orders = raw(spark, "orders", [
        {"order_id": "a", "order_status": "delivered", "order_purchase_timestamp": "2018-01-05 10:00:00"},
        {"order_id": "b", "order_status": "delivered", "order_purchase_timestamp": "2018-02-05 10:00:00"},
        {"order_id": "c", "order_status": "DELIVERED", "order_purchase_timestamp": "2018-02-05 10:00:00"},
        {"order_id": "d", "order_status": "delivered", "order_purchase_timestamp": "2018-03-01 00:00:00"}])
    items = raw(spark, "order_items", [item("a", "10.00"), item("b", "4.00"), item("b", "6.00", n=2),
                                       item("c", "99.00")])
    m = business.monthly_seasonality(orders, items)
    assert rows(m) == [(date(2018, 1, 1), 1, 1, 10.0, 10.0), (date(2018, 2, 1), 1, 2, 10.0, 5.0),
                       (date(2018, 3, 1), 1, 0, None, None)]
    assert tuple(business.seasonality_summary(m).first()) == (date(2018, 1, 1), 10.0, 7.5)


def test_price_bands_and_tiers(spark):
    fact = spark.createDataFrame([(0.0, 5.0), (50.0, 4.0), (50.01, 3.0), (10000.0, 3.5), (10001.0, 1.0)],
                                 "price double, review_score double")
    bands = statistics.price_band_satisfaction(fact)
    got = rows(statistics.satisfaction_tiers(bands))
    assert got == [(1, "R$0-50", 4.0, 1, "high"), (2, "R$50-100", 3.0, 1, "low"), (6, "R$1k+", 3.5, 1, "medium")]


def test_trend_line_laws(spark):
    sample = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "price double, review_score double")
    t = statistics.price_review_trend(spark, sample).collect()
    assert len(t) == 100 and t[0]["x"] == 1.0 and t[-1]["x"] == 3.0
    assert all(abs(r["y"] - (1 + 2 * r["x"])) < 1e-9 for r in t)


def test_haversine_matches_python(spark):
    import math

    from vitrine.plans.operations import EARTH_RADIUS_KM, haversine_km

    pts = [(-23.55, -46.63, -22.91, -43.17), (-3.1, -60.0, -30.03, -51.23), (-15.8, -47.9, -15.8, -47.9)]

    def brute(a, b, c, d):
        p1, p2, dl, dg = math.radians(a), math.radians(c), math.radians(c - a), math.radians(d - b)
        h = math.sin(dl / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dg / 2) ** 2
        return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(h))

    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert all(abs(g - brute(*p)) < 1e-6 for g, p in zip(got, pts))
    assert 355 < got[0] < 362 and got[2] == 0.0


def test_drift_between_months_with_values(spark):
    def order(status, month):
        return {"order_id": "o", "order_status": status, "order_purchase_timestamp": month and f"2018-{month}-15 10:00:00"}

    orders = raw(spark, "orders", [order("delivered", "01"), order("shipped", "01"), order(None, "02"), order("delivered", "03"),
                                   order("delivered", "03"), order("lost", "04"), order("lost", None)])
    reviews = raw(spark, "order_reviews", [
        {"review_id": "r", "order_id": "o", "review_score": score, "review_comment_message": text,
         "review_creation_date": f"2018-{month}-01 00:00:00"}
        for month, score, text in [("01", 1, "abc"), ("01", 5, "né!"), ("02", 4, None), ("02", 5, "x")]])
    got = {(r["column_name"], r["month"].month): (r["total"], r["null_pct"], r["drift"])
           for r in drift.monthly_data_drift(orders, raw(spark, "order_items", []), reviews).collect()}
    assert got == {
        ("order_status", 1): (2, 0.0, None), ("order_status", 2): (1, 100.0, None), ("order_status", 3): (2, 0.0, 0.5),
        ("order_status", 4): (1, 0.0, 1.0), ("review_score", 1): (2, 0.0, None), ("review_score", 2): (2, 0.0, 0.5),
        ("review_comment_message", 1): (2, 0.0, None), ("review_comment_message", 2): (2, 50.0, 1.0)}
