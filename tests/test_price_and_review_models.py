"""The price model, elasticities, review words and validation against plain computations and their laws."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans import baskets, price_models, review_terms, validation
from vitrine.sources.layers import Layers
from vitrine.sources.raw import RAW_COLUMNS, RawTables, raw_schema, read_raw

from .conftest import rows


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.001")


def table(spark, name, records):
    return spark.createDataFrame([tuple(r.get(c) for c in RAW_COLUMNS[name]) for r in records], raw_schema(name))


def test_price_model_equals_a_plain_solver(spark, data_dir):
    got = jobs.product_price_model(spark, os.path.join(data_dir, "odd")).toPandas().set_index("product_id")
    t = RawTables(spark, os.path.join(data_dir, "odd"))
    sizes = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm", "product_photos_qty"]
    known = t.products.toPandas().set_index("product_id").loc[got.index]
    x = known[sizes].astype(float).assign(score=got["avg_review_score"])
    x = x.fillna(x.mean()).fillna(0)
    dummies = np.array(known["product_category_name"].values[:, None] == np.unique(known["product_category_name"])[None], float)
    design = np.column_stack([dummies, (x - x.mean()) / x.std()])
    y = np.log(got["avg_price"])
    expected = design @ np.linalg.lstsq(design, y, rcond=None)[0]
    assert np.allclose(np.log(got["expected_price"]), expected, atol=1e-8)
    logs = np.log(got[["avg_price", "expected_price"]]).groupby(got["product_category_name"]).mean()
    assert np.allclose(logs["avg_price"], logs["expected_price"])


def test_price_model_means_count_each_review_once(spark, source):
    got = {r["product_id"]: (r["avg_price"], r["avg_review_score"]) for r in jobs.product_price_model(spark, source).collect()}
    t = RawTables(spark, source)
    prices, orders = defaultdict(list), defaultdict(set)
    for order, product, price in rows(t.order_items.select("order_id", "product_id", "price")):
        orders[product].add(order)
        if float(price) > 0:
            prices[product].append(float(price))
    scores = defaultdict(dict)
    for review, order, score in rows(t.order_reviews.select("review_id", "order_id", "review_score")):
        if score is not None:
            scores[order][review] = int(score)
    known = {r[0] for r in rows(t.products.where("product_category_name IS NOT NULL").select("product_id"))}
    assert set(got) == known & set(prices)
    for product, (price, score) in got.items():
        each = [s for order in orders[product] for s in scores[order].values()]
        assert price == pytest.approx(np.mean(prices[product]))
        assert score == (pytest.approx(np.mean(each)) if each else None)


def test_price_model_ignores_units(spark, source):
    t = RawTables(spark, source)
    grams = price_models.product_price_model(t.order_items, t.order_reviews, t.products)
    heavier = t.products.withColumn("product_weight_g", F.concat("product_weight_g", F.lit("000")))
    a, b = dict(rows(grams.select("product_id", "expected_price"))), dict(rows(
        price_models.product_price_model(t.order_items, t.order_reviews, heavier).select("product_id", "expected_price")))
    assert a.keys() == b.keys() and all(b[k] == pytest.approx(v) for k, v in a.items())


def sales(spark, prices, factor=1):
    """One product's made-up monthly sales: (month, price, units)."""
    orders, items = [], []
    for month, price, units in prices:
        for i in range(units):
            oid = f"{month}-{i}"
            orders.append({"order_id": oid, "order_status": "delivered", "order_purchase_timestamp": f"2018-{month:02d}-03 00:00:00"})
            items.append({"order_id": oid, "order_item_id": "1", "product_id": "p", "price": f"{price * factor:.2f}"})
    return (table(spark, "orders", orders), table(spark, "order_items", items),
            table(spark, "products", [{"product_id": "p", "product_category_name": "c"}]))


def test_elasticity_of_one_product(spark):
    assert rows(price_models.category_price_elasticity(*sales(spark, [(1, 10, 4), (2, 20, 2)]))) == [("c", 1, 2, -1.0)]
    assert rows(price_models.category_price_elasticity(*sales(spark, [(1, 10.1, 3), (2, 10.1, 1)]))) == [("c", 1, 2, None)]
    assert rows(price_models.category_price_elasticity(*sales(spark, [(1, 10, 4)]))) == []
    varied = [(1, 10, 4), (2, 20, 3), (3, 15, 1)]
    once = rows(price_models.category_price_elasticity(*sales(spark, varied)))
    assert once == rows(price_models.category_price_elasticity(*sales(spark, varied, factor=3)))


def plain_words(text):
    found, word = [], ""
    for c in text or "":
        kind = unicodedata.category(c)[0]
        if kind == "L" or kind == "M" and word:
            word += c
        else:
            found.append(word)
            word = ""
    return {w.lower() for w in found + [word] if w}


def test_review_words_equal_a_plain_count(spark, data_dir):
    # Made-up reviews: accents composed and combining, emoji, line breaks, digits and repeated rows.
    made_up = [("r1", "o1", "1", "Péssimo", "Não GOSTEI\r\nnão gostei!"), ("r1", "o1", "1", "Péssimo", "Não GOSTEI\r\nnão gostei!"),
               ("r2", "o1", "5", None, "péssimo 👍🏽ok‍abc x2y"), ("r3", "o2", None, "sem", "nota"),
               ("r4", "o2", "4", "bom", "bom"), ("r5", "o3", "2", "fim", "ção"), ("r6", "o3", "2", None, None), ("r7", "o3", "3", "", "123 ́x")]
    small = table(spark, "order_reviews", [dict(zip(
        ["review_id", "order_id", "review_score", "review_comment_title", "review_comment_message"], r)) for r in made_up])
    for reviews in (small, read_raw(spark, os.path.join(data_dir, "odd"), "order_reviews")):
        held = {}
        for r in reviews.collect():
            if r["review_score"] is not None:
                held[r["review_id"], r["order_id"]] = (
                    int(r["review_score"]), plain_words(r["review_comment_title"]) | plain_words(r["review_comment_message"]))
        scores = defaultdict(list)
        for score, found in held.values():
            for word in found:
                scores[word].append(score)
        got = {r[0]: tuple(r)[1:] for r in review_terms.review_terms_by_score(reviews).collect()}
        assert got == {w: (len(s), s.count(1), int(100 * sum(s) / len(s) + 0.5 + 1e-9) / 100) for w, s in scores.items()}


def test_valid_and_quarantined_rows_are_the_given_rows(spark, data_dir, scratch):
    source = os.path.join(data_dir, "odd")
    layers = Layers(spark, scratch, listed=False)
    validation.quarantine_invalid_rows(RawTables(spark, source).all(), layers).count()
    for name in validation.COLUMN_KINDS:
        valid, invalid = layers.read("valid", name), layers.read("quarantine", name)
        assert invalid.where(F.size("broken_rules") == 0).count() == 0
        assert Counter(rows(valid)) + Counter(rows(invalid.drop("broken_rules"))) == Counter(rows(read_raw(spark, source, name)))


def test_unreadable_values_are_set_aside(spark, scratch):
    # Made-up items with deliberately corrupted numbers and dates.
    good = {"order_id": "o", "order_item_id": "1", "product_id": "p", "seller_id": "s",
            "shipping_limit_date": "2018-01-01 00:00:00", "price": "1.00", "freight_value": None}
    bad = [{"price": "1,00"}, {"price": "NaN"}, {"order_item_id": "1.5"}, {"shipping_limit_date": "2018-02-30 00:00:00"},
           {"price": "x", "freight_value": "-1"}, {"price": "0"}, {"seller_id": None}, {"product_id": "P"}]
    tables = {name: table(spark, name, []) for name in RAW_COLUMNS} | {
        "order_items": table(spark, "order_items", [good] + [good | b for b in bad]),
        "orders": table(spark, "orders", [{"order_id": "o"}, {"order_id": "o"}]),
        "products": table(spark, "products", [{"product_id": "p"}]), "sellers": table(spark, "sellers", [{"seller_id": "s"}])}
    got = Counter(tuple(r["broken_rules"]) for r in validation.checked(tables, "order_items").collect())
    assert got == Counter({(): 1, ("unreadable",): 4, ("unreadable", "freight_negative"): 1, ("price_not_positive",): 1,
                           ("no_seller",): 1, ("no_product",): 1})


def test_pairs_are_alike_in_both_directions(spark, data_dir):
    got = {(r["product_id"], r["other_product_id"]): r for r in jobs.products_bought_together(spark, os.path.join(data_dir, "sf0.01")).collect()}
    for (a, b), r in got.items():
        other = got[b, a]
        assert (r["orders_together"], r["support"], r["lift"]) == (other["orders_together"], other["support"], other["lift"])
        assert 0 < r["confidence"] <= 1
    none = table(spark, "order_items", [{"order_id": "a", "product_id": "x"}, {"order_id": "a", "product_id": "x"}])
    assert baskets.products_bought_together(none).count() == 0


def test_profiling_results_hold_every_value_once(spark, source):
    got = defaultdict(list)
    for report, item, metric, number, text in rows(jobs.profiling_results(spark, source)):
        assert number is None or text is None
        got[report].append((item, metric, number if text is None else text))
    assert len(got) == 35 and all(len({r[:2] for r in found}) == len(found) for found in got.values())
    for name in ("seller_premium_flags", "payment_mix", "monthly_seasonality", "price_summary", "date_validation"):
        df = getattr(jobs, name)(spark, source)
        keyed = name not in ("price_summary", "date_validation")
        expected = [(str(r[0]) if keyed and r[0] is not None else None, c, r[c]) for r in df.collect() for c in df.columns[int(keyed):]]
        plain = [(i, c, v if v is None or isinstance(v, str) else float(v) if not hasattr(v, "year") else re.sub("T", " ", v.isoformat()))
                 for i, c, v in expected]
        assert Counter(got[name]) == Counter(plain)
