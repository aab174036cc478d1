"""Queries whose result SQL cannot state exactly: checked against brute force and their stated laws."""

import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitrine import jobs
from vitrine.plans.common import items_with_category
from vitrine.sources.raw import RawTables

from .conftest import rows


@pytest.fixture(scope="module")
def source(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _exact_prices(spark, source):
    t = RawTables(spark, source)
    joined = items_with_category(t.order_items, t.products, named_only=True)
    per = {}
    for cat, price in rows(joined.select("product_category_name", F.col("price").cast("double"))):
        per.setdefault(cat, []).append(price)
    return {k: sorted(v) for k, v in per.items()}


def _rank_ok(value, sorted_vals, q, tol=0.01):
    """The value is in the group, at a rank within tol * n of q (n - 1).

    Only where no whole rank lies that near, it may have either whole rank next to it.
    """
    n = len(sorted_vals)
    target = q * (n - 1)
    ranks = [i for i, v in enumerate(sorted_vals) if v == value]
    near = [i for i in range(n) if abs(i - target) <= tol * n] or [int(target), min(int(target) + 1, n - 1)]
    return bool(set(ranks) & set(near))


def test_geolocation_distinct_estimates_within_five_percent(spark, source):
    est = {r[0]: tuple(r[1:]) for r in rows(jobs.geolocation_distinct_approx(spark, source))}
    t = RawTables(spark, source)
    exact = t.geolocation.groupBy("geolocation_state").agg(
        F.count(F.lit(1)), F.count_distinct("geolocation_zip_code_prefix"), F.count_distinct("geolocation_city"))
    for state, points, zips, cities in rows(exact):
        e = est[state]
        assert e[0] == points
        assert abs(e[1] - zips) <= 0.05 * zips and abs(e[2] - cities) <= 0.05 * cities


def test_price_quantiles_approx_rank_error(spark, source):
    exact = _exact_prices(spark, source)
    everything = sorted(p for v in exact.values() for p in v)
    got = rows(jobs.price_quantiles_approx(spark, source))
    assert len(got) == len(exact) + 1
    for cat, n, *qs in got:
        vals = everything if cat is None else exact[cat]
        assert n == len(vals)
        for q, v in zip([0.25, 0.5, 0.75, 0.95], qs):
            assert _rank_ok(v, vals, q), (cat, q, v)


def test_price_outliers_iqr_approx_counts_against_its_fences(spark, source):
    exact = _exact_prices(spark, source)
    got = jobs.price_outliers_iqr_approx(spark, source).collect()
    assert {r["product_category_name"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["product_category_name"]]
        assert _rank_ok(r["q1"], vals, 0.25) and _rank_ok(r["q3"], vals, 0.75)
        iqr = r["q3"] - r["q1"]
        assert r["lower_bound"] == pytest.approx(r["q1"] - 1.5 * iqr)
        assert r["outliers_above"] == sum(v > r["upper_bound"] for v in vals)
        assert r["outliers_below"] == sum(v < r["lower_bound"] for v in vals)
        assert r["total_items"] == len(vals)


def test_seeded_sample_is_a_repeatable_sub_bag(spark, source):
    fact = Counter(rows(jobs.item_review_fact(spark, source)))
    a = rows(jobs.seeded_sample(spark, source))
    b = rows(jobs.seeded_sample(spark, source))
    assert len(a) == min(5000, sum(fact.values()))
    assert Counter(a) == Counter(b)
    assert not Counter(a) - fact


def test_price_review_trend_laws(spark, source):
    sample = np.array([(r[0], r[1]) for r in rows(jobs.seeded_sample(spark, source))])
    t = jobs.price_review_trend(spark, source).collect()
    slope, intercept = np.polyfit(sample[:, 0], sample[:, 1], 1)
    assert len(t) == 100 and [r["step"] for r in t] == list(range(100))
    assert t[0]["x"] == sample[:, 0].min() and t[-1]["x"] == pytest.approx(sample[:, 0].max())
    assert t[0]["slope"] == pytest.approx(slope) and t[0]["intercept"] == pytest.approx(intercept)
    assert t[0]["price_p95"] == pytest.approx(np.quantile(sample[:, 0], 0.95))
    assert all(r["y"] == pytest.approx(r["intercept"] + r["slope"] * r["x"]) for r in t)


def test_rfm_segments_cover_every_person_and_rank_by_value(spark, source):
    seg = jobs.rfm_clustering(spark, source)
    rfm = jobs.customer_rfm(spark, source)
    assert seg.count() == rfm.count()
    means = [r[1] for r in seg.groupBy("segment").agg(F.avg("monetary")).orderBy("segment").collect()]
    assert means == sorted(means, reverse=True) and len(means) == 4
