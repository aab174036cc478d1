"""Physical-plan properties that matter at scale, and invariance under partitioning."""

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from vitrine import jobs
from vitrine.functions.rounding import div_half_up
from vitrine.sources.raw import RAW_COLUMNS

from .conftest import rows

BATCH_JOBS = [
    "category_revenue", "category_revenue_named", "freight_ratio", "freight_risk_tiers", "price_outliers_sigma",
    "price_outliers_iqr", "price_outliers_iqr_approx", "price_quantiles_approx", "top_sellers",
    "referential_integrity", "date_validation", "geolocation_validation", "missing_category_impact",
    "geolocation_distinct_approx", "order_status_share", "minority_statuses", "payment_mix",
    "review_score_profile", "table_row_counts", "data_quality_scorecard", "seller_premium_flags",
    "monthly_seasonality", "seasonality_summary", "seller_state_revenue_share", "low_score_high_price_flags",
    "customer_rfm", "key_duplicates", "price_range_profile", "null_profile_all", "price_summary",
    "price_histogram", "price_freight_box_stats", "price_review_correlation", "satisfaction_tiers",
    "seeded_sample", "price_review_trend", "delivery_delay_profile", "seller_review_scores",
    "customer_repeat_cohorts", "freight_by_distance", "payment_installments_profile", "untranslated_categories",
]

# Reports whose windows run over already aggregated rows: one row per status, type, score, state or top
# seller, or one row per (group, distinct value) for the outlier and box statistics.
SMALL_WINDOWS = {"order_status_share", "minority_statuses", "payment_mix", "review_score_profile",
                 "seller_premium_flags", "seller_state_revenue_share", "price_outliers_sigma", "price_outliers_iqr",
                 "price_freight_box_stats"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_the_needed_columns(spark, data_dir):
    df = jobs.category_revenue(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "shipping_limit_date" not in plan and "seller_id" not in plan
    assert "product_weight_g" not in plan


def test_filters_reach_the_scan(spark, data_dir):
    df = jobs.payment_mix_defined(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(payment_type), Not(EqualTo(payment_type,not_defined))]" in plan


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**15, 10**15), st.integers(-10**6, 10**6).filter(lambda d: d != 0)),
                min_size=1, max_size=20))
def test_div_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(div_half_up("n", "d")).collect()]
    want = [float((Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for n, d in pairs]
    assert got == want


def test_every_raw_table_has_a_declared_schema():
    assert sum(len(c) for c in RAW_COLUMNS.values()) == 52


def test_reports_do_not_depend_on_session_zone_or_ansi(spark, data_dir):
    src = os.path.join(data_dir, "odd")
    names = ["date_validation", "customer_rfm", "delivery_delay_profile", "monthly_seasonality",
             "customer_repeat_cohorts", "price_range_profile"]
    base = {n: sorted(rows(getattr(jobs, n)(spark, src)), key=repr) for n in names}
    saved = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for n in names:
            assert sorted(rows(getattr(jobs, n)(spark, src)), key=repr) == base[n], n
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
