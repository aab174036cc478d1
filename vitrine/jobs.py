"""Entry points: one function per report, taking a session and the folder of raw tables.

``source`` is a folder holding the raw layer as ``raw_<table>.parquet`` datasets.
Jobs that write layers (staging, marts) take an optional ``warehouse`` root;
by default they write under a fresh folder inside the session's shared
``spark.checkpoint.dir``. Every function returns a lazy DataFrame, except that
writing jobs have already written their tables when they return.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.reshape import long_rows
from vitrine.plans import (baskets, business, competition, customers, drift, marts, operations, price_models, pricing,
                           profiling, review_terms, settlement, staging, statistics, validation)
from vitrine.refresh import refresh
from vitrine.sources.layers import Layers, count_rows, work_root
from vitrine.sources.raw import RAW_COLUMNS, RawTables, read_raw


def _t(spark: SparkSession, source: str) -> RawTables:
    return RawTables(spark, source)


def _layers(spark: SparkSession, warehouse: str | None, name: str) -> Layers:
    return Layers(spark, warehouse) if warehouse else Layers(spark, work_root(spark, name), listed=False)


# --- pricing ------------------------------------------------------------------------------------

def category_revenue(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.category_revenue(t.order_items, t.products)


def category_revenue_named(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.category_revenue_named(t.order_items, t.products)


def freight_ratio(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.freight_ratio(t.order_items, t.products)


def freight_ratio_named(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.freight_ratio_named(t.order_items, t.products)


def freight_risk_tiers(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.freight_risk_tiers(t.order_items, t.products)


def price_outliers_sigma(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_outliers_sigma(t.order_items, t.products)


def price_outliers_iqr(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_outliers_iqr(t.order_items, t.products)


def price_outliers_iqr_approx(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_outliers_iqr_approx(t.order_items, t.products)


def price_quantiles_approx(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.price_quantiles_approx(t.order_items, t.products)


# --- profiling ----------------------------------------------------------------------------------

def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    return profiling.table_row_counts(_t(spark, source).all())


def load_check_counts(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return profiling.row_counts({"customers": t.customers, "orders": t.orders, "order_items": t.order_items,
                                 "products": t.products})


def nulls_order_items(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).order_items, "order_items", filled=True)


def nulls_customers(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).customers, "customers")


def nulls_geolocation(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).geolocation, "geolocation")


def nulls_order_payments(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).order_payments, "order_payments")


def nulls_order_reviews(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).order_reviews, "order_reviews")


def nulls_sellers(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).sellers, "sellers")


def nulls_orders(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).orders, "orders")


def nulls_products(spark: SparkSession, source: str) -> DataFrame:
    return profiling.nulls(_t(spark, source).products, "products")


def key_duplicates(spark: SparkSession, source: str) -> DataFrame:
    return profiling.key_duplicate_report(_t(spark, source).all())


def price_range_profile(spark: SparkSession, source: str) -> DataFrame:
    return profiling.price_range_profile(_t(spark, source).order_items)


def referential_integrity(spark: SparkSession, source: str) -> DataFrame:
    return profiling.referential_integrity(_t(spark, source).all())


def date_validation(spark: SparkSession, source: str, as_of: datetime | None = None) -> DataFrame:
    """Date checks of the orders; purchases after ``as_of``, by default now, lie in the future."""
    return profiling.date_validation(_t(spark, source).orders, as_of)


def geolocation_validation(spark: SparkSession, source: str) -> DataFrame:
    return profiling.geolocation_validation(_t(spark, source).geolocation)


def geolocation_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    return profiling.geolocation_distinct_approx(_t(spark, source).geolocation)


def missing_category_impact(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return profiling.missing_category_impact(t.products, t.order_items)


def typed_projection(spark: SparkSession, source: str) -> DataFrame:
    return profiling.typed_projection(_t(spark, source).order_items)


def null_profile_all(spark: SparkSession, source: str) -> DataFrame:
    return profiling.null_profile_all(_t(spark, source).all())


def data_quality_scorecard(spark: SparkSession, source: str) -> DataFrame:
    return profiling.data_quality_scorecard(_t(spark, source).all())


# --- orders, payments, reviews, sellers, seasonality -------------------------------------------

def order_status_share(spark: SparkSession, source: str) -> DataFrame:
    return business.order_status_share(_t(spark, source).orders)


def minority_statuses(spark: SparkSession, source: str) -> DataFrame:
    return business.minority_statuses(_t(spark, source).orders)


def payment_mix(spark: SparkSession, source: str) -> DataFrame:
    return business.payment_mix(_t(spark, source).order_payments)


def payment_mix_defined(spark: SparkSession, source: str) -> DataFrame:
    return business.payment_mix(_t(spark, source).order_payments, defined_only=True)


def payment_installments_profile(spark: SparkSession, source: str) -> DataFrame:
    return business.payment_installments_profile(_t(spark, source).order_payments)


def untranslated_categories(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return pricing.untranslated_categories(t.order_items, t.products, t.category_translation)


def review_score_profile(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.review_score_profile(t.order_reviews, t.order_items)


def top_sellers(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.top_sellers(t.sellers, t.order_items)


def seller_premium_flags(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.seller_premium_flags(t.sellers, t.order_items)


def seller_state_revenue_share(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.seller_state_revenue_share(t.sellers, t.order_items)


def monthly_seasonality(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.monthly_seasonality(t.orders, t.order_items)


def seasonality_summary(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return business.seasonality_summary(business.monthly_seasonality(t.orders, t.order_items))


# --- statistics -----------------------------------------------------------------------------

def _typed(spark: SparkSession, source: str) -> DataFrame:
    return profiling.typed_projection(_t(spark, source).order_items)


def _fact(spark: SparkSession, source: str, keep: Sequence[str] = ()) -> DataFrame:
    t = _t(spark, source)
    return statistics.item_review_fact(t.order_items, t.order_reviews, t.products, keep)


def price_summary(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_summary(_typed(spark, source))


def price_trim_p95(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_trim_p95(_typed(spark, source))


def price_histogram(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_histogram(spark, _typed(spark, source))


def price_freight_unpivot(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_freight_unpivot(_typed(spark, source))


def price_freight_box_stats(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_freight_box_stats(_typed(spark, source))


def item_review_fact(spark: SparkSession, source: str) -> DataFrame:
    return _fact(spark, source)


def price_review_correlation(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_review_correlation(_fact(spark, source))


def price_band_satisfaction(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_band_satisfaction(_fact(spark, source))


def satisfaction_tiers(spark: SparkSession, source: str) -> DataFrame:
    return statistics.satisfaction_tiers(statistics.price_band_satisfaction(_fact(spark, source)))


def seeded_sample(spark: SparkSession, source: str) -> DataFrame:
    return statistics.sample_pairs(_fact(spark, source, statistics.PAIR_KEYS))


def price_review_trend(spark: SparkSession, source: str) -> DataFrame:
    return statistics.price_review_trend(spark, statistics.sample_pairs(_fact(spark, source, statistics.PAIR_KEYS)))


def low_score_high_price_flags(spark: SparkSession, source: str) -> DataFrame:
    return statistics.low_score_high_price_flags(_fact(spark, source, ["product_id"]))


# --- customers ------------------------------------------------------------------------------

def customer_rfm(spark: SparkSession, source: str, as_of: datetime = customers.RFM_AS_OF) -> DataFrame:
    """Recency, frequency and value per person, with days counted up to ``as_of``."""
    t = _t(spark, source)
    return customers.customer_rfm(t.orders, t.customers, t.order_payments, as_of)


def rfm_clustering(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return customers.rfm_segments(customers.customer_rfm(t.orders, t.customers, t.order_payments))


# --- delivery, seller satisfaction, retention -------------------------------------------------

def delivery_delay_profile(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return operations.delivery_delay_profile(t.orders, t.customers)


def seller_review_scores(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return operations.seller_review_scores(t.sellers, t.order_items, t.order_reviews)


def customer_repeat_cohorts(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return operations.customer_repeat_cohorts(t.orders, t.customers)


def freight_by_distance(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return operations.freight_by_distance(t.order_items, t.orders, t.customers, t.sellers, t.geolocation)


# --- raw layer ------------------------------------------------------------------------------

def raw_layer_tables(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Create the layer namespaces if missing, replace the nine raw tables from ``source`` and list them."""
    layers = _layers(spark, warehouse, "raw")
    layers.create()
    written = layers.write_many("raw", {t: read_raw(spark, source, t) for t in RAW_COLUMNS})
    return count_rows(written).select(F.lit("raw").alias("layer"), "table_name", "rows").orderBy("table_name")


# --- staging layer --------------------------------------------------------------------------

def _staging_frames(t: RawTables) -> dict[str, DataFrame]:
    return {
        "orders": staging.staging_orders(t.orders),
        "order_items": staging.staging_order_items(t.order_items, t.products),
        "order_payments": staging.staging_order_payments(t.order_payments),
        "products": staging.staging_products(t.products, t.category_translation),
        "geolocation": staging.staging_geolocation(t.geolocation),
        "order_reviews": staging.staging_order_reviews(t.order_reviews),
    }


def _write_staging(layers: Layers, table: str, df: DataFrame) -> DataFrame:
    if table == "orders":
        return layers.upsert("staging", table, df, key="order_id")
    return layers.write("staging", table, df)


def stage_orders(layers: Layers, orders: DataFrame) -> DataFrame:
    """Merge the delivered ones of an extract's orders into ``staging.orders`` by order id."""
    return _write_staging(layers, "orders", staging.staging_orders(orders))


def staging_orders(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Merge the delivered orders of the extract into ``staging.orders`` by order id."""
    return stage_orders(_layers(spark, warehouse, "staging"), _t(spark, source).orders)


def staging_order_items(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _write_staging(_layers(spark, warehouse, "staging"), "order_items",
                          staging.staging_order_items(t.order_items, t.products))


def staging_order_payments(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return _write_staging(_layers(spark, warehouse, "staging"), "order_payments",
                          staging.staging_order_payments(_t(spark, source).order_payments))


def staging_products(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _write_staging(_layers(spark, warehouse, "staging"), "products",
                          staging.staging_products(t.products, t.category_translation))


def staging_geolocation(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return _write_staging(_layers(spark, warehouse, "staging"), "geolocation",
                          staging.staging_geolocation(_t(spark, source).geolocation))


def staging_order_reviews(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    return _write_staging(_layers(spark, warehouse, "staging"), "order_reviews",
                          staging.staging_order_reviews(_t(spark, source).order_reviews))


def staging_layer_build(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Build all six staging tables from the raw layer and report the rows written per table."""
    layers = _layers(spark, warehouse, "staging")
    layers.create()
    frames = _staging_frames(_t(spark, source))
    written = {"orders": _write_staging(layers, "orders", frames.pop("orders"))}
    written.update(layers.write_many("staging", frames))
    return count_rows(written)


# --- marts layer ----------------------------------------------------------------------------

def _marts_frames(t: RawTables) -> dict[str, DataFrame]:
    return {
        "category_pricing": marts.category_pricing(t.order_items, t.products, t.category_translation),
        "seller_performance": marts.seller_performance(t.sellers, t.order_items),
        "monthly_kpi": marts.monthly_kpis(t.orders, t.order_items, t.order_reviews),
    }


def category_pricing_mart(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _layers(spark, warehouse, "marts").write(
        "marts", "category_pricing", marts.category_pricing(t.order_items, t.products, t.category_translation))


def seller_performance_mart(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _layers(spark, warehouse, "marts").write("marts", "seller_performance",
                                                    marts.seller_performance(t.sellers, t.order_items))


def monthly_kpi_mart(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _layers(spark, warehouse, "marts").write(
        "marts", "monthly_kpi", marts.monthly_kpis(t.orders, t.order_items, t.order_reviews)).orderBy("month")


def marts_layer_build(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """Build the three marts tables and report the rows written per table."""
    layers = _layers(spark, warehouse, "marts")
    layers.create()
    return count_rows(layers.write_many("marts", _marts_frames(_t(spark, source))))


def sales_fact_mart(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    t = _t(spark, source)
    return _layers(spark, warehouse, "marts").write("marts", "sales_fact", marts.sales_facts(
        t.orders, t.order_items, t.order_reviews, t.customers, t.sellers, t.products, t.category_translation))


# --- price models, reviews, baskets ----------------------------------------------------------

def product_price_model(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return price_models.product_price_model(t.order_items, t.order_reviews, t.products)


def category_price_elasticity(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return price_models.category_price_elasticity(t.orders, t.order_items, t.products)


def category_price_index(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return price_models.category_price_index(t.orders, t.order_items, t.products)


def nearest_competitor_prices(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return competition.nearest_competitor_prices(t.order_items, t.products, t.sellers, t.geolocation)


def order_settlement(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return settlement.order_settlement(t.orders, t.order_items, t.order_payments)


def monthly_data_drift(spark: SparkSession, source: str) -> DataFrame:
    t = _t(spark, source)
    return drift.monthly_data_drift(t.orders, t.order_items, t.order_reviews)


def review_terms_by_score(spark: SparkSession, source: str) -> DataFrame:
    return review_terms.review_terms_by_score(_t(spark, source).order_reviews)


def products_bought_together(spark: SparkSession, source: str) -> DataFrame:
    return baskets.products_bought_together(_t(spark, source).order_items)


# --- validation ------------------------------------------------------------------------------

def quarantine_invalid_rows(spark: SparkSession, source: str, warehouse: str | None = None,
                            as_of: datetime | None = None) -> DataFrame:
    """Write the valid and the invalid rows of the order tables apart, and count the rows that break each rule."""
    return validation.quarantine_invalid_rows(_t(spark, source).all(), _layers(spark, warehouse, "quarantine"), as_of)


# --- keeping all layers up to date -----------------------------------------------------------

def warehouse_refresh(spark: SparkSession, delivery: str, extracts: dict[str, str], warehouse: str) -> DataFrame:
    """Load a delivery of CSV extracts (path by table) and bring every table of the warehouse up to date.

    Returns the rows of each table, as (layer, table_name, rows). See ``vitrine.refresh``.
    """
    return refresh(Layers(spark, warehouse, listed=False), delivery, extracts)


# --- whole runs -----------------------------------------------------------------------------

PROFILING_SCRIPT = [
    "table_row_counts", "nulls_order_items", "nulls_customers", "nulls_geolocation", "nulls_order_payments",
    "nulls_order_reviews", "nulls_sellers", "nulls_orders", "nulls_products", "key_duplicates",
    "price_range_profile", "order_status_share", "payment_mix", "category_revenue", "freight_ratio",
    "referential_integrity", "date_validation", "geolocation_validation", "review_score_profile", "top_sellers",
    "missing_category_impact", "price_outliers_sigma",
]

EXPLORATORY_ANALYSIS = [
    "table_row_counts", "price_summary", "price_histogram", "price_freight_box_stats", "category_revenue_named",
    "order_status_share", "minority_statuses", "payment_mix_defined", "freight_risk_tiers", "review_score_profile",
    "seller_premium_flags", "price_outliers_iqr", "price_review_correlation", "satisfaction_tiers",
    "price_review_trend", "monthly_seasonality", "seasonality_summary",
]


def _run(spark: SparkSession, source: str, warehouse: str | None, layer: str, reports: list[str]) -> DataFrame:
    """Every row of every report of a run, as (report, result) with the row's values in JSON.

    With a ``warehouse`` each report is also stored as a table of ``layer``.
    """
    frames = {name: globals()[name](spark, source) for name in reports}
    if warehouse is not None:
        frames = Layers(spark, warehouse).write_many(layer, frames)
    results = [df.select(F.lit(name).alias("report"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("result"))
               for name, df in frames.items()]
    return reduce(DataFrame.unionByName, results)


def profiling_script_run(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """The whole raw-layer profiling script: every data-quality and business check with its results."""
    return _run(spark, source, warehouse, "profiling", PROFILING_SCRIPT)


def eda_notebook_run(spark: SparkSession, source: str, warehouse: str | None = None) -> DataFrame:
    """The whole exploratory analysis: the numbers behind every exploratory chart."""
    return _run(spark, source, warehouse, "exploration", EXPLORATORY_ANALYSIS)


def profiling_results(spark: SparkSession, source: str, as_of: datetime | None = None) -> DataFrame:
    """Every value of the profiling script's and the exploratory analysis's reports, one per row.

    Rows are (report, item, metric, number, text); see ``operators.reshape``. ``as_of`` is the time after which a
    purchase lies in the future (default: now).
    """
    without_key = {"price_range_profile", "date_validation", "geolocation_validation", "missing_category_impact",
                   "price_summary", "price_review_correlation", "seasonality_summary"}
    found = []
    for name in dict.fromkeys(PROFILING_SCRIPT + EXPLORATORY_ANALYSIS):
        if name == "price_review_trend":  # a line to draw, not a result to compare
            continue
        df = date_validation(spark, source, as_of) if name == "date_validation" else globals()[name](spark, source)
        found.append(long_rows(df, name, None if name in without_key else df.columns[0]))
    return reduce(DataFrame.unionByName, found)
