"""Raw-layer data-quality reports: counts, NULLs, duplicate keys, ranges, orphans, dates, coordinates.

All checks compare exact text: case, blanks and accents distinguish values.
Each report scans a table once (one aggregate per table), and multi-table
reports union their one-row results into one plan.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import money, number, timestamp
from vitrine.functions.rounding import money_avg, money_double, pct, round2
from vitrine.functions.time import ntz_literal
from vitrine.operators.profiling import column_profile, key_duplicates, null_counts, orphan_rows, row_counts, sum_where
from vitrine.plans.common import SQL_MONEY, sql_money_avg, sql_pct, sql_round2
from vitrine.sources.raw import RAW_COLUMNS

# Columns each NULL report checks (some source checks skip columns on purpose).
NULL_CHECKED: dict[str, list[str]] = {
    "customers": RAW_COLUMNS["customers"],
    "geolocation": RAW_COLUMNS["geolocation"],
    "order_payments": RAW_COLUMNS["order_payments"],
    "order_reviews": RAW_COLUMNS["order_reviews"],
    "sellers": RAW_COLUMNS["sellers"],
    "orders": ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
               "order_delivered_customer_date", "order_estimated_delivery_date"],
    "products": ["product_id", "product_category_name", "product_weight_g", "product_length_cm",
                 "product_height_cm", "product_width_cm"],
    "order_items": ["order_id", "product_id", "price", "freight_value"],
}

# Tables keyed by one id column, checked for duplicate keys.
KEYED_TABLES: dict[str, str] = {
    "customers": "customer_id", "orders": "order_id", "products": "product_id", "sellers": "seller_id",
}

# Child -> parent relationships: (label, child table, parent table, key).
RELATIONSHIPS: list[tuple[str, str, str, str]] = [
    ("order_items -> orders", "order_items", "orders", "order_id"),
    ("order_items -> products", "order_items", "products", "product_id"),
    ("order_items -> sellers", "order_items", "sellers", "seller_id"),
    ("order_payments -> orders", "order_payments", "orders", "order_id"),
    ("order_reviews -> orders", "order_reviews", "orders", "order_id"),
    ("orders -> customers", "orders", "customers", "customer_id"),
]

# Valid coordinates of the country, ends included.
LAT_MIN, LAT_MAX = -33.75, 5.27
LNG_MIN, LNG_MAX = -73.98, -34.79

# The 27 valid two-letter state codes.
STATES = ["AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT", "PA",
          "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO"]


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, ordered by table name."""
    return row_counts(tables).orderBy("table_name")


def nulls(df: DataFrame, table: str, filled: bool = False) -> DataFrame:
    """NULL counts of the checked columns of one raw table (filled counts too for order items)."""
    return null_counts(df, NULL_CHECKED[table], filled=filled)


def key_duplicate_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Surplus rows over distinct non-NULL keys, for each keyed table."""
    parts = [key_duplicates(tables[t], k).select(F.lit(t).alias("table_name"), "*") for t, k in KEYED_TABLES.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def price_range_profile(items: DataFrame) -> DataFrame:
    """Range, mean and deviation of price and freight, and counts of non-positive price and negative freight."""
    t = items.select(money("price").alias("p"), money("freight_value").alias("f"))
    agg = t.agg(
        F.count(F.lit(1)).alias("total"),
        F.min("p").alias("_pmin"), F.max("p").alias("_pmax"), F.sum("p").alias("_ps"), F.count("p").alias("_pn"),
        F.stddev_samp(F.col("p").cast("double")).alias("_psd"),
        F.min("f").alias("_fmin"), F.max("f").alias("_fmax"), F.sum("f").alias("_fs"), F.count("f").alias("_fn"),
        F.count_if(F.col("p") <= 0).alias("price_non_positive"),
        F.count_if(F.col("f") < 0).alias("freight_negative"),
    )
    return agg.select(
        "total", money_double("_pmin").alias("price_min"), money_double("_pmax").alias("price_max"),
        money_avg("_ps", "_pn").alias("price_avg"), round2("_psd").alias("price_stddev"),
        money_double("_fmin").alias("freight_min"), money_double("_fmax").alias("freight_max"),
        money_avg("_fs", "_fn").alias("freight_avg"), "price_non_positive", "freight_negative",
    )


def referential_integrity(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Orphan child rows (NULL key or no parent) on each relationship."""
    parts = [orphan_rows(tables[c], tables[p], k).select(F.lit(label).alias("relationship"), "orphans")
             for label, c, p, k in RELATIONSHIPS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def date_validation(orders: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Purchase range, purchases after ``as_of`` (default: now), and delivery or approval before purchase."""
    now: Column = ntz_literal(as_of) if as_of is not None else F.localtimestamp()
    t = orders.select(timestamp("order_purchase_timestamp").alias("p"),
                      timestamp("order_approved_at").alias("a"),
                      timestamp("order_delivered_customer_date").alias("d"))
    return t.agg(
        F.min("p").alias("first_order"), F.max("p").alias("last_order"),
        F.count_if(F.col("p") > now).alias("future_dates"),
        F.count_if(F.col("d") < F.col("p")).alias("delivered_before_purchase"),
        F.count_if(F.col("a") < F.col("p")).alias("approved_before_purchase"),
    )


def geolocation_validation(geo: DataFrame) -> DataFrame:
    """Distinct states and cities, points outside the bounding box, and unknown state codes.

    The invalid counts are NULL (not 0) when nothing qualifies.
    """
    lat, lng = number("geolocation_lat"), number("geolocation_lng")
    # Points are counted per state and city first: counting distinct values copies rows, here only a few.
    places = geo.select(lat.alias("lat"), lng.alias("lng"), "geolocation_state", "geolocation_city").groupBy(
        "geolocation_state", "geolocation_city").agg(
        F.count(F.lit(1)).alias("points"),
        sum_where((F.col("lat") > LAT_MAX) | (F.col("lat") < LAT_MIN)).alias("bad_lat"),
        sum_where((F.col("lng") > LNG_MAX) | (F.col("lng") < LNG_MIN)).alias("bad_lng"))
    return places.agg(
        F.coalesce(F.sum("points"), F.lit(0)).alias("total"),
        F.count_distinct("geolocation_state").alias("total_states"),
        F.count_distinct("geolocation_city").alias("total_cities"),
        F.sum("bad_lat").alias("invalid_lat"),
        F.sum("bad_lng").alias("invalid_lng"),
        F.sum(F.when(~F.col("geolocation_state").isin(STATES), F.col("points"))).alias("invalid_states"),
    )


def geolocation_distinct_approx(geo: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state: exact point count and sketch estimates of distinct zip prefixes and cities.

    HyperLogLog++ sketches merge across tasks, so a state holding a third of all
    points costs one small sketch per task, not a distinct set.
    """
    return geo.groupBy("geolocation_state").agg(
        F.count(F.lit(1)).alias("points"),
        F.approx_count_distinct("geolocation_zip_code_prefix", rsd).cast("double").alias("zip_prefixes_est"),
        F.approx_count_distinct("geolocation_city", rsd).cast("double").alias("cities_est"),
    )


def missing_category_impact(products: DataFrame, items: DataFrame) -> DataFrame:
    """Volume, price and revenue of products without a category, over products paired with their items.

    A product's item sums are aggregated first, so the product-item pairing
    never fans out: a product stands for as many joined rows as it has items
    (one when it has none).
    """
    per_product = items.select("product_id", money("price").alias("price")).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price").alias("_ps"), F.count("price").alias("_pn"))
    j = products.select("product_id", "product_category_name").join(per_product, "product_id", "left")
    nocat = F.col("product_category_name").isNull()
    rows = F.coalesce(F.col("_n"), F.lit(1))
    agg = j.agg(
        F.sum(rows).alias("total_products"),
        F.coalesce(F.sum(F.when(nocat, rows)), F.lit(0)).alias("no_category"),
        F.sum(F.when(nocat, F.col("_ps"))).alias("_ps0"), F.sum(F.when(nocat, F.col("_pn"))).alias("_pn0"),
        F.sum(F.when(~nocat, F.col("_ps"))).alias("_ps1"), F.sum(F.when(~nocat, F.col("_pn"))).alias("_pn1"),
    )
    return agg.select(
        F.col("total_products").cast("bigint").alias("total_products"),
        F.col("no_category").cast("bigint").alias("no_category"),
        pct("no_category", "total_products").alias("no_category_pct"),
        money_avg("_ps0", "_pn0").alias("avg_price_no_category"),
        money_avg("_ps1", "_pn1").alias("avg_price_with_category"),
        F.col("no_category").cast("bigint").alias("total_items_no_category"),
        F.coalesce(money_double("_ps0"), F.lit(0.0)).alias("revenue_no_category"),
    )


def typed_projection(items: DataFrame) -> DataFrame:
    """Item price and freight as numbers, named in lower case, as input of the price statistics."""
    return items.select(number("price", "price").alias("price"), number("freight_value", "freight_value").alias("freight_value"))


def null_profile_all(tables: Mapping[str, DataFrame], prefix: str = "raw_") -> DataFrame:
    """Every column of every table: NULLs, distinct values and text lengths."""
    parts = [column_profile(df, f"{prefix}{name}") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def data_quality_scorecard(tables: Mapping[str, DataFrame], prefix: str = "raw_") -> DataFrame:
    """One long table of NULL, duplicate-key and orphan checks with violation counts and percentages.

    Each table is scanned once for its row count, every NULL check and its
    duplicate-key check together; the orphan checks add one anti join each.
    """
    parts = []
    for name, df in tables.items():
        cols, key = df.columns, KEYED_TABLES.get(name)
        aggs = [F.count(F.lit(1)).alias("total")]
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)]
        if key:
            aggs.append((F.count(F.lit(1)) - F.count_distinct(key)).alias("_dup"))
        checks = [F.struct(F.lit("null").alias("check"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("v"))
                  for i, c in enumerate(cols)]
        if key:
            checks.append(F.struct(F.lit("duplicate_key").alias("check"), F.lit(key).alias("column_name"),
                                   F.col("_dup").alias("v")))
        parts.append(df.agg(*aggs).select(F.lit(f"{prefix}{name}").alias("table_name"), "total",
                                           F.inline(F.array(*checks))).select(
            "table_name", "check", "column_name", "total", F.col("v").alias("violations")))
    for _, child, parent, key in RELATIONSHIPS:
        orphans = orphan_rows(tables[child], tables[parent], key)
        total = tables[child].agg(F.count(F.lit(1)).alias("total"))
        parts.append(orphans.crossJoin(total).select(
            F.lit(f"{prefix}{child}").alias("table_name"), F.lit("orphan").alias("check"),
            F.lit(key).alias("column_name"), "total", F.col("orphans").alias("violations")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("violations", F.col("violations").cast("bigint")).withColumn(
        "pct", pct("violations", "total"))


# --- reference SQL (DuckDB) -------------------------------------------------------------------

def _null_sql(table: str, cols: list[str], filled: bool = False) -> str:
    parts = []
    for c in cols:
        filled_col = f"count({c}) AS filled_count, " if filled else ""
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS total, {filled_col}"
                     f"count(*) - count({c}) AS null_count FROM raw_{table}")
    return "\nUNION ALL ".join(parts)


NULLS_SQL = {t: _null_sql(t, c, filled=(t == "order_items")) for t, c in NULL_CHECKED.items()}

TABLE_ROW_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total FROM raw_{t}" for t in sorted(RAW_COLUMNS)) + \
    "\nORDER BY table_name"

LOAD_CHECK_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total FROM raw_{t}"
    for t in ["customers", "orders", "order_items", "products"])

KEY_DUPLICATES_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS total, count(DISTINCT {k}) AS unique_ids, "
    f"count(*) - count(DISTINCT {k}) AS duplicates FROM raw_{t}" for t, k in KEYED_TABLES.items())

PRICE_RANGE_PROFILE_SQL = f"""
WITH t AS (SELECT CAST(price AS {SQL_MONEY}) AS p, CAST(freight_value AS {SQL_MONEY}) AS f FROM raw_order_items)
SELECT count(*) AS total, min(p)::DOUBLE AS price_min, max(p)::DOUBLE AS price_max,
       {sql_money_avg('sum(p)', 'count(p)')} AS price_avg, {sql_round2('stddev_samp(p::DOUBLE)')} AS price_stddev,
       min(f)::DOUBLE AS freight_min, max(f)::DOUBLE AS freight_max,
       {sql_money_avg('sum(f)', 'count(f)')} AS freight_avg,
       count(CASE WHEN p <= 0 THEN 1 END) AS price_non_positive,
       count(CASE WHEN f < 0 THEN 1 END) AS freight_negative
FROM t
"""

REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL ".join(
    f"SELECT '{label}' AS relationship, count(*) AS orphans FROM raw_{c} x "
    f"WHERE x.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM raw_{p} y WHERE y.{k} = x.{k})"
    for label, c, p, k in RELATIONSHIPS)

DATE_VALIDATION_SQL = """
WITH t AS (SELECT CAST(order_purchase_timestamp AS TIMESTAMP) AS p, CAST(order_approved_at AS TIMESTAMP) AS a,
                  CAST(order_delivered_customer_date AS TIMESTAMP) AS d FROM raw_orders)
SELECT min(p) AS first_order, max(p) AS last_order,
       count(CASE WHEN p > TIMESTAMP '2019-01-01 00:00:00' THEN 1 END) AS future_dates,
       count(CASE WHEN d < p THEN 1 END) AS delivered_before_purchase,
       count(CASE WHEN a < p THEN 1 END) AS approved_before_purchase
FROM t
"""

_STATES_SQL = ", ".join(f"'{s}'" for s in STATES)

GEOLOCATION_VALIDATION_SQL = f"""
WITH t AS (SELECT CAST(geolocation_lat AS DOUBLE) AS lat, CAST(geolocation_lng AS DOUBLE) AS lng,
                  geolocation_state AS s, geolocation_city AS c FROM raw_geolocation)
SELECT count(*) AS total, count(DISTINCT s) AS total_states, count(DISTINCT c) AS total_cities,
       sum(CASE WHEN lat > {LAT_MAX} OR lat < {LAT_MIN} THEN 1 END)::BIGINT AS invalid_lat,
       sum(CASE WHEN lng > {LNG_MAX} OR lng < {LNG_MIN} THEN 1 END)::BIGINT AS invalid_lng,
       sum(CASE WHEN s NOT IN ({_STATES_SQL}) THEN 1 END)::BIGINT AS invalid_states
FROM t
"""

MISSING_CATEGORY_IMPACT_SQL = f"""
WITH j AS (SELECT p.product_category_name AS c, CAST(i.price AS {SQL_MONEY}) AS price
           FROM raw_products p LEFT JOIN raw_order_items i ON p.product_id = i.product_id)
SELECT count(*) AS total_products, count(CASE WHEN c IS NULL THEN 1 END) AS no_category,
       {sql_pct('count(CASE WHEN c IS NULL THEN 1 END)', 'count(*)')} AS no_category_pct,
       {sql_money_avg('sum(CASE WHEN c IS NULL THEN price END)', 'count(CASE WHEN c IS NULL THEN price END)')}
         AS avg_price_no_category,
       {sql_money_avg('sum(CASE WHEN c IS NOT NULL THEN price END)', 'count(CASE WHEN c IS NOT NULL THEN price END)')}
         AS avg_price_with_category,
       count(CASE WHEN c IS NULL THEN 1 END) AS total_items_no_category,
       coalesce(sum(CASE WHEN c IS NULL THEN price END), 0)::DOUBLE AS revenue_no_category
FROM j
"""

TYPED_PROJECTION_SQL = "SELECT CAST(price AS DOUBLE) AS price, CAST(freight_value AS DOUBLE) AS freight_value " \
                       "FROM raw_order_items"


def _profile_sql(table: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT 'raw_{table}' AS table_name, '{c}' AS column_name, count(*) AS total, "
        f"count(*) - count({c}) AS null_count, count(DISTINCT {c}) AS distinct_count, "
        f"min(length({c}))::INTEGER AS min_length, max(length({c}))::INTEGER AS max_length FROM raw_{table}"
        for c in RAW_COLUMNS[table])


NULL_PROFILE_ALL_SQL = "\nUNION ALL ".join(_profile_sql(t) for t in RAW_COLUMNS)


def _scorecard_sql() -> str:
    parts = []
    for t, cols in RAW_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT 'raw_{t}' AS table_name, 'null' AS \"check\", '{c}' AS column_name, "
                         f"count(*) AS total, count(*) - count({c}) AS violations FROM raw_{t}")
    for t, k in KEYED_TABLES.items():
        parts.append(f"SELECT 'raw_{t}', 'duplicate_key', '{k}', count(*), count(*) - count(DISTINCT {k}) "
                     f"FROM raw_{t}")
    for _, c, p, k in RELATIONSHIPS:
        parts.append(f"SELECT 'raw_{c}', 'orphan', '{k}', count(*), "
                     f"count(CASE WHEN x.{k} IS NULL OR NOT EXISTS (SELECT 1 FROM raw_{p} y WHERE y.{k} = x.{k}) "
                     f"THEN 1 END) FROM raw_{c} x")
    body = "\nUNION ALL ".join(parts)
    return f"WITH s AS ({body})\nSELECT *, {sql_pct('violations', 'total')} AS pct FROM s"


DATA_QUALITY_SCORECARD_SQL = _scorecard_sql()
