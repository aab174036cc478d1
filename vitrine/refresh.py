"""Keeping the raw, staging and marts layers up to date as deliveries of extracts arrive.

A delivery is a set of CSV extracts under one name. Its rows may repeat or correct
earlier ones, and may arrive before the rows they refer to.

* Raw tables grow by one part for each delivery, so nothing loaded is written again, and a delivery's
  extract counts once however often it is loaded. Those that name an order are kept in buckets by
  order, so that the tables built from them group and join by order without moving rows.
* Staging tables with a key grow by the keys that a delivery brings. Of the earlier parts only those with a
  corrected row are written again. Points are staged delivery by delivery. Items are staged anew, as the
  category of an item whose product came later and the price fences of a category change with new rows.
* Marts are aggregates of the raw layer and are computed again.

The ledger lists the parts of raw tables that all other tables reflect, and is written last. A run
that fails leaves every table readable and the ledger as it was;
the next run, of any delivery, takes up whatever the ledger lacks. Merging rows
a second time changes nothing, so it doesn't matter how far the failed run came.
One refresh of a warehouse runs at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from functools import reduce
from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.parsing import integer
from vitrine.plans import marts, staging
from vitrine.sources.csv_extracts import read_extract
from vitrine.sources.layers import Layers, count_rows
from vitrine.sources.raw import RAW_COLUMNS, raw_schema

LEDGER = ("ledger", "merged_parts")
Parts = set[tuple[str, str]]  # (raw table, delivery)
STAGING_TABLES = ("orders", "order_items", "order_payments", "products", "geolocation", "order_reviews")
BY_ORDER = ("orders", "order_items", "order_payments", "order_reviews")
MARTS_TABLES = ("category_pricing", "seller_performance", "monthly_kpi")


def load_delivery(layers: Layers, delivery: str, extracts: dict[str, str]) -> None:
    """Load the extracts of a delivery into the raw layer, each exactly once. A malformed row fails the load."""
    unknown = set(extracts) - set(RAW_COLUMNS)
    if unknown:
        raise ValueError(f"unknown raw tables {sorted(unknown)}")
    _at_once({table: lambda t=table, path=path: layers.add_part(
        "raw", t, delivery, read_extract(layers.spark, path, t), by="order_id" if t in BY_ORDER else None)
              for table, path in extracts.items()})


def _at_once(writes: dict[str, Callable[[], object]], parallel: int = 4) -> None:
    """Submit independent writes as concurrent jobs; the first failure is raised once all have ended."""
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        started = [pool.submit(write) for write in writes.values()]
    for write in started:
        write.result()


def _raw(layers: Layers, table: str, deliveries: set[str] | None = None) -> DataFrame:
    """The rows of a raw table, or those that some deliveries brought."""
    paths = [path for part, path in layers.parts("raw", table).items() if deliveries is None or part in deliveries]
    if not paths:
        return layers.spark.createDataFrame([], raw_schema(table))
    return layers.spark.read.schema(raw_schema(table)).parquet(*paths)


def _by_order(layers: Layers, stack: ExitStack) -> SimpleNamespace:
    """The raw tables that name an order, in buckets by order."""
    return SimpleNamespace(**{table: stack.enter_context(layers.in_buckets("raw", table, raw_schema(table), "order_id"))
                              for table in BY_ORDER})


def _merge(layers: Layers, table: str, raw: DataFrame, keys: list[Column], stage: Callable[[DataFrame], DataFrame],
           arrived: set[str]) -> None:
    """Merge the raw parts that have arrived into a staging table with one row per key.

    A key's row is kept in the part of the delivery that first brought the key. So new keys make new parts, and
    an earlier part is written again only if a row has arrived that differs from those known of its key.
    """
    first = F.min("_part").over(Window.partitionBy(*keys))
    homed = raw.withColumn("_home", first)
    is_new = F.col("_part").isin(sorted(arrived))
    versions = homed.where(~F.col("_home").isin(sorted(arrived))).groupBy(*keys, "_home").agg(
        F.bool_or(is_new).alias("_again"), F.min(F.struct(*raw.drop("_part").columns)).alias("_least"),
        F.max(F.struct(*raw.drop("_part").columns)).alias("_greatest"))
    corrected = versions.where(F.col("_again") & ~F.col("_least").eqNullSafe(F.col("_greatest"))).select("_home").distinct()
    for part in sorted(arrived | {row[0] for row in corrected.collect()}):
        layers.put_part("staging", table, part, stage(homed.where(F.col("_home") == part)))


def refresh_staging(layers: Layers, arrived: Parts) -> None:
    """Bring all staging tables up to date with the raw parts that have arrived."""
    def new(table: str) -> set[str]:
        found = layers.parts("raw", table)
        return {found[delivery].split("/")[-1] for name, delivery in arrived if name == table}

    products = _raw(layers, "products")
    points = [delivery for name, delivery in arrived if name == "geolocation"]
    with ExitStack() as stack:
        t = _by_order(layers, stack)
        _at_once({
            "order_items": lambda: layers.write("staging", "order_items", staging.staging_order_items(t.order_items.drop("_part"), products)),
            "orders": lambda: _merge(layers, "orders", t.orders, [F.col("order_id")], staging.staging_orders, new("orders")),
            "order_payments": lambda: _merge(layers, "order_payments", t.order_payments, [F.col("order_id"), integer("payment_sequential")],
                                             staging.staging_order_payments, new("order_payments")),
            "order_reviews": lambda: _merge(layers, "order_reviews", t.order_reviews, [F.col("order_id"), F.col("review_id")],
                                            staging.staging_order_reviews, new("order_reviews")),
            "products": lambda: layers.write("staging", "products", staging.staging_products(products, _raw(layers, "category_translation"))),
            **{f"geolocation {part}": lambda part=part: layers.add_part(
                "staging", "geolocation", part, staging.staging_geolocation(_raw(layers, "geolocation", {part}))) for part in points},
        })


def refresh_marts(layers: Layers) -> None:
    """Compute all marts tables from the raw layer as it stands."""
    products, sellers, translation = (_raw(layers, table) for table in ("products", "sellers", "category_translation"))
    with ExitStack() as stack:
        t = _by_order(layers, stack)
        layers.write_many("marts", {
            "category_pricing": marts.category_pricing(t.order_items, products, translation),
            "seller_performance": marts.seller_performance(sellers, t.order_items),
            "monthly_kpi": marts.monthly_kpis(t.orders, t.order_items, t.order_reviews),
        })


def refresh(layers: Layers, delivery: str, extracts: dict[str, str]) -> DataFrame:
    """Load a delivery and bring every table up to date; a delivery loaded before changes nothing.

    Returns one row (layer, table_name, rows) for each table of the three layers.
    """
    load_delivery(layers, delivery, extracts)
    ledger = layers.read_if_any(*LEDGER)
    merged: Parts = {tuple(row) for row in ledger.collect()} if ledger is not None else set()
    loaded: Parts = {(table, part) for table in RAW_COLUMNS for part in layers.parts("raw", table)}
    if loaded - merged:
        refresh_staging(layers, loaded - merged)
        refresh_marts(layers)
        layers.write(*LEDGER, layers.spark.createDataFrame(sorted(loaded), "table_name string, delivery string").coalesce(1))
    return table_rows(layers)


def table_rows(layers: Layers) -> DataFrame:
    """Rows of each table of the three layers, read from storage."""
    nothing = layers.spark.createDataFrame([], "nothing int")
    found = [("raw", {table: _raw(layers, table) for table in RAW_COLUMNS})] + [
        (layer, {table: layers.read_if_any(layer, table) or nothing for table in tables})
        for layer, tables in (("staging", STAGING_TABLES), ("marts", MARTS_TABLES))]
    counts = [count_rows(tables).select(F.lit(layer).alias("layer"), "table_name", "rows") for layer, tables in found]
    return reduce(DataFrame.unionByName, counts)
