"""Setting invalid raw rows aside: each row is checked by all rules, and no row stops the job.

Reports and staging tables refuse values they cannot read. Here such values are
marked instead, so that the valid rows can go on while the others wait with the
names of the rules they break.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.parsing import readable
from vitrine.functions.time import ntz_literal
from vitrine.sources.layers import Layers

_TIME = "timestamp_ntz"

# What each checked table's text columns hold.
COLUMN_KINDS: dict[str, dict[str, str]] = {
    "orders": {"order_purchase_timestamp": _TIME, "order_approved_at": _TIME, "order_delivered_carrier_date": _TIME,
               "order_delivered_customer_date": _TIME, "order_estimated_delivery_date": _TIME},
    "order_items": {"order_item_id": "int", "shipping_limit_date": _TIME, "price": "double", "freight_value": "double"},
    "order_payments": {"payment_sequential": "int", "payment_installments": "int", "payment_value": "double"},
    "order_reviews": {"review_score": "int", "review_creation_date": _TIME, "review_answer_timestamp": _TIME},
}

# Rule, parent table and key of each reference.
PARENTS: dict[str, list[tuple[str, str, str]]] = {
    "orders": [("no_customer", "customers", "customer_id")],
    "order_items": [("no_order", "orders", "order_id"), ("no_product", "products", "product_id"),
                    ("no_seller", "sellers", "seller_id")],
    "order_payments": [("no_order", "orders", "order_id")],
    "order_reviews": [("no_order", "orders", "order_id")],
}

RECORDS = {"orders": ["order_id"], "order_items": ["order_id", "order_item_id"],
           "order_payments": ["order_id", "payment_sequential"], "order_reviews": ["review_id", "order_id"]}


def _value_rules(table: str, now: Column) -> dict[str, Column]:
    """Rules on a table's values; a value that is missing or unreadable breaks none."""
    kinds = COLUMN_KINDS[table]

    def value(column: str) -> Column:
        return readable(column, kinds[column])

    if table == "order_items":
        return {"price_not_positive": value("price") <= 0, "freight_negative": value("freight_value") < 0}
    if table == "orders":
        bought = value("order_purchase_timestamp")
        return {"purchase_in_future": bought > now,
                "delivered_before_purchase": value("order_delivered_customer_date") < bought,
                "approved_before_purchase": value("order_approved_at") < bought}
    return {}


def checked(tables: Mapping[str, DataFrame], table: str, as_of: datetime | None = None) -> DataFrame:
    """The rows of a table with ``broken_rules``, the names of the rules each breaks (none for a valid row).

    ``as_of`` is the time after which a purchase lies in the future (default: now).
    """
    rows, broken = tables[table], []
    for i, (rule, parent, key) in enumerate(PARENTS[table]):
        keys = tables[parent].select(F.col(key).alias(f"_key{i}")).where(F.col(f"_key{i}").isNotNull()).distinct()
        rows = rows.join(keys, rows[key] == keys[f"_key{i}"], "left")
        broken.append((rule, F.col(f"_key{i}").isNull()))
    unreadable = [F.col(c).isNotNull() & readable(c, kind).isNull() for c, kind in COLUMN_KINDS[table].items()]
    broken.append(("unreadable", reduce(Column.__or__, unreadable)))
    broken += _value_rules(table, ntz_literal(as_of) if as_of is not None else F.localtimestamp()).items()
    names = F.array_compact(F.array(*[F.when(condition, F.lit(rule)) for rule, condition in broken]))
    return rows.select(*tables[table].columns, names.alias("broken_rules"))


def quarantine_invalid_rows(tables: Mapping[str, DataFrame], layers: Layers, as_of: datetime | None = None) -> DataFrame:
    """Write the valid and the invalid rows of four tables apart, and count what breaks each rule.

    Valid rows go to ``valid.<table>`` as they were given, the others to ``quarantine.<table>`` with
    ``broken_rules``. Returns a row for each table, record and broken rule, with the number of rows of that record
    that break it.
    """
    rows = {table: checked(tables, table, as_of).checkpoint() for table in COLUMN_KINDS}
    layers.write_many("valid", {t: df.where(F.size("broken_rules") == 0).drop("broken_rules") for t, df in rows.items()})
    written = layers.write_many("quarantine", {t: df.where(F.size("broken_rules") > 0) for t, df in rows.items()})
    counts = [
        df.select(F.lit(table).alias("table_name"),
                  F.array_join(F.array(*RECORDS[table]), "/", "").alias("record"), F.explode("broken_rules").alias("rule"))
        .groupBy("table_name", "record", "rule").agg(F.count(F.lit(1)).alias("row_count"))
        for table, df in written.items()]
    return reduce(DataFrame.unionByName, counts)


def _quarantine_sql() -> str:
    """DuckDB: the counts of broken rules, as of 2019-01-01."""
    def bad(column: str, kind: str) -> str:
        form = (r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\s*$" if kind == _TIME
                else r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$")
        sql_kind = {"int": "INTEGER", "double": "DOUBLE", _TIME: "TIMESTAMP"}[kind]
        return f"({column} IS NOT NULL AND (NOT regexp_matches({column}, '{form}') OR TRY_CAST({column} AS {sql_kind}) IS NULL))"

    time = "TRY_CAST({} AS TIMESTAMP)".format
    values = {
        "order_items": {"price_not_positive": "TRY_CAST(price AS DOUBLE) <= 0", "freight_negative": "TRY_CAST(freight_value AS DOUBLE) < 0"},
        "orders": {"purchase_in_future": f"{time('order_purchase_timestamp')} > TIMESTAMP '2019-01-01 00:00:00'",
                   "delivered_before_purchase": f"{time('order_delivered_customer_date')} < {time('order_purchase_timestamp')}",
                   "approved_before_purchase": f"{time('order_approved_at')} < {time('order_purchase_timestamp')}"}}
    parts = []
    for table, kinds in COLUMN_KINDS.items():
        rules = {rule: f"{key} IS NULL OR {key} NOT IN (SELECT {key} FROM raw_{parent} WHERE {key} IS NOT NULL)"
                 for rule, parent, key in PARENTS[table]}
        rules |= {"unreadable": " OR ".join(bad(c, kind) for c, kind in kinds.items())} | values.get(table, {})
        record = " || '/' || ".join(RECORDS[table])
        parts += [f"SELECT '{table}' AS table_name, {record} AS record, '{rule}' AS rule, count(*) AS row_count "
                  f"FROM raw_{table} WHERE {condition} GROUP BY 2" for rule, condition in rules.items()]
    return "\nUNION ALL ".join(parts)


QUARANTINE_INVALID_ROWS_SQL = _quarantine_sql()
