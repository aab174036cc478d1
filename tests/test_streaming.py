"""Streaming jobs: exactly-once file ingest and the incrementally maintained monthly revenue table."""

import os

from vitrine.plans.business import monthly_seasonality
from vitrine.sources.csv_extracts import read_extract
from vitrine.sources.raw import RAW_COLUMNS
from vitrine.streaming.file_ingest import ingested_table, run_until, start_file_ingest
from vitrine.streaming.monthly_revenue import monthly_revenue_table, refresh_monthly_revenue

from .conftest import rows


def csv_file(path, table, records):
    cols = RAW_COLUMNS[table]
    def field(v):
        return "" if v is None else '"' + str(v).replace('"', '""') + '"'
    lines = [",".join(cols)] + [",".join(field(r.get(c)) for c in cols) for r in records]
    tmp = path + ".tmp"
    with open(tmp, "w", encoding="utf-8", newline="") as f:
        f.write("\n".join(lines) + "\n")
    os.rename(tmp, path)


def order(oid, status, ts):
    return {"order_id": oid, "customer_id": "c", "order_status": status, "order_purchase_timestamp": ts,
            "order_estimated_delivery_date": "2018-12-01 00:00:00"}


def item(oid, n, price):
    return {"order_id": oid, "order_item_id": n, "product_id": "p", "seller_id": "s",
            "shipping_limit_date": "2018-01-01 00:00:00", "price": price, "freight_value": "1.00"}


# Arrival waves: items ahead of their orders, a late order, a repeated order row, an order without items.
WAVES = [
    ([], [item("a", 1, "10.00"), item("a", 2, "5.50"), item("b", 1, "7.25")]),
    ([order("a", "delivered", "2018-01-10 10:00:00"), order("c", "delivered", "2018-02-01 00:00:00")],
     [item("c", 1, "1.10")]),
    ([order("b", "delivered", "2018-01-31 23:59:59"), order("a", "delivered", "2018-01-10 10:00:00"),
      order("d", "shipped", "2018-02-03 00:00:00")], [item("d", 1, "3.00"), item("c", 2, "2.20")]),
    ([order("e", "delivered", "2018-03-05 00:00:00"), order("f", "delivered", None)], [item("f", 1, "9.99")]),
]


def test_monthly_revenue_stream_equals_batch_report(spark, scratch):
    o_dir, i_dir = f"{scratch}/orders", f"{scratch}/items"
    os.makedirs(o_dir), os.makedirs(i_dir)
    state = f"{scratch}/state"
    for n, (orders, items) in enumerate(WAVES):
        if orders:
            csv_file(f"{o_dir}/orders-{n}.csv", "orders", orders)
        if items:
            csv_file(f"{i_dir}/items-{n}.csv", "order_items", items)
        refresh_monthly_revenue(spark, o_dir, i_dir, state, max_files_per_trigger=1, max_batches=1 if n == 2 else None)
    streamed = rows(monthly_revenue_table(spark, refresh_monthly_revenue(spark, o_dir, i_dir, state)))
    batch = rows(monthly_seasonality(read_extract(spark, o_dir, "orders"), read_extract(spark, i_dir, "order_items")))
    assert streamed == batch
    assert streamed[0][1:3] == (2, 5)  # January: orders a (listed twice) and b; a's two items pair twice


def test_file_ingest_is_exactly_once_across_restarts(spark, scratch):
    folder, target, ckpt = f"{scratch}/in", f"{scratch}/raw", f"{scratch}/ckpt"
    os.makedirs(folder)
    expected = []
    for n in range(6):
        recs = [item(f"o{n}", k, f"{n}.{k:02d}") for k in range(1, n + 2)]
        recs.append(recs[0])  # a repeated row stays a repeated row
        expected += recs
        csv_file(f"{folder}/part-{n}.csv", "order_items", recs)
        run_until(start_file_ingest(spark, "order_items", folder, target, ckpt, max_files_per_trigger=1),
                  max_batches=1 if n % 2 else None)
    run_until(start_file_ingest(spark, "order_items", folder, target, ckpt))
    got = sorted(rows(ingested_table(spark, "order_items", target)))
    want = sorted(tuple(str(r[c]) for c in RAW_COLUMNS["order_items"]) for r in expected)
    assert got == want
