"""CSV extract loading, exactly-once folder loads and the layered table store."""

import json
import os
from collections import Counter

import pytest

from vitrine.sources import csv_extracts
from vitrine.sources.csv_extracts import bulk_load, incremental_load, loaded_files_report, read_extract
from vitrine.sources.layers import Layers

from .conftest import rows

HEADER = "product_category_name,product_category_name_english"


def write(path, text, bom=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)
    return path


def test_extract_fields_round_trip(spark, scratch):
    # Made-up extract: a quoted comma and quotes, a quoted CRLF, blanks, Unicode and NULLs, no final newline.
    text = (HEADER + "\n" + '"01","say ""hi"", ok"\n' + '"two\r\nlines",""\n' + '" pad ",\n' + 'x,"ção 😀"')
    path = write(f"{scratch}/cat.csv", text)
    got = rows(read_extract(spark, path, "category_translation"))
    assert got == [("01", 'say "hi", ok'), ("two\r\nlines", ""), (" pad ", None), ("x", "ção 😀")]


def test_windows_extract_with_bom_and_crlf(spark, scratch):
    # Made-up extract in the shape of a spreadsheet export: byte-order mark, CRLF line ends, no final newline.
    text = HEADER + "\r\n" + "beleza_saude,health_beauty\r\n" + '"casa","home, ""garden"""'
    got = rows(read_extract(spark, write(f"{scratch}/w.csv", text, bom=True), "category_translation"))
    assert got == [("beleza_saude", "health_beauty"), ("casa", 'home, "garden"')]


def test_short_row_fails_the_load(spark, scratch):
    path = write(f"{scratch}/short.csv", HEADER + "\n" + '"a","b"\n' + '"c"\n')
    with pytest.raises(Exception):
        read_extract(spark, path, "category_translation").write.mode("overwrite").parquet(f"{scratch}/out")


def test_bulk_load_replaces_on_reload(spark, scratch):
    path = write(f"{scratch}/extracts/cat.csv", HEADER + "\n" + '"a","A"\n"a","A"\n"b",\n')
    layers = Layers(spark, f"{scratch}/wh")
    first = rows(bulk_load(spark, {"category_translation": path}, layers))
    again = rows(bulk_load(spark, {"category_translation": path}, layers))
    assert first == again == [("category_translation", 3)]
    assert sorted(rows(layers.read("raw", "category_translation"))) == [("a", "A"), ("a", "A"), ("b", None)]


def test_incremental_load_takes_each_file_once(spark, scratch):
    folder, target, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    def add(i, n):
        body = "".join(f'"k{i}_{j}","v{j}"\n' for j in range(n))
        write(f"{scratch}/tmp/f{i}.csv", HEADER + "\n" + body)
        os.makedirs(folder, exist_ok=True)
        os.rename(f"{scratch}/tmp/f{i}.csv", f"{folder}/f{i:02d}.csv")
    for i in range(5):
        add(i, i + 1)
    incremental_load(spark, folder, "category_translation", target, ckpt, max_files_per_trigger=2, max_batches=1)
    for i in range(5, 9):
        add(i, 2)
    incremental_load(spark, folder, "category_translation", target, ckpt, max_files_per_trigger=3)
    incremental_load(spark, folder, "category_translation", target, ckpt)
    report = rows(loaded_files_report(spark, {"category_translation": target}))
    assert report == [("category_translation", 9, sum(range(1, 6)) + 8)]
    keys = [r[0] for r in spark.read.parquet(target).select("product_category_name").collect()]
    assert len(keys) == len(set(keys))


def test_late_extract_files_are_loaded(spark, scratch):
    folder, target, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    write(f"{folder}/new.csv", HEADER + '\n"new","n"\n')
    incremental_load(spark, folder, "category_translation", target, ckpt)
    late = write(f"{folder}/late.csv", HEADER + '\n"late","l"\n')
    os.utime(late, (os.path.getmtime(late) - 10 * 86400,) * 2)
    incremental_load(spark, folder, "category_translation", target, ckpt)
    assert {r[0] for r in spark.read.parquet(target).select("product_category_name").collect()} == {"new", "late"}


def test_failed_reload_keeps_the_old_table(spark, scratch):
    layers = Layers(spark, f"{scratch}/wh")
    bulk_load(spark, {"category_translation": write(f"{scratch}/good.csv", HEADER + '\n"a","A"\n')}, layers)
    with pytest.raises(Exception):
        bulk_load(spark, {"category_translation": write(f"{scratch}/bad.csv", HEADER + '\n"b","B"\n"c"\n')}, layers)
    assert rows(layers.read("raw", "category_translation")) == [("a", "A")]
    assert rows(spark.table("raw.category_translation")) == [("a", "A")]


def test_layers_upsert_replaces_by_key(spark, scratch):
    layers = Layers(spark, f"{scratch}/wh")
    v1 = spark.createDataFrame([("a", 1), ("b", 1)], "k string, v long")
    v2 = spark.createDataFrame([("b", 2), ("c", 2)], "k string, v long")
    layers.upsert("staging", "t", v1, "k")
    layers.upsert("staging", "t", v2, "k")
    once = sorted(rows(layers.read("staging", "t")))
    layers.upsert("staging", "t", v2, "k")
    assert once == sorted(rows(layers.read("staging", "t"))) == [("a", 1), ("b", 2), ("c", 2)]
    assert "t" in [r["tableName"] for r in layers.tables("staging").collect()]


def test_profiling_run_stores_each_report(spark, data_dir, scratch):
    from vitrine import jobs

    results = rows(jobs.profiling_script_run(spark, os.path.join(data_dir, "sf0.001"), warehouse=scratch))
    listing = Counter(name for name, _ in results)
    assert len(listing) == 22 and listing["table_row_counts"] == 9
    items = spark.read.parquet(os.path.join(data_dir, "sf0.001", "raw_order_items.parquet"))
    prices = [json.loads(result) for name, result in results if name == "price_range_profile"]
    assert len(prices) == 1 and items.count() in prices[0].values()
    assert Layers(spark, scratch).read("profiling", "referential_integrity").count() == 6


def test_staging_orders_job_merges_by_order_id(spark, scratch):
    from vitrine import jobs
    from vitrine.sources.raw import raw_schema

    def extract(folder, records):
        cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
                "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
        data = [tuple(r.get(c) for c in cols) for r in records]
        spark.createDataFrame(data, raw_schema("orders")).write.mode("overwrite").parquet(f"{folder}/raw_orders.parquet")
        return folder

    def order(oid, delivered):
        return {"order_id": oid, "customer_id": "c", "order_status": "delivered",
                "order_purchase_timestamp": "2018-01-01 00:00:00", "order_delivered_customer_date": delivered,
                "order_estimated_delivery_date": "2018-02-01 00:00:00"}

    wh = f"{scratch}/wh"
    first = extract(f"{scratch}/e1", [order("a", "2018-01-05 00:00:00"), order("b", None)])
    once = sorted(rows(jobs.staging_orders(spark, first, warehouse=wh).select("order_id", "order_delivered_customer_date")))
    again = sorted(rows(jobs.staging_orders(spark, first, warehouse=wh).select("order_id", "order_delivered_customer_date")))
    assert once == again and len(once) == 2
    newer = extract(f"{scratch}/e2", [order("b", "2018-01-09 00:00:00")])
    merged = dict(rows(jobs.staging_orders(spark, newer, warehouse=wh).select("order_id", "order_delivered_customer_date")))
    assert len(merged) == 2 and str(merged["b"]) == "2018-01-09 00:00:00" and str(merged["a"]) == "2018-01-05 00:00:00"


def test_files_without_rows_count_as_loaded(spark, scratch):
    folder, target, ckpt = f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/ckpt"
    write(f"{folder}/a.csv", HEADER + '\n"a","A"\n')
    write(f"{folder}/header.csv", HEADER + "\n")
    incremental_load(spark, folder, "category_translation", target, ckpt)
    report = loaded_files_report(spark, {"category_translation": target}, {"category_translation": ckpt})
    assert rows(report) == [("category_translation", 2, 1)]


def test_large_single_line_extracts_are_split(spark, scratch):
    path = write(f"{scratch}/cat.csv", HEADER + "\n" + "".join(f'"k{i}","v, {i}"\n' for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        one_line = frozenset({"category_translation"})
        assert read_extract(spark, path, "category_translation", one_line).rdd.getNumPartitions() > 1
        layers = Layers(spark, f"{scratch}/wh", listed=False)
        assert rows(bulk_load(spark, {"category_translation": path}, layers, one_line)) == [("category_translation", 20_000)]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_extracts_with_line_breaks_are_split(spark, scratch, monkeypatch, end):
    # Made-up extract: commas, quotes and line breaks in quoted fields, stray quotes, NULLs, and one field longer than a split.
    texts = ['"a, ""b"""', f'"two{end}lines"', '"\n\n"', f'"{end},""x"",{end}"', "", '""', 'a 5" pipe', '"c\rd"', '"x"y"', '"é"']
    body = "".join(f'"{i}",{texts[i * i % 11 % 10]}{end}' for i in range(20_000))
    path = write(f"{scratch}/cat.csv", HEADER + end + body + '"long","' + f"line{end}" * 40_000 + f'"{end}{end}"last","z"')
    whole = read_extract(spark, path, "category_translation")
    assert whole.rdd.getNumPartitions() == 1
    monkeypatch.setattr(csv_extracts, "WHOLE_FILE_BYTES", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        split = read_extract(spark, path, "category_translation")
        assert split.rdd.getNumPartitions() > 3
        assert Counter(rows(split)) == Counter(rows(whole)) and split.count() == 20_002
        short = write(f"{scratch}/short.csv", HEADER + end + body + f'"c"{end}')
        with pytest.raises(Exception):
            read_extract(spark, short, "category_translation").write.parquet(f"{scratch}/out")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
