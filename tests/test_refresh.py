"""The warehouse brought up to date from deliveries: late parents, repeats, corrections and failed runs."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vitrine import jobs, refresh
from vitrine.sources.layers import Layers
from vitrine.sources.raw import RAW_COLUMNS, read_raw

from .conftest import rows

PARTS = 3


def cut_extracts(spark, source, folder):
    """Each table cut into extracts at random, so that many rows arrive before those they refer to."""
    def field(value):
        return "" if value is None else '"' + value.replace('"', '""') + '"'

    deliveries = [{} for _ in range(PARTS)]
    for table, columns in RAW_COLUMNS.items():
        part = F.lit(0) if table == "category_translation" else F.pmod(F.xxhash64(*columns, F.monotonically_increasing_id()), F.lit(PARTS))
        lines = [[",".join(columns)] for _ in range(PARTS)]
        for *values, k in rows(read_raw(spark, source, table).select(*columns, part)):
            lines[k].append(",".join(map(field, values)))
        for k in range(1 if table == "category_translation" else PARTS):
            path = f"{folder}/{table}-{k}.csv"
            with open(path, "w", encoding="utf-8", newline="") as f:
                f.write("\n".join(lines[k]) + "\n")
            deliveries[k][table] = path
    return deliveries


def contents(layers):
    return {(layer, table): Counter(rows(layers.read(layer, table)))
            for layer, tables in (("raw", RAW_COLUMNS), ("staging", refresh.STAGING_TABLES), ("marts", refresh.MARTS_TABLES))
            for table in tables}


def test_deliveries_equal_a_full_build(spark, data_dir, scratch, monkeypatch):
    source = os.path.join(data_dir, "odd")
    deliveries = cut_extracts(spark, source, scratch)
    layers = Layers(spark, f"{scratch}/warehouse", listed=False)
    jobs.warehouse_refresh(spark, "first", deliveries[0], layers.root)
    before = contents(layers)

    # A run that dies after some staging tables were written leaves every table readable.
    def fail(layers):
        raise RuntimeError("stopped")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(refresh, "refresh_marts", fail)
        jobs.warehouse_refresh(spark, "second", deliveries[1], layers.root)
    after = contents(layers)
    assert after["marts", "monthly_kpi"] == before["marts", "monthly_kpi"]

    # The next delivery completes it.
    report = rows(jobs.warehouse_refresh(spark, "third", deliveries[2], layers.root))
    final = contents(layers)
    assert {(layer, table): n for layer, table, n in report} == {key: sum(c.values()) for key, c in final.items()}
    for table in RAW_COLUMNS:
        assert final["raw", table] == Counter(rows(read_raw(spark, source, table))), table
    full = Layers(spark, f"{scratch}/full")
    jobs.staging_layer_build(spark, source, warehouse=full.root)
    jobs.marts_layer_build(spark, source, warehouse=full.root)
    for layer, table in final:
        if layer != "raw":
            assert final[layer, table] == Counter(rows(full.read(layer, table))), (layer, table)

    # A repeated delivery writes nothing.
    versions = {key: layers._versions(*key) for key in final}
    assert Counter(rows(jobs.warehouse_refresh(spark, "second", deliveries[1], layers.root))) == Counter(report)
    assert versions == {key: layers._versions(*key) for key in final}


def test_malformed_extract_changes_no_table_and_can_be_sent_again(spark, scratch):
    header = ",".join(RAW_COLUMNS["sellers"])
    paths = {name: f"{scratch}/{name}.csv" for name in ("first", "broken", "mended")}
    # Made-up extracts; the second one has a row with a field missing.
    for name, body in [("first", '"a","1","x","SP"\n'), ("broken", '"b","1","y","SP"\n"c","1"\n'), ("mended", '"b","1","y","SP"\n')]:
        with open(paths[name], "w", encoding="utf-8") as f:
            f.write(header + "\n" + body)
    layers = Layers(spark, f"{scratch}/warehouse", listed=False)
    refresh.refresh(layers, "d1", {"sellers": paths["first"]})
    with pytest.raises(Exception):
        refresh.refresh(layers, "d2", {"sellers": paths["broken"]})
    assert [r[0] for r in rows(layers.read("raw", "sellers"))] == ["a"]
    counts = {(a, b): n for a, b, n in rows(refresh.refresh(layers, "d2", {"sellers": paths["mended"]}))}
    assert counts["raw", "sellers"] == 2 == counts["marts", "seller_performance"] and counts["staging", "geolocation"] == 0


def test_earlier_staged_rows_are_written_again_only_for_corrections(spark, scratch):
    layers = Layers(spark, f"{scratch}/warehouse", listed=False)
    columns = RAW_COLUMNS["orders"]

    def deliver(name, *orders):
        # Made-up orders: an id and the day of delivery.
        lines = [f'"{key}","c","delivered","2018-01-01 00:00:00",,,"2018-01-{day} 00:00:00","2018-02-01 00:00:00"' for key, day in orders]
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write("\n".join([",".join(columns), *lines]) + "\n")
        refresh.refresh(layers, name, {"orders": f"{scratch}/{name}.csv"})
        return list(layers.parts("staging", "orders").values())

    first = deliver("d1", ("a", "05"), ("b", "06"))
    second = deliver("d2", ("c", "07"), ("b", "06"))
    assert len(first) == 1 and len(second) == 2 and second[0] == first[0]
    third = deliver("d3", ("c", "09"))
    assert third[0] == first[0] and third[1] != second[1]
    staged = rows(layers.read("staging", "orders").select("order_id", F.dayofmonth("order_delivered_customer_date")))
    assert sorted(staged) == [("a", 5), ("b", 6), ("c", 9)]


def test_a_part_counts_once(spark, scratch):
    layers = Layers(spark, scratch, listed=False)
    one, two = spark.range(3), spark.range(10, 12)
    layers.add_part("raw", "t", "a", one)
    layers.add_part("raw", "t", "a", two)
    layers.add_part("raw", "t", "b", two)
    assert sorted(r[0] for r in rows(layers.read("raw", "t"))) == [0, 1, 2, 10, 11]
    with pytest.raises(ValueError):
        layers.add_part("raw", "t", "../x", one)


def test_catalog_switches_to_the_new_version(spark, scratch):
    layers = Layers(spark, scratch)
    for columns in ("k long", "k long", "k long, v string"):
        values = [(1, "a")[:columns.count(",") + 1], (2, "b")[:columns.count(",") + 1]]
        layers.write("marts", "switched", spark.createDataFrame(values, columns))
        assert sorted(rows(spark.table("marts.switched"))) == values
    layers.write("marts", "switched", spark.createDataFrame([(3, "c")], "k long, v string"))
    assert rows(spark.table("marts.switched")) == [(3, "c")]
