"""Generic operators on small hand-built inputs, checked against hand results or brute force."""

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators.dedup import latest_per_key
from vitrine.operators.profiling import column_profile, key_duplicates, null_counts, orphan_rows
from vitrine.operators.ranking import global_row_number
from vitrine.operators.sampling import seeded_sample
from vitrine.operators.shares import share_of_total
from vitrine.operators.stats import histogram, linear_fit, pearson, trim_at_quantile

from .conftest import rows


def test_null_counts_on_empty_table_are_zero(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert sorted(rows(null_counts(df, ["a", "b"], filled=True))) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_null_counts_blank_is_a_value(spark):
    df = spark.createDataFrame([("", None), (" ", "x"), (None, None)], "a string, b string")
    assert sorted(rows(null_counts(df, ["a", "b"]))) == [("a", 3, 1), ("b", 3, 2)]


def test_column_profile_of_empty_table_has_every_column(spark):
    df = spark.createDataFrame([], "a string, b string")
    assert sorted(rows(column_profile(df, "t"))) == [("t", "a", 0, 0, 0, None, None), ("t", "b", 0, 0, 0, None, None)]


def test_key_duplicates_counts_surplus_and_null_rows(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    assert rows(key_duplicates(df, "k")) == [(4, 2, 2)]


def test_orphans_count_rows_and_null_keys(spark):
    child = spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "k string")
    parent = spark.createDataFrame([("a",), ("a",)], "k string")
    assert rows(orphan_rows(child, parent, "k")) == [(3,)]


def test_column_profile_matches_brute_force(spark):
    data = [("SP", "x"), ("sp", None), ("SP", "ção"), (None, ""), ("SP ", "x")]
    df = spark.createDataFrame(data, "s string, c string")
    got = {r[0]: tuple(r[1:]) for r in rows(column_profile(df))}
    for i, name in enumerate(["s", "c"]):
        vals = [d[i] for d in data]
        present = [v for v in vals if v is not None]
        assert got[name] == (len(vals), len(vals) - len(present), len(set(present)),
                             min(len(v) for v in present), max(len(v) for v in present))


def test_trim_at_p95(spark):
    df = spark.createDataFrame([(float(i),) for i in range(1, 21)] + [(None,)], "v double")
    kept = trim_at_quantile(df, "v", 0.95)
    assert kept.count() == 19 and kept.agg(F.max("v")).first()[0] == 19.0


def test_histogram_bins_and_constant_range(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    assert [r["total"] for r in histogram(spark, df, "v", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    h = histogram(spark, const, "v", 4).orderBy("bin").collect()
    assert h[0]["lower"] == 2.5 and h[-1]["upper"] == 3.5 and sum(r["total"] for r in h) == 2


def test_histogram_matches_numpy(spark):
    vals = list(np.random.default_rng(3).gamma(2.0, 50.0, 997).round(2))
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r["total"] for r in histogram(spark, df, "v", 50).orderBy("bin").collect()]
    assert got == list(np.histogram(vals, bins=50)[0])


def test_pearson_and_linear_fit(spark):
    df = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    slope, intercept = linear_fit("x", "y")
    r = df.agg(pearson("x", "y"), slope, intercept).first()
    assert round(r[0], 9) == 1.0 and round(r[1], 9) == 2.0 and round(r[2], 9) == 1.0
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "x double, y double")
    assert const.agg(pearson("x", "y")).first()[0] is None
    one = spark.createDataFrame([(1.0, 3.0)], "x double, y double")
    assert one.agg(pearson("x", "y")).first()[0] is None


def test_share_of_total_sums_to_100(spark):
    df = spark.createDataFrame([("a", 1), ("b", 1), ("c", 1)], "k string, n long")
    got = sorted(rows(share_of_total(df, "n")))
    assert [g[2] for g in got] == [33.33, 33.33, 33.33]


def test_global_row_number_matches_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id")).repartition(13)
    ours = global_row_number(df, [F.col("v").desc(), F.col("id")], "rn").select("id", "rn")
    ref = df.select("id", F.row_number().over(Window.orderBy(F.col("v").desc(), F.col("id"))).alias("rn"))
    assert sorted(rows(ours)) == sorted(rows(ref))


def test_seeded_sample_size_and_repeatability(spark):
    base = spark.createDataFrame([(float(i % 37), i % 5) for i in range(2000)] + [(1.0, 1)] * 3, "p double, s long")
    a = sorted(rows(seeded_sample(base, 100, 42)))
    b = sorted(rows(seeded_sample(base.repartition(7).orderBy(F.rand(3)), 100, 42)))
    assert a == b and len(a) == 100
    small = spark.createDataFrame([(1.0, 1), (1.0, 1), (2.0, 2)], "p double, s long")
    assert sorted(rows(seeded_sample(small, 5000, 42))) == [(1.0, 1), (1.0, 1), (2.0, 2)]
    assert sorted(rows(seeded_sample(base, 100, 7))) != a


def test_latest_per_key_prefers_latest_non_null(spark):
    df = spark.createDataFrame([("o1", None, "x"), ("o1", "2018-01-02", "y"), ("o1", "2018-01-01", "z"),
                                ("o2", None, "w"), ("o2", None, "w")], "k string, d string, v string")
    got = sorted(rows(latest_per_key(df, ["k"], [F.col("d")])))
    assert got == [("o1", "2018-01-02", "y"), ("o2", None, "w")]


def test_sample_takes_rows_not_values(spark):
    df = spark.range(20000).select("id", (F.col("id") % 500).alias("v"))
    got = seeded_sample(df, 1000, 42, ["id"])
    assert got.columns == ["v"] and got.count() == 1000
    # A random sample of 1,000 rows meets about 432 of the 500 values; one of values would meet 25.
    assert got.distinct().count() > 380


def test_row_numbers_have_no_gaps_over_wide_rows(spark):
    df = spark.range(200000).select("id", F.repeat(F.lit("x"), 50).alias("wide"), F.xxhash64("id").alias("h"))
    got = global_row_number(df, [F.desc("h"), F.col("id")], "n").agg(
        F.min("n"), F.max("n"), F.count_distinct("n")).first()
    assert tuple(got) == (1, 200000, 200000)
