"""Expression helpers: strict parsing, exact rounding, title case, bands and tiers."""

import pytest
from pyspark.sql import functions as F
from vitrine.functions.parsing import integer, money, number, timestamp
from vitrine.functions.rounding import div_half_up, money_avg, pct, round2
from vitrine.functions.text import title_case


def test_div_half_up_rounds_ties_away_from_zero(spark):
    df = spark.createDataFrame([(1005, 1000), (-1005, 1000), (1, 3), (2, 3), (5, 0), (None, 3)], "a long, b long")
    got = [r[0] for r in df.select(div_half_up("a", "b")).collect()]
    assert got == [1.01, -1.01, 0.33, 0.67, None, None]


def test_money_avg_is_exact_where_doubles_are_not(spark):
    # 1.005 cannot be stored as a double; the exact mean of 1.00 and 1.01 is 1.005 and rounds up.
    df = spark.createDataFrame([("1.00",), ("1.01",)], "p string").select(money("p").alias("p"))
    assert df.agg(money_avg(F.sum("p"), F.count("p"))).first()[0] == 1.01


def test_pct_and_round2(spark):
    df = spark.createDataFrame([(1, 3, 23.714999999999996)], "a long, b long, x double")
    assert tuple(df.select(pct("a", "b"), round2("x")).first()) == (33.33, 23.72)


def test_strict_parsing_keeps_null_and_fails_on_garbage(spark):
    ok = spark.createDataFrame([(" 12.50 ", "2018-01-02 03:04:05", "4"), (None, None, None)], "m string, t string, i string")
    got = ok.select(money("m"), timestamp("t"), integer("i"), number("m")).collect()
    assert str(got[0][0]) == "12.50" and got[0][1].year == 2018 and got[0][2] == 4 and got[0][3] == 12.5
    assert all(v is None for v in got[1])
    for bad, fn in [("x", money), ("2018-13-45 00:00:00", timestamp), ("4.0", integer), ("", number)]:
        df = spark.createDataFrame([(bad,)], "v string")
        with pytest.raises(Exception):
            df.select(fn("v")).collect()


def test_title_case_starts_every_letter_run(spark):
    df = spark.createDataFrame([("mogi-guacu",), ("santa barbara d'oeste",), ("SÃO PAULO",), (None,)], "c string")
    got = [r[0] for r in df.select(title_case("c")).collect()]
    assert got == ["Mogi-Guacu", "Santa Barbara D'Oeste", "São Paulo", None]


@pytest.mark.parametrize("parse, text", [
    (number, "NaN"), (number, "Infinity"), (number, "12d"), (timestamp, "2018"), (timestamp, "2018-10"),
    (timestamp, "2018-10-01 10:00:00+02:00"),
])
def test_text_of_another_form_fails(spark, parse, text):
    # Made-up values that a lenient cast would take.
    with pytest.raises(Exception, match="cannot read"):
        spark.createDataFrame([(text,)], "v string").select(parse("v")).collect()


def test_blanks_around_numbers_pass(spark):
    assert spark.createDataFrame([(" 12.5 ",)], "v string").select(number("v")).first()[0] == 12.5
