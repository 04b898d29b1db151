"""Hand-worked cases for the dialect's string, date, NULL and percent semantics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from spendlens.functions import dates as D
from spendlens.functions import numbers as N
from spendlens.functions import text as X
from spendlens.operators.relational import not_in


def one(spark, *cols):
    return spark.range(1).select(*cols).first()


def test_null_middle_name(spark):
    # Made-up name parts for the test.
    df = spark.createDataFrame([("An", None, "Le")], "f string, m string, l string")
    row = df.select(X.plus("f", "m", "l").alias("plus"), X.concat_text("f", "m", "l").alias("cat"),
                    X.concat_skip(" ", "f", "m", "l").alias("ws")).first()
    assert row["plus"] is None
    assert row["cat"] == "AnLe"
    assert row["ws"] == "An Le"


def test_character_classes(spark):
    df = spark.createDataFrame([("BK-M18B-42",), ("bk-m18b-42",), ("BK-M18T-42",), ("bk-m18t-42",), ("BK-M18B-4",)], "n string")
    got = [r[0] for r in df.select(X.like("n", "BK-%[^T]-[0-9][0-9]")).collect()]
    assert got == [True, True, False, False, False]


def test_like_to_regex_escapes_literals():
    assert X.like_to_regex("a.b%") == "(?is)^a\\.b.*$"
    assert X.like_to_regex("[3-4]_") == "(?is)^[3-4].$"


def test_not_in_null_rules(spark):
    left = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    cases = [([(1,)], [2]), ([(1,), (None,)], []), ([], [1, 2, None])]
    for right_rows, expected in cases:
        right = spark.createDataFrame(right_rows, "k int")
        got = sorted((r[0] for r in not_in(left, "k", right, "k").collect()), key=lambda v: (v is None, v))
        assert got == expected, (right_rows, got)


def test_boundaries_cross_one_unit(spark):
    a, b = D.ts("2019-12-31 23:59:00"), D.ts("2020-01-01 00:01:00")
    row = one(spark, D.days_between(a, b).alias("d"), D.months_between(a, b).alias("m"),
              D.years_between(a, b).alias("y"))
    assert (row["d"], row["m"], row["y"]) == (1, 1, 1)
    jan31, feb1 = D.ts("2019-01-31"), D.ts("2019-02-01")
    assert one(spark, D.months_between(jan31, feb1))[0] == 1


def test_sunday_weeks(spark):
    days = ["2019-01-05", "2019-01-06", "2019-12-31", "2000-12-31", "2020-01-01"]
    got = [one(spark, D.week_of_year(D.ts(d)))[0] for d in days]
    assert got == [1, 2, 53, 54, 1]


def test_week_formula_matches_day_count(spark):
    # Counting Sundays passed since 1 January, day by day, over ten years.
    start = dt.date(2015, 1, 1)
    df = spark.range(0, 3653).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    got = {r["d"]: r["w"] for r in df.select("d", D.week_of_year(F.col("d").cast("timestamp_ntz")).alias("w")).collect()}
    week, year = 1, None
    for i in range(3653):
        day = start + dt.timedelta(days=i)
        if day.year != year:
            year, week = day.year, 1
        elif day.weekday() == 6:
            week += 1
        assert got[day] == week, day


def test_percent_text(spark):
    cases = [(1, 800, "0.13%"), (1, 1, "100.00%"), (1, 0, None), (2704, 14664, "18.44%"), (0, 5, "0.00%"),
             (1, 8, "12.50%"), (1, 3, "33.33%"), (2, 3, "66.67%")]
    for n, d, expected in cases:
        assert one(spark, N.percent_text(F.lit(n), F.lit(d)))[0] == expected, (n, d)


def test_text_parts(spark):
    # Made-up company names for the test.
    df = spark.createDataFrame([("bike works  ",), ("Bike Store",), ("Ábc",), (None,)], "s string")
    rows = df.select(X.text_length("s"), X.left("s", 6), X.right("s", 6), X.char_index("b", "s"),
                     X.substring("s", 3, 4), X.replace_ci("s", "Bike", "Car")).collect()
    assert tuple(rows[0]) == (10, "bike w", "orks  ", 1, "ke w", "Car works  ")
    assert tuple(rows[1]) == (10, "Bike S", " Store", 1, "ke S", "Car Store")
    assert tuple(rows[2]) == (3, "Ábc", "Ábc", 2, "c", "Ábc")
    assert all(v is None for v in rows[3])


def test_text_after_backslash(spark):
    # Made-up logins for the test.
    df = spark.createDataFrame([("shopco\\linh0",), ("SHOPCO\\mai1",), ("nologin",), (None,), ("a\\b\\c",)], "s string")
    got = [r[0] for r in df.select(X.text_after("s", "\\")).collect()]
    assert got == ["linh0", "mai1", "nologin", None, "b\\c"]


def test_default_date_text(spark):
    got = [one(spark, D.default_text(D.ts(t)))[0] for t in ["2005-08-01 00:00:00", "2006-12-25 15:04:00"]]
    assert got == ["Aug  1 2005 12:00AM", "Dec 25 2006  3:04PM"]


def test_convert_styles(spark):
    t = D.ts("2006-01-31 10:00:00")
    row = one(spark, D.format_style(t, 102), D.format_style(t, 103), D.format_style(t, 34))
    assert tuple(row) == ("2006.01.31", "31/01/2006", "31-01-2006")


def test_minute_pattern_counts_minutes(spark):
    df = spark.createDataFrame([("2020-01-01 10:05:00",), ("2020-01-01 10:06:00",)], "t string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"))
    row = df.agg(F.count_distinct(D.format_pattern("t", "yy.mm.dd")), F.count_distinct(F.to_date("t"))).first()
    assert tuple(row) == (2, 1)


def test_truncating_mean_and_growth(spark):
    row = one(spark, N.truncating_mean(F.lit(7), F.lit(2)), N.truncating_mean(F.lit(3), F.lit(0)),
              N.growth_percent(F.lit(150), F.lit(100)), N.growth_percent(F.lit(1), F.lit(0)))
    assert tuple(row) == (3, None, 50.0, None)


def test_percent_text_of_huge_counts(spark):
    cases = [(917506589393, 930060279149, "98.65%"), (10**12, 10**12, "100.00%"), (333333333333333, 10**15, "33.33%")]
    for n, d, expected in cases:
        assert one(spark, N.percent_text(F.lit(n), F.lit(d)))[0] == expected


def test_position_counts_characters_of_the_original(spark):
    assert one(spark, X.char_index("b", F.lit("İb")), X.char_index("b", F.lit("xB")), X.char_index("b", F.lit("x"))) == (2, 2, 0)
