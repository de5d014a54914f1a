"""Hand-computed cases for account features, calendars and encoders."""

import datetime

import pytest
from pyspark.sql import functions as F

from wayfarer.functions import bins
from wayfarer.operators import accounts as acc
from wayfarer.operators import encode, profile


def _values(df, col, order):
    return [r[col] for r in df.orderBy(order).collect()]


def test_age_cap_group_and_fill(spark):
    ages = [None, 17.0, 18.0, 33.0, 34.0, 42.0, 43.0, 2014.0]
    df = spark.createDataFrame(list(enumerate(ages)), "i int, age double")
    grouped = df.withColumn("g", bins.bin_age(F.col("age")))
    assert _values(grouped, "g", "i") == [0, 1, 2, 2, 3, 3, 4, 4]
    filled = acc.impute_age(acc.cap_age(df))
    assert _values(filled, "age", "i") == [33.0, 17.0, 18.0, 33.0, 34.0, 42.0, 43.0, 80.0]


def test_activity_and_duration_bins(spark):
    counts = [0, 1, 17, 18, 43, 44, 97, 98]
    df = spark.createDataFrame(list(enumerate(counts)), "i int, n long")
    assert _values(df.withColumn("b", bins.bin_activity(F.col("n"))), "b", "i") == [
        0, 1, 1, 2, 2, 3, 3, 4]
    d = spark.createDataFrame([(0, 0.0), (1, 877166.25), (2, 877166.26)], "i int, v double")
    assert _values(d.withColumn("b", bins.bin_duration(F.col("v"), bins.DURATION_EDGE)),
                   "b", "i") == [0, 1, 2]


def test_strict_date_parsing(spark):
    texts = ["2014-03-05", "2014/03/05", " 2014-03-05", "2014-02-30", "05.03.2014", None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, date_account_created string")
    df = df.withColumn("date_first_booking", F.lit(None).cast("string"))
    out = acc.parse_dates(df).orderBy("i").collect()
    assert out[0]["date_account_created"] == datetime.date(2014, 3, 5)
    assert [r["date_account_created"] for r in out[1:]] == [None] * 5
    assert [r["valid"] for r in out] == [True, False, False, False, False, True]


def test_booking_part_fills(spark):
    dates = [None, datetime.date(2010, 5, 3), datetime.date(2012, 1, 8)]
    df = spark.createDataFrame(list(enumerate(dates)), "i int, date_first_booking date")
    out = acc.fill_booking_parts(df).orderBy("i").collect()
    assert [r["year_first_booking"] for r in out] == [2009, 2010, 2012]
    assert [r["weekday_first_booking"] for r in out] == [0, 1, 7]


def test_percentiles_and_histogram(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    got = {r["p"]: r["value"] for r in profile.percentiles(df, ["x"], [50, 51]).collect()}
    assert got[50] == pytest.approx(2.5) and got[51] == pytest.approx(2.53)
    h = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "age double")
    assert [r["count"] for r in profile.histogram(h, "age", 2).orderBy("bin").collect()] == [1, 2]
    const = spark.createDataFrame([(4.0,), (4.0,)], "age double")
    assert [r["count"] for r in profile.histogram(const, "age", 10).collect()] == [2]


def test_correlation_screen(spark):
    df = spark.createDataFrame([(1.0, 2.0, 7.0), (2.0, 1.0, 7.0), (3.0, 4.0, 7.0),
                                (4.0, 3.0, 7.0)], "x double, y double, c double")
    out = {r["feature"]: r for r in profile.correlation_screen(df, "x", ["y", "c"]).collect()}
    assert out["y"]["r"] == pytest.approx(0.6)
    assert out["y"]["p_value"] == pytest.approx(0.4)
    assert out["c"]["r"] is None and out["c"]["p_value"] is None


def test_rare_values_and_one_hot(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "id int, first_browser string")
    model = encode.fit_rare_values(df, {"first_browser": 0.5})
    assert _values(model.transform(df), "first_browser", "id") == ["a", "a", "Other", None]
    train = spark.createDataFrame([(1, "a"), (2, "b")], "id int, gender string")
    vocab = encode.fit_vocabulary(train, ("gender",))
    test = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z"), (4, None)], "id int, gender string")
    out = encode.one_hot_long(test, vocab, ("gender",))
    assert _values(out, "position", "id") == [1, 2, None, None]


def test_min_max_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (9.0, 5.0), (17.0, 5.0)], "x double, c double")
    model = encode.fit_min_max(df, ["x", "c"])
    out = model.transform(df).orderBy("x").collect()
    assert [r["x"] for r in out] == [0.0, 0.5, 1.0]
    assert [r["c"] for r in out] == [0.0, 0.0, 0.0]


def test_class_weights_and_totals(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate("aaab")],
                               "id int, country_destination string")
    w = {r["country"]: r["weight"] for r in encode.class_weights(df).collect()}
    assert w["a"] == pytest.approx(4 / 3) and w["b"] == pytest.approx(4.0)
    totals = encode.class_weight_totals(df, encode.class_weights(df)).collect()
    assert all(r["equals_n"] and r["total_weight"] == pytest.approx(4.0) for r in totals)


def test_holdout_split_is_stable_and_near_fraction(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("id"))
    a = encode.holdout_split(df)
    b = encode.holdout_split(df.repartition(7))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where(F.col("split") == "holdout").count() / 20000
    assert abs(share - 0.2) < 3 * (0.16 / 20000) ** 0.5
    other = encode.holdout_split(df, seed=3).where(F.col("split") == "holdout")
    assert other.join(a.where(F.col("split") == "holdout"), "id", "left_anti").count() > 0


def test_rebalance_equalises_mass(spark):
    rows = [(str(i), "big") for i in range(900)] + [(f"s{i}", "small") for i in range(100)]
    df = spark.createDataFrame(rows, "id string, country_destination string")
    out = encode.rebalance_classes(df)
    per = {r[0]: r[1] for r in out.groupBy("country_destination").count().collect()}
    assert abs(per["small"] - 500) <= 1 and abs(per["big"] - 500) <= 4 * (900 * 0.44 * 0.56) ** 0.5 + 1


def test_booking_part_fills_without_any_date(spark):
    df = spark.createDataFrame([(0, None), (1, None)], "i int, date_first_booking date")
    out = acc.fill_booking_parts(df).collect()
    assert all(r["year_first_booking"] is None and r["month_first_booking"] is None for r in out)
    assert all(r["weekday_first_booking"] == 0 for r in out)
