"""Column expressions on hand-picked values, including the awkward ones."""

import datetime as dt

from pyspark.sql import functions as F

from orderstar.functions.dates import calendar_columns, date_text_is_fine_sql, date_text_is_malformed, parse_date_text
from orderstar.functions.keys import surrogate_key
from orderstar.plans.star import dim_geography


def test_date_texts(spark):
    cases = {
        "1/31/2018 22:56": dt.datetime(2018, 1, 31, 22, 56),
        "01/05/2018 07:05": dt.datetime(2018, 1, 5, 7, 5),
        "1/5/2018 7:5": dt.datetime(2018, 1, 5, 7, 5),
        "2/29/2016 0:00": dt.datetime(2016, 2, 29, 0, 0),
        "3/11/2018 2:30": dt.datetime(2018, 3, 11, 2, 30),
        "2/29/2017 0:00": None,
        "2/30/2018 1:00": None,
        "13/1/2018 1:00": None,
        "0/1/2018 1:00": None,
        "1/1/2018 24:00": None,
        "1/1/2018 23:60": None,
        " 1/5/2018 7:05": None,
        "1/5/2018 7:05 ": None,
        "1/5/2018 7:05\n": None,
        "2016-12-31 11:47:00": None,
        "31/12/2016 11:47": None,
        "1/5/18 7:05": None,
    }
    frame = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    rows = frame.select("t", parse_date_text("t").alias("p"), date_text_is_malformed("t").alias("bad")).collect()
    for row in rows:
        if row.t is None:
            assert row.p is None and row.bad is False
        else:
            assert row.p == cases[row.t], row.t
            assert row.bad == (cases[row.t] is None), row.t


def test_short_date_test_agrees_with_parsing(spark):
    numbers = lambda name, last: spark.range(last + 1).select(F.explode(F.array(F.col("id").cast("string"), F.lpad(F.col("id").cast("string"), 2, "0"))).alias(name))
    days = numbers("m", 13).crossJoin(numbers("d", 32)).crossJoin(spark.createDataFrame([("2016",), ("2017",), ("1900",), ("0000",), ("0999",), ("17",)], "y string"))
    times = numbers("h", 25).crossJoin(numbers("n", 61))
    texts = days.selectExpr("concat(m, '/', d, '/', y, ' 7:05') AS t").unionByName(times.selectExpr("concat('2/28/2017 ', h, ':', n) AS t"))
    odd = spark.createDataFrame([(None,), ("",), (" 1/2/2017 3:04",), ("1/2/2017 3:04\n",), ("1/2/2017 3:04:05",), ("1/2/2017",)], "t string")
    fine = F.expr(date_text_is_fine_sql("t"))
    assert texts.unionByName(odd).where(~fine.eqNullSafe(~date_text_is_malformed("t"))).count() == 0


def test_parsing_ignores_session_time_zone(spark):
    # 2:30 on 2018-03-11 does not exist in New York; it must stay 2:30.
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        value = spark.createDataFrame([("3/11/2018 2:30",)], "t string").select(parse_date_text("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert value == dt.datetime(2018, 3, 11, 2, 30)


def test_surrogate_keys(spark):
    frame = spark.createDataFrame(
        [("Boston", "Massachusetts", "Estados Unidos"), ("a-b", "c", "x"), ("a", "b-c", "x"), ("a", None, "x")],
        "city string, state string, country string",
    )
    keys = [r[0] for r in frame.select(surrogate_key(F.col("city"), F.col("state"), F.col("country"))).collect()]
    assert keys[0] == "99690077a660c9a5e53da49425a4d030"
    assert keys[1] == keys[2]
    assert keys[3] is None


def test_calendar_attributes(spark):
    frame = spark.createDataFrame([(dt.date(2017, 1, 1),), (dt.date(2018, 1, 15),), (dt.date(2018, 2, 23),)], "d date")
    rows = frame.select("d", *calendar_columns(F.col("d"))).collect()
    first, second, third = rows
    assert (first.year, first.week_of_year, first.day_of_week, first.day_name, first.is_weekend) == (2017, 52, 0, "Sunday", True)
    assert (second.month_name, second.day_of_week, second.week_of_year, second.is_weekend) == ("January", 1, 3, False)
    assert (third.day_name, third.day_of_week, third.quarter, third.is_weekend) == ("Friday", 5, 1, False)


def test_geography_mean_rounds_half_away_from_zero(spark):
    # Means of 0.00005 and -0.00005 are exactly half-way; doubles alone would
    # land on either side depending on summation order.
    rows = [("c", "s", "k", "r", "m", lat, -lat) for lat in (0.00004, 0.00006, 0.00005, 0.00005)]
    frame = spark.createDataFrame(rows, "order_city string, order_state string, order_country string, order_region string, market string, latitude double, longitude double")
    out = dim_geography(frame).first()
    assert out.latitude == 0.0001 and out.longitude == -0.0001


def test_wall_clock_literal_ignores_session_time_zone(spark):
    from orderstar.functions.dates import wall_clock

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        frame = spark.createDataFrame([(dt.datetime(2017, 9, 30, 23, 59),), (dt.datetime(2017, 10, 1, 0, 0),)], "t timestamp_ntz")
        before = frame.where(F.col("t") < wall_clock(dt.datetime(2017, 10, 1))).collect()
        value = spark.range(1).select(wall_clock(dt.datetime(2020, 1, 2, 3, 4, 5))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert [r.t for r in before] == [dt.datetime(2017, 9, 30, 23, 59)]
    assert value == dt.datetime(2020, 1, 2, 3, 4, 5)
