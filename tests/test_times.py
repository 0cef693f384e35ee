import datetime as dt

import pytest
from pyspark.sql import functions as F

from plumeline.functions.times import instant, iso_week_year, midpoint, wallclock


def _one(spark, rows, expr, schema="s string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


def test_wallclock_layouts(spark):
    # Made-up times, one per layout and per way of being wrong.
    rows = [("2005-068T09:08:02",), ("2005-068T09:08:02.5",), ("2004-366T00:00:00.123456",),
            ("2005-366T00:00:00",), ("2005-000T00:00:00",), ("2005-03-09 09:08:02",),
            ("2005-03-09T09:08:02.000005",), ("2005-02-30 00:00:00",), ("2005",),
            ("2005-03-09 09:08:02Z",), ("1/1523456789.123",), ("sclk",), (None,), ("",)]
    got = _one(spark, rows, wallclock(F.col("s")))
    assert got == [
        dt.datetime(2005, 3, 9, 9, 8, 2), dt.datetime(2005, 3, 9, 9, 8, 2, 500000),
        dt.datetime(2004, 12, 31, 0, 0, 0, 123456), None, None,
        dt.datetime(2005, 3, 9, 9, 8, 2), dt.datetime(2005, 3, 9, 9, 8, 2, 5), None, None,
        None, None, None, None, None,
    ]


def test_instant_honours_offsets(spark):
    rows = [("2005-03-09 23:30:00-05:00",), ("2005-03-09T09:00:00Z",), ("2005-068T09:00:00",),
            ("2005-03-09 10:20:08+05:30",), ("not a time",)]
    got = _one(spark, rows, F.unix_micros(instant(F.col("s"))))
    expect = [dt.datetime(2005, 3, 10, 4, 30), dt.datetime(2005, 3, 9, 9), dt.datetime(2005, 3, 9, 9),
              dt.datetime(2005, 3, 9, 4, 50, 8)]
    epoch = dt.datetime(1970, 1, 1)
    assert got[:4] == [int((e - epoch).total_seconds()) * 1_000_000 for e in expect]
    assert got[4] is None


def test_instant_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = _one(spark, [("2005-04-03 02:30:00",)], F.unix_micros(instant(F.col("s"))))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [int((dt.datetime(2005, 4, 3, 2, 30) - dt.datetime(1970, 1, 1)).total_seconds()) * 1_000_000]


@pytest.mark.parametrize("span_us, half_us", [(0, 0), (1, 0), (3, 2), (5, 2), (7, 4), (10, 5)])
def test_midpoint_rounds_half_to_even(spark, span_us, half_us):
    start = dt.datetime(2009, 11, 2, 7, 0, 0)
    end = start + dt.timedelta(microseconds=span_us)
    df = spark.createDataFrame([(start, end)], "a timestamp_ntz, b timestamp_ntz")
    got = df.select(midpoint(F.col("a"), F.col("b"))).first()[0]
    assert got == start + dt.timedelta(microseconds=half_us)


def test_iso_week_year(spark):
    rows = [(dt.datetime(2008, 12, 30),), (dt.datetime(2008, 1, 2),), (dt.datetime(2010, 1, 3),)]
    got = _one(spark, rows, iso_week_year(F.col("t")), "t timestamp_ntz")
    assert got == [2009, 2008, 2009]


def test_text_outside_the_layouts_gives_null(spark):
    texts = ["2005-068T09:00:00\n", "2005-03-09 09:00:00+99:99", "2005-03-09 09:00:00+05:75", "2005-03-09T09:00:00Z\n"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(instant(F.col("t")).alias("i"),
                                                                           wallclock(F.col("t")).alias("w")).collect()
    assert [(r.i, r.w) for r in rows] == [(None, None)] * 4
