from fixtures import telemetry_frame
from plumeline.functions.sql_functions import register_low_time
from plumeline.plans import telemetry as T


def test_low_time_at_weekly_minima_equals_flybys(spark):
    alts = T.flyby_altitudes(telemetry_frame(spark))
    register_low_time(spark, alts, "fixture_altitudes")
    got = spark.sql("""
        WITH lows AS (SELECT year, week, min(altitude) AS altitude
                      FROM fixture_altitudes GROUP BY year, week)
        SELECT low_time(altitude, year, week) AS t FROM lows
    """)
    want = T.flybys(alts).select("time_stamp")
    assert sorted(r.t for r in got.collect()) == sorted(r.time_stamp for r in want.collect())


def test_low_time_without_readings_is_null(spark):
    register_low_time(spark, T.flyby_altitudes(telemetry_frame(spark)), "fixture_altitudes")
    assert spark.sql("SELECT low_time(1.5, 1999, 3) AS t").first().t is None


def test_midpoint_function_rounds_half_to_even(spark):
    register_low_time(spark, T.flyby_altitudes(telemetry_frame(spark)), "fixture_altitudes")
    got = spark.sql("""SELECT midpoint_ntz(TIMESTAMP_NTZ'2009-11-02 07:00:00',
                                           TIMESTAMP_NTZ'2009-11-02 07:00:00.000005') AS t""").first().t
    assert got.microsecond == 2
