"""SQL functions for analysts who query the altitude series with Spark SQL.

``low_time(alt, yr, wk)`` gives the midpoint time of the readings at one
altitude in one (year, week) of a registered altitude view, NULL when there
are none. Its body is a correlated scalar subquery; Catalyst rewrites a call
over many rows into one aggregate and a join, so it is not evaluated row by
row. ``midpoint_ntz(a, b)`` is the shared midpoint: ``a + (b - a) / 2`` with
an odd microsecond half rounded to even (plain interval division would round
it up).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# a + (b - a) / 2 on wall-clock times, the odd microsecond half rounded to even.
MIDPOINT_EXPR = """{a} + make_dt_interval(0, 0, 0, CAST(bround(
    (CAST(extract(DAY FROM {b} - {a}) AS DECIMAL(20, 6)) * 86400
     + extract(HOUR FROM {b} - {a}) * 3600
     + extract(MINUTE FROM {b} - {a}) * 60
     + extract(SECOND FROM {b} - {a})) * 1000000 / 2, 0) / 1000000 AS DECIMAL(18, 6)))"""

MIDPOINT_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION midpoint_ntz(a TIMESTAMP_NTZ, b TIMESTAMP_NTZ)
RETURNS TIMESTAMP_NTZ
RETURN """ + MIDPOINT_EXPR.format(a="a", b="b")

LOW_TIME_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION low_time(alt DECIMAL(10, 3), yr INT, wk INT)
RETURNS TIMESTAMP_NTZ
RETURN SELECT """ + MIDPOINT_EXPR.format(a="min(s.time_stamp)", b="max(s.time_stamp)") + """
       FROM {view} s
       WHERE s.altitude = alt AND s.year = yr AND s.week = wk
"""


def register_low_time(spark: SparkSession, altitudes: DataFrame,
                      view: str = "flyby_altitudes") -> None:
    """Register ``altitudes`` as ``view`` and the ``low_time`` function over it."""
    altitudes.createOrReplaceTempView(view)
    spark.sql(MIDPOINT_SQL)
    spark.sql(LOW_TIME_SQL.replace("{view}", view))
