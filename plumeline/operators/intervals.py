"""Joining time points to the time intervals that contain them.

A condition like ``start <= t AND t <= end`` alone gives Spark nothing to
hash on, so it would compare every point with every interval. Instead each
interval is spread over the calendar days it touches, points and intervals
meet on the day by an equi-join, and the exact bounds are checked after.
The spread table has one row per (interval, day); for disjoint intervals
such as passes that is at most one row per day of the time span. It is
counted and broadcast when small, and shuffled on the day otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.sources.tables import keep_for_reuse

BROADCAST_ROWS = 1_000_000


def points_in_intervals(points: DataFrame, ts: str, intervals: DataFrame, start: str,
                        end: str) -> DataFrame:
    """Pairs of (point, interval) with ``start <= ts <= end``; both sides' columns kept.

    Points with a NULL time never match.
    """
    days = F.sequence(F.to_date(F.col(start)), F.to_date(F.col(end)))
    spread = keep_for_reuse(intervals.withColumn("_day", F.explode(days)))
    if spread.count() <= BROADCAST_ROWS:
        spread = F.broadcast(spread)
    dated = points.withColumn("_point_day", F.to_date(F.col(ts)))
    cond = ((F.col("_point_day") == F.col("_day"))
            & (F.col(ts) >= F.col(start)) & (F.col(ts) <= F.col(end)))
    return dated.join(spread, cond).drop("_point_day", "_day")
