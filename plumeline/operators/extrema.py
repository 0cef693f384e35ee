"""Group minima, the rows that sit at them, and midpoint times.

These are the building blocks of the flyby reports: the lowest altitude in
each week, every reading at that lowest altitude, and the time halfway
between the first and last of those readings.

All grouping keys compare NULL equal to NULL, so a NULL key is a group of its
own. Aggregates are ``min``/``max``/``count`` only, so Spark combines them
map-side before the shuffle and a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.functions.times import midpoint
from plumeline.sources.tables import materialize


def group_minimum(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One row per group of ``keys``: the group's smallest ``value``."""
    return df.groupBy(*keys).agg(F.min(value).alias(value))


def rows_at_group_minimum(df: DataFrame, keys: list[str], value: str,
                          broadcast_minima: bool = False) -> DataFrame:
    """Every row whose ``value`` equals its group's minimum; ties and repeats kept.

    The minima hold one row per group. ``broadcast_minima`` ships them to
    every task; only set it when the number of groups is bounded by
    construction (one row per week, say). Otherwise they are written first, so
    that Spark knows their size and broadcasts them, too, when they are small.
    """
    renamed = {k: f"_low_{i}" for i, k in enumerate(keys)}
    lows = group_minimum(df, keys, value).select(
        *[F.col(k).alias(renamed[k]) for k in keys], F.col(value).alias("_low_value")
    )
    lows = F.broadcast(lows) if broadcast_minima else materialize(lows, "group-minima")
    cond = [df[k].eqNullSafe(lows[renamed[k]]) for k in keys] + [df[value] == lows["_low_value"]]
    return df.join(lows, cond, "left_semi")


def time_bounds(df: DataFrame, keys: list[str], ts: str,
                first: str = "first_time", last: str = "last_time") -> DataFrame:
    """First and last ``ts`` per group."""
    return df.groupBy(*keys).agg(F.min(ts).alias(first), F.max(ts).alias(last))


def midpoint_by(df: DataFrame, keys: list[str], ts: str, out: str) -> DataFrame:
    """Per group, halfway between its first and last ``ts`` (odd half to even)."""
    bounds = time_bounds(df, keys, ts, "_first", "_last")
    return bounds.select(*keys, midpoint(F.col("_first"), F.col("_last")).alias(out))


def lowest_with_midpoint(df: DataFrame, keys: list[str], value: str, ts: str,
                         ts_out: str = "time_stamp", broadcast_minima: bool = False,
                         extra_aggs: list | None = None) -> DataFrame:
    """Per group: the minimum ``value`` and the midpoint time of the rows at it.

    ``extra_aggs`` are further aggregates over the rows at the minimum.
    """
    at_low = rows_at_group_minimum(df, keys, value, broadcast_minima)
    aggs = [F.min(value).alias(value), F.min(ts).alias("_first"), F.max(ts).alias("_last")]
    aggs += list(extra_aggs or [])
    grouped = at_low.groupBy(*keys).agg(*aggs)
    return grouped.withColumn(ts_out, midpoint(F.col("_first"), F.col("_last"))).drop(
        "_first", "_last"
    )


def minima_merged_by_value(df: DataFrame, group_keys: list[str], bucket_keys: list[str],
                           value: str, ts: str, ts_out: str = "nadir",
                           broadcast_minima: bool = False) -> DataFrame:
    """Bucket minima merged by equal value, each with one midpoint time.

    Take each bucket's minimum ``value``; then, per ``group_keys`` and distinct
    minimum, take every row at that value in any bucket whose minimum it is,
    and give the midpoint of their first and last ``ts``. Buckets that share a
    minimum merge into one row whose time may fall between them.
    """
    at_low = rows_at_group_minimum(df, group_keys + bucket_keys, value, broadcast_minima)
    bounds = at_low.groupBy(*group_keys, value).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    return bounds.select(
        *group_keys, value, midpoint(F.col("_first"), F.col("_last")).alias(ts_out)
    )
