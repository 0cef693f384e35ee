"""Splitting a time series into sessions at gaps longer than a threshold.

A reading starts a new session when it comes more than ``gap`` after the
reading before it; equal times never split. The usual ``lag()`` over one
time-ordered window puts the whole series in one task. Here the work is
spread instead, using fixed buckets one ``gap`` wide:

* only the first reading of a bucket can start a session, because any
  earlier reading in the same bucket is less than ``gap`` before it;
* so the starts follow from each bucket's first and last time alone, a
  table with one row per occupied bucket;
* carrying the last start forward over that small table gives every bucket
  the session in force when it opens, and readings join it by bucket.

The bucket table is bounded by the series' time span divided by ``gap``, not
by its row count, so a bucket holding a third of all readings costs no more
than any other. It is counted, and broadcast when the count is small; a
larger one is joined by shuffle, where adaptive execution splits hot buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.functions.times import ntz_micros
from plumeline.sources.tables import keep_for_reuse


# Bucket tables up to this many rows are broadcast to the readings.
BROADCAST_BUCKETS = 1_000_000


def session_starts(df: DataFrame, ts: str, gap_seconds: int,
                   start_col: str = "session_start") -> DataFrame:
    """``df`` with ``start_col``: the time of the first reading of its session.

    ``ts`` is a ``timestamp_ntz`` column; rows with a NULL ``ts`` get a NULL
    start.
    """
    gap = gap_seconds * 1_000_000
    with_bucket = df.withColumn("_bucket", F.floor(ntz_micros(F.col(ts)) / gap).cast("long"))
    buckets = with_bucket.where(F.col(ts).isNotNull()).groupBy("_bucket").agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    ordered = Window.orderBy("_bucket")
    prev = buckets.select(
        "_bucket", "_first",
        F.lag("_bucket").over(ordered).alias("_prev_bucket"),
        F.lag("_last").over(ordered).alias("_prev_last"),
    )
    gap_before = ntz_micros(F.col("_first")) - ntz_micros(F.col("_prev_last"))
    starts_here = (
        F.col("_prev_bucket").isNull()
        | (F.col("_prev_bucket") < F.col("_bucket") - 1)
        | (gap_before > gap)
    )
    marked = prev.select(
        "_bucket",
        F.when(starts_here, F.col("_first")).alias("_start_here"),
    )
    carried = marked.select(
        "_bucket",
        "_start_here",
        F.last("_start_here", ignorenulls=True)
        .over(ordered.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_carried"),
    )
    # Kept for reuse: the small table is read twice (count, join).
    carried = keep_for_reuse(carried)
    if carried.count() <= BROADCAST_BUCKETS:
        carried = F.broadcast(carried)
    joined = with_bucket.join(carried, "_bucket", "left")
    start = F.when(
        F.col("_start_here").isNotNull() & (F.col(ts) >= F.col("_start_here")),
        F.col("_start_here"),
    ).otherwise(F.col("_carried"))
    return joined.withColumn(start_col, F.when(F.col(ts).isNotNull(), start)).drop(
        "_bucket", "_start_here", "_carried"
    )
