"""Looking back along an order without gathering it in one task.

"The latest reading before each impact" and "the number of readings before each
moment" need all rows in order. One window over them would be one task. Here both
sides are put in order together, cut into parts of equal size, even within a single
moment that very many rows share, and each part is read on its own. What a part needs
from those before it is one row for each earlier part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from plumeline.operators.keys import ordered_parts


def _within() -> WindowSpec:
    """The rows of a part up to each row."""
    return Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, 0)


def _earlier() -> WindowSpec:
    """All parts before each part, in a table with one row for each."""
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)


def latest_before(points: DataFrame, at: str, series: DataFrame, series_at: str, found: str = "found") -> DataFrame:
    """``points`` and a struct ``found``: the row of ``series`` with the greatest ``series_at`` up to ``at``.

    Of several such rows the least one by its other columns counts. ``found`` is NULL
    where nothing comes before and where ``at`` is NULL.
    """
    others = [c for c in series.columns if c != series_at]
    once = series.where(F.col(series_at).isNotNull()).groupBy(series_at).agg(F.min(F.struct(*others)).alias("_least"))
    steps = once.select(F.col(series_at).alias("_at"), F.lit(0).alias("_side"),
                        F.struct(series_at, *[F.col(f"_least.{c}").alias(c) for c in others]).alias("_step"))
    asked = points.select(F.col(at).alias("_at"), F.lit(1).alias("_side"), F.struct("*").alias("_point"))
    parts = ordered_parts(steps.unionByName(asked, allowMissingColumns=True), [F.col("_at").asc_nulls_first(), F.col("_side")])
    # The latest step is the greatest, as its time comes first.
    carried = parts.groupBy("_part").agg(F.max("_step").alias("_last")).select(
        "_part", F.max("_last").over(_earlier()).alias("_carried"))
    seen = parts.select("_part", "_side", "_point", F.last("_step", ignorenulls=True).over(_within()).alias("_seen"))
    return (seen.where("_side = 1").join(F.broadcast(carried), "_part")
            .select("_point.*", F.coalesce("_seen", "_carried").alias(found)))


def counts_before(moments: DataFrame, at: str, points: DataFrame, points_at: str, count: str = "n_before") -> DataFrame:
    """Each distinct ``at`` with the number of ``points`` whose ``points_at`` is smaller; NULLs are left out."""
    occurring = points.where(F.col(points_at).isNotNull()).groupBy(F.col(points_at).alias("_at")).agg(F.count("*").alias("_n"))
    asked = moments.where(F.col(at).isNotNull()).select(F.col(at).alias("_at")).distinct().withColumn("_n", F.lit(0))
    both = occurring.withColumn("_side", F.lit(1)).unionByName(asked.withColumn("_side", F.lit(0)))
    parts = ordered_parts(both, [F.col("_at"), F.col("_side")])
    carried = parts.groupBy("_part").agg(F.sum("_n").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(_earlier()), F.lit(0)).alias("_carried"))
    seen = parts.select("_part", "_side", "_at", F.sum("_n").over(_within()).alias("_seen"))
    return seen.where("_side = 0").join(F.broadcast(carried), "_part").select(
        F.col("_at").alias(at), (F.col("_seen") + F.col("_carried")).alias(count))
