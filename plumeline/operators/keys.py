"""Dense surrogate keys 1..n in a stated order.

A global ``row_number()`` window moves every row into one task, and
``monotonically_increasing_id()`` leaves gaps. :func:`dense_ids` uses one window
only when the caller declares the input bounded by construction, such as one
row per week. All others are numbered without gathering them anywhere:

1. range-partition the rows on the full ordering, with a hash of each row's
   input position as the last tie-breaker, and sort each partition, so even a
   hot key range or a large group of identical rows is split across tasks;
2. tag each row with its partition and its position inside the partition
   and write that to the shared folder, which fixes the numbering inputs and
   survives the loss of executors;
3. count rows per partition (one small row per partition), turn the counts
   into starting offsets and broadcast them;
4. id = partition offset + position inside the partition + 1.

Rows equal on every ordering column are interchangeable, so any order among
them is right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumeline.session import run_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _order_columns(order_by: list) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def ordered_parts(df: DataFrame, order: list[Column]) -> DataFrame:
    """``df`` in parts of about equal size that follow ``order``, written to the shared folder.

    ``_part`` numbers the parts and ``_local`` the rows of each, both in order and from 0 on.
    """
    # Copies of one row compare equal on every ordering column, so a group of
    # copies would land in one range partition. A hash of each row's input
    # position breaks those ties and spreads the copies over partitions; any
    # order among copies is right. The position is fixed by the input split,
    # so a retried task sees the same value.
    spread = df.withColumn(
        "_tiebreak", F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id())
    )
    full_order = [*order, F.col("_tiebreak")]
    ranged = spread.repartitionByRange(*full_order).sortWithinPartitions(*full_order)
    rowpos = F.monotonically_increasing_id()
    tagged_path = run_dir(df.sparkSession, "ordered-parts")
    ranged.drop("_tiebreak").select(
        "*",
        F.shiftright(rowpos, _POSITION_BITS).alias("_part"),
        rowpos.bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_local"),
    ).write.parquet(tagged_path)
    return df.sparkSession.read.parquet(tagged_path)


def dense_ids(df: DataFrame, order_by: list, id_col: str = "id",
              partition_by: list[str] | None = None, bounded: bool = False) -> DataFrame:
    """Add ``id_col`` numbering rows 1..n by ``order_by`` (per ``partition_by`` group).

    String entries of ``order_by`` sort ascending with NULLs last; Column
    entries keep their own direction.
    """
    order = _order_columns(order_by)
    groups = list(partition_by or [])
    if bounded:
        w = Window.partitionBy(*groups).orderBy(*order) if groups else Window.orderBy(*order)
        return df.withColumn(id_col, F.row_number().over(w).cast("long"))

    tagged = ordered_parts(df, [F.col(g).asc_nulls_last() for g in groups] + order)

    counts = tagged.groupBy("_part").agg((F.max("_local") + 1).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    numbered = (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_part", "_offset", "_local")
    )
    if not groups:
        return numbered
    renamed = {g: f"_group_{i}" for i, g in enumerate(groups)}
    starts = numbered.groupBy(*groups).agg((F.min(id_col) - 1).alias("_start")).select(
        *[F.col(g).alias(renamed[g]) for g in groups], "_start"
    )
    cond = [F.col(g).eqNullSafe(F.col(renamed[g])) for g in groups]
    return (
        numbered.join(starts, cond)
        .withColumn(id_col, F.col(id_col) - F.col("_start"))
        .drop("_start", *renamed.values())
    )
