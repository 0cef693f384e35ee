"""Integrity checks that return their violations as rows.

Parquet tables enforce no keys, so the rules a database would enforce on
insert (primary keys, foreign keys, NOT NULL, length limits) are jobs here.
Each check returns one row per violation in the common layout
(table_name, violation, row_id, column_name); an empty result means the
rule holds. :func:`raise_if_any` stops a build before it writes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIOLATION_COLUMNS = ["table_name", "violation", "row_id", "column_name"]


class IntegrityError(RuntimeError):
    """A table breaks one of its rules."""


def _layout(df: DataFrame, table: str, violation: str, row_id: Column,
            column: str | None = None) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(violation).alias("violation"),
        row_id.cast("long").alias("row_id"),
        F.lit(column).cast("string").alias("column_name"),
    )


def duplicate_or_null_keys(df: DataFrame, key: str, table: str) -> DataFrame:
    """One row per key value that is NULL or occurs more than once."""
    counted = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    bad = counted.where(F.col(key).isNull() | (F.col("_n") > 1))
    return _layout(bad, table, "duplicate_id", F.col(key))


def row_rule_violations(df: DataFrame, key: str, table: str,
                        rules: list[tuple[str, Column, str | None]]) -> DataFrame:
    """Per-row rules checked in one pass: one row per (row, broken rule).

    ``rules`` holds (violation, condition that is true when broken, column
    name to report or None).
    """
    entries = F.array(*[
        F.when(cond, F.struct(F.lit(violation).alias("violation"),
                              F.lit(column).cast("string").alias("column_name")))
        for violation, cond, column in rules
    ])
    broken = df.select(F.col(key).alias("_key"),
                       F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("_v"))
    return broken.select(
        F.lit(table).alias("table_name"), F.col("_v.violation").alias("violation"),
        F.col("_key").cast("long").alias("row_id"), F.col("_v.column_name").alias("column_name"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Stop with an error listing a few violations if there are any."""
    sample = violations.limit(5).collect()
    if sample:
        raise IntegrityError(f"{what}: {[tuple(r) for r in sample]}")
