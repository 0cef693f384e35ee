"""Reports on rows that occur more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repeated_rows(df: DataFrame, columns: list[str], count_col: str = "copies") -> DataFrame:
    """One row per distinct complete row occurring at least twice, with its count.

    NULL equals NULL here, as in any grouping. The count is partially
    aggregated before the shuffle, so a row repeated very often costs no more
    than any other.
    """
    return (
        df.groupBy(*columns)
        .agg(F.count(F.lit(1)).alias(count_col))
        .where(F.col(count_col) >= 2)
    )


def repeated_keys(df: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keys on two or more rows: their row count and number of distinct versions.

    A version is a distinct complete row (NULL equal to NULL). One version
    means only exact copies; more means the copies disagree somewhere.
    Rows are first collapsed per complete row, so the second grouping sees
    one row per version.
    """
    per_version = df.groupBy(key, *[c for c in columns if c != key]).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        per_version.groupBy(key)
        .agg(F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("row_count") >= 2)
        .select(key, F.col("row_count").cast("long"), F.col("versions").cast("long"))
    )
