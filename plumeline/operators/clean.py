"""Removing junk rows from raw feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def junk_row(key: str, header_text: str | None = None) -> Column:
    """True where ``key`` is NULL or holds the repeated header text exactly."""
    cond = F.col(key).isNull()
    if header_text is not None:
        cond = cond | (F.col(key) == F.lit(header_text))
    return cond


def drop_junk_rows(df: DataFrame, key: str, header_text: str | None = None) -> DataFrame:
    """Every row except those whose ``key`` is NULL or equals ``header_text``.

    The comparison is exact: case-sensitive and not trimmed.
    """
    return df.where(~junk_row(key, header_text))
