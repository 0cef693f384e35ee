"""Small text expressions shared by several jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_skip_nulls(*parts: Column) -> Column:
    """Concatenate, reading a NULL part as empty text."""
    return F.concat_ws("", *parts)


def sequence_label(prefix: str, number: Column) -> Column:
    """``prefix`` followed by ``number - 1`` in decimal: E-0 for 1, E-1 for 2, ..."""
    return F.concat(F.lit(prefix), (number - 1).cast("string"))


def folded(label: Column) -> Column:
    """The label with surrounding white space cut and letters lower-cased."""
    return F.lower(F.regexp_replace(label, r"(?U)^\s+|\s+$", ""))
