"""Typing feed text: lenient parses that give NULL, and strict ones that stop the job.

A lenient parse turns text that does not fit its type into NULL. The strict
form wraps it: non-NULL text whose parse is NULL raises an error naming the
column and the text, inside the executor, so the job stops before any output
is committed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def decimal_text(text: Column, precision: int, scale: int) -> Column:
    """Decimal from its text, exponents allowed, rounded half away from zero.

    Goes straight from text to decimal, never through a binary float.
    NULL when the text is not a number or does not fit ``decimal(precision, scale)``.
    """
    return text.try_cast(DecimalType(precision, scale))


#: A number: digits with an optional sign, point and exponent.
NUMBER_PATTERN = r"^([+-]?)([0-9]*)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"


def is_number(text: Column) -> Column:
    """Whether text is a number, with at least one digit before its exponent."""
    return text.rlike(r"^[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z")


def double_text(text: Column) -> Column:
    """Double from its text; NULL when it is not a number."""
    return F.when(is_number(text), text.try_cast("double"))


def int_text(text: Column) -> Column:
    """32-bit integer from its text; NULL when it is not one."""
    return text.try_cast("int")


def without_marker(text: Column, marker: str) -> Column:
    """NULL where the text is exactly ``marker``, the text itself elsewhere."""
    return F.when(text == F.lit(marker), F.lit(None).cast("string")).otherwise(text)


def all_typed(columns: list[tuple[str, str]]) -> Column:
    """A filter that stops the job where non-NULL text parsed to NULL, and keeps every other row.

    ``columns`` pairs each parsed column with its text. Spark drops columns that
    nothing reads, with their checks; a filter stays.
    """
    failures = [F.when(F.col(text).isNotNull() & F.col(parsed).isNull(), F.raise_error(
        F.concat(F.lit(f"cannot type {text}: '"), F.col(text), F.lit("'"))).cast("boolean")) for parsed, text in columns]
    return F.coalesce(*failures, F.lit(True))


def strict(parsed: Column, text: Column, column_name: str) -> Column:
    """``parsed``, but stop the job where non-NULL ``text`` parsed to NULL."""
    message = F.concat(F.lit(f"cannot type {column_name}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)
