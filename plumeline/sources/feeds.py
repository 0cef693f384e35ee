"""Landing the raw feeds with their fixed all-text schemas.

A feed arrives either as comma-separated text with one header line or as a
Parquet table of text columns. Either way the columns bind by position to the
feed's fixed names, every column stays text, and a feed with any other number
of columns is refused instead of being padded or cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumeline.schemas import FEEDS, text_schema
from plumeline.sources.records import csv_records

# Stands for NULL in CSV so that an unquoted empty field reads as NULL while a
# quoted empty field ("") reads as an empty string.
CSV_NULL_TOKEN = "\u0001"


class FeedSchemaError(ValueError):
    """A feed's columns do not match its fixed schema."""


def table_path(data_dir: str, name: str) -> str:
    """Where a table named ``name`` lies in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def table_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``modificationTime`` and ``length`` of the files a table consists of; their contents stay unread."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length")


def bind_by_position(df: DataFrame, columns: list[str], feed: str) -> DataFrame:
    """Rename ``df``'s columns to ``columns`` by position, checking count and type."""
    if len(df.columns) != len(columns):
        raise FeedSchemaError(
            f"{feed}: expected {len(columns)} columns, found {len(df.columns)}"
        )
    not_text = [f.name for f in df.schema.fields if not isinstance(f.dataType, StringType)]
    if not_text:
        raise FeedSchemaError(f"{feed}: columns are not text: {not_text}")
    return df.toDF(*columns)


def read_feed_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A feed stored as a Parquet table of text columns."""
    return bind_by_position(spark.read.parquet(path), FEEDS[feed], feed)


CSV_OPTIONS = {
    "escape": '"',
    "mode": "FAILFAST",
    "nullValue": CSV_NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_feed_csv(spark: SparkSession, path: str, feed: str,
                  multiline: bool = False) -> DataFrame:
    """A feed stored as comma-separated text with one header line in each file.

    Quotes are doubled inside quoted fields. ``multiline`` lets quoted fields
    span lines (the plan's free text needs it) at the cost of a second pass
    over the text. Large files are read by many tasks either way.
    Columns bind by position, whatever the header calls them. Rows with another
    number of columns fail the read, whichever columns are used.
    """
    columns = FEEDS[feed]
    schema = text_schema(columns)
    if multiline:
        fields = F.from_csv("record", ", ".join(f"{c} string" for c in columns), CSV_OPTIONS | {"multiLine": "true"})
        return csv_records(spark, path, len(columns)).select(fields.alias("fields")).select("fields.*")
    return (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("header", True)
        .option("enforceSchema", True)
        .option("columnPruning", False)
        .csv(path)
    )


def read_feed(spark: SparkSession, path: str, feed: str, fmt: str = "parquet") -> DataFrame:
    if fmt == "parquet":
        return read_feed_table(spark, path, feed)
    if fmt == "csv":
        return read_feed_csv(spark, path, feed, multiline=True)
    raise ValueError(f"unknown feed format {fmt!r}")
