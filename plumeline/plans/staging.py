"""Staging jobs: land each raw feed as an all-text table, exactly as it came.

Columns bind by position to the feed's fixed names and a feed with another
column count is refused. Nothing is trimmed, typed, de-duplicated or
re-ordered; empty text stays distinct from NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.strict import NUMBER_PATTERN, is_number
from plumeline.functions.times import instant
from plumeline.plans.telemetry import clean_inms
from plumeline.schemas import FEEDS, INMS_SHOWN
from plumeline.sources.feeds import read_feed_table, table_path
from plumeline.sources.tables import publish_table


def stage_feed(spark: SparkSession, source_path: str, feed: str, table: str) -> DataFrame:
    """Bind ``feed`` by position, write it as the table ``plumeline.<table>`` and read it back."""
    return publish_table(read_feed_table(spark, source_path, feed), table)


def column_fill(staged: DataFrame, table: str) -> DataFrame:
    """A row for each column of an all-text table: rows, nulls, empty texts and characters, in one pass."""
    counted = staged.agg(F.count("*").alias("row_count"), *[
        F.struct(F.count_if(F.col(c).isNull()).alias("null_count"), F.count_if(F.col(c) == "").alias("empty_count"),
                 F.coalesce(F.sum(F.length(c)), F.lit(0)).alias("characters")).alias(c) for c in staged.columns])
    columns = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"), F.col(c).alias("counts"))
                        for i, c in enumerate(staged.columns, 1)])
    return counted.select("row_count", F.explode(columns).alias("of")).select(
        F.lit(table).alias("table_name"), "of.pos", "of.column_name", "row_count", "of.counts.*")


def _digits_written_out(value: Column) -> Column:
    """Digits before and after the point of a number with an exponent, once it is written without one."""
    whole, fraction, power = (F.regexp_extract(value, NUMBER_PATTERN, i) for i in (2, 3, 4))
    digits, point = F.concat(whole, fraction), F.length(whole) + F.coalesce(power.try_cast("int"), F.lit(0))
    significant = F.ltrim(digits, F.lit("0"))
    before = point - (F.length(digits) - F.length(significant))
    after = F.length(F.rtrim(digits, F.lit("0"))) - point
    nonzero = F.length(significant) > 0
    return F.struct(F.when(nonzero, F.greatest(before, F.lit(0))).otherwise(0).alias("whole"),
                    F.when(nonzero, F.greatest(after, F.lit(0))).otherwise(0).alias("after"))


def column_types(feeds: dict[str, DataFrame]) -> DataFrame:
    """What the text columns of feeds hold: integers, decimals, times or other text, and how long.

    Each value that is neither NULL nor empty counts once. ``whole_digits`` and
    ``scale`` are the most digits that any number of the column has before and after
    the point when written out without exponent; ``longest`` is the most characters.
    """
    value = F.col("value")
    names = [(name, i, c) for name, feed in feeds.items() for i, c in enumerate(feed.columns, 1)]
    first = {name: at for at, (name, i, _) in enumerate(names) if i == 1}
    cells = reduce(DataFrame.union, [
        feed.select(F.posexplode(F.array(*feed.columns)).alias("at", "value"))
        .select((F.col("at") + first[name]).alias("at"), F.nullif(value, F.lit("")).alias("value"))
        for name, feed in feeds.items()])
    # Most values are plain numbers: what only times or exponents need is worked out for those alone. As functions
    # of an array's items these long expressions stay out of the code generated for all values, which has to be short
    # to be compiled.
    has_power = value.contains("e") | value.contains("E")
    read = cells.select("at", "value", is_number(value).alias("number"), F.when(
        value.contains(":"), F.exists(F.array(value), lambda v: instant(v).isNotNull())).otherwise(False).alias("time"))
    unsigned = F.ltrim(value, F.lit("+-"))
    plain = F.struct(F.length(F.ltrim(F.substring_index(unsigned, ".", 1), F.lit("0"))).alias("whole"),
                     F.when(value.contains("."), F.length(F.rtrim(F.substring_index(value, ".", -1), F.lit("0"))))
                     .otherwise(0).alias("after"))
    sized = read.withColumn("size", F.when(F.col("number"), F.when(
        has_power, F.get(F.transform(F.array(value), _digits_written_out), F.lit(0))).otherwise(plain)))
    number, time = F.col("number"), F.col("time")
    integer = number & ~value.contains(".") & ~has_power
    counted = sized.groupBy("at").agg(
        F.count_if(integer).alias("integers"), F.count_if(number & ~integer).alias("decimals"),
        F.count_if(time).alias("times"), F.count_if(value.isNotNull() & ~number & ~time).alias("others"),
        F.max("size.whole").alias("whole_digits"), F.max("size.after").alias("scale"), F.max(F.length("value")).alias("longest"))
    named = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(i).alias("pos"), F.lit(c).alias("column_name"))
                      for name, i, c in names])
    return counted.select(F.get(named, F.col("at")).alias("of"), "*").select("of.*", *counted.columns[1:])


def run_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = {feed: read_feed_table(spark, table_path(data_dir, feed), feed) for feed in FEEDS}
    return column_types(feeds | {"inms": clean_inms(feeds["inms"])})


def run_stage_master_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_feed(spark, table_path(data_dir, "master_plan"), "master_plan",
                      "staged_master_plan")


def run_stage_inms(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = stage_feed(spark, table_path(data_dir, "inms"), "inms", "staged_inms")
    return staged.select(*INMS_SHOWN)


def run_stage_cda(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_feed(spark, table_path(data_dir, "cda"), "cda", "staged_cda")
