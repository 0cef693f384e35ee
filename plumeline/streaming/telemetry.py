"""Streaming telemetry: clean rows, type the altitude series and keep the
weekly lows current as readings arrive, in any order and any lateness.

The weekly lows keep one state row per (year, week) with the lowest altitude
and the first and last time at it. There is no watermark, because a reading
years late must still update its week; the state is bounded by the number
of weeks, not by the number of readings. Each micro-batch's changed weeks
are written to an update log keyed by batch id, so replaying a batch
overwrites its own entry; the current table is the latest entry per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.times import midpoint
from plumeline.plans.telemetry import clean_inms, flyby_altitudes
from plumeline.schemas import INMS_SHOWN
from plumeline.streaming.common import append_to_table, progress_dir, run_to_end, table_stream


def weekly_lows_state(alts: DataFrame) -> DataFrame:
    """Per (year, week): lowest altitude and the midpoint of its first and last time.

    ``min(struct(altitude, time))`` is the lowest altitude with its earliest
    time; ``max(struct(-altitude, time))`` is the same altitude with its
    latest time. Both merge incrementally, so late rows only touch their week.
    """
    agg = alts.groupBy("year", "week").agg(
        F.min(F.struct("altitude", "time_stamp")).alias("_lo"),
        F.max(F.struct((-F.col("altitude")).alias("neg"), F.col("time_stamp"))).alias("_hi"),
    )
    return agg.select(
        "year", "week", F.col("_lo.altitude").alias("altitude"),
        midpoint(F.col("_lo.time_stamp"), F.col("_hi.time_stamp")).alias("time_stamp"),
    )


def start_weekly_lows(alts_stream: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = True):
    def write_updates(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    writer = (
        weekly_lows_state(alts_stream).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_updates)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_weekly_lows(spark: SparkSession, table_path: str) -> DataFrame:
    """The weekly table: the latest logged row of each week."""
    log = spark.read.parquet(table_path)
    latest = Window.partitionBy("year", "week").orderBy(F.col("batch_id").desc())
    return (
        log.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") == 1)
        .select("year", "week", "altitude", "time_stamp")
    )


def run_stream_clean_inms(spark: SparkSession, data_dir: str) -> DataFrame:
    out = progress_dir(spark, "stream_clean_inms", data_dir, "inms")
    stream = table_stream(spark, data_dir, "inms")
    run_to_end(append_to_table(clean_inms(stream), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table").select(*INMS_SHOWN)


def run_stream_flyby_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    out = progress_dir(spark, "stream_flyby_altitudes", data_dir, "inms")
    stream = table_stream(spark, data_dir, "inms")
    run_to_end(append_to_table(flyby_altitudes(stream), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def run_stream_weekly_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    out = progress_dir(spark, "stream_weekly_lows", data_dir, "inms")
    stream = table_stream(spark, data_dir, "inms")
    run_to_end(start_weekly_lows(flyby_altitudes(stream), f"{out}/table", f"{out}/checkpoint"))
    return current_weekly_lows(spark, f"{out}/table")
