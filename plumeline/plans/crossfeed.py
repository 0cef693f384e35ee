"""Jobs that line the three feeds up by week or by pass.

An Enceladus flyby belongs to a (calendar year, ISO week) bucket. Planned
events and dust impacts in the same bucket are paired with it. Flybys hold
one row per week, at most 53 per four-digit year, so they are broadcast and
the larger side is never shuffled for these joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.times import (
    MICROS_PER_SECOND,
    calendar_year,
    iso_week,
    ntz_micros,
    utc_date,
    utc_wallclock,
    wallclock,
)
from plumeline.operators.intervals import points_in_intervals
from plumeline.operators.ordered import counts_before, latest_before
from plumeline.plans import impacts, star, telemetry
from plumeline.sources.tables import materialize


def _flyby_buckets(flybys_with_weeks: DataFrame) -> DataFrame:
    return F.broadcast(flybys_with_weeks.select(
        F.col("id").alias("flyby_id"), F.col("name").alias("flyby_name"),
        F.col("year").alias("_year"), F.col("week").alias("_week"),
    ))


def _bucketed(df: DataFrame, ts) -> DataFrame:
    return df.withColumn("_y", calendar_year(ts)).withColumn("_w", iso_week(ts))


def flyby_plan_events(flybys_with_weeks: DataFrame, target_events: DataFrame) -> DataFrame:
    """(flyby, planned event) pairs sharing a bucket; events dated by UTC time."""
    events = _bucketed(target_events, utc_wallclock(F.col("time_stamp")))
    joined = events.join(_flyby_buckets(flybys_with_weeks),
                         (F.col("_y") == F.col("_year")) & (F.col("_w") == F.col("_week")))
    return joined.select("flyby_id", "flyby_name", F.col("id").alias("event_id"),
                         "time_stamp", "event", "title")


def flyby_impacts(flybys_with_weeks: DataFrame, impacts_df: DataFrame) -> DataFrame:
    """(flyby, impact row) pairs sharing a bucket; undated impacts never match."""
    hits = _bucketed(impacts_df, F.col("time_stamp"))
    joined = hits.join(_flyby_buckets(flybys_with_weeks),
                       (F.col("_y") == F.col("_year")) & (F.col("_w") == F.col("_week")))
    return joined.select("flyby_id", "flyby_name", "seq", "id", "time_stamp",
                         "particle_mass", "particle_charge")


def flyby_event_types(plan_events: DataFrame) -> DataFrame:
    """Per flyby and activity type: how many planned events of that type share its week."""
    return plan_events.groupBy("flyby_id", "flyby_name", "event").agg(
        F.count(F.lit(1)).alias("events")
    )


def impacts_per_pass(passes: DataFrame, impacts_df: DataFrame) -> DataFrame:
    """Per Enceladus pass: the dust impacts recorded between its first and last reading.

    Every pass keeps a row, with zero impacts when none fall inside it.
    ``total_mass`` and ``max_mass`` are over the impacts' typed particle mass.
    """
    passes = materialize(passes.select("pass_no", "first_time", "last_time"), "passes")
    hits = impacts_df.select(F.col("time_stamp").alias("impact_time"), "particle_mass")
    totals = points_in_intervals(hits, "impact_time", passes, "first_time", "last_time").groupBy("pass_no").agg(
        F.count("impact_time").alias("impacts"),
        F.sum("particle_mass").alias("total_mass"),
        F.max("particle_mass").alias("max_mass"),
    )
    return passes.join(totals, "pass_no", "left").select(
             "pass_no", "first_time", "last_time", F.coalesce("impacts", F.lit(0)).cast("long").alias("impacts"),
             F.coalesce(F.col("total_mass"), F.lit(0).cast("decimal(14,1)")).alias("total_mass"),
             "max_mass")


def pass_plan_events(passes: DataFrame, target_events: DataFrame) -> DataFrame:
    """(pass, planned event) pairs where the event starts within the pass.

    Event instants are compared as UTC wall-clock times with the telemetry's
    reading times; both pass bounds count.
    """
    events = target_events.select(
        F.col("id").alias("event_id"), "time_stamp", "event", "title",
        utc_wallclock(F.col("time_stamp")).alias("_event_utc"),
    )
    paired = points_in_intervals(events, "_event_utc", passes.select(
        "pass_no", "first_time", "last_time"), "first_time", "last_time")
    return paired.select("pass_no", "event_id", "time_stamp", "event", "title")


def impact_altitudes(impacts_df: DataFrame, alts: DataFrame) -> DataFrame:
    """Each impact with the latest Enceladus reading up to it; of several at that time, the lowest."""
    hits = impacts_df.select("seq", "id", "time_stamp", "particle_mass", "particle_charge")
    readings = alts.select(F.col("time_stamp").alias("reading_time"), "altitude")
    return latest_before(hits, "time_stamp", readings, "reading_time").select(*hits.columns, "found.reading_time", "found.altitude")


def activity_yield(plan: DataFrame, inms: DataFrame, impacts_df: DataFrame) -> DataFrame:
    """Per planned activity: when it ends, and the telemetry rows and impacts recorded while it ran.

    The number of rows in an interval is the number before its end less the number
    before its start, so no row meets the activities it falls into, however many they are.
    """
    start = F.unix_micros("time_stamp")
    runs = star.numbered_plan(plan).select("id", "time_stamp", start.alias("start"), (
        start + star.running_seconds(F.col("duration")) * MICROS_PER_SECOND).alias("end"))
    runs = materialize(runs, "activities")
    moments = runs.where("end IS NOT NULL").select(F.explode(F.array("start", "end")).alias("at"))
    clock = ntz_micros(wallclock(F.col("sclk")))
    points = {"readings": telemetry.clean_inms(inms).select(clock.alias("time")),
              "impacts": impacts_df.select(ntz_micros(F.col("time_stamp")).alias("time"))}
    out = runs.withColumn("end_time", F.timestamp_micros("end"))
    for name, times in points.items():
        before = materialize(counts_before(moments, "at", times, "time", "n"), f"{name}-before")
        out = (out.join(before.toDF("end", "_until_end"), "end", "left")
               .join(before.toDF("start", "_until_start"), "start", "left")
               .withColumn(name, F.when(F.col("end_time").isNotNull(), F.col("_until_end") - F.col("_until_start")))
               .drop("_until_end", "_until_start"))
    return out.select("id", "time_stamp", "end_time", "readings", "impacts")


def mission_days(events: DataFrame, target_events: DataFrame, alts: DataFrame,
                 impacts_df: DataFrame) -> DataFrame:
    """What happened on each day: planned events, Enceladus readings with the lowest altitude, impacts.

    Only days with at least one of them have a row; undated impacts are left out.
    Each feed is counted per day before the four are put together.
    """
    def per_day(df: DataFrame, date, name: str, *more) -> DataFrame:
        return df.groupBy(date.alias("date")).agg(F.count("*").alias(name), *more)

    feeds = [
        per_day(events, utc_date(F.col("time_stamp")), "planned"),
        per_day(target_events, F.col("date"), "planned_enceladus"),
        per_day(alts, F.to_date("time_stamp"), "readings", F.min("altitude").alias("lowest_altitude")),
        per_day(impacts_df.where("impact_date IS NOT NULL"), F.col("impact_date"), "impacts"),
    ]
    days = feeds[0]
    for feed in feeds[1:]:
        days = days.unionByName(feed, allowMissingColumns=True)
    planned, enceladus, readings, hits = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("planned", "planned_enceladus", "readings", "impacts"))
    return days.groupBy("date").agg(planned, enceladus, readings, F.min("lowest_altitude").alias("lowest_altitude"), hits)


def run_mission_days(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = star.built_star(spark, data_dir)
    return mission_days(events, star.target_events(events, lookups),
                        telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)),
                        impacts.impact_rows(impacts.read_cda(spark, data_dir)))


def run_impact_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return impact_altitudes(impacts.cda_impacts(impacts.read_cda(spark, data_dir)),
                            telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)))


def run_activity_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity_yield(star.read_plan(spark, data_dir), telemetry.read_inms(spark, data_dir),
                          impacts.impact_rows(impacts.read_cda(spark, data_dir)))


def run_flyby_plan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = star.built_star(spark, data_dir)
    passes = telemetry.flybys_with_weeks(
        telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)))
    return flyby_plan_events(passes, star.target_events(events, lookups))


def run_flyby_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    passes = telemetry.flybys_with_weeks(
        telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)))
    return flyby_impacts(passes, impacts.cda_impacts(impacts.read_cda(spark, data_dir)))


def run_impacts_per_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    passes = telemetry.enceladus_passes(
        telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)))
    return impacts_per_pass(passes, impacts.impact_rows(impacts.read_cda(spark, data_dir)))


def run_pass_plan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = star.built_star(spark, data_dir)
    passes = telemetry.enceladus_passes(
        telemetry.flyby_altitudes(telemetry.read_inms(spark, data_dir)))
    return pass_plan_events(passes, star.target_events(events, lookups))


def run_flyby_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return flyby_event_types(run_flyby_plan_events(spark, data_dir))
