"""Telemetry jobs: clean the ion-mass-spectrometer feed, type its altitude
series and find each week's closest approach.

The flow is raw feed -> cleaned rows -> typed altitude series -> weekly
minima -> flybys. Junk rows (repeated header lines, rows without a reading
time) are dropped before anything is typed. The strict series
(:func:`flyby_altitudes`) stops the job on a kept row that does not type;
the lenient one (:func:`altitudes_all_targets`) leaves such rows out and
:func:`inms_quarantine` reports them with a reason.

Weeks are the calendar year paired with the ISO week, so 30 December 2008
falls in (2008, 1); :func:`flybys_iso_year` offers the ISO-consistent
alternative.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.labels import sequence_label
from plumeline.functions.strict import all_typed, decimal_text, strict
from plumeline.functions.times import (
    MICROS_PER_SECOND,
    calendar_year,
    iso_week,
    iso_week_year,
    midpoint,
    ntz_from_micros,
    ntz_micros,
    seconds_between,
    wallclock,
)
from plumeline.operators.clean import drop_junk_rows, junk_row
from plumeline.operators.duplicates import repeated_rows
from plumeline.operators.extrema import (
    group_minimum,
    lowest_with_midpoint,
    midpoint_by,
    minima_merged_by_value,
    rows_at_group_minimum,
    time_bounds,
)
from plumeline.operators.keys import dense_ids
from plumeline.operators.ordered import latest_before
from plumeline.operators.sessions import session_starts
from plumeline.schemas import INMS_COLUMNS, INMS_SHOWN
from plumeline.sources.feeds import read_feed_table, table_path
from plumeline.sources.tables import materialize, publish_table

TARGET = "ENCELADUS"
HEADER_TEXT = "sclk"
ALTITUDE_TYPE = (10, 3)
WEEK = ["year", "week"]
SERIES_COLUMNS = ["time_stamp", "year", "week", "altitude"]


def read_inms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(data_dir, "inms"), "inms")


# ---------------------------------------------------------------- cleaning

def clean_inms(raw: DataFrame) -> DataFrame:
    """Every row but repeated headers and rows without a reading time; all 76 columns."""
    return drop_junk_rows(raw, "sclk", HEADER_TEXT)


def _with_week(df: DataFrame) -> DataFrame:
    return df.select(
        *[c for c in df.columns if c not in ("year", "week", "altitude")],
        calendar_year(F.col("time_stamp")).cast("int").alias("year"),
        iso_week(F.col("time_stamp")).cast("int").alias("week"),
        "altitude",
    )


def flyby_altitudes(raw: DataFrame, target: str = TARGET, *more: str) -> DataFrame:
    """Typed altitude series of one telemetry target, exact label match.

    A kept row whose time or altitude does not type stops the job. ``more``
    names further feed columns to keep as they are.
    """
    kept = clean_inms(raw).where((F.col("target") == F.lit(target)) & F.col("alt_t").isNotNull())
    parsed = kept.select(
        "sclk", "alt_t", *more,
        wallclock(F.col("sclk")).alias("_time"),
        decimal_text(F.col("alt_t"), *ALTITUDE_TYPE).alias("_altitude"),
    )
    typed = parsed.where(all_typed([("_altitude", "alt_t")])).select(
        strict(F.col("_time"), F.col("sclk"), "sclk").alias("time_stamp"), *more,
        F.col("_altitude").alias("altitude"),
    )
    return _with_week(typed)


def _lenient_series(raw: DataFrame, *others: str) -> DataFrame:
    return clean_inms(raw).where(F.col("alt_t").isNotNull()).select(
        "target", *others,
        wallclock(F.col("sclk")).alias("time_stamp"),
        decimal_text(F.col("alt_t"), *ALTITUDE_TYPE).alias("altitude"),
    ).where(F.col("time_stamp").isNotNull() & F.col("altitude").isNotNull())


def altitudes_all_targets(raw: DataFrame) -> DataFrame:
    """Typed altitude series of every target; rows that do not type are left out."""
    return _with_week(_lenient_series(raw))


def approach_errors(raw: DataFrame) -> DataFrame:
    """Each target's predicted closest approaches beside the measured ones.

    ``error_seconds`` is negative when the approach came early. Readings
    without a usable prediction are left out. The lowest altitude comes from
    one row per distinct altitude, so the readings are shuffled once.
    """
    series = _lenient_series(raw, "time_ca").withColumn("predicted", wallclock(F.col("time_ca")))
    levels = series.where(F.col("predicted").isNotNull()).groupBy("target", "predicted", "altitude").agg(
        F.min("time_stamp").alias("first"), F.max("time_stamp").alias("last"), F.count("*").alias("n"))
    lows = levels.groupBy("target", "predicted").agg(
        F.min(F.struct("altitude", "first", "last")).alias("low"), F.sum("n").alias("readings"))
    nadirs = lows.select("target", "predicted", F.col("low.altitude").alias("altitude"),
                         midpoint(F.col("low.first"), F.col("low.last")).alias("nadir"), "readings")
    return nadirs.select("target", "predicted", "altitude", "nadir",
                         seconds_between(F.col("nadir"), F.col("predicted")).alias("error_seconds"), "readings")


def inms_quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows set aside, with the first reason that applies.

    'junk' (no reading time, or a header line), then, for rows with an
    altitude, 'bad_time' and 'bad_altitude'. Non-junk rows without an
    altitude are not reported.
    """
    judged = raw.select(
        "sclk", "target", "alt_t",
        wallclock(F.col("sclk")).isNotNull().alias("_time_ok"),
        decimal_text(F.col("alt_t"), *ALTITUDE_TYPE).isNotNull().alias("_alt_ok"),
    )
    reason = (
        F.when(junk_row("sclk", HEADER_TEXT), F.lit("junk"))
        .when(F.col("alt_t").isNull(), F.lit(None))
        .when(~F.col("_time_ok"), F.lit("bad_time"))
        .when(~F.col("_alt_ok"), F.lit("bad_altitude"))
    )
    return (
        judged.select(reason.alias("reason"), "sclk", "target", "alt_t")
        .where(F.col("reason").isNotNull())
    )


def inms_repeated_readings(raw: DataFrame) -> DataFrame:
    """Complete rows re-sent identically (all 76 columns), with their copies."""
    repeated = repeated_rows(clean_inms(raw), INMS_COLUMNS, "copies")
    return repeated.select(*INMS_SHOWN, "copies")


# Telemetry columns typed as small integer codes and counts; all other
# measurement columns are typed as doubles.
_INTEGER_COLUMNS = {
    "data_reliability", "table_set_id", "coadd_cnt", "osp_fil_1_status",
    "oss_fil_2_status", "csp_fil_3_status", "css_fil_4_status", "seq_table",
    "cyc_num", "cyc_table", "scan_num", "trap_table", "sw_table", "mass_table",
    "focus_table", "da_table", "velocity_comp", "ipnum",
}
_COUNT_COLUMNS = {"c1counts", "c2counts"}
_TIME_COLUMNS = {"sclk", "uttime", "time_ca"}
_TEXT_COLUMNS = {"target", "source"}


def typed_inms(raw: DataFrame) -> DataFrame:
    """All 76 telemetry columns in numeric or time types; junk rows dropped.

    Times are wall-clock ``timestamp_ntz``; codes are ints, counts longs,
    altitude ``decimal(10,3)`` and other measures doubles. Text that does not
    type becomes NULL here; the strict series and the quarantine report
    are where untypeable values surface.
    """
    out = []
    for c in INMS_COLUMNS:
        col = F.col(c)
        if c in _TIME_COLUMNS:
            out.append(wallclock(col).alias(c))
        elif c in _TEXT_COLUMNS:
            out.append(col)
        elif c == "alt_t":
            out.append(decimal_text(col, *ALTITUDE_TYPE).alias(c))
        elif c in _INTEGER_COLUMNS:
            out.append(col.try_cast("int").alias(c))
        elif c in _COUNT_COLUMNS:
            out.append(col.try_cast("long").alias(c))
        else:
            out.append(col.try_cast("double").alias(c))
    return clean_inms(raw).select(*out)


# ---------------------------------------------------------- weekly reports

def weekly_min_altitude(alts: DataFrame) -> DataFrame:
    return group_minimum(alts, WEEK, "altitude").select(*WEEK, "altitude")


def weekly_low_readings(alts: DataFrame) -> DataFrame:
    """Every reading at its week's minimum altitude; ties and repeats kept.

    The weekly minima hold at most 53 rows per four-digit year, so they are
    broadcast.
    """
    return rows_at_group_minimum(alts, WEEK, "altitude", broadcast_minima=True).select(
        *SERIES_COLUMNS
    )


def low_time_all(alts: DataFrame) -> DataFrame:
    """Per (altitude, year, week): midpoint time of the readings there."""
    return midpoint_by(alts, ["altitude", *WEEK], "time_stamp", "low_time")


def weekly_reading_bounds(alts: DataFrame) -> DataFrame:
    return time_bounds(alts, WEEK, "time_stamp")


def weekly_lows(alts: DataFrame, week_keys: list[str] = WEEK) -> DataFrame:
    """Per week: the lowest altitude and the midpoint time of the readings at it."""
    return lowest_with_midpoint(alts, week_keys, "altitude", "time_stamp",
                                broadcast_minima=True)


def _named(lows: DataFrame, order: list[str]) -> DataFrame:
    numbered = dense_ids(lows, order, "id", bounded=True)
    return numbered.withColumn("name", sequence_label("E-", F.col("id")))


def flybys_with_weeks(alts: DataFrame) -> DataFrame:
    """Flybys keeping each row's (year, week) bucket, for joins by week."""
    return _named(weekly_lows(alts), ["time_stamp", *WEEK])


def flybys(alts: DataFrame) -> DataFrame:
    """Each week's lowest altitude and nadir time, numbered E-0, E-1, ... in time order.

    ``start_time`` and ``end_time`` are kept as always-NULL placeholders.
    """
    return flybys_with_weeks(alts).select(
        "id", "time_stamp", "altitude", "name",
        F.lit(None).cast("timestamp").alias("start_time"),
        F.lit(None).cast("timestamp").alias("end_time"),
    )


def flybys_iso_year(alts: DataFrame) -> DataFrame:
    """As :func:`flybys`, bucketed by ISO week-based year and ISO week."""
    keyed = alts.withColumn("iso_year", iso_week_year(F.col("time_stamp")).cast("int"))
    lows = weekly_lows(keyed, ["iso_year", "week"])
    return _named(lows, ["time_stamp", "iso_year", "week"]).select(
        "id", "iso_year", "week", "time_stamp", "altitude", "name"
    )


def nadirs_by_altitude(alts: DataFrame) -> DataFrame:
    """Weekly minima merged by equal altitude, each with one midpoint time."""
    return minima_merged_by_value(alts, [], WEEK, "altitude", "time_stamp", "nadir",
                                  broadcast_minima=True).select("nadir", "altitude")


def flybys_all_targets(alts_all: DataFrame) -> DataFrame:
    """Weekly lows of every target, numbered per target in time order."""
    keys = ["target", *WEEK]
    lows = lowest_with_midpoint(alts_all, keys, "altitude", "time_stamp")
    numbered = dense_ids(lows, ["time_stamp", *WEEK], "n", partition_by=["target"], bounded=True)
    return numbered.select("target", "year", "week", "altitude", "time_stamp", "n")


def nadirs_all_targets(alts_all: DataFrame) -> DataFrame:
    return minima_merged_by_value(alts_all, ["target"], WEEK, "altitude", "time_stamp",
                                  "nadir").select("target", "altitude", "nadir")


def readings_by_pass(alts: DataFrame, below_km: int = 10000, gap_hours: int = 12, *more: str) -> DataFrame:
    """Readings below ``below_km``, each with ``pass_start``, the first time of its pass; written once."""
    low = materialize(alts.where(F.col("altitude") < F.lit(below_km)).select("time_stamp", "altitude", *more), "low_readings")
    return session_starts(low, "time_stamp", gap_hours * 3600, "pass_start")


def pass_profiles(alts: DataFrame) -> DataFrame:
    """Every low reading with its seconds before (negative) or after its pass's nadir time."""
    marked = readings_by_pass(alts)
    passes = _passes(marked).select("pass_no", F.col("first_time").alias("pass_start"), "nadir")
    return marked.join(F.broadcast(passes), "pass_start").select(
        "pass_no", "time_stamp", "altitude", seconds_between(F.col("time_stamp"), F.col("nadir")).alias("seconds"))


def pass_tracks(alts: DataFrame) -> DataFrame:
    """The altitude of each pass at every full minute from its nadir, on straight lines between readings.

    Of several readings at one time only the lowest counts. Passes never overlap,
    so the nearest readings before and after a moment of a pass belong to it.
    """
    marked = readings_by_pass(alts)
    minute = 60 * MICROS_PER_SECOND
    first, last, nadir = (ntz_micros(F.col(c)) for c in ("first_time", "last_time", "nadir"))
    minutes = F.sequence(F.ceil((first - nadir) / minute), F.floor((last - nadir) / minute)).cast("array<int>")
    moments = F.transform(minutes, lambda m: F.struct(m.alias("minute"), (nadir + m.cast("long") * F.lit(minute)).alias("at")))
    moments = _passes(marked).select("pass_no", F.explode(moments).alias("moment")).select("pass_no", "moment.*")
    series = marked.select(ntz_micros(F.col("time_stamp")).alias("time"), "altitude")
    # The next reading is the latest one when time runs backwards.
    before = latest_before(moments, "at", series, "time", "before").withColumn("back", -F.col("at"))
    both = latest_before(before, "back", series.withColumn("time", -F.col("time")), "time", "after")
    low, high = F.col("before.altitude").cast("double"), F.col("after.altitude").cast("double")
    span = -F.col("after.time") - F.col("before.time")
    between = low + (high - low) * (F.col("at") - F.col("before.time")) / span
    return both.select("pass_no", "minute", ntz_from_micros(F.col("at")).alias("time_stamp"),
                       F.when(span == 0, low).otherwise(between).alias("altitude"))


def pass_mass_spectra(raw: DataFrame) -> DataFrame:
    """Per Enceladus pass, ion source and mass per charge: readings, and what both detectors counted.

    ``raw`` is the telemetry feed. Masses written differently, such as 12 and 12.0,
    are one. A mass or count that does not type stops the job.
    """
    measured = ["source", "mass_per_charge", "c1counts", "c2counts"]
    marked = readings_by_pass(flyby_altitudes(raw, TARGET, *measured), 10000, 12, *measured)
    passes = F.broadcast(_passes(marked).select("pass_no", F.col("first_time").alias("pass_start")))

    def typed(column: str, parsed: Column) -> Column:
        return strict(parsed, F.col(column), column)

    counts = marked.join(passes, "pass_start").select(
        "pass_no", "source", typed("mass_per_charge", decimal_text(F.col("mass_per_charge"), 10, 3)).alias("mass_per_charge"),
        *[typed(c, F.col(c).try_cast("long")).alias(c) for c in ("c1counts", "c2counts")])
    return counts.groupBy("pass_no", "source", "mass_per_charge").agg(
        F.count("*").alias("readings"), F.sum("c1counts").alias("c1_total"), F.sum("c2counts").alias("c2_total"))


def enceladus_passes(alts: DataFrame, below_km: int = 10000,
                     gap_hours: int = 12) -> DataFrame:
    """Low readings grouped into passes split by gaps over ``gap_hours``.

    Per pass: its span, lowest altitude, nadir time at that altitude and
    reading count. Passes are at least ``gap_hours`` apart, so there are at
    most (time span / gap) + 1 of them and numbering them in one window is safe.
    """
    return _passes(readings_by_pass(alts, below_km, gap_hours))


def _passes(marked: DataFrame) -> DataFrame:
    spans = marked.groupBy("pass_start").agg(
        F.min("time_stamp").alias("first_time"),
        F.max("time_stamp").alias("last_time"),
        F.count(F.lit(1)).alias("readings"),
    )
    lows = lowest_with_midpoint(marked, ["pass_start"], "altitude", "time_stamp", "nadir", broadcast_minima=True)
    passes = spans.join(lows, "pass_start")
    numbered = dense_ids(passes, ["first_time"], "pass_no", bounded=True)
    return numbered.select("pass_no", "first_time", "last_time", "altitude", "nadir",
                           F.col("readings").cast("long"))


# ------------------------------------------------------------ job entries

def run_clean_inms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned telemetry table (76 columns); return its shown columns."""
    cleaned = publish_table(clean_inms(read_inms(spark, data_dir)), "cleaned_inms")
    return cleaned.select(*INMS_SHOWN)


def run_flyby_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(flyby_altitudes(read_inms(spark, data_dir)), "flyby_altitudes")


def run_altitudes_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return altitudes_all_targets(read_inms(spark, data_dir))


def run_inms_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(inms_quarantine(read_inms(spark, data_dir)), "inms_quarantine")


def run_inms_repeated_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inms_repeated_readings(read_inms(spark, data_dir))


def run_typed_inms(spark: SparkSession, data_dir: str) -> DataFrame:
    return typed_inms(read_inms(spark, data_dir))


def run_weekly_min_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_min_altitude(flyby_altitudes(read_inms(spark, data_dir)))


def run_weekly_low_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_low_readings(flyby_altitudes(read_inms(spark, data_dir)))


def run_low_time_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return low_time_all(flyby_altitudes(read_inms(spark, data_dir)))


def run_weekly_reading_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_reading_bounds(flyby_altitudes(read_inms(spark, data_dir)))


def run_flybys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build flybys from the raw feed and write the flybys table."""
    return publish_table(flybys(flyby_altitudes(read_inms(spark, data_dir))), "flybys")


def run_flybys_iso_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return flybys_iso_year(flyby_altitudes(read_inms(spark, data_dir)))


def run_nadirs_by_altitude(spark: SparkSession, data_dir: str) -> DataFrame:
    return nadirs_by_altitude(flyby_altitudes(read_inms(spark, data_dir)))


def run_flybys_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return flybys_all_targets(altitudes_all_targets(read_inms(spark, data_dir)))


def run_nadirs_all_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return nadirs_all_targets(altitudes_all_targets(read_inms(spark, data_dir)))


def run_approach_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return approach_errors(read_inms(spark, data_dir))


def run_pass_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_profiles(flyby_altitudes(read_inms(spark, data_dir)))


def run_pass_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_tracks(flyby_altitudes(read_inms(spark, data_dir)))


def run_pass_mass_spectra(spark: SparkSession, data_dir: str) -> DataFrame:
    return pass_mass_spectra(read_inms(spark, data_dir))


def run_enceladus_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    return enceladus_passes(flyby_altitudes(read_inms(spark, data_dir)))
