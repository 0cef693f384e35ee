"""Impact jobs: type the dust-analyser feed and report what it cannot accept.

Times are wall-clock (the feed's layouts, no zone), ids and counter channels
are 32-bit integers, and the counter marker ``'** '`` (two asterisks and a
space) means no counter. Measures are fixed-scale decimals parsed straight
from their text and rounded half away from zero, so any mass or charge below
0.05 becomes 0.0. Both counter columns are guarded against the marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.functions.strict import all_typed, decimal_text, double_text, int_text, strict, without_marker
from plumeline.functions.times import wallclock
from plumeline.operators.duplicates import repeated_keys
from plumeline.operators.keys import dense_ids
from plumeline.schemas import CDA_COLUMNS
from plumeline.sources.feeds import read_feed_table, table_path
from plumeline.sources.tables import publish_table

NO_COUNTER = "** "
# Typed measure, raw column, decimal precision and scale.
MEASURES = [
    ("sun_distance_au", "spacecraft_sun_distance", 6, 4),
    ("saturn_distance_rads", "spacecraft_saturn_distance", 8, 2),
    ("x_velocity", "spacecraft_x_velocity", 6, 2),
    ("y_velocity", "spacecraft_y_velocity", 6, 2),
    ("z_velocity", "spacecraft_z_velocity", 6, 2),
    ("particle_charge", "particle_charge", 4, 1),
    ("particle_mass", "particle_mass", 4, 1),
]
IMPACT_COLUMNS = ["id", "time_stamp", "impact_date", "counter", "counter_number",
                  *[m[0] for m in MEASURES]]


def read_cda(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(data_dir, "cda"), "cda")


def impact_rows(raw: DataFrame, measures: list[tuple[str, str, int, int]] = MEASURES, **more: Column) -> DataFrame:
    """One typed row per feed row, repeats kept; untypeable text stops the job.

    ``measures`` are the measures to type, and ``more`` are further columns made from the feed's.
    """
    counter_text = without_marker(F.col("counter_number"), NO_COUNTER)
    parsed = raw.select(
        "event_id", "impact_event_time", counter_text.alias("counter_number"),
        *[F.col(src) for _, src, _, _ in measures],
        int_text(F.col("event_id")).alias("_id"),
        wallclock(F.col("impact_event_time")).alias("_time"),
        int_text(counter_text).alias("_counter"),
        *[decimal_text(F.col(src), p, s).alias(f"_{name}") for name, src, p, s in measures],
        *[column.alias(name) for name, column in more.items()],
    )
    checked = parsed.where(all_typed([
        ("_id", "event_id"), ("_counter", "counter_number"), *[(f"_{name}", src) for name, src, _, _ in measures]]))
    typed = checked.select(
        F.col("_id").alias("id"),
        strict(F.col("_time"), F.col("impact_event_time"), "impact_event_time").alias("time_stamp"),
        F.col("_counter").alias("counter"), *[F.col(f"_{name}").alias(name) for name, *_ in measures], *more,
    )
    return typed.select(
        "id", "time_stamp", F.to_date("time_stamp").alias("impact_date"), "counter",
        F.col("counter").alias("counter_number"), *[m[0] for m in measures], *more,
    )


def cda_impacts(raw: DataFrame) -> DataFrame:
    """Typed impacts numbered by ``seq``: time (NULLs last), then id, then the rest."""
    order = ["time_stamp", *[c for c in IMPACT_COLUMNS if c != "time_stamp"]]
    return dense_ids(impact_rows(raw), order, "seq").select("seq", *IMPACT_COLUMNS)


def impacts_merged(raw: DataFrame) -> DataFrame:
    """Each impact once: the one value that its versions give for each column, or NULL where they disagree.

    ``versions`` counts an id's rows and ``disputed`` names the columns with
    different values. A version without a value does not count against others.
    Mass and charge are taken as written, not rounded to a decimal scale.
    """
    exact = ["particle_mass", "particle_charge"]
    rows = impact_rows(raw, [m for m in MEASURES if m[0] not in exact],
                       **{c: strict(double_text(F.col(c)), F.col(c), c) for c in exact})
    columns = ["time_stamp", "counter", *[m[0] for m in MEASURES if m[0] not in exact], *exact]
    bounds = rows.groupBy("id").agg(F.count("*").alias("versions"), *[
        F.struct(F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns])
    differ = [F.when(F.col(f"{c}.low") != F.col(f"{c}.high"), F.lit(c)) for c in sorted(columns)]
    return bounds.select(
        "id", "versions", *[F.when(F.col(f"{c}.low") == F.col(f"{c}.high"), F.col(f"{c}.low")).alias(c) for c in columns],
        F.array_compact(F.array(*differ)).alias("disputed"))


def impacts_by_saturn_distance(typed: DataFrame) -> DataFrame:
    """Impacts and their total particle mass per month and whole Saturn radius of distance.

    Impacts without a time or a distance form groups with a NULL there.
    """
    return typed.groupBy(
        F.trunc("impact_date", "month").alias("month"),
        F.floor("saturn_distance_rads").cast("int").alias("distance_bin"),
    ).agg(F.count("*").alias("impacts"), F.sum("particle_mass").cast("decimal(14,1)").alias("mass_total"))


def cda_quarantine(raw: DataFrame) -> DataFrame:
    """One row per feed row and column whose non-NULL text the typed table rejects."""
    checks = [
        ("event_id", int_text(F.col("event_id")).isNull()),
        ("impact_event_time", wallclock(F.col("impact_event_time")).isNull()),
        ("counter_number", (F.col("counter_number") != F.lit(NO_COUNTER))
         & int_text(F.col("counter_number")).isNull()),
        *[(src, decimal_text(F.col(src), p, s).isNull()) for _, src, p, s in MEASURES],
    ]
    entries = F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(name).alias("value"),
                 (F.col(name).isNotNull() & failed).alias("failed"))
        for name, failed in checks
    ])
    exploded = raw.select("event_id", F.explode(entries).alias("_c"))
    return exploded.where(F.col("_c.failed")).select(
        "event_id", F.col("_c.column_name").alias("column_name"), F.col("_c.value").alias("value")
    )


def cda_repeated_event_ids(raw: DataFrame) -> DataFrame:
    """Impact ids on two or more rows, with row and distinct-version counts."""
    return repeated_keys(raw, "event_id", CDA_COLUMNS)


def run_cda_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and number the impacts and write the impacts table."""
    return publish_table(cda_impacts(read_cda(spark, data_dir)), "impacts")


def run_impacts_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    return impacts_merged(read_cda(spark, data_dir))


def run_impacts_by_saturn_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return impacts_by_saturn_distance(impact_rows(read_cda(spark, data_dir)))


def run_cda_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(cda_quarantine(read_cda(spark, data_dir)), "cda_quarantine")


def run_cda_repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cda_repeated_event_ids(read_cda(spark, data_dir))
