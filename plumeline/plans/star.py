"""Plan jobs: normalise the activity plan into five lookups and an events fact.

Each lookup holds the distinct values of one plan column, NULL included,
numbered 1..n by code point order with NULL last. Labels are compared
exactly: 'Flyby' and 'Flyby ' are two rows, and '' differs from NULL. The
events fact has one row per plan row, repeats included, with the start time
as a UTC instant and each label replaced by its lookup id.

All five lookups are built in one pass: the plan is unpivoted to
(lookup, description) pairs, made distinct with map-side combining, and
numbered per lookup.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.labels import folded
from plumeline.functions.strict import strict
from plumeline.functions.times import MICROS_PER_DAY, MICROS_PER_SECOND, instant, utc_date
from plumeline.operators.checks import (
    VIOLATION_COLUMNS,
    duplicate_or_null_keys,
    raise_if_any,
    row_rule_violations,
    union_all,
)
from plumeline.operators.duplicates import repeated_rows
from plumeline.operators.keys import dense_ids
from plumeline.schemas import PLAN_COLUMNS
from plumeline.session import run_dir
from plumeline.sources.feeds import read_feed_table, table_path
from plumeline.sources.tables import materialize, name_table, publish_table, replace_table

# Lookup name, plan column it is built from, and the events column holding its id.
LOOKUPS = [
    ("event_types", "library_definition", "event_type_id"),
    ("requests", "request_name", "request_id"),
    ("spass_types", "spass_type", "spass_type_id"),
    ("targets", "target", "target_id"),
    ("teams", "team", "team_id"),
]
EVENT_COLUMNS = ["id", "time_stamp", "title", "description", "event_type_id",
                 "spass_type_id", "target_id", "team_id", "request_id"]
TITLE_LIMIT = 500
TARGET = "Enceladus"


def read_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(data_dir, "master_plan"), "master_plan")


# ----------------------------------------------------------------- lookups

def _unpivot(plan: DataFrame, pairs: list[tuple[str, str]], name_col: str,
             value_col: str) -> DataFrame:
    entries = F.array(*[
        F.struct(F.lit(name).alias(name_col), F.col(col).alias(value_col))
        for name, col in pairs
    ])
    return plan.select(F.explode(entries).alias("_e")).select(f"_e.{name_col}", f"_e.{value_col}")


def build_lookups(plan: DataFrame) -> DataFrame:
    """(lookup, description, id) for all five lookups."""
    pairs = [(name, col) for name, col, _ in LOOKUPS]
    distinct = _unpivot(plan, pairs, "lookup", "description").distinct()
    return _numbered_labels(distinct)


def _numbered_labels(distinct: DataFrame) -> DataFrame:
    return dense_ids(distinct, ["description"], "id", partition_by=["lookup"]).select(
        "lookup", "description", "id"
    )


def new_lookup_rows(plan: DataFrame, known: DataFrame) -> DataFrame:
    """Rows for the plan's labels that ``known`` (lookup, description, id) lacks, NULL included.

    They are numbered in the order of :func:`build_lookups`, from each lookup's highest id on.
    """
    pairs = [(name, col) for name, col, _ in LOOKUPS]
    labels = _unpivot(plan, pairs, "lookup", "description").distinct()
    old = known.select(F.col("lookup").alias("_lookup"), F.col("description").alias("_description"))
    same = (F.col("lookup") == F.col("_lookup")) & F.col("description").eqNullSafe(F.col("_description"))
    highest = known.groupBy("lookup").agg(F.max("id").alias("_highest"))
    return (_numbered_labels(labels.join(old, same, "left_anti")).join(F.broadcast(highest), "lookup", "left")
            .select("lookup", "description", (F.col("id") + F.coalesce("_highest", F.lit(0))).alias("id")))


def lookup_table(lookups: DataFrame, name: str) -> DataFrame:
    """One lookup as its own (description, id) table."""
    return lookups.where(F.col("lookup") == F.lit(name)).select("description", "id")


# ------------------------------------------------------------------ events

def typed_plan(plan: DataFrame) -> DataFrame:
    """Plan rows with the start instant and the stored title; stops on bad rows.

    A NULL or unparseable start time, or a title over 500 characters once
    trailing spaces are cut, stops the job.
    """
    start = F.col("start_time_utc")
    # Parse in a projection of its own, so the check below reads the parsed
    # column instead of repeating the parse inside a conditional.
    parsed = plan.select(*PLAN_COLUMNS, instant(start).alias("_instant"))
    missing = F.raise_error(F.lit("start_time_utc is null"))
    time_stamp = F.when(start.isNull(), missing).otherwise(
        strict(F.col("_instant"), start, "start_time_utc")
    )
    title = F.col("title")
    too_long = F.concat(F.lit("title longer than 500 characters: "), F.substring(title, 1, 60))
    stored_title = (
        F.when(F.length(F.rtrim(title)) > TITLE_LIMIT, F.raise_error(too_long))
        .when(F.length(title) > TITLE_LIMIT, F.substring(title, 1, TITLE_LIMIT))
        .otherwise(title)
    )
    return parsed.select(
        time_stamp.alias("time_stamp"), stored_title.alias("stored_title"), *PLAN_COLUMNS
    )


def numbered_plan(plan: DataFrame) -> DataFrame:
    """Typed plan rows with the ids that their events get."""
    return dense_ids(typed_plan(plan), ["time_stamp", "stored_title", "description", *PLAN_COLUMNS], "id")


def running_seconds(duration: Column) -> Column:
    """Seconds of a duration written as days and clock time (``001T06:30:00``); NULL for other text."""
    days, hours, minutes, seconds = (F.substring(duration, at, n).try_cast("long") for at, n in ((1, 3), (5, 2), (8, 2), (11, 2)))
    return F.when(duration.rlike(r"^\d{3}T([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"),
                  ((days * 24 + hours) * 60 + minutes) * 60 + seconds)


def team_workload(plan: DataFrame) -> DataFrame:
    """Per team and UTC month: running activities, the most at once, time covered and time planned.

    Starts and ends are first summed up for each moment, so the sweep over a team's
    month has at most one row for each moment of that month, however many activities it has.
    """
    start = F.unix_micros("time_stamp")
    runs = typed_plan(plan).select("team", start.alias("start"), (
        start + running_seconds(F.col("duration")) * MICROS_PER_SECOND).alias("end")).where("end > start")

    def month_of(micros: Column) -> Column:
        return F.trunc(F.date_from_unix_date(F.floor(micros / MICROS_PER_DAY).cast("int")), "month")

    def begin(month: Column) -> Column:
        return F.unix_date(month).cast("long") * MICROS_PER_DAY

    months = F.sequence(month_of(F.col("start")), month_of(F.col("end") - 1), F.expr("interval 1 month"))
    parts = runs.withColumn("month", F.explode(months)).select(
        "team", "month", F.greatest("start", begin(F.col("month"))).alias("start"),
        F.least("end", begin(F.add_months("month", 1))).alias("end"))
    moments = parts.select("team", "month", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change"), (F.col("end") - F.col("start")).alias("planned")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("planned")),
    )).alias("m")).groupBy("team", "month", "m.at").agg(
        F.sum("m.change").alias("change"), F.count_if(F.col("m.change") > 0).alias("starts"), F.sum("m.planned").alias("planned"))
    in_order = Window.partitionBy("team", "month").orderBy("at")
    swept = moments.select("*", F.sum("change").over(in_order).alias("running"), F.lead("at").over(in_order).alias("next"))
    busy = F.when(F.col("running") > 0, F.col("next") - F.col("at")).otherwise(0)
    return swept.groupBy("team", "month").agg(
        F.sum("starts").alias("activities"), F.max("running").alias("peak"),
        F.floor(F.sum(busy) / MICROS_PER_SECOND).alias("busy_seconds"),
        F.floor(F.sum("planned") / MICROS_PER_SECOND).alias("planned_seconds"))


def build_events(plan: DataFrame, lookups: DataFrame, after: int = 0) -> DataFrame:
    """The events fact: one row per plan row, with the ids that follow ``after`` in a fixed order.

    Ids follow time_stamp, title, description and then the raw columns in
    feed order, NULLs last; identical rows take consecutive ids. Each label
    becomes its lookup's id by exact match; a NULL label gives a NULL id.
    """
    out = numbered_plan(plan)
    for name, column, id_col in LOOKUPS:
        table = lookup_table(lookups, name).select(
            F.col("description").alias(f"_{id_col}_label"), F.col("id").alias(id_col)
        )
        out = out.join(table, F.col(column) == F.col(f"_{id_col}_label"), "left")
    return out.select(
        (F.col("id") + after).alias("id"), "time_stamp", F.col("stored_title").alias("title"), "description",
        "event_type_id", "spass_type_id", "target_id", "team_id", "request_id",
    )


def events_integrity(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Every broken rule in events and the lookups; empty for a sound build.

    Few passes: one grouping of event ids, one of (lookup, id) over all five
    lookups, one pass of per-row rules, and one anti-join of the events'
    non-NULL foreign keys, unpivoted to (lookup, key), against the lookups'
    (lookup, id) pairs. Spark broadcasts lookups whose size in bytes allows it.
    """
    checks = [duplicate_or_null_keys(events, "id", "events")]
    lookup_ids = lookups.groupBy("lookup", "id").agg(F.count(F.lit(1)).alias("_n"))
    checks.append(lookup_ids.where(F.col("id").isNull() | (F.col("_n") > 1)).select(
        F.col("lookup").alias("table_name"), F.lit("duplicate_id").alias("violation"),
        F.col("id").cast("long").alias("row_id"), F.lit(None).cast("string").alias("column_name"),
    ))
    keys = events.select("id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("_lookup"), F.lit(id_col).alias("column_name"),
                 F.col(id_col).alias("_key"))
        for name, _, id_col in LOOKUPS
    ])).alias("_f")).select("id", "_f.*").where(F.col("_key").isNotNull())
    parents = lookups.select(F.col("lookup").alias("_parent_lookup"),
                             F.col("id").alias("_parent_id")).distinct()
    orphans = keys.join(
        parents,
        (F.col("_lookup") == F.col("_parent_lookup")) & (F.col("_key") == F.col("_parent_id")),
        "left_anti",
    )
    checks.append(orphans.select(
        F.lit("events").alias("table_name"), F.lit("missing_parent").alias("violation"),
        F.col("id").cast("long").alias("row_id"), "column_name",
    ))
    checks.append(row_rule_violations(events, "id", "events", [
        ("null_time_stamp", F.col("time_stamp").isNull(), None),
        ("title_too_long", F.length("title") > TITLE_LIMIT, None),
    ]))
    return union_all(checks).select(*VIOLATION_COLUMNS)


def plan_violations(plan: DataFrame) -> DataFrame:
    """Plan rows that would break the events table, once per rule broken."""
    start = F.col("start_time_utc")
    rules = F.array(
        F.when(start.isNull(), F.lit("start_time_null")),
        F.when(start.isNotNull() & instant(start).isNull(), F.lit("start_time_unparseable")),
        F.when(F.length(F.rtrim(F.col("title"))) > TITLE_LIMIT, F.lit("title_too_long")),
    )
    flagged = plan.select(F.explode(F.filter(rules, lambda r: r.isNotNull())).alias("rule"),
                          *PLAN_COLUMNS)
    return flagged


def plan_repeated_rows(plan: DataFrame) -> DataFrame:
    return repeated_rows(plan, PLAN_COLUMNS, "copies").select(*PLAN_COLUMNS, "copies")


def events_labelled(events: DataFrame, lookups: DataFrame) -> DataFrame:
    """Events with their five lookup ids turned back into labels."""
    out = events
    labels = {"event_types": "event_type", "spass_types": "spass_type", "targets": "target",
              "teams": "team", "requests": "request"}
    for name, _, id_col in LOOKUPS:
        table = lookup_table(lookups, name).select(
            F.col("id").alias(f"_{id_col}_key"), F.col("description").alias(labels[name])
        )
        out = out.join(table, F.col(id_col) == F.col(f"_{id_col}_key"), "left")
    return out.select("id", "time_stamp", "title", "event_type", "spass_type", "target",
                      "team", "request")


def target_events(events: DataFrame, lookups: DataFrame, target: str = TARGET) -> DataFrame:
    """Typed events of one plan target, labelled, dated and in time order.

    The target label matches exactly; lookup labels are unique, so at most
    one target id matches and it is broadcast. Events without a type drop out.
    """
    target_ids = lookup_table(lookups, "targets").where(
        F.col("description") == F.lit(target)
    ).select(F.col("id").alias("_target_key"))
    types = lookup_table(lookups, "event_types").select(
        F.col("id").alias("_type_key"), F.col("description").alias("event")
    )
    chosen = events.join(F.broadcast(target_ids), F.col("target_id") == F.col("_target_key"),
                         "left_semi")
    typed = chosen.join(types, F.col("event_type_id") == F.col("_type_key"))
    dated = typed.select("id", "title", "description", "time_stamp",
                         utc_date(F.col("time_stamp")).alias("date"), "event")
    return dense_ids(dated, ["time_stamp", "id"], "pos")


def label_variants(plan: DataFrame, inms: DataFrame) -> DataFrame:
    """Labels that differ only in case or surrounding white space.

    For each source column, a label is reported when its folded form (white
    space trimmed, lower-cased) is shared by at least two distinct raw labels.
    """
    plan_pairs = [(f"master_plan.{c}", c) for c in
                  ["team", "spass_type", "target", "request_name", "library_definition"]]
    labels = _unpivot(plan, plan_pairs, "source", "label").unionByName(
        inms.select(F.lit("inms.target").alias("source"), F.col("target").alias("label"))
    )
    counted = (
        labels.where(F.col("label").isNotNull())
        .groupBy("source", "label").agg(F.count(F.lit(1)).alias("row_count"))
        .withColumn("folded", folded(F.col("label")))
    )
    variants = (
        counted.groupBy("source", "folded").agg(F.count(F.lit(1)).alias("_variants"))
        .where(F.col("_variants") >= 2)
        .select(F.col("source").alias("_s"), F.col("folded").alias("_f"))
    )
    return counted.join(
        variants, (F.col("source") == F.col("_s")) & (F.col("folded") == F.col("_f")), "left_semi"
    ).select("source", "folded", "label", F.col("row_count").cast("long"))


def approx_lookup_cardinality(plan: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL values of each lookup column, in one pass.

    HyperLogLog sketches merge map-side, so the cost does not depend on
    how the values are spread.
    """
    pairs = [(col, col) for _, col, _ in LOOKUPS]
    values = _unpivot(plan, pairs, "column_name", "value")
    return values.groupBy("column_name").agg(
        F.approx_count_distinct("value", relative_error).cast("long").alias("approx_distinct")
    )


# ------------------------------------------------------------ job entries

def built_star(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Lookups (written to the shared folder, as they are read many times) and events.

    Events stay a plan: they are cheap to recompute from the written lookups
    and the numbered plan rows, cheaper than writing a staging copy of the
    fact table.
    """
    plan = read_plan(spark, data_dir)
    lookups = materialize(build_lookups(plan), "lookups")
    return lookups, build_events(plan, lookups)


def write_lookup_tables(lookups: DataFrame, out_dir: str) -> None:
    """Write each lookup as its own table under ``out_dir``, as concurrent jobs."""
    names = [name for name, _, _ in LOOKUPS]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        list(pool.map(lambda n: replace_table(lookup_table(lookups, n), f"{out_dir}/{n}"), names))


def run_build_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five lookups, check their ids and write each as a table."""
    lookups = materialize(build_lookups(read_plan(spark, data_dir)), "lookups")
    checks = [duplicate_or_null_keys(lookup_table(lookups, n), "id", n) for n, _, _ in LOOKUPS]
    raise_if_any(union_all(checks), "lookup ids")
    folder = run_dir(spark, "lookup_tables")
    write_lookup_tables(lookups, folder)
    for name, _, _ in LOOKUPS:
        name_table(spark, name, f"{folder}/{name}")
    return lookups


def run_build_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write events, check the written rows, and only then let the table's name mean them."""
    lookups, events = built_star(spark, data_dir)
    folder = run_dir(spark, "events")
    events = replace_table(events, folder)
    raise_if_any(events_integrity(events, lookups), "events")
    name_table(spark, "events", folder)
    return events


def run_events_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = built_star(spark, data_dir)
    return events_integrity(events, lookups)


def run_events_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = built_star(spark, data_dir)
    return events_labelled(events, lookups)


def run_target_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the target's event view and write it as a table."""
    lookups, events = built_star(spark, data_dir)
    return publish_table(target_events(events, lookups), "enceladus_events")


def run_team_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_workload(read_plan(spark, data_dir))


def run_plan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish_table(plan_violations(read_plan(spark, data_dir)), "plan_violations")


def run_plan_repeated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_repeated_rows(read_plan(spark, data_dir))


def run_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = read_plan(spark, data_dir)
    inms = read_feed_table(spark, table_path(data_dir, "inms"), "inms")
    return label_variants(plan, inms)


def run_approx_lookup_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_lookup_cardinality(read_plan(spark, data_dir))
