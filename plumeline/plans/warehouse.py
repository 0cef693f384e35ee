"""Build the whole warehouse from the three raw feeds in one run, and keep it up to date.

Three independent branches: the plan (stage, build and check the lookups,
build, check and write events, the Enceladus event view), the telemetry
(stage, cleaned rows, the altitude series, flybys) and the impacts (stage,
typed impacts). A failed check raises before any table that depends on it is
written. Derived tables read their inputs back from the written tables, which
also cuts the lineage.

:func:`build_warehouse` writes the tables to folders. :func:`take_in` keeps them
as a set of tables that readers see change all at once, and adds later
deliveries to it: lookups, events and tables made row by row grow by the new
rows, and only tables that depend on all rows are written anew.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from functools import reduce
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.operators.checks import duplicate_or_null_keys, raise_if_any, union_all
from plumeline.plans import impacts, star, telemetry
from plumeline.sources.feeds import read_feed, table_path
from plumeline.sources.table_sets import TableSet
from plumeline.sources.tables import materialize, replace_table

LOOKUP_TABLES = [name for name, _, _ in star.LOOKUPS]
PLAN_TABLES = ["staged_master_plan", *LOOKUP_TABLES, "events", "enceladus_events"]
TELEMETRY_TABLES = ["staged_inms", "cleaned_inms", "flyby_altitudes", "flybys"]
IMPACT_TABLES = ["staged_cda", "impacts"]
TABLES = ["staged_master_plan", "staged_inms", "staged_cda", *LOOKUP_TABLES, "events", "enceladus_events",
          "cleaned_inms", "flyby_altitudes", "flybys", "impacts"]
#: Tables that every delivery writes anew, as they depend on all rows.
REWRITTEN = {"enceladus_events", "flybys", "impacts"}
#: The catalog database that holds the warehouse.
WAREHOUSE = "plumeline_warehouse"

#: Writes the rows that a delivery adds to a table, and reads them back.
Write = Callable[[DataFrame, str], DataFrame]
#: The rows that earlier deliveries gave a table, if there are any.
Earlier = Callable[[str], DataFrame | None]


def _with_earlier(rows: DataFrame, earlier: DataFrame | None) -> DataFrame:
    return rows if earlier is None else earlier.unionByName(rows)


def _take_in_plan(feed: DataFrame, write: Write, earlier: Earlier) -> None:
    plan = write(feed, "staged_master_plan")
    old_events = earlier("events")
    if old_events is None:
        lookups = new = materialize(star.build_lookups(plan), "lookups")
        last = 0
    else:
        old = reduce(DataFrame.union, [earlier(n).select(F.lit(n).alias("lookup"), "description", "id")
                                       for n in LOOKUP_TABLES])
        new = materialize(star.new_lookup_rows(plan, old), "lookups")
        lookups = old.unionByName(new)
        last = old_events.agg(F.max("id")).first()[0] or 0
    checks = [duplicate_or_null_keys(star.lookup_table(lookups, n), "id", n) for n in LOOKUP_TABLES]
    raise_if_any(union_all(checks), "lookup ids")
    with ThreadPoolExecutor(max_workers=len(LOOKUP_TABLES)) as pool:
        list(pool.map(lambda n: write(star.lookup_table(new, n), n), LOOKUP_TABLES))
    built = materialize(star.build_events(plan, lookups, last), "events")
    raise_if_any(star.events_integrity(built, lookups), "events")
    events = _with_earlier(write(built, "events"), old_events)
    write(star.target_events(events, lookups), "enceladus_events")


def _take_in_telemetry(feed: DataFrame, write: Write, earlier: Earlier) -> None:
    inms = write(feed, "staged_inms")
    write(telemetry.clean_inms(inms), "cleaned_inms")
    altitudes = write(telemetry.flyby_altitudes(inms), "flyby_altitudes")
    write(telemetry.flybys(_with_earlier(altitudes, earlier("flyby_altitudes"))), "flybys")


def _take_in_impacts(feed: DataFrame, write: Write, earlier: Earlier) -> None:
    cda = write(feed, "staged_cda")
    write(impacts.cda_impacts(_with_earlier(cda, earlier("staged_cda"))), "impacts")


def _run_all(spark: SparkSession, branches: list[Callable[[Write], None]], write: Write) -> None:
    """Run branches as concurrent jobs from one Spark-driver thread each.

    Within a branch each step waits for the one it reads. The first failure
    cancels the running jobs of all branches, lets none start another write,
    and is raised.
    """
    context, tag, failed = spark.sparkContext, f"warehouse-{uuid.uuid4().hex}", Event()

    def write_unless_failed(df: DataFrame, name: str) -> DataFrame:
        if failed.is_set():
            raise RuntimeError("stopped, as another branch failed")
        return write(df, name)

    def run(branch: Callable[[Write], None]) -> None:
        context.addJobTag(tag)
        try:
            branch(write_unless_failed)
        except Exception:
            failed.set()
            raise

    with ThreadPoolExecutor(max_workers=len(branches)) as pool:
        futures = [pool.submit(run, branch) for branch in branches]
        done, _ = wait(futures, return_when=FIRST_EXCEPTION)
        first = next((f.exception() for f in done if f.exception()), None)
        if first:
            context.cancelJobsWithTag(tag)
    if first:
        raise first


def _counts(spark: SparkSession, tables: list[str], read: Callable[[str], DataFrame]) -> DataFrame:
    with ThreadPoolExecutor(max_workers=8) as pool:
        counts = list(pool.map(lambda n: (n, read(n).count()), tables))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def build_warehouse(spark: SparkSession, plan_path: str, inms_path: str, cda_path: str,
                    out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Write all fourteen tables under ``out_dir``; return (table_name, row_count).

    Every table is written with ``overwrite`` to a folder of its own, so a
    second run, or a run after one that stopped part way, leaves the same
    tables and never duplicates rows.
    """
    out = out_dir.rstrip("/")
    branches = [
        lambda write: _take_in_plan(read_feed(spark, plan_path, "master_plan", fmt), write, lambda name: None),
        lambda write: _take_in_telemetry(read_feed(spark, inms_path, "inms", fmt), write, lambda name: None),
        lambda write: _take_in_impacts(read_feed(spark, cda_path, "cda", fmt), write, lambda name: None),
    ]
    _run_all(spark, branches, lambda df, name: replace_table(df, f"{out}/{name}"))
    return _counts(spark, TABLES, lambda name: spark.read.parquet(f"{out}/{name}"))


def take_in(tables: TableSet, delivery: str, plan: DataFrame | None = None, inms: DataFrame | None = None,
            cda: DataFrame | None = None, afresh: bool = False) -> bool:
    """Add a delivery of the feeds to ``tables`` and switch all tables at once; False if it is in already.

    Without ``afresh`` the rows join those of earlier deliveries: events and
    lookups keep their ids and new rows get the next ones. With it they replace
    them. Feeds that are not given leave their tables as they are. A delivery
    that fails, or stops part way, changes nothing that readers see. Replaced
    rows stay until the next delivery, for readers that still use them.
    """
    # A version carries its delivery's name and the run that wrote it.
    version = f"{delivery}~{uuid.uuid4().hex[:12]}"
    before = {t: v for t, v in tables.versions().items() if t}
    given = [(feed, run, names) for feed, run, names in (
        (plan, _take_in_plan, PLAN_TABLES), (inms, _take_in_telemetry, TELEMETRY_TABLES),
        (cda, _take_in_impacts, IMPACT_TABLES)) if feed is not None]
    if not afresh and all(delivery in [v.split("~")[0] for v in before.get(names[0], [])] for _, _, names in given):
        return False
    tables.remove_replaced()

    def earlier(name: str) -> DataFrame | None:
        return None if afresh or name not in before else tables.read(name, before[name])

    branches = [lambda write, feed=feed, run=run: run(feed, write, earlier) for feed, run, _ in given]
    try:
        _run_all(tables.spark, branches, lambda df, name: tables.write(df, name, version))
    except Exception:
        tables.remove_replaced()
        raise
    written = {name: ([] if afresh or name in REWRITTEN else before.get(name, [])) + [version]
               for _, _, names in given for name in names}
    tables.switch(before | written)
    return True


def row_counts(tables: TableSet) -> DataFrame:
    """(table_name, row_count) of the tables that readers find now."""
    return _counts(tables.spark, TABLES, lambda name: tables.spark.table(f"{tables.name}.{name}"))


def load_warehouse(spark: SparkSession, plan_path: str, inms_path: str, cda_path: str, fmt: str = "parquet",
                   name: str = WAREHOUSE) -> TableSet:
    """Build all fourteen tables anew and let ``<name>.<table>`` mean them once they are all there."""
    tables = TableSet(spark, name)
    take_in(tables, "all", read_feed(spark, plan_path, "master_plan", fmt), read_feed(spark, inms_path, "inms", fmt),
            read_feed(spark, cda_path, "cda", fmt), afresh=True)
    return tables


def run_build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse from the feeds in ``data_dir`` and report each table's row count."""
    return row_counts(load_warehouse(spark, *(table_path(data_dir, feed) for feed in ("master_plan", "inms", "cda"))))
