"""Deliveries that join the warehouse's tables all at once or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from fixtures import impact_frame, plan_frame, telemetry_frame
from plumeline.plans.warehouse import TABLES, load_warehouse, row_counts, take_in
from plumeline.sources.feeds import table_path
from plumeline.sources.table_sets import TableSet


@pytest.fixture()
def feeds(spark, scratch_dir):
    return plan_frame(spark, scratch_dir), telemetry_frame(spark), impact_frame(spark)


def contents(spark, name):
    """What a session that knows only the tables' names finds."""
    other = spark.newSession()
    return {t: sorted(map(str, other.table(f"{name}.{t}").collect())) for t in TABLES}


def test_a_delivery_joins_once_and_keeps_ids(spark, feeds):
    tables = TableSet(spark, "once_and_keep")
    plan, inms, cda = feeds
    assert take_in(tables, "may", plan, inms, cda)
    first = {t: spark.table(f"once_and_keep.{t}").collect() for t in ("events", "targets", "teams")}
    later = plan.where("target = 'Titan'").withColumn("target", F.lit("Rhea")).withColumn("team", F.lit("CDA"))
    assert take_in(tables, "june", later.union(later), inms, cda)
    counts = {r.table_name: r.row_count for r in row_counts(tables).collect()}
    again = contents(spark, "once_and_keep")
    assert not take_in(tables, "june", later.union(later), inms, cda)
    assert contents(spark, "once_and_keep") == again

    for table, rows in first.items():
        grown = spark.table(f"once_and_keep.{table}").orderBy("id").collect()
        assert sorted(rows, key=lambda r: r.id) == grown[:len(rows)]
        assert [r.id for r in grown] == list(range(1, len(grown) + 1))
    assert counts["events"] == len(first["events"]) + 2 and counts["targets"] == len(first["targets"]) + 1
    assert counts["teams"] == len(first["teams"])
    assert counts["impacts"] == 2 * cda.count()
    rhea = spark.table("once_and_keep.targets").where("description = 'Rhea'").first().id
    assert [r.target_id for r in spark.table("once_and_keep.events").orderBy("id").collect()[-2:]] == [rhea] * 2


@pytest.mark.parametrize("broken", ["title", "altitude"])
def test_a_delivery_that_fails_changes_nothing(spark, feeds, broken):
    name = f"fails_on_{broken}"
    tables = TableSet(spark, name)
    plan, inms, cda = feeds
    take_in(tables, "may", plan, inms, cda)
    before, versions = contents(spark, name), tables.versions()
    if broken == "title":
        plan = plan.withColumn("title", F.lit("z" * 600))
    else:
        inms = inms.withColumn("alt_t", F.when(F.col("target") == "ENCELADUS", "high"))
    with pytest.raises(Exception, match="title|alt_t"):
        take_in(tables, "june", plan, inms, cda)
    assert contents(spark, name) == before and tables.versions() == versions
    folder = spark.sql(f"DESCRIBE DATABASE {name}").where("info_name = 'Location'").first().info_value
    for table in TABLES:
        left = [f for f in os.listdir(f"{folder.removeprefix('file:')}/{table}_versions") if f.startswith("version=")]
        assert len(left) == 1, table


def test_stopping_before_the_switch_leaves_the_old_set(spark, feeds, monkeypatch):
    tables = TableSet(spark, "stops_late")
    take_in(tables, "may", *feeds)
    before = contents(spark, "stops_late")

    def stop(self, versions):
        raise KeyboardInterrupt

    monkeypatch.setattr(TableSet, "switch", stop)
    with pytest.raises(KeyboardInterrupt):
        take_in(tables, "june", *feeds)
    assert contents(spark, "stops_late") == before


def test_loading_anew_replaces_all_tables_and_drops_old_copies(spark, sf0001):
    paths = [table_path(sf0001, feed) for feed in ("master_plan", "inms", "cda")]
    for _ in range(3):
        tables = load_warehouse(spark, *paths, name="loaded_anew")
    assert {r.table_name: r.row_count for r in row_counts(tables).collect()}["events"] == spark.read.parquet(paths[0]).count()
    assert spark.sql("SHOW PARTITIONS loaded_anew.events_versions").count() == 2
    tables.remove_replaced()
    assert spark.sql("SHOW PARTITIONS loaded_anew.events_versions").count() == 1


def test_other_columns_are_refused(spark):
    tables = TableSet(spark, "other_columns")
    tables.write(spark.range(3), "numbers", "1")
    with pytest.raises(ValueError, match="has the columns"):
        tables.write(spark.range(3).toDF("n"), "numbers", "2")
    assert spark.table("other_columns.numbers").count() == 0
