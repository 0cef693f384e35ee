import os
import time

from plumeline.plans.warehouse import TABLES, build_warehouse
from plumeline.plans.telemetry import run_flybys
from plumeline.sources.feeds import table_path


def test_rebuild_replaces_tables(spark, sf0001, scratch_dir):
    paths = [table_path(sf0001, t) for t in ("master_plan", "inms", "cda")]
    out = os.path.join(scratch_dir, "warehouse")
    first = {r.table_name: r.row_count for r in build_warehouse(spark, *paths, out).collect()}
    second = {r.table_name: r.row_count for r in build_warehouse(spark, *paths, out).collect()}
    assert first == second and sorted(first) == sorted(TABLES)
    plan_rows = spark.read.parquet(paths[0]).count()
    assert first["events"] == plan_rows == first["staged_master_plan"]


def test_failed_validation_stops_every_branch(spark, sf0001, scratch_dir):
    import pytest
    from pyspark.sql import functions as F

    plan = spark.read.parquet(table_path(sf0001, "master_plan"))
    bad_plan = os.path.join(scratch_dir, "bad_plan")
    plan.withColumn("title", F.lit("z" * 600)).write.parquet(bad_plan)
    out = os.path.join(scratch_dir, "warehouse")
    with pytest.raises(Exception, match="title"):
        build_warehouse(spark, bad_plan, table_path(sf0001, "inms"), table_path(sf0001, "cda"), out)
    assert not os.path.exists(os.path.join(out, "events"))
    left = sorted(os.listdir(out))
    time.sleep(2)
    assert sorted(os.listdir(out)) == left
    good = [table_path(sf0001, t) for t in ("master_plan", "inms", "cda")]
    assert build_warehouse(spark, *good, out).count() == len(TABLES)


def test_names_mean_the_latest_tables(spark, sf0001, scratch_dir):
    first = run_flybys(spark, sf0001)
    again = run_flybys(spark, sf0001)
    named = spark.newSession().table("plumeline.flybys")
    assert named.inputFiles() == again.inputFiles() != first.inputFiles()
    assert sorted(named.collect()) == sorted(first.collect())
