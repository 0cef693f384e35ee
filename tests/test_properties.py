"""Properties that hold on the shared sf0.01 tables, and plan shapes at scale."""

import pytest

from plumeline.plans import crossfeed, impacts, search, star
from plumeline.plans import telemetry as T


@pytest.fixture(scope="module")
def alts(spark, sf001):
    return T.flyby_altitudes(T.read_inms(spark, sf001)).cache()


def test_nadir_lies_between_its_weeks_first_and_last_reading(alts):
    lows = T.flybys_with_weeks(alts)
    bounds = T.weekly_reading_bounds(alts)
    rows = lows.join(bounds, ["year", "week"]).collect()
    assert rows and all(r.first_time <= r.time_stamp <= r.last_time for r in rows)


def test_flyby_altitudes_are_weekly_minima(alts):
    minima = {(r.year, r.week): r.altitude for r in T.weekly_min_altitude(alts).collect()}
    for r in T.flybys_with_weeks(alts).collect():
        assert minima[(r.year, r.week)] == r.altitude


def test_nadir_report_agrees_with_flybys_where_minima_are_distinct(alts):
    flybys = T.flybys(alts).collect()
    counts = {}
    for r in flybys:
        counts[r.altitude] = counts.get(r.altitude, 0) + 1
    nadirs = {r.altitude: r.nadir for r in T.nadirs_by_altitude(alts).collect()}
    for r in flybys:
        if counts[r.altitude] == 1:
            assert nadirs[r.altitude] == r.time_stamp


def test_labels_restore_the_plan_values(spark, sf001):
    plan = star.read_plan(spark, sf001)
    lookups, events = star.built_star(spark, sf001)
    labelled = star.events_labelled(events, lookups)
    got = sorted(((r.target, r.team, r.request, r.spass_type, r.event_type)
                  for r in labelled.collect()), key=repr)
    want = sorted(((r.target, r.team, r.request_name, r.spass_type, r.library_definition)
                   for r in plan.collect()), key=repr)
    assert got == want


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: T.flybys(T.flyby_altitudes(T.read_inms(s, d))),
    lambda s, d: T.nadirs_all_targets(T.altitudes_all_targets(T.read_inms(s, d))),
    lambda s, d: T.enceladus_passes(T.flyby_altitudes(T.read_inms(s, d))),
    lambda s, d: crossfeed.run_impacts_per_pass(s, d),
    lambda s, d: crossfeed.run_flyby_impacts(s, d),
    lambda s, d: star.build_events(star.read_plan(s, d), star.built_star(s, d)[0]),
    lambda s, d: search.run_target_event_search(s, d),
    lambda s, d: impacts.cda_quarantine(impacts.read_cda(s, d)),
])
def test_plans_have_no_pairwise_joins_or_row_udfs(spark, sf001, build):
    df = build(spark, sf001)
    df.collect()
    plan = _physical(df)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad


def test_cardinality_estimates_are_within_five_percent(spark, data_root):
    from pyspark.sql import functions as F

    for sf in ("sf0.01", "sf0.1"):
        plan = star.read_plan(spark, f"{data_root}/{sf}")
        estimates = {r.column_name: r.approx_distinct
                     for r in star.approx_lookup_cardinality(plan).collect()}
        for column, estimate in estimates.items():
            exact = plan.where(F.col(column).isNotNull()).select(column).distinct().count()
            assert abs(estimate - exact) <= 0.05 * exact, (sf, column, estimate, exact)
