"""Reports over several feeds agree with the feeds they count and with plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from plumeline.plans import crossfeed, impacts, search, telemetry
from plumeline.sources.feeds import read_table


def test_days_count_every_planned_event_and_reading(spark, sf0001):
    days = crossfeed.run_mission_days(spark, sf0001).collect()
    assert len({r.date for r in days}) == len(days)
    assert sum(r.planned for r in days) == read_table(spark, sf0001, "master_plan").count()
    alts = telemetry.flyby_altitudes(telemetry.read_inms(spark, sf0001)).collect()
    lowest = {}
    for r in alts:
        lowest[r.time_stamp.date()] = min(r.altitude, lowest.get(r.time_stamp.date(), r.altitude))
    assert {r.date: r.lowest_altitude for r in days if r.readings} == lowest
    assert sum(r.readings for r in days) == len(alts)


def test_distance_bins_hold_every_impact(spark, sf0001):
    want = defaultdict(int)
    for r in impacts.impact_rows(impacts.read_cda(spark, sf0001)).collect():
        d = r.saturn_distance_rads
        want[r.impact_date and r.impact_date.replace(day=1), None if d is None else int(d // 1)] += 1
    got = impacts.run_impacts_by_saturn_distance(spark, sf0001).collect()
    assert {(r.month, r.distance_bin): r.impacts for r in got} == want


def test_approach_errors_match_a_plain_grouping(spark, sf0001):
    raw = telemetry.read_inms(spark, sf0001)
    groups = defaultdict(list)
    for r in telemetry._lenient_series(raw, "time_ca").withColumn(
            "predicted", telemetry.wallclock(F.col("time_ca"))).where("predicted IS NOT NULL").collect():
        groups[r.target, r.predicted].append((r.altitude, r.time_stamp))
    got = telemetry.approach_errors(raw).collect()
    assert len(got) == len(groups) > 0
    for r in got:
        rows = groups[r.target, r.predicted]
        assert (r.altitude, r.readings) == (min(rows)[0], len(rows))
        assert float(r.error_seconds) == (r.nadir - r.predicted).total_seconds()
        times = [t for a, t in rows if a == r.altitude]
        assert min(times) <= r.nadir <= max(times)


def test_ranked_search_ignores_order_repeats_and_stop_words(spark):
    events = spark.createDataFrame(
        [(1, "Plumes", "a jet of vapor"), (2, "plume", None), (3, "PLUME plume", "scan"), (4, "rings", None)],
        "id long, title string, description string")
    index = search.event_search_index(search.target_event_search(events))
    first = sorted(search.keyword_search_any(index, events).collect())
    again = sorted(search.keyword_search_any(index, events, ["vapor", "JETS plume plume"]).collect())
    assert first == again
    assert [(r.id, r.matched, r["rank"]) for r in first] == [(1, 3, 1), (2, 1, 2), (3, 1, 2)]
