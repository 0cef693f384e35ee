import datetime as dt

import pytest
from pyspark.sql import functions as F

from fixtures import plan_frame
from plumeline.plans import search, star
from plumeline.schemas import PLAN_COLUMNS
from plumeline.sources.feeds import FeedSchemaError, bind_by_position


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    plan = plan_frame(spark, str(tmp_path_factory.mktemp("plan"))).cache()
    lookups = star.build_lookups(plan).cache()
    events = star.build_events(plan, lookups).cache()
    return plan, lookups, events


def test_csv_keeps_quotes_newlines_and_empty_text(built):
    plan = built[0]
    rows = plan.collect()
    assert len(rows) == 6
    assert rows[3].title == 'Haze "T4"' and rows[3].description == "Line one\nline two"
    assert rows[4].team == "" and rows[5].target is None


def test_lookups_are_dense_by_code_point_with_null_last(built):
    lookups = built[1]
    got = {}
    for r in lookups.orderBy("lookup", "id").collect():
        got.setdefault(r.lookup, []).append(r.description)
    assert got == {
        "event_types": ["Flyby", "Mapping", None],
        "requests": ["REQ_A", "REQ_B", "REQ_C", None],
        "spass_types": ["Prime", "Rider", None],
        "targets": ["ENCELADUS", "Enceladus", "Titan", None],
        "teams": ["", "CDA", "CIRS", "INMS"],
    }


def test_events_match_hand_results(spark, built):
    events = built[2]
    utc = F.date_format(F.col("time_stamp"), "yyyy-MM-dd HH:mm:ss")
    got = [tuple(r) for r in events.orderBy("id").select(
        "id", utc, "title", "event_type_id", "spass_type_id", "target_id", "team_id", "request_id"
    ).collect()]
    assert got == [
        (1, "2005-02-17 03:00:00", "Thermal map", 2, 2, 2, 3, 2),
        (2, "2005-03-09 09:00:00", "Plume scan", 1, 1, 2, 4, 1),
        (3, "2005-03-10 04:30:00", "Dust count", None, None, 2, 2, 1),
        (4, "2005-04-01 00:00:00", 'Haze "T4"', 1, 1, 3, 4, 3),
        (5, "2005-05-01 00:00:00", "Upper case", 1, 1, 1, 1, 3),
        (6, "2005-06-01 00:00:00", None, 2, 2, None, 2, None),
    ]
    assert star.events_integrity(events, built[1]).count() == 0


def test_labels_come_back(built):
    plan, lookups, events = built
    labelled = star.events_labelled(events, lookups).orderBy("id").collect()
    assert [r.target for r in labelled] == ["Enceladus", "Enceladus", "Enceladus", "Titan",
                                            "ENCELADUS", None]


def test_target_view_and_terms(built):
    _, lookups, events = built
    view = star.target_events(events, lookups)
    rows = view.orderBy("pos").collect()
    assert [(r.id, r.event, r.date) for r in rows] == [
        (1, "Mapping", dt.date(2005, 2, 17)), (2, "Flyby", dt.date(2005, 3, 9))]
    terms = {(r.id, r.term): r.positions for r in search.event_terms(view).collect()}
    assert terms[(2, "plume")] == [5, 8] and terms[(2, "the")] == [4]
    assert terms[(1, "map")] == [2]
    vectors = {r.id: [(e.lexeme, e.positions) for e in r.search]
               for r in search.target_event_search(view).collect()}
    assert vectors[2] == [("plume", [5, 8]), ("pole", [7]), ("scan", [2, 9]), ("south", [6]),
                          ("thermal", [1])]
    assert vectors[1] == [("map", [2]), ("thermal", [1])]
    index = search.event_search_index(search.target_event_search(view))
    hits = search.keyword_search(index, view, ("the Plume", "scanning")).collect()
    assert [r.id for r in hits] == [2]


def test_no_matching_target_gives_an_empty_view(built):
    _, lookups, events = built
    assert star.target_events(events, lookups, "Mimas").count() == 0


def test_overlong_titles_stop_the_build(spark, built):
    plan = built[0]
    long_title = plan.limit(1).withColumn("title", F.lit("x" * 501))
    with pytest.raises(Exception, match="title"):
        star.build_events(long_title, star.build_lookups(long_title)).collect()
    padded = plan.limit(1).withColumn("title", F.lit("y" * 500 + "   "))
    kept = star.build_events(padded, star.build_lookups(padded)).first().title
    assert kept == "y" * 500
    rules = [r.rule for r in star.plan_violations(long_title.union(
        plan.limit(1).withColumn("start_time_utc", F.lit("soon")))).collect()]
    assert sorted(rules) == ["start_time_unparseable", "title_too_long"]


def test_repeated_plan_rows_become_separate_events(spark, built):
    plan = built[0]
    doubled = plan.union(plan.limit(1))
    events = star.build_events(doubled, star.build_lookups(doubled))
    assert events.count() == 7 and events.select("id").distinct().count() == 7
    copies = star.plan_repeated_rows(doubled).collect()
    assert len(copies) == 1 and copies[0].copies == 2


def test_feeds_with_other_column_counts_are_refused(spark, built):
    with pytest.raises(FeedSchemaError):
        bind_by_position(built[0].drop("date"), PLAN_COLUMNS, "master_plan")


def test_integrity_reports_each_broken_rule(spark, built):
    _, lookups, events = built
    broken = (events.withColumn("target_id", F.when(F.col("id") == 2, F.lit(99))
                                .otherwise(F.col("target_id")))
              .withColumn("title", F.when(F.col("id") == 3, F.lit("t" * 501)).otherwise(F.col("title")))
              .withColumn("time_stamp", F.when(F.col("id") == 4, F.lit(None)).otherwise(F.col("time_stamp")))
              .unionByName(events.where("id = 5")))
    got = sorted(tuple(r) for r in star.events_integrity(broken, lookups).collect())
    assert got == [("events", "duplicate_id", 5, None), ("events", "missing_parent", 2, "target_id"),
                   ("events", "null_time_stamp", 4, None), ("events", "title_too_long", 3, None)]
