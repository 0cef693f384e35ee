"""Results do not depend on the session time zone."""

import pytest

from fixtures import plan_frame, telemetry_frame
from plumeline.plans import star
from plumeline.plans import telemetry as T


@pytest.fixture()
def new_york(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def _collect(df):
    return sorted(tuple(r) for r in df.collect())


def test_flybys_ignore_the_session_zone(spark, new_york):
    rows = [("2005-093T02:30:00", "ENCELADUS", "5"), ("2005-04-03 02:30:00.000007", "ENCELADUS", "5"),
            ("2005-10-30 01:30:00", "ENCELADUS", "7")]
    got = [(r.time_stamp.isoformat(), r.year, r.week) for r in
           T.flybys_with_weeks(T.flyby_altitudes(telemetry_frame(spark, rows))).orderBy("id").collect()]
    assert got == [("2005-04-03T02:30:00.000004", 2005, 13), ("2005-10-30T01:30:00", 2005, 43)]


def test_target_view_dates_are_utc(spark, new_york, tmp_path):
    plan = plan_frame(spark, str(tmp_path))
    lookups = star.build_lookups(plan)
    view = star.target_events(star.build_events(plan, lookups), lookups)
    dates = [(r.id, r.date.isoformat()) for r in view.orderBy("pos").collect()]
    assert dates == [(1, "2005-02-17"), (2, "2005-03-09")]
