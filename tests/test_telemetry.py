import datetime as dt
from decimal import Decimal

import pytest

from fixtures import telemetry_frame
from plumeline.plans import telemetry as T

D = Decimal


@pytest.fixture(scope="module")
def alts(spark):
    return T.flyby_altitudes(telemetry_frame(spark))


def test_cleaning_keeps_everything_but_junk(spark):
    assert T.clean_inms(telemetry_frame(spark)).count() == 12


def test_altitude_series(alts):
    assert alts.count() == 9
    assert alts.columns == ["time_stamp", "year", "week", "altitude"]
    years_weeks = sorted({(r.year, r.week) for r in alts.collect()})
    assert (2008, 1) in years_weeks and (2008, 53) not in years_weeks


def test_flybys_match_hand_results(alts):
    got = [tuple(r) for r in T.flybys(alts).orderBy("id").collect()]
    assert got == [
        (1, dt.datetime(2005, 2, 17, 3, 30, 12), D("1272.075"), "E-0", None, None),
        (2, dt.datetime(2005, 3, 9, 9, 8), D("500.370"), "E-1", None, None),
        (3, dt.datetime(2008, 7, 1, 12), D("50.000"), "E-2", None, None),
        (4, dt.datetime(2009, 11, 2, 7, 0, 0, 2), D("98.900"), "E-3", None, None),
        (5, dt.datetime(2009, 11, 21, 9, 8), D("500.370"), "E-4", None, None),
    ]


def test_nadirs_merge_equal_minima(alts):
    got = sorted(tuple(r) for r in T.nadirs_by_altitude(alts).collect())
    assert got == sorted([
        (dt.datetime(2005, 2, 17, 3, 30, 12), D("1272.075")),
        (dt.datetime(2007, 7, 16, 9, 8), D("500.370")),
        (dt.datetime(2008, 7, 1, 12), D("50.000")),
        (dt.datetime(2009, 11, 2, 7, 0, 0, 2), D("98.900")),
    ])


def test_iso_year_splits_the_new_year_week(alts):
    got = {(r.iso_year, r.week) for r in T.flybys_iso_year(alts).collect()}
    assert (2009, 1) in got and (2008, 1) in got


def test_strict_series_stops_on_bad_altitude(spark):
    rows = [("2005-048T03:30:00", "ENCELADUS", "N/A")]
    with pytest.raises(Exception, match="alt_t"):
        T.flyby_altitudes(telemetry_frame(spark, rows)).collect()


def test_bad_rows_of_other_targets_do_not_stop_the_series(spark):
    rows = [("1/1523456789.123", "TITAN", "-1.0E+32"), ("2005-048T03:30:00", "ENCELADUS", "5")]
    assert T.flyby_altitudes(telemetry_frame(spark, rows)).count() == 1


def test_quarantine_and_series_partition_the_feed(spark):
    rows = [("2005-048T03:30:00", "TITAN", "N/A"), ("1/15.1", "TITAN", "7"),
            ("2005-048T03:30:00", "TITAN", "7"), ("2005-048T03:30:00", "TITAN", None),
            ("sclk", "target", "alt_t"), (None, "TITAN", "1")]
    raw = telemetry_frame(spark, rows)
    reasons = sorted(r.reason for r in T.inms_quarantine(raw).collect())
    assert reasons == ["bad_altitude", "bad_time", "junk", "junk"]
    assert T.altitudes_all_targets(raw).count() == 1


def test_passes_split_on_long_gaps(spark):
    rows = [("2005-01-01 00:00:00", "ENCELADUS", "900"), ("2005-01-01 11:00:00", "ENCELADUS", "100"),
            ("2005-01-01 23:00:00", "ENCELADUS", "100"), ("2005-01-02 11:00:01", "ENCELADUS", "5"),
            ("2005-01-02 11:00:01", "ENCELADUS", "5"), ("2005-01-03 00:00:00", "ENCELADUS", "20000")]
    got = [tuple(r) for r in T.enceladus_passes(T.flyby_altitudes(telemetry_frame(spark, rows)))
           .orderBy("pass_no").collect()]
    assert got == [
        (1, dt.datetime(2005, 1, 1), dt.datetime(2005, 1, 1, 23), D("100.000"),
         dt.datetime(2005, 1, 1, 17), 3),
        (2, dt.datetime(2005, 1, 2, 11, 0, 1), dt.datetime(2005, 1, 2, 11, 0, 1), D("5.000"),
         dt.datetime(2005, 1, 2, 11, 0, 1), 2),
    ]


def test_all_targets_agree_with_the_single_target_jobs(spark):
    raw = telemetry_frame(spark)
    alls = T.flybys_all_targets(T.altitudes_all_targets(raw)).where("target = 'ENCELADUS'")
    single = T.flybys(T.flyby_altitudes(raw))
    assert sorted((r.n, r.time_stamp, r.altitude) for r in alls.collect()) == sorted(
        (r.id, r.time_stamp, r.altitude) for r in single.collect())
