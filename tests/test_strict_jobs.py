"""Text that does not type stops a job, whichever columns it reads; all rows are made up."""

import pytest
from fixtures import IMPACTS, TELEMETRY, impact_frame, telemetry_frame

from plumeline.plans import impacts, telemetry


def test_a_bad_altitude_stops_the_reading_bounds(spark):
    raw = telemetry_frame(spark, [*TELEMETRY, ("2009-11-22 00:00:00", "ENCELADUS", "N/A")])
    with pytest.raises(Exception, match="alt_t"):
        telemetry.weekly_reading_bounds(telemetry.flyby_altitudes(raw)).collect()


def test_a_bad_counter_stops_a_job_that_reads_masses(spark):
    bad = list(IMPACTS[0])
    bad[12] = "many"
    with pytest.raises(Exception, match="many"):
        impacts.impact_rows(impact_frame(spark, [*IMPACTS, tuple(bad)])).select("time_stamp", "particle_mass").collect()


def test_profiles_hold_every_low_reading_of_a_pass(spark, sf0001):
    alts = telemetry.flyby_altitudes(telemetry.read_inms(spark, sf0001))
    passes = {r.pass_no: (r.readings, r.altitude) for r in telemetry.enceladus_passes(alts).collect()}
    rows = telemetry.pass_profiles(alts).groupBy("pass_no").agg({"*": "count", "altitude": "min"}).collect()
    assert {r[0]: (r["count(1)"], r["min(altitude)"]) for r in rows} == passes
