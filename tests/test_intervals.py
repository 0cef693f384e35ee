import datetime as dt
import random

from plumeline.operators.intervals import points_in_intervals
from plumeline.plans.crossfeed import impacts_per_pass


def test_interval_join_matches_a_nested_loop(spark):
    rnd = random.Random(9)
    base = dt.datetime(2005, 1, 1)
    intervals, start = [], base
    for i in range(1, 30):
        start += dt.timedelta(hours=rnd.randint(13, 120))
        end = start + dt.timedelta(hours=rnd.randint(0, 70))
        intervals.append((i, start, end))
        start = end
    points = [(j, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 200))) for j in range(500)]
    points += [(900, intervals[3][1]), (901, intervals[3][2]), (902, None)]  # both bounds count
    iv = spark.createDataFrame(intervals, "k int, s timestamp_ntz, e timestamp_ntz")
    pts = spark.createDataFrame(points, "p int, t timestamp_ntz")
    got = sorted((r.p, r.k) for r in points_in_intervals(pts, "t", iv, "s", "e").collect())
    want = sorted((p, k) for p, t in points for k, s, e in intervals if t is not None and s <= t <= e)
    assert got == want
    passes = iv.toDF("pass_no", "first_time", "last_time")
    hits = pts.selectExpr("t AS time_stamp", "CAST(1 AS DECIMAL(4,1)) AS particle_mass")
    counted = {r.pass_no: r.impacts for r in impacts_per_pass(passes, hits).collect()}
    assert counted == {k: sum(w[1] == k for w in want) for k, _, _ in intervals}
