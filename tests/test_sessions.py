import datetime as dt
import random

from pyspark.sql import functions as F

from plumeline.operators.sessions import session_starts


def _brute(times, gap):
    ordered = sorted(times)
    starts, prev, current = {}, None, None
    for t in ordered:
        if prev is None or (t - prev) > gap:
            current = t
        starts[t] = current
        prev = t
    return starts


def test_sessions_match_a_sequential_scan(spark):
    rnd = random.Random(5)
    base = dt.datetime(2005, 1, 1)
    times = []
    for _ in range(40):
        base += dt.timedelta(hours=rnd.choice([1, 5, 11, 12, 13, 30, 200]))
        for _ in range(rnd.randint(1, 6)):
            times.append(base + dt.timedelta(minutes=rnd.randint(0, 600)))
    times += times[:10]  # repeated readings
    times.append(base + dt.timedelta(hours=12))  # exactly 12 hours after a reading
    df = spark.createDataFrame([(t,) for t in times], "ts timestamp_ntz").repartition(4)
    got = {r["ts"]: r["s"] for r in session_starts(df, "ts", 12 * 3600, "s").collect()}
    assert got == _brute(times, dt.timedelta(hours=12))


def test_null_times_get_no_session(spark):
    df = spark.createDataFrame([(None,), (dt.datetime(2005, 1, 1),)], "ts timestamp_ntz")
    got = session_starts(df, "ts", 3600, "s").orderBy(F.col("ts").asc_nulls_first()).collect()
    assert got[0]["s"] is None and got[1]["s"] == dt.datetime(2005, 1, 1)
