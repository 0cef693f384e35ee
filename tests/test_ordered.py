"""Looking back along an order against plain searches, with very many rows at one moment."""

import random
from bisect import bisect_left, bisect_right

from plumeline.operators.ordered import counts_before, latest_before


def drawn(n, seed):
    chance = random.Random(seed)
    return [None if chance.random() < 0.05 else 50 if chance.random() < 0.4 else chance.randint(0, 200) for _ in range(n)]


def test_latest_before(spark):
    points, series = drawn(3_000, 1), [(t, h % 7) for h, t in enumerate(drawn(400, 2))]
    got = latest_before(spark.createDataFrame(enumerate(points), "n long, at long"), "at",
                        spark.createDataFrame(series, "time long, height long"), "time").collect()
    times = sorted({t for t, _ in series if t is not None})
    assert len(got) == len(points)
    for row in got:
        place = bisect_right(times, row.at) if row.at is not None else 0
        want = (times[place - 1], min(h for t, h in series if t == times[place - 1])) if place else None
        assert (tuple(row.found) if row.found else None) == want


def test_counts_before(spark):
    moments, points = drawn(500, 3), drawn(3_000, 4)
    got = counts_before(spark.createDataFrame([(m,) for m in moments], "at long"), "at",
                        spark.createDataFrame([(p,) for p in points], "time long"), "time").collect()
    known = sorted(p for p in points if p is not None)
    assert {r.at: r.n_before for r in got} == {m: bisect_left(known, m) for m in moments if m is not None}


def test_nothing_to_find(spark):
    points = spark.createDataFrame([(1, 5)], "n long, at long")
    nothing = spark.createDataFrame([], "time long, height long")
    assert latest_before(points, "at", nothing, "time").first().found is None
    assert counts_before(points, "at", nothing, "time").first().n_before == 0
    assert latest_before(nothing, "time", points, "at").collect() == []
