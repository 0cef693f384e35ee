import random

from plumeline.operators.keys import dense_ids


def _rows(n, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        grp = rnd.choice(["a", "b", None])
        val = rnd.choice([None, "x", "y", "z", "é", "10", "2"])
        rows.append((grp, val, rnd.randint(0, 5)))
    rows += [rows[0]] * 5  # exact repeats must take consecutive ids
    return rows


def _expected(rows, grouped):
    def key(r):
        return (r[1] is None, r[1] or "", r[2], r[0] is None, r[0] or "")

    out = {}
    if grouped:
        by_group = {}
        for r in rows:
            by_group.setdefault(r[0], []).append(r)
        for g, rs in by_group.items():
            for i, r in enumerate(sorted(rs, key=key), 1):
                out.setdefault(r, []).append(i)
    else:
        for i, r in enumerate(sorted(rows, key=key), 1):
            out.setdefault(r, []).append(i)
    return {k: sorted(v) for k, v in out.items()}


def _collected(df):
    out = {}
    for r in df.collect():
        out.setdefault((r["g"], r["v"], r["n"]), []).append(r["id"])
    return {k: sorted(v) for k, v in out.items()}


def test_distributed_ids_match_a_global_numbering(spark):
    rows = _rows(400)
    df = spark.createDataFrame(rows, "g string, v string, n int").repartition(7)
    numbered = dense_ids(df, ["v", "n", "g"], "id")
    assert _collected(numbered) == _expected(rows, grouped=False)
    ids = sorted(r["id"] for r in numbered.collect())
    assert ids == list(range(1, len(rows) + 1))


def test_distributed_ids_per_group(spark):
    rows = _rows(300, seed=3)
    df = spark.createDataFrame(rows, "g string, v string, n int").repartition(5)
    numbered = dense_ids(df, ["v", "n", "g"], "id", partition_by=["g"])
    assert _collected(numbered) == _expected(rows, grouped=True)


def test_bounded_inputs_use_one_window(spark):
    rows = _rows(50, seed=11)
    df = spark.createDataFrame(rows, "g string, v string, n int")
    assert _collected(dense_ids(df, ["v", "n", "g"], "id", bounded=True)) == _expected(rows, grouped=False)


def test_a_third_of_identical_rows_still_number_densely(spark):
    rows = [("a", "x", 1)] * 300 + _rows(600, seed=4)
    df = spark.createDataFrame(rows, "g string, v string, n int").repartition(6)
    numbered = dense_ids(df, ["v", "n", "g"], "id")
    assert _collected(numbered) == _expected(rows, grouped=False)
