import glob
import os
import shutil

from pyspark.sql import functions as F

from plumeline.plans import impacts as I
from plumeline.plans import telemetry as T
from plumeline.schemas import INMS_SHOWN
from plumeline.sources.feeds import read_table
from plumeline.streaming import telemetry as S
from plumeline.streaming.common import append_to_table, feed_stream, run_to_end
from plumeline.streaming.impacts import impact_rows, run_stream_cda_impacts


def _split_feed(df, folder, parts):
    """Write the feed as ``parts`` files, newest rows first, so late rows arrive last."""
    ordered = df.withColumn("_k", F.monotonically_increasing_id())
    for i in range(parts):
        ordered.where(F.col("_k") % parts == i).drop("_k").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{parts - i}"), mode="overwrite")


def _land(df, landing, parts):
    _split_feed(df, landing, parts)
    return [os.path.join(landing, d) for d in sorted(os.listdir(landing))]


def _stream_in_steps(spark, feed, batches, build, landing, out):
    """Feed the batch folders one by one, stopping and restarting the query each time."""
    os.makedirs(landing, exist_ok=True)
    for i, src in enumerate(batches):
        (part,) = glob.glob(os.path.join(src, "part-*.parquet"))
        shutil.copy(part, os.path.join(landing, f"b{i}.parquet"))
        stream = feed_stream(spark, landing, feed, "b*.parquet", max_files_per_trigger=1)
        run_to_end(build(stream))


def test_streamed_cleaning_equals_batch_cleaning(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "inms")
    parts = _land(raw, os.path.join(scratch_dir, "parts"), 3)
    out = os.path.join(scratch_dir, "out")
    _stream_in_steps(spark, "inms", parts,
                     lambda s: append_to_table(T.clean_inms(s), f"{out}/table", f"{out}/ck"),
                     os.path.join(scratch_dir, "landing"), out)
    got = sorted(map(tuple, spark.read.parquet(f"{out}/table").select(*INMS_SHOWN).collect()), key=repr)
    want = sorted(map(tuple, T.clean_inms(raw).select(*INMS_SHOWN).collect()), key=repr)
    assert got == want


def test_streamed_weekly_lows_equal_flybys(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "inms")
    parts = _land(raw, os.path.join(scratch_dir, "parts"), 4)
    out = os.path.join(scratch_dir, "out")
    _stream_in_steps(spark, "inms", parts,
                     lambda s: S.start_weekly_lows(T.flyby_altitudes(s), f"{out}/table", f"{out}/ck"),
                     os.path.join(scratch_dir, "landing"), out)
    got = sorted(tuple(r) for r in S.current_weekly_lows(spark, f"{out}/table").collect())
    lows = T.weekly_lows(T.flyby_altitudes(raw))
    want = sorted(tuple(r) for r in lows.select("year", "week", "altitude", "time_stamp").collect())
    assert got == want


def test_streamed_impacts_equal_batch_impacts(spark, sf0001, scratch_dir):
    raw = read_table(spark, sf0001, "cda")
    parts = _land(raw, os.path.join(scratch_dir, "parts"), 2)
    out = os.path.join(scratch_dir, "out")
    _stream_in_steps(spark, "cda", parts,
                     lambda s: append_to_table(impact_rows(s), f"{out}/table", f"{out}/ck"),
                     os.path.join(scratch_dir, "landing"), out)
    got = sorted(map(tuple, spark.read.parquet(f"{out}/table").collect()), key=repr)
    want = sorted(map(tuple, I.cda_impacts(raw).drop("seq").collect()), key=repr)
    assert got == want


def test_a_row_that_does_not_type_stops_the_stream(spark, scratch_dir):
    import pytest

    from fixtures import telemetry_frame

    # Made-up readings: the second one has an altitude that is not a number.
    rows = [("2005-048T03:30:00", "ENCELADUS", "12.5"), ("2005-048T03:30:10", "ENCELADUS", "N/A")]
    folder = os.path.join(scratch_dir, "parts")
    telemetry_frame(spark, rows).coalesce(1).write.parquet(folder)
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    (part,) = glob.glob(os.path.join(folder, "part-*.parquet"))
    shutil.copy(part, os.path.join(landing, "b0.parquet"))
    out = os.path.join(scratch_dir, "out")
    stream = feed_stream(spark, landing, "inms", "b*.parquet")
    with pytest.raises(Exception, match="alt_t"):
        run_to_end(append_to_table(T.flyby_altitudes(stream), f"{out}/table", f"{out}/ck"))


def test_a_table_of_part_files_is_streamed_whole(spark, sf0001, scratch_dir):
    feed = spark.read.parquet(f"{sf0001}/cda.parquet")
    feed.repartition(3).write.parquet(f"{scratch_dir}/cda.parquet")
    assert run_stream_cda_impacts(spark, scratch_dir).count() == run_stream_cda_impacts(spark, sf0001).count() > 0


def test_replacing_a_feed_starts_afresh_and_adding_to_it_does_not(spark, scratch_dir):
    from fixtures import telemetry_frame

    def readings(*clocks):
        return telemetry_frame(spark, [(f"2005-048T03:30:{c:02}", "ENCELADUS", str(c)) for c in clocks]).coalesce(1)

    def streamed():
        assert [sorted(float(r.alt_t) for r in S.run_stream_clean_inms(spark, scratch_dir).collect())
                for _ in range(2)] == [sorted(map(float, want))] * 2
        lows = [tuple(r) for r in S.run_stream_weekly_lows(spark, scratch_dir).select("altitude").collect()]
        assert lows == [(min(want),)]

    feed, want = f"{scratch_dir}/inms.parquet", [10, 20]
    readings(*want).write.parquet(feed)
    streamed()
    readings(5).write.mode("append").parquet(feed)
    want = [5, 10, 20]
    streamed()
    readings(30, 40).write.mode("overwrite").parquet(feed)
    want = [30, 40]
    streamed()
