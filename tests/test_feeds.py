import os

import pytest

from plumeline.sources.feeds import read_feed_csv

# Made-up impact rows for the loader tests.
HEADER = ("event_id,impact_event_time,impact_event_julian_date,qp_amplitude,qi_amplitude,"
          "qt_amplitude,qc_amplitude,spacecraft_sun_distance,spacecraft_saturn_distance,"
          "spacecraft_x_velocity,spacecraft_y_velocity,spacecraft_z_velocity,counter_number,"
          "particle_mass,particle_charge\n")
GOOD = "11,2005-01-01 00:02:42,,,,,,9.0501,59.7,1,-2,3,** ,0.0,\"\"\n"


def _write(folder, text):
    path = os.path.join(folder, "cda.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_marker_keeps_its_space_and_empty_text_differs_from_null(spark, scratch_dir):
    row = read_feed_csv(spark, _write(scratch_dir, HEADER + GOOD), "cda").first()
    assert row.counter_number == "** "
    assert row.particle_charge == "" and row.qp_amplitude is None


def test_ragged_rows_fail(spark, scratch_dir):
    path = _write(scratch_dir, HEADER + GOOD + "12,2005-01-01 00:02:43\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, path, "cda").collect()


def test_columns_bind_by_position(spark, scratch_dir):
    names = ",".join(f"c{i}" for i in range(1, 16)) + "\n"
    rows = read_feed_csv(spark, _write(scratch_dir, names + GOOD), "cda").collect()
    assert [(r.event_id, r.particle_mass) for r in rows] == [("11", "0.0")]


@pytest.mark.parametrize("more", ["", ",1,2"])
def test_other_column_counts_fail(spark, scratch_dir, more):
    path = _write(scratch_dir, f"c1,c2{more}\n1,2{more}\n" if not more else HEADER + GOOD.strip() + more + "\n")
    with pytest.raises(Exception):
        read_feed_csv(spark, path, "cda").select("event_id").collect()


@pytest.mark.parametrize("feed", ["master_plan", "inms", "cda"])
def test_csv_round_trip_keeps_every_row_exactly(spark, data_root, scratch_dir, feed):
    """Feeds written as CSV and read back equal the Parquet feeds, NULLs and empty text apart."""
    from plumeline.sources.feeds import read_feed_table, table_path

    odd = os.path.join(data_root, "odd")
    source = read_feed_table(spark, table_path(odd, feed), feed)
    out = os.path.join(scratch_dir, f"{feed}_csv")
    (source.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(out))
    back = read_feed_csv(spark, out, feed, multiline=(feed == "master_plan"))
    got = sorted(map(tuple, back.collect()), key=repr)
    want = sorted(map(tuple, source.collect()), key=repr)
    assert len(got) == len(want)
    assert got == want
