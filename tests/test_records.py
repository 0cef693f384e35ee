"""Comma-separated files whose quoted texts span lines, cut into splits at every possible place."""

import csv
import os
import random

import pytest

from plumeline.schemas import PLAN_COLUMNS
from plumeline.sources.feeds import read_feed_csv
from plumeline.sources.records import csv_records

# Made-up field texts with every sign that means something in such files.
TEXTS = ["plain", "", None, "a,b", 'say "so"', "two\nlines", "three\r\n\nlines", ' "', "\n", "ends in quote\"", "ü" * 30, "\n" * 9]


def write(path, rows, line_end="\n"):
    def field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    with open(path, "w", encoding="utf-8", newline="") as file:
        for row in [[f"c{i}" for i in range(len(rows[0]))], *rows]:
            file.write(",".join(map(field, row)) + line_end)


@pytest.fixture()
def split_bytes(spark):
    """Sets how many bytes of a file one task reads."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}

    def change(size):
        for key in before:
            spark.conf.set(key, size)

    yield change
    for key, value in before.items():
        spark.conf.set(key, value)


@pytest.mark.parametrize("size", [23, 64, 301, 100_000])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_any_split_gives_the_same_rows(spark, scratch_dir, split_bytes, size, line_end):
    chance, want = random.Random(size), []
    for number in range(2):
        rows = [tuple(chance.choices(TEXTS, k=10)) for _ in range(12)]
        write(f"{scratch_dir}/{number}.csv", rows, line_end)
        want += rows
    split_bytes(size)
    got = read_feed_csv(spark, scratch_dir, "master_plan", multiline=True)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert got.columns == PLAN_COLUMNS


def test_one_large_file_is_read_by_many_tasks(spark, scratch_dir, split_bytes):
    write(f"{scratch_dir}/plan.csv", [("x\ny",) * 10] * 5_000)
    split_bytes(20_000)
    records = csv_records(spark, scratch_dir, 10)
    assert records.count() == 5_000
    files = {f.rsplit("/", 2)[-2] for f in records.inputFiles()}
    written = [f for name in files for f in os.listdir(os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), name))]
    assert sum(f.endswith(".parquet") for f in written) > 5


def test_headers_and_rows_of_another_length_stop_the_job(spark, scratch_dir):
    write(f"{scratch_dir}/short.csv", [("a",) * 9])
    with pytest.raises(Exception, match="expected 10 columns, found 9"):
        read_feed_csv(spark, f"{scratch_dir}/short.csv", "master_plan", multiline=True).collect()
    with open(f"{scratch_dir}/ragged.csv", "w", encoding="utf-8") as file:
        csv.writer(file).writerows([["c"] * 10, ["a"] * 10, ["a"] * 11])
    with pytest.raises(Exception, match="MALFORMED"):
        read_feed_csv(spark, f"{scratch_dir}/ragged.csv", "master_plan", multiline=True).collect()


def test_feed_names_below_the_first_line_are_rows(spark, scratch_dir):
    write(f"{scratch_dir}/plan.csv", [PLAN_COLUMNS, PLAN_COLUMNS])
    assert read_feed_csv(spark, scratch_dir, "master_plan", multiline=True).count() == 2
