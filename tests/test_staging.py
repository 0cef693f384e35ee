"""What the feeds' text columns hold, and that it is read by compiled code."""

import re

from pyspark.sql import functions as F

from plumeline.plans.staging import column_types
from plumeline.schemas import INMS_COLUMNS

#: Longer methods are run by the Java interpreter, several times slower.
COMPILED_BYTES = 8000


def test_numbers_are_measured_as_written_out(spark):
    texts = ["100", "-2.50E-3", "+.5", "5.", "007.10", "0", "1e2", ".", "", None, "2005-068T09:08:02", "2005-13-09 09:08:02", "a:b"]
    feed = spark.createDataFrame([(t, "x") for t in texts], "value string, at string")
    rows = {r.column_name: r[3:] for r in column_types({"feed": feed}).collect()}
    assert rows == {"value": (2, 5, 1, 3, 3, 4, 19), "at": (0, 0, 0, 13, None, None, 1)}


def test_cells_are_typed_by_compiled_code(spark, capsys):
    feed = spark.range(3).select(*[F.col("id").cast("string").alias(c) for c in INMS_COLUMNS])
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        column_types({"inms": feed}).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < COMPILED_BYTES
