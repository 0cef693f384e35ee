"""Streaming impacts: type dust impacts as they arrive and append them.

The typed rows are those of the batch impacts job without ``seq``, which
depends on the whole input. A row that does not type stops the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.plans.impacts import impact_rows
from plumeline.streaming.common import append_to_table, progress_dir, run_to_end, table_stream


def run_stream_cda_impacts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = progress_dir(spark, "stream_cda_impacts", data_dir, "cda")
    stream = table_stream(spark, data_dir, "cda")
    run_to_end(append_to_table(impact_rows(stream), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")
