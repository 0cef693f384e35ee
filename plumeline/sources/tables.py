"""Writing output tables so that a rerun replaces, never appends.

Each output table is a Parquet folder of its own. Writing with ``overwrite``
replaces an earlier version in one job, so running a build twice, or again
after it stopped part way, leaves the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plumeline.session import run_dir

#: The catalog database that holds the written tables.
DATABASE = "plumeline"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, replacing what was there, and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared folder and read it back.

    Cuts the lineage so later jobs start from the written rows, and the rows
    survive the loss of executors.
    """
    return replace_table(df, run_dir(df.sparkSession, name))


def name_table(spark: SparkSession, name: str, path: str) -> None:
    """Let ``plumeline.<name>`` mean the Parquet table at ``path``, whatever it meant before.

    With a metastore that outlives the session, later sessions find the table too.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    table = f"{DATABASE}.{name}"
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}'")


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder, then let ``plumeline.<name>`` mean it.

    A run that stops part way leaves the earlier table whole. Its folder also
    stays after a replacement, for readers that still use it.
    """
    path = run_dir(df.sparkSession, name)
    written = replace_table(df, path)
    name_table(df.sparkSession, name, path)
    return written


def keep_for_reuse(df: DataFrame) -> DataFrame:
    """Persist a small, deterministic table that is read more than once.

    Used for tables whose size is bounded by construction (buckets of a time
    span, a vocabulary) that are counted and then joined. A lost block is
    recomputed from the same inputs, so results do not change.
    """
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
