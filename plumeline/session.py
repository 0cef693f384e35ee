"""Session settings the jobs rely on, and the shared folder they write to.

Every job here works in UTC and types text strictly. Jobs that write tables
or cut lineage put their files under the folder the cluster names in
``spark.checkpoint.dir``; that folder must be reachable from every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    sc.setCheckpointDir(named)
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def lasting_dir(spark: SparkSession, name: str, source: str) -> str:
    """The folder where a job keeps its progress over ``source`` from one session to the next."""
    named = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{named.rstrip('/')}/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source.rstrip('/')).hex[:12]}"


def local_session(checkpoint_dir: str | None = None, cores: str = "*",
                  app_name: str = "plumeline") -> SparkSession:
    """A single-machine session for trying the jobs out.

    ``checkpoint_dir`` is used only when the Spark configuration names none.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
    )
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        if checkpoint_dir is None:
            raise RuntimeError("no checkpoint folder configured or given")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return configure(spark)
