"""Tables that readers see change together.

Each table of a set keeps its rows in versions, one partition for each. A single view
says which versions count, and the tables that readers use are views that follow it. So
new versions of all tables can be written one after another while readers still find the
old ones, and replacing that one view switches them all. A writer that stops half-way
has changed nothing that readers see.

With a metastore that outlives the session, later sessions find the tables by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.session import run_dir

_CURRENT = "current_versions"


#: What this Spark application wrote into each database: table and version.
_WRITTEN: dict[tuple[str, str], set[tuple[str, str]]] = {}


class TableSet:
    """The tables of the catalog database ``name``."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self._written = _WRITTEN.setdefault((spark.sparkContext.applicationId, name), set())
        if not spark.catalog.databaseExists(name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{run_dir(spark, name)}'")
        if not spark.catalog.tableExists(f"{name}.{_CURRENT}"):
            self.switch({})

    def versions(self) -> dict[str, list[str]]:
        """The versions that count, by table."""
        return {r.table_name: r.versions for r in self.spark.table(f"{self.name}.{_CURRENT}").collect()}

    def write(self, df: DataFrame, table: str, version: str) -> DataFrame:
        """Write ``df`` as a new version of ``table``, which no reader sees yet, and read it back."""
        stored = f"{self.name}.{table}_versions"
        if not self.spark.catalog.tableExists(stored):
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {stored} ({columns}, version string) "
                           "USING parquet PARTITIONED BY (version)")
            shown = ", ".join(f"`{c}`" for c in df.columns)
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {self.name}.{table} AS SELECT {shown} FROM {stored} WHERE array_contains("
                f"(SELECT versions FROM {self.name}.{_CURRENT} WHERE table_name = '{table}'), version)")
        columns = self.spark.table(stored).columns[:-1]
        if df.columns != columns:
            raise ValueError(f"{stored} has the columns {columns}, not {df.columns}")
        self._written.add((table, version))
        self.spark.sql(f"INSERT INTO {stored} PARTITION (version = '{version}') SELECT * FROM {{df}}", df=df)
        return self.read(table, [version])

    def read(self, table: str, versions: list[str], *more: str) -> DataFrame:
        """The rows of some versions; ``more`` may name the column ``version``."""
        stored = self.spark.table(f"{self.name}.{table}_versions")
        return stored.where(F.col("version").isin(versions)).select(*stored.columns[:-1], *more)

    def switch(self, versions: dict[str, list[str]]) -> None:
        """Let exactly these versions count from now on."""
        rows = [f"('{table}', array({', '.join(f"'{v}'" for v in some)}))" for table, some in versions.items()]
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.name}.{_CURRENT} AS SELECT * FROM VALUES "
                       + ", ".join(rows or ["('', array(''))"]) + " AS t(table_name, versions)")

    def remove_replaced(self) -> None:
        """Delete the versions that this application wrote and that no longer count.

        Call it when no one still reads what earlier switches have replaced. What
        other applications left stays.
        """
        kept = self.versions()
        for table, version in sorted(self._written):
            if version not in kept.get(table, []):
                self.spark.sql(f"ALTER TABLE {self.name}.{table}_versions DROP IF EXISTS PARTITION (version = '{version}')")
                self._written.remove((table, version))
