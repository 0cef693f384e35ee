"""Shared pieces of the streaming jobs: reading a feed folder as a stream and
running a query to the end of the data that is there.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off: no row is lost or written twice. File sinks
commit each micro-batch atomically through their metadata log.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumeline.schemas import FEEDS, text_schema
from plumeline.session import lasting_dir
from plumeline.sources.feeds import table_files, table_path


def feed_stream(spark: SparkSession, source_dir: str, feed: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of one feed arriving in ``source_dir``, as a stream."""
    reader = spark.readStream.schema(text_schema(FEEDS[feed]))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The table ``<data_dir>/<feed>.parquet`` as a stream, be it one file or a folder of them.

    Files that arrive in the folder later belong to the stream too.
    """
    path, name = f"{data_dir}/{feed}.parquet", f"{feed}.parquet"
    files = spark.read.schema(text_schema(FEEDS[feed])).parquet(path).inputFiles()
    if [f.rsplit("/", 1)[-1] for f in files] == [name]:
        return feed_stream(spark, data_dir, feed, name)
    return feed_stream(spark, path, feed)


def progress_dir(spark: SparkSession, name: str, data_dir: str, feed: str) -> str:
    """The folder for what job ``name`` has made of a feed so far.

    It stays the same while files are only added to the feed. Once a file that
    belonged to it has gone or changed, rows made from it would be wrong, so
    the job starts afresh in a new folder.
    """
    base = lasting_dir(spark, name, data_dir)
    now = table_files(spark, table_path(data_dir, feed))
    try:
        history = spark.read.parquet(f"{base}/files")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        run, new = 0, now
    else:
        run = history.agg(F.max("run")).first()[0]
        known = history.where(F.col("run") == run).drop("run")
        new = now.exceptAll(known)
        if not known.exceptAll(now).isEmpty():
            run, new = run + 1, now
    new.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{base}/files")
    return f"{base}/run-{run}"


def append_to_table(df: DataFrame, table_path: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch of ``df`` to the Parquet table at ``table_path``."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Process everything available now, then stop; re-raise a failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
