"""Records of comma-separated files with line breaks inside quotes, read by many tasks.

A split of a file may begin in the middle of a quoted text, so a task can't tell from
its own lines where records start. But quotes are doubled inside quoted texts, so a place
lies inside one exactly if an odd number of quotes comes before it. A first pass counts
the quotes of each split; summed up in file order, they say how every split begins. A
second pass joins lines to records. Only records that cross the border of a split travel:
their pieces, at most two for each split, are put together at the end.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.sources.tables import materialize

#: A whole record, the end of one that an earlier split began, and the beginning of one.
_WHOLE, _END, _BEGINNING = 0, 1, 2
#: Records passed on at a time.
_BATCH = 1_000


def csv_records(spark: SparkSession, path: str, n_columns: int) -> DataFrame:
    """``record``: the text of each record of the files at ``path``, without their header lines.

    A header with another number of columns than ``n_columns`` stops the job. Empty
    lines between records are no records. A file that ends inside quotes loses nothing:
    its last record holds all that follows the open quote.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
                        "value", (quotes % 2 == 1).alias("turns"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # One short row for each split, which is a millionth of the text or less.
    splits = lines.groupBy("file", "split").agg(F.count_if("turns").alias("turns")).select(
        F.col("file").alias("in_file"), F.col("split").alias("at"),
        (F.coalesce(F.sum("turns").over(earlier), F.lit(0)) % 2 == 1).alias("starts_inside"))
    splits = F.broadcast(materialize(splits, "csv-splits"))
    known = lines.join(splits, (F.col("file") == F.col("in_file")) & (F.col("split") == F.col("at")))

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """File, split, kind and text of all records and pieces of records."""
        place, open_lines, inside, kind = None, [], False, _WHOLE
        header = False

        def left_open() -> Iterator[tuple]:
            if open_lines:
                yield *place, _END if kind == _END else _BEGINNING, "\n".join(open_lines)

        for batch in batches:
            for file, split, value, turns, starts_inside in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (file, split) != place:
                    yield from left_open()
                    place, open_lines, inside = (file, split), [], starts_inside
                    kind, header = _END if inside else _WHOLE, split == 0
                open_lines.append(value)
                inside ^= turns
                if inside:
                    continue
                record = "\n".join(open_lines).removesuffix("\r")
                if header:
                    found = len(next(csv.reader([record]), []))
                    if found != n_columns:
                        raise ValueError(f"{file}: expected {n_columns} columns, found {found}")
                elif record or kind == _END:
                    yield file, split, kind, record
                open_lines, kind, header = [], _WHOLE, False
        yield from left_open()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for row in join_lines(batches):
            rows.append(row)
            if len(rows) == _BATCH:
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True))], names)

    names = ["file", "split", "kind", "record"]
    ordered = known.select("file", "split", "value", "turns", "starts_inside")
    found = materialize(ordered.mapInArrow(run, "file string, split long, kind long, record string"), "csv-records")

    # A beginning and all ends up to the next beginning are one record.
    in_order = Window.partitionBy("file").orderBy("split", "kind")
    pieces = found.where(F.col("kind") != _WHOLE).withColumn(
        "number", F.sum((F.col("kind") == _BEGINNING).cast("int")).over(in_order))
    joined = pieces.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("split", "record"))).alias("pieces"))
    crossing = joined.select(F.array_join("pieces.record", "\n").alias("record"))
    return found.where(F.col("kind") == _WHOLE).select("record").union(crossing)
