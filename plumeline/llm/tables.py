"""Reading inputs and passing Arrow batches on in slices of bounded size."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

#: Rows handled at a time inside a task, so that long texts never pile up.
SLICE_ROWS = 500


def read(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(batches: Iterator[pa.RecordBatch], column: int, rows: int = 2_000,
                text_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Slices that hold about ``text_bytes`` of text in ``column``, or a single longer text."""
    for batch in slices(batches, rows):
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        part = (np.cumsum(sizes, dtype=np.int64) - 1) // text_bytes
        cuts = [*np.flatnonzero(np.diff(part, prepend=part[:1])).tolist(), batch.num_rows]
        for start, end in zip([0, *cuts], cuts, strict=False):
            if start < end:
                yield batch.slice(start, end - start)


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"]) / name
