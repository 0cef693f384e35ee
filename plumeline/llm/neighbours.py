"""Nearest neighbours in inverted lists, scanned by adaptive dimension sampling.

Vectors are assigned to the nearest of a set of centroids that grows with the
square root of the table. A query looks into the lists of its nearest centroids.
There all vectors are rotated at random, so that the distance over the first
coordinates estimates the whole distance, and scanned in blocks of columns:
after each block a test drops the candidates that are too far with high
probability. What is left is measured exactly on the original vectors.

Equal vectors are one candidate that carries its smallest ids. Long lists are
cut into parts of bounded size and queries into blocks, so no vector or list is
too common and a task's memory does not grow with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.llm.tables import read
from plumeline.sources.tables import materialize

#: Distinct vectors that the centroids are fitted on at most, and rounds of fitting.
SAMPLE, FITTING_ROUNDS = 20_000, 8
#: Vectors scanned by one task at a time, and about how many queries it answers.
PART_ROWS, QUERY_ROWS = 4_096, 16_384
#: Columns of a block, and how many deviations a distance may lie above its estimate.
BLOCK, DEVIATIONS = 16, 2.1


def _rotation(size: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(1).normal(size=(size, size)))[0]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _squares(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances less each row's own square, which does not change the order."""
    return (centres ** 2).sum(1) - 2 * rows @ centres.T


def _fit_centroids(rows: np.ndarray, lists: int) -> np.ndarray:
    """Lloyd's rounds from evenly spread rows; an empty list keeps its centre."""
    centres = rows[np.linspace(0, len(rows) - 1, lists).astype(int)]
    for _ in range(FITTING_ROUNDS):
        nearest = _squares(rows, centres).argmin(1)
        counts = np.bincount(nearest, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, rows)
        centres = np.where(counts[:, None] > 0, total / np.maximum(counts, 1)[:, None], centres)
    return centres


def scan(query: np.ndarray, rotated_query: np.ndarray, rows: np.ndarray, rotated: np.ndarray,
         k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and exact distances of the ``k`` rows found nearest to ``query``."""
    size = len(query)
    first = np.arange(min(4 * k, len(rows)))
    bound = np.partition(((rows[first] - query) ** 2).sum(1), min(k, len(first)) - 1)[min(k, len(first)) - 1]
    alive, partial = np.arange(len(rows)), np.zeros(len(rows))
    if len(rows) > k:
        for start in range(0, size, BLOCK):
            end = min(size, start + BLOCK)
            partial += ((rotated[alive, start:end] - rotated_query[start:end]) ** 2).sum(1)
            slack = (1 + DEVIATIONS / np.sqrt(end)) ** 2 if end < size else 1 + 1e-9
            stays = partial * size / end <= bound * slack
            alive, partial = alive[stays], partial[stays]
    exact = np.sqrt(((rows[alive] - query) ** 2).sum(1))
    order = np.argsort(exact, kind="stable")[:k]
    return alive[order], exact[order]


def _usable(vector: Column) -> Column:
    """Neither null nor zero, and all components finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                       k: int = 10, lists_per_root: float = 0.5, probed: float = 0.7, query_rows: int = QUERY_ROWS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` nearest other rows.

    The score is the Euclidean distance in double precision; ties go to the
    smaller id. Vectors that are null, zero, not finite or of another length
    than most take no part. Ids are expected to be unique. An empty table gives
    no rows, a small one all its rows. ``probed`` is the share of lists that each
    query looks into; vectors without clusters need well over half of them.
    """
    spark = vectors.sparkSession
    known = vectors.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{vector_col}`").alias("vector"),
                           is_query.alias("is_query")).where(_usable(F.col("vector")))
    size = known.agg(F.mode(F.size("vector"), True)).first()[0]
    known = known.where(F.size("vector") == (size or 0))

    same = Window.partitionBy("vector").orderBy("id")
    distinct = materialize(
        known.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1)
        .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0]), "distinct-vectors")
    n = distinct.count()
    lists = max(1, min(int(lists_per_root * n ** 0.5), SAMPLE // 8))
    sample = distinct.orderBy(F.xxhash64("first_id"), "first_id").limit(SAMPLE).select("vector").toArrow()
    centres = spark.sparkContext.broadcast(_fit_centroids(_matrix(sample["vector"]), lists) if n else np.zeros((1, 1)))

    def nearest_lists(count: int):
        @F.arrow_udf("array<int>")
        def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for column in batches:
                near = np.argsort(_squares(_matrix(column), centres.value), axis=1, kind="stable")[:, :count]
                yield pa.array(list(near.astype(np.int32)), pa.list_(pa.int32()))
        return find("vector")

    placed = materialize(distinct.withColumn("list", nearest_lists(1)[0]), "inverted-lists")
    parts = placed.groupBy("list").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    stored = placed.join(F.broadcast(parts), "list").withColumn(
        "part", F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
    queries = known.where("is_query").groupBy("vector").agg(F.min("id").alias("query"))
    blocks = math.ceil(queries.count() / query_rows) or 1
    stored = stored.select("list", "part", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "ids", "vector")
    asked = (queries.select("query", "vector", F.explode(nearest_lists(math.ceil(probed * lists))).alias("list"))
             .join(F.broadcast(parts), "list")
             .select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                     F.pmod(F.xxhash64("query"), F.lit(blocks)).cast("int").alias("block"), "query", "vector"))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        found: dict[str, list] = {"query": [], "ids": [], "score": []}
        if len(queries) and len(rows):
            turn = _rotation(size)
            # Of equally near rows the first ones are found.
            rows = rows.take(np.argsort(pc.list_element(rows["ids"], 0).to_numpy(), kind="stable"))
            candidates, wanted = _matrix(rows["vector"]), _matrix(queries["vector"])
            turned, turned_wanted = candidates @ turn, wanted @ turn
            ids = rows["ids"].to_pylist()
            for i, query in enumerate(queries["query"].to_pylist()):
                for place, score in zip(*scan(wanted[i], turned_wanted[i], candidates, turned, k + 1), strict=True):
                    found["query"].append(query)
                    found["ids"].append(ids[place])
                    found["score"].append(score)
        return pa.table(found, pa.schema([("query", queries.schema.field("query").type),
                                          ("ids", rows.schema.field("ids").type), ("score", pa.float64())]))

    kind = known.schema["id"].dataType.simpleString()
    place = ["list", "part", "block"]
    hits = asked.groupBy(*place).cogroup(stored.groupBy(*place)).applyInArrow(
        search, f"query {kind}, ids array<{kind}>, score double")
    best = Window.partitionBy("query").orderBy("score", "vec_id")
    near = (hits.select("query", "score", F.explode("ids").alias("vec_id"))
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place"))
    # Queries with the same vector share what was found, each without itself.
    members = known.where("is_query").join(queries, "vector").select("query", F.col("id").alias("query_id"))
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (members.join(near, "query").where("query_id <> vec_id").withColumn("rank", F.row_number().over(own))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def neighbours_of_sampled_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(read(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
