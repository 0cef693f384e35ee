"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

Two sets that are similar enough must share an n-gram among the first few of
each, whatever the common order. With rare n-grams first, few others share
them. The steps:

1. One pass gives each document a key for its set of n-grams and counts all
   n-grams in a table of fixed size, merged over tasks: frequent n-grams stand
   out and go last in the order. Documents with equal sets are one from here on.
2. A second pass lists each set's first n-grams; those that only one set has
   are dropped.
3. Sets that share an n-gram are candidates if their sizes, the n-gram's
   positions and a bound on how much the rest differs allow the similarity.
   First every set is compared with one hub of each n-gram. What this links is
   one component, and only sets in different components are compared further,
   so a thousand near copies don't become a million pairs.
4. A third pass fetches the n-grams of the candidates, and each pair is
   verified once, exactly.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.llm.components import connected_components
from plumeline.llm.shingles import distinct_shingles, mix, sums
from plumeline.llm.tables import read, text_slices
from plumeline.sources.tables import materialize

#: Counters for n-gram frequencies: so many for each document, within bounds, in blocks that are merged separately.
COUNTERS_EACH, FEWEST_COUNTERS, MOST_COUNTERS, BLOCKS = 64, 1 << 18, 1 << 24, 32
#: Longs of the sketch that bounds how much two sets differ.
_SKETCH = 4
_SKETCHED = [f"s{i}" for i in range(_SKETCH)]


def _sketches(grams: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """For each set, 256 bits that each hold the parity of one part of its n-grams.

    Two sets differ in at least as many n-grams as their sketches in bits.
    """
    spread = mix(grams + np.uint64(1))
    bit, word = np.uint64(1) << (spread & np.uint64(63)), (spread >> np.uint64(6)) % np.uint64(_SKETCH)
    made = []
    for i in range(_SKETCH):
        running = np.concatenate([[np.uint64(0)], np.bitwise_xor.accumulate(np.where(word == i, bit, np.uint64(0)))])
        made.append((running[bounds[1:]] ^ running[bounds[:-1]]).view(np.int64))
    return made


def _keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    return mix(sums(mix(grams), bounds) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _counters(documents: int) -> int:
    """A power of two that suits the number of documents and that every task can hold."""
    return min(MOST_COUNTERS, max(FEWEST_COUNTERS, 1 << (COUNTERS_EACH * documents).bit_length()))


def _describe(docs: DataFrame, width: int, counters: int) -> DataFrame:
    """A row for each document, and rows with blocks of n-gram counts."""
    schema = (f"id {docs.schema['id'].dataType.simpleString()}, key long, n long, "
              + ", ".join(f"{s} long" for s in _SKETCHED) + ", block int, counts binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(counters, np.uint32)
        kind = None
        for batch in text_slices(batches, 1):
            kind = batch.schema.field(0).type
            grams, bounds = distinct_shingles(batch.column(1), width)
            np.add.at(counts, (grams % np.uint64(counters)).astype(np.int64), 1)
            rows = len(bounds) - 1
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0), "key": _keys(grams, bounds), "n": np.diff(bounds),
                **dict(zip(_SKETCHED, _sketches(grams, bounds), strict=True)),
                "block": pa.nulls(rows, pa.int32()), "counts": pa.nulls(rows, pa.binary())})
        if kind is not None:
            blocks = [zlib.compress(b.tobytes(), 1) for b in np.split(counts, BLOCKS)]
            none = pa.nulls(BLOCKS, pa.int64())
            yield pa.RecordBatch.from_pydict({
                "id": pa.nulls(BLOCKS, kind), "key": none, "n": none, **dict.fromkeys(_SKETCHED, none),
                "block": pa.array(range(BLOCKS), pa.int32()), "counts": pa.array(blocks, pa.binary())})

    return docs.mapInArrow(run, schema)


def _frequency_levels(described: DataFrame, counters: int) -> np.ndarray:
    """For each counter the bits of its sum over all documents: 0, 1, 2, 2, 3, ..."""
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(counters // BLOCKS, np.uint64)
        for batch in batches:
            for part in batch.column("counts"):
                total += np.frombuffer(zlib.decompress(part.as_py()), np.uint32)
        levels = np.ceil(np.log2(total + 1.0)).astype(np.uint8)
        yield pa.RecordBatch.from_pydict({"block": pa.array([key[0].as_py()], pa.int32()), "levels": [levels.tobytes()]})

    merged = (described.where("block IS NOT NULL").select("block", "counts")
              .groupBy("block").applyInArrow(add, "block int, levels binary").collect())
    levels = np.zeros(counters, np.uint8)
    for row in merged:
        size = counters // BLOCKS
        levels[row.block * size: (row.block + 1) * size] = np.frombuffer(row.levels, np.uint8)
    return levels


def _first_grams(docs: DataFrame, levels, width: int, percent: int) -> DataFrame:
    """The n-grams of each set that any similar set must share one of, by position, rarest first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, 1):
            grams, bounds = distinct_shingles(batch.column(1), width)
            level = levels.value[(grams % np.uint64(len(levels.value))).astype(np.int64)].astype(np.uint64)
            order = (level << np.uint64(58)) | (grams >> np.uint64(6))
            found = []
            for key, start, end in zip(_keys(grams, bounds).tolist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if start < end and key not in seen:
                    seen.add(key)
                    n = end - start
                    size = n - (percent * n + 99) // 100 + 1
                    own = order[start:end]
                    own.sort()
                    found.append((key, own[:size]))
            lengths = [len(f) for _, f in found]
            if found:
                yield pa.RecordBatch.from_pydict({
                    "gram": np.concatenate([f for _, f in found]).view(np.int64),
                    "key": np.repeat(np.array([k for k, _ in found], np.int64), lengths),
                    "position": np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])})

    return docs.mapInArrow(run, "gram long, key long, position int")


def _fetch_sets(docs: DataFrame, wanted, width: int) -> DataFrame:
    """The whole sets of documents whose key may be wanted: ``wanted`` has a bit for each hash of a key."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in text_slices(batches, 1):
            grams, bounds = distinct_shingles(batch.column(1), width)
            keys = _keys(grams, bounds)
            places = (keys.view(np.uint64) % np.uint64(len(wanted.value))).astype(np.int64)
            chosen = []
            for i in np.flatnonzero(wanted.value[places]).tolist():
                if keys[i] not in seen:
                    seen.add(keys[i])
                    chosen.append(i)
            if chosen:
                yield pa.RecordBatch.from_pydict({
                    "key": keys[chosen],
                    "grams": pa.array([grams[bounds[i]: bounds[i + 1]].view(np.int64) for i in chosen], pa.list_(pa.int64()))})

    return docs.mapInArrow(run, "key long, grams array<long>").dropDuplicates(["key"])


def _wanted(keys: DataFrame, flags_needed: int) -> np.ndarray:
    """A flag for each hash of a key, so that most other documents' sets stay where they are."""
    place = F.pmod("key", F.lit(flags_needed)) + 1
    rows = (keys.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    flags = np.zeros(flags_needed, bool)
    for row in rows:
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little").astype(bool)
        flags[(row.part - 1) * len(bits): row.part * len(bits)] = bits[:flags_needed]
    return flags


def _may_be_similar(percent: int) -> Column:
    """Whether sizes, positions and sketches of two sets ``x`` and ``y`` allow the similarity.

    At the first n-gram that two sets share, only what follows in both can be
    shared besides. Similar sets of n and m n-grams share at least
    p(n + m) / (100 + p) of them.
    """
    n, m = F.col("x.n"), F.col("y.n")
    least = F.ceil(percent * (n + m) / (100 + percent))
    differ = sum(F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCHED)
    return ((100 * F.least(n, m) >= percent * F.greatest(n, m))
            & (F.least(n - F.col("x.position"), m - F.col("y.position")) >= least)
            & (differ <= n + m - 2 * least))


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int, counters: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar."""
    keys = pairs.select("a").union(pairs.select("b")).toDF("key").distinct()
    wanted = texts.sparkSession.sparkContext.broadcast(_wanted(keys, counters))
    sets = materialize(_fetch_sets(texts, wanted, width), "ngram-sets")
    left, right = sets.toDF("a", "left"), sets.toDF("b", "right")
    shared = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= percent * union).select("a", "b")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 width: int = 5, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their sets of ``width``-word n-grams have a
    Jaccard similarity of at least ``percent`` hundredths. A component's id is
    its smallest document id. A null text, or one without words, has no n-grams
    and stays alone. Repeated rows each give a row; an empty table gives none.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    counters = _counters(texts.count())
    described = materialize(_describe(texts, width, counters), "shingle-sets")
    levels = context.broadcast(_frequency_levels(described, counters))
    described = described.where("block IS NULL")
    sets_known = described.where("n > 0").groupBy("key").agg(
        F.min("id").alias("least_id"), *[F.first(c).alias(c) for c in ["n", *_SKETCHED]])

    # Only n-grams that two sets begin with can link anything.
    keys = Window.partitionBy("gram").orderBy("key")
    first = _first_grams(texts, levels, width, percent).select(
        "*", F.lag("key").over(keys).alias("before"), F.lead("key").over(keys).alias("after"))
    shared = materialize(first.where("before <> key OR after <> key").select("gram", "key", "position").distinct(),
                         "shared-ngrams")
    # A text that others were copied from has the most n-grams that others have.
    counts = shared.groupBy("key").agg(F.count("*").alias("common"))
    members = materialize(
        shared.join(counts, "key").join(sets_known.drop("least_id"), "key")
        .withColumn("common", F.col("common") / F.col("n")), "shared-ngrams")
    row = F.struct("key", "n", "position", *_SKETCHED)
    hubs = members.groupBy("gram").agg(F.max_by(row, F.struct("common", "key")).alias("hub")).select("gram", "hub.*")
    same_gram = F.col("x.gram") == F.col("y.gram")
    a, b = F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")
    near_hubs = materialize(
        members.alias("x").join(hubs.alias("y"), same_gram & (F.col("x.key") != F.col("y.key"))
                                & _may_be_similar(percent)).select(a, b).distinct(), "candidates")
    links = materialize(_verified(near_hubs, texts, width, percent, counters), "links")

    roots = connected_components(links)
    placed = members.join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    apart = placed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    placed = materialize(placed.join(apart.select("gram"), "gram"), "unlinked-ngrams")
    others = placed.alias("x").join(
        placed.alias("y"), same_gram & (F.col("x.key") < F.col("y.key")) & (F.col("x.root") != F.col("y.root"))
        & _may_be_similar(percent)).select(a, b).distinct().join(near_hubs, ["a", "b"], "left_anti")
    more = materialize(_verified(materialize(others, "candidates"), texts, width, percent, counters), "links")

    components = connected_components(links.union(more)).toDF("key", "root")
    placed = sets_known.select("key", "least_id").join(components, "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    least = placed.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = placed.join(least, "root").select(F.col("key").alias("set_key"), "component_id")
    return (described.join(named, (F.col("key") == F.col("set_key")) & (F.col("n") > 0), "left")
            .select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's component of texts that share 85 % of their 4-word n-grams."""
    return link_similar(read(spark, sf_dir, "documents"), width=4, percent=85).withColumnRenamed("id", "doc_id")
