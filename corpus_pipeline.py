"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the input tables; all but the last return documents again. The
caller writes each stage's result, so every stage starts from written rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm import packing, pii, quality, similarity_join, toxicity
from plumeline.llm.tables import read, tokenizer_file
from plumeline.sources.tables import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules, weighed by their accuracies, find good."""
    return quality.keep_good(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity below one half."""
    model = toxicity.fit_toxicity(docs, read(spark, sf_dir, "labels"), F.lit(True))
    return model.score(docs).where("score < 0.5").select(*[f"`{c}`" for c in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies the document with the smallest id, and every other document."""
    linked = similarity_join.link_similar(docs)
    first = linked.where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("id").alias("first_id")).distinct()
    kept = docs.join(first, F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with personal data replaced by its kind and ``n_chars`` brought up to date."""
    redacted = pii.redact(docs, pii.fit_potentials(docs))
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 2048 tokens: a row for each piece of a document, with its ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json").read_text())


STAGES = [
    ("quality rules", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("personal data", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents, writing each result before the next starts."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
