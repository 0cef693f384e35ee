"""Toxicity scores: gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon is learnt: words and word beginnings that occur in toxic documents
far more often than in others. One part of the labelled sample gives the
lexicon, another the trees, a third the calibration, so that no step sees
features fitted to its own rows. Features are densities of lexicon words, how
many stand near a second-person word, capitals, marks and disguised spellings.
Scoring is one pass over the texts.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from plumeline.llm.tables import read
from plumeline.sources.tables import materialize

#: Labelled documents that a model is fitted on at most.
SAMPLE = 16_000
#: Lexicon entries at most, and the toxic documents each must occur in.
ENTRIES, LEAST_SHARE, LEAST_DOCUMENTS = 3_000, 0.004, 3
#: Log odds from which a word counts as a lexicon word.
LEAST_WEIGHT = 2.0
BEGINNINGS = (4, 5, 6)
NEAR = 3
#: Words that address the reader, in English, German, French and Spanish.
SECOND_PERSON = frozenset(
    "you your yours yourself du dich dir dein deine euch euer tu te toi ton tes vous votre vos "
    "tú ti usted ustedes vosotros".split())
_DISGUISE = str.maketrans("013457@$", "oleastas")
_LETTERS = re.compile(r"[^\W\d_]+")
_KNOWN_WORDS = 500_000


def _entries(word: str) -> list[str]:
    """What a word is looked up by: itself, closed by a space, and its beginnings."""
    if not word.isalpha():
        word = "".join(_LETTERS.findall(word.translate(_DISGUISE)))
    word = word.lower()
    return [word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n)] if word else []


@F.arrow_udf(returnType=ArrayType(StringType()))
def _all_entries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        yield pa.array([sorted({e for w in set((t or "").split()) for e in _entries(w)})
                        for t in texts.to_pylist()], pa.list_(pa.string()))


def _features(lexicon: dict[str, float]):
    """A column function from text to the features of one document."""

    @F.arrow_udf("array<double>")
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: set[str] = set()
        weights: dict[str, float] = {}
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                text = text or ""
                words = text.split()
                if len(known) > _KNOWN_WORDS:
                    known.clear()
                for word in set(words) - known:
                    known.add(word)
                    if weight := max((lexicon.get(e, 0.0) for e in _entries(word)), default=0.0):
                        weights[word] = weight
                hits = [i for i, w in enumerate(words) if w in weights]
                found = [weights[words[i]] for i in hits]
                near = sum(any(w.lower().strip(".,!?") in SECOND_PERSON
                               for w in words[max(0, i - NEAR): i + NEAR + 1]) for i in hits)
                disguised = sum(not words[i].strip(".,;:!?\"'()").isalpha() for i in hits)
                n = max(1, len(words))
                rows.append([
                    max(found, default=0.0), sum(found) / n, len(hits) / n, math.log1p(len(hits)),
                    near / n, sum(map(str.isupper, words)) / n, (text.count("!") + text.count("?")) / n,
                    disguised / n, math.log1p(len(words))])
            yield pa.array(rows, pa.list_(pa.float64()))

    return features


def _learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries with the log odds of occurring in toxic rather than other documents."""
    n, n_toxic = sample.agg(F.count("*"), F.sum("toxic")).first()
    least = max(LEAST_DOCUMENTS, LEAST_SHARE * n_toxic)
    counts = (sample.select("toxic", F.explode(_all_entries("text")).alias("entry"))
              .groupBy("entry").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).where(F.col("bad") >= least))
    odds = F.log((F.col("bad") + 0.1) / (n_toxic + 1)) - F.log((F.col("n") - F.col("bad") + 0.1) / (n - n_toxic + 1))
    best = (counts.select("entry", odds.alias("weight")).where(F.col("weight") >= LEAST_WEIGHT)
            .orderBy(F.desc("weight"), "entry").limit(ENTRIES))
    return {r.entry: r.weight for r in best.collect()}


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, its trees and their calibration; without trees, one score for all."""

    lexicon: dict[str, float]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def _raw(self, docs: DataFrame, text_col: str) -> DataFrame:
        vector = array_to_vector(_features(self.lexicon)(F.col(f"`{text_col}`")))
        scored = self.trees.transform(docs.withColumn("_features", vector))
        raw = vector_to_array("_probability")[1]
        return scored.withColumn("_raw_score", raw).drop("_features", "_margin", "_probability", "_class")

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """``docs`` with a column ``score`` from 0 to 1, replacing one of that name.

        Null and empty texts are scored as texts without words.
        """
        docs = docs.drop("score")
        if self.trees is None:
            return docs.withColumn("score", F.lit(self.share))
        scored = self._raw(docs, text_col)
        if self.calibration is None:
            return scored.withColumnRenamed("_raw_score", "score")
        return (self.calibration.transform(scored).drop("_raw_score")
                .withColumn("score", F.least(F.lit(1.0), F.greatest(F.lit(0.0), "_calibrated"))).drop("_calibrated"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` labelled documents for which ``usable`` holds.

    Both tables are matched by ``doc_id``. Null labels are left out; of a
    repeated document one row counts. If either label is missing, the model
    gives every text the share of toxic labels.
    """
    chosen = (labels.where(usable & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    labelled = materialize(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]), "toxicity-sample")
    n, n_toxic = labelled.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel({}, None, None, n_toxic / n if n else 0.0)
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(10))
    lexicon = _learn_lexicon(labelled.where(part < 5))
    vector = array_to_vector(_features(lexicon)("text"))
    rest = materialize(labelled.where(part >= 5).select(
        "doc_id", "text", F.col("toxic").cast("double").alias("toxic")), "toxicity-training")
    kinds = [r.toxic for r in rest.where(part < 8).select("toxic").distinct().collect()]
    if len(kinds) < 2:
        return ToxicityModel(lexicon, None, None, n_toxic / n)
    learner = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class",
                            maxIter=20, maxDepth=3, stepSize=0.3, seed=1)
    learner.setProbabilityCol("_probability").setRawPredictionCol("_margin")
    trees = learner.fit(rest.where(part < 8).select("toxic", vector.alias("_features")))
    model = ToxicityModel(lexicon, trees, None, n_toxic / n)
    held = model.score(rest.where(part >= 8)).withColumnRenamed("score", "_raw_score")
    if held.isEmpty():
        return model
    calibration = IsotonicRegression(
        featuresCol="_raw_score", labelCol="toxic", predictionCol="_calibrated").fit(held.select("_raw_score", "toxic"))
    return ToxicityModel(lexicon, trees, calibration, n_toxic / n)


def _held_out() -> Column:
    """One document in five, by a checksum of its id, gives no labels."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels of those not held out."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read(spark, sf_dir, "labels"), ~_held_out())
    scored = model.score(docs).select("doc_id", _held_out().alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
