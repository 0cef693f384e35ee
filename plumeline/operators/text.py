"""Text search over event descriptions: term positions, search vectors, a
term-to-document index and keyword lookup.

Tokens are maximal runs of Unicode letters and digits; everything else
separates them. Positions count every token from 1, before stop words are
dropped, so dropping a stop word leaves a gap. Terms are lower-cased tokens;
search lexemes are terms that are not stop words, reduced to their stems.

Tokenising, positions, stop words and the index are JVM-side expressions and
shuffles. Only stemming runs in Python, and only once per distinct term of
the whole corpus: the vocabulary is stemmed with an Arrow-batched pandas UDF,
kept once computed, counted, and joined back (broadcast when small).
"""

from __future__ import annotations

import re
import sys
from typing import Callable, Iterable

import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from plumeline.sources.tables import keep_for_reuse, materialize

TOKEN_PATTERN = r"[\p{L}\p{N}]+"
# Vocabularies up to this many distinct terms are broadcast to the token join.
BROADCAST_TERMS = 1_000_000
# Ids on several rows, up to this many, are broadcast to the documents.
BROADCAST_IDS = 1_000_000
# The English stop-word list used for search: the first 127 words of Spark's
# default English list, which is the classic search-engine list ending at "now".
STOP_WORD_COUNT = 127


def english_stop_words() -> list[str]:
    return StopWordsRemover.loadDefaultStopWords("english")[:STOP_WORD_COUNT]


def _terms_of_each(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, positions) for each distinct term of each row of ``docs``, without moving any row."""
    tokens = F.regexp_extract_all(F.coalesce(F.col(text_col), F.lit("")), F.lit(TOKEN_PATTERN), 0)
    placed = docs.select(F.col(id_col).alias("id"), F.sort_array(F.transform(
        tokens, lambda token, i: F.struct(F.lower(token).alias("term"), (i + 1).alias("pos")))).alias("placed"))
    # Sorted tokens of one term are neighbours: where the term changes, the next run begins.
    starts = placed.select("id", "placed", F.array_compact(F.transform("placed", lambda token, i: F.when(
        (i == 0) | (F.get("placed", i - 1)["term"] != token["term"]), i))).alias("starts"))
    runs = F.transform("starts", lambda start, k: F.struct(
        F.get("placed", start)["term"].alias("term"),
        F.slice("placed", start + 1, F.coalesce(F.get("starts", k + 1), F.size("placed")) - start)["pos"].alias("positions")))
    return starts.select("id", F.explode(runs).alias("run")).select("id", "run.*")


def term_positions(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, positions): one row per document and distinct term.

    Terms are gathered within each row. Only rows that share their id with
    others are brought together, to give one document.
    """
    ids = docs.select(F.col(id_col).alias("shared_id"))
    shared = materialize(ids.groupBy("shared_id").count().where("count > 1").select("shared_id"), "shared-ids")
    n_shared = shared.count()
    if not n_shared:
        return _terms_of_each(docs, id_col, text_col)
    if n_shared <= BROADCAST_IDS:
        shared = F.broadcast(shared)
    same = F.col(id_col).eqNullSafe(F.col("shared_id"))
    together = _terms_of_each(docs.join(shared, same, "left_semi"), id_col, text_col).groupBy("id", "term").agg(
        F.sort_array(F.flatten(F.collect_list("positions"))).alias("positions"))
    return _terms_of_each(docs.join(shared, same, "left_anti"), id_col, text_col).unionByName(together)


def stem_vocabulary(terms: DataFrame, stemmer: Callable[[str], str] | None) -> DataFrame:
    """(term, lexeme) for each distinct term; the lexeme is the term when no stemmer."""
    vocab = terms.select("term").distinct()
    if stemmer is None:
        return vocab.withColumn("lexeme", F.col("term"))
    # Ship the stemmer's code with the UDF so executors need no installed package.
    cloudpickle.register_pickle_by_value(sys.modules[stemmer.__module__])

    @F.pandas_udf(StringType())
    def stem_batch(words: pd.Series) -> pd.Series:
        return words.map(stemmer)

    return vocab.withColumn("lexeme", stem_batch("term"))


def search_vectors(docs: DataFrame, id_col: str, text_col: str,
                   stop_words: Iterable[str], stemmer: Callable[[str], str] | None) -> DataFrame:
    """(id, search): each document's lexemes with their positions, sorted by lexeme.

    Documents without lexemes keep a row with an empty array.
    """
    stops = list(stop_words)
    terms = term_positions(docs, id_col, text_col).where(~F.col("term").isin(stops))
    # The stemmed vocabulary is kept once computed and counted; a vocabulary under
    # the limit is broadcast, a larger one joined by shuffle, where adaptive
    # execution splits the partitions of very common terms.
    vocab = keep_for_reuse(stem_vocabulary(terms, stemmer))
    if vocab.count() <= BROADCAST_TERMS:
        vocab = F.broadcast(vocab)
    postings = (
        terms.join(vocab, "term")
        .groupBy("id", "lexeme")
        .agg(F.sort_array(F.flatten(F.collect_list("positions"))).alias("positions"))
    )
    vectors = postings.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("lexeme", "positions"))).alias("search")
    )
    empty = F.array().cast("array<struct<lexeme:string,positions:array<int>>>")
    ids = docs.select(F.col(id_col).alias("id"))
    # Both sides grow with the documents, so neither is broadcast.
    return ids.join(vectors.hint("merge"), "id", "left").select(
        "id", F.coalesce(F.col("search"), empty).alias("search")
    )


def inverted_index(vectors: DataFrame) -> DataFrame:
    """(lexeme, id, positions): one posting per lexeme and document."""
    return vectors.select("id", F.explode("search").alias("_e")).select(
        F.col("_e.lexeme").alias("lexeme"), "id", F.col("_e.positions").alias("positions")
    )


def normalise_query(terms: Iterable[str], stemmer: Callable[[str], str] | None) -> list[str]:
    """Query words or phrases as index lexemes: split, lower-cased, stopped and stemmed like the documents."""
    words = {word for term in terms for word in re.findall(r"[^\W_]+", term.lower())}
    return sorted({stemmer(word) if stemmer else word for word in words - set(english_stop_words())})


def keyword_matches(index: DataFrame, lexemes: list[str], match_all: bool = True) -> DataFrame:
    """(id, matched): documents holding all (or any) of ``lexemes``.

    Only postings of the query lexemes are read; the lexeme list is a
    literal, so Parquet statistics on a lexeme-sorted index skip the rest.
    """
    hits = index.where(F.col("lexeme").isin(lexemes)).groupBy("id").agg(
        F.countDistinct("lexeme").alias("matched")
    )
    if match_all:
        hits = hits.where(F.col("matched") == len(lexemes))
    return hits
