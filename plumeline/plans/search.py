"""Search jobs over the Enceladus event view.

Each event's search text is its description, a space, then its title (a NULL
part read as empty). :func:`event_terms` gives raw lower-cased term
positions; :func:`target_event_search` the search vectors (stop words
dropped, words stemmed, positions kept); :func:`event_search_index` the
term-to-event postings. They are stored sorted by lexeme, so that
:func:`keyword_search`, which finds events by query words, reads only the
parts of the stored index that may hold these words.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumeline.functions.labels import concat_skip_nulls
from plumeline.functions.stemming import stem
from plumeline.operators.text import (
    english_stop_words,
    inverted_index,
    keyword_matches,
    normalise_query,
    search_vectors,
    term_positions,
)
from plumeline.plans import star
from plumeline.sources.feeds import table_files, table_path
from plumeline.sources.table_sets import TableSet
from plumeline.sources.tables import materialize

# Query words the registered keyword search looks up.
DEFAULT_QUERY = ("plume", "scans")
#: The catalog database that holds the stored index.
SEARCH = "plumeline_search"


RANKED_QUERY = ("the plume jets vapor",)


def with_search_text(events: DataFrame) -> DataFrame:
    return events.withColumn(
        "search_text", concat_skip_nulls(F.col("description"), F.lit(" "), F.col("title"))
    )


def event_terms(target_events: DataFrame) -> DataFrame:
    return term_positions(with_search_text(target_events), "id", "search_text")


def target_event_search(target_events: DataFrame) -> DataFrame:
    """(id, search): lexemes with positions, sorted by lexeme; empty for no words."""
    return search_vectors(with_search_text(target_events), "id", "search_text",
                          english_stop_words(), stem)


def event_search_index(vectors: DataFrame) -> DataFrame:
    return inverted_index(vectors)


def keyword_search(index: DataFrame, target_events: DataFrame, words=DEFAULT_QUERY,
                   match_all: bool = True) -> DataFrame:
    """Events whose search vector holds all (or any) of ``words``.

    Found events and all events are joined by shuffle: both grow with the plan, so neither is broadcast.
    """
    lexemes = normalise_query(words, stem)
    hits = keyword_matches(index, lexemes, match_all)
    return target_events.join(hits.hint("merge"), "id").select(
        "id", "time_stamp", "event", "title", F.col("matched").cast("long")
    )


def keyword_search_any(index: DataFrame, target_events: DataFrame, words=RANKED_QUERY) -> DataFrame:
    """Events holding any of ``words``, with how many they hold and their rank by it; equals share a rank."""
    hits = keyword_matches(index, normalise_query(words, stem), match_all=False)
    # One row per number of matched words is ranked, not one per event.
    better = Window.orderBy(F.desc("matched")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hits.groupBy("matched").count().select(
        "matched", (F.coalesce(F.sum("count").over(better), F.lit(0)) + 1).alias("rank"))
    ranked = hits.join(F.broadcast(ranks), "matched")
    return target_events.join(ranked.hint("merge"), "id").select("id", "title", "matched", "rank")


def _target_events(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups, events = star.built_star(spark, data_dir)
    return materialize(star.target_events(events, lookups), "enceladus_events")


def run_event_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_terms(_target_events(spark, data_dir))


def run_target_event_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return target_event_search(_target_events(spark, data_dir))


def store_index(spark: SparkSession, data_dir: str) -> TableSet:
    """Build the postings, range-partitioned and sorted by lexeme, and store them with the events they point to."""
    tables, version = TableSet(spark, SEARCH), f"{_plan_state(spark, data_dir)}~{uuid.uuid4().hex[:12]}"
    tables.remove_replaced()
    chosen = tables.write(_target_events(spark, data_dir), "enceladus_events", version)
    index = event_search_index(target_event_search(chosen))
    ordered = index.repartitionByRange("lexeme", "id").sortWithinPartitions("lexeme", "id")
    tables.write(ordered, "event_search_index", version)
    tables.switch({"enceladus_events": [version], "event_search_index": [version]})
    return tables


def _plan_state(spark: SparkSession, data_dir: str) -> str:
    """A name for the plan feed as it is now: another one once any of its files changes."""
    files = table_files(spark, table_path(data_dir, "master_plan"))
    return files.agg(F.md5(F.array_join(F.sort_array(F.collect_list(F.concat_ws(" ", *files.columns))), "\n"))).first()[0]


def stored_index(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The stored postings and events of the plan feed; built only if there are none for the feed as it is now."""
    tables = TableSet(spark, SEARCH)
    version = tables.versions().get("event_search_index", [""])
    if version[0].split("~")[0] != _plan_state(spark, data_dir):
        tables = store_index(spark, data_dir)
        version = tables.versions()["event_search_index"]
    return tables.read("event_search_index", version), tables.read("enceladus_events", version)


def run_event_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = store_index(spark, data_dir)
    return tables.read("event_search_index", tables.versions()["event_search_index"])


def run_keyword_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_search(*stored_index(spark, data_dir))


def run_keyword_search_any(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_search_any(*stored_index(spark, data_dir))
