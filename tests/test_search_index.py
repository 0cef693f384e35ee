"""Searches in the stored index."""

import re
import shutil

from plumeline.functions.stemming import stem
from plumeline.operators.text import english_stop_words, search_vectors, term_positions
from plumeline.plans.search import (
    SEARCH,
    run_event_search_index,
    run_keyword_search,
    run_keyword_search_any,
    stored_index,
)
from plumeline.sources.table_sets import TableSet


def test_searches_read_the_stored_index_and_build_nothing(spark, sf0001):
    built = run_event_search_index(spark, sf0001)
    versions = TableSet(spark, SEARCH).versions()
    found, ranked = run_keyword_search(spark, sf0001), run_keyword_search_any(spark, sf0001)
    assert TableSet(spark, SEARCH).versions() == versions
    assert set(built.inputFiles()) <= set(found.inputFiles()) and set(built.inputFiles()) <= set(ranked.inputFiles())
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*In\(lexeme, \[plume,scan\]\)", plan), plan


def test_a_changed_feed_is_indexed_anew(spark, sf0001, scratch_dir):
    shutil.copy(f"{sf0001}/master_plan.parquet", f"{scratch_dir}/master_plan.parquet")
    before, _ = stored_index(spark, scratch_dir)
    rows = before.count()
    plan = spark.read.parquet(f"{sf0001}/master_plan.parquet")
    plan.union(plan).write.parquet(f"{scratch_dir}/twice/master_plan.parquet")
    after, _ = stored_index(spark, f"{scratch_dir}/twice")
    assert after.count() == 2 * rows


def test_found_events_hold_all_words(spark, sf001):
    _, events = stored_index(spark, sf001)

    def holds(event, word):
        text = f"{event.description or ''} {event.title or ''}".lower()
        return stem(word) in {stem(w) for w in re.findall(r"[^\W_]+", text)}

    want = {e.id for e in events.collect() if holds(e, "plume") and holds(e, "scans")}
    assert {r.id for r in run_keyword_search(spark, sf001).collect()} == want


def test_events_are_not_broadcast_to_their_matches(spark, sf0001):
    for search in (run_keyword_search, run_keyword_search_any):
        plan = search(spark, sf0001)._jdf.queryExecution().sparkPlan().toString()
        assert re.search(r"SortMergeJoin \[id#\d+L?\], \[id#\d+L?\], Inner", plan), plan
    texts = spark.createDataFrame([(1, "Plumes, plume"), (2, None)], "id long, text string")
    vectors = search_vectors(texts, "id", "text", english_stop_words(), stem)
    assert "SortMergeJoin" in vectors._jdf.queryExecution().sparkPlan().toString()
    assert {r.id: [(e.lexeme, e.positions) for e in r.search] for r in vectors.collect()} == {1: [("plume", [1, 2])], 2: []}


def test_terms_are_gathered_within_their_documents(spark):
    texts = [(1, "The plume, the Plume"), (2, ""), (3, None), (4, "\u0130x one")]
    docs = spark.createDataFrame(texts, "id long, text string")
    terms = term_positions(docs, "id", "text")
    assert "Exchange" not in terms._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.term): r.positions for r in terms.collect()} == {
        (1, "the"): [1, 3], (1, "plume"): [2, 4], (4, "i\u0307x"): [1], (4, "one"): [2]}
    # Rows that share an id, or have none, are one document each.
    shared = spark.createDataFrame([*texts, (1, "a plume"), (None, "b"), (None, "b c")], "id long, text string")
    found = {(r.id, r.term): r.positions for r in term_positions(shared, "id", "text").collect()}
    assert found == {(1, "the"): [1, 3], (1, "plume"): [2, 2, 4], (1, "a"): [1], (None, "b"): [1, 1], (None, "c"): [2],
                     (4, "i\u0307x"): [1], (4, "one"): [2]}
