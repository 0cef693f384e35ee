import random
import re

import pyarrow as pa
import pytest

from plumeline.llm.components import connected_components
from plumeline.llm.shingles import distinct_shingles
from plumeline.llm.similarity_join import link_similar
from plumeline.llm.tables import text_slices


def _shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def _components(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_links_equal_brute_force(spark, documents):
    rng = random.Random(5)

    def word():
        return rng.choice("abcdefghijkl") + rng.choice("mnopqrstuvw") + rng.choice("xyz")

    base = [[word() for _ in range(rng.randint(5, 120))] for _ in range(12)]
    texts = [None, "", " \n", "one", "ONE", "two words", "two  words", "a b c d"]
    for words in base:
        for _ in range(12):
            copy = words[:]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    sets = {i: _shingles(t, 4) for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    rows = link_similar(documents(enumerate(texts)), width=4, percent=80).collect()
    assert {r.id: r.component_id for r in rows} == _components(sets, links)
    assert {r.id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


@pytest.mark.parametrize("width", [4, 5])
def test_short_texts_alone_in_a_slice(width):
    for n_words in range(7):
        words = [f"w{i}" for i in range(n_words)]
        grams, bounds = distinct_shingles(pa.array([" ".join(words)]), width)
        assert bounds.tolist() == [0, len(_shingles(" ".join(words), width))]
        more, _ = distinct_shingles(pa.array([" ".join(words), "and five more words follow"]), width)
        assert more[:len(grams)].tolist() == grams.tolist()


def test_one_short_document(spark, documents):
    assert [tuple(r) for r in link_similar(documents([(7, "hello world")])).collect()] == [(7, 1, 7)]


def test_slices_hold_a_bounded_amount_of_text():
    texts = ["x" * n for n in (0, 10, 90, 1, 500, 3, 3, 0)] + [None]
    batch = pa.RecordBatch.from_pydict({"id": range(9), "text": texts})
    parts = [s.column(1).to_pylist() for s in text_slices(iter([batch]), 1, text_bytes=100)]
    assert sum(parts, []) == texts
    assert all(len(p) == 1 or sum(len(t or "") for t in p) < 200 or len(p[0]) == 500 for p in parts)


def test_no_documents_give_no_rows(spark, documents):
    assert link_similar(documents([])).count() == 0


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}
