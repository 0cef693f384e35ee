"""Spelling groups against a comparison of all words with each other."""

import random
from collections import Counter

from plumeline.llm.spelling import group_spellings


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, ratio):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    forms = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * n:
            forms[w] = best

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}


def test_equals_comparing_all_words(spark, documents):
    chance = random.Random(7)
    words = ["".join(chance.choices("abé", k=chance.randint(3, 6))) for _ in range(150)]
    drawn = chance.choices(words, [3.0 ** -(i % 8) for i in range(150)], k=20_000)
    texts = [" ".join(drawn[i:i + 100]) for i in range(0, len(drawn), 100)]
    counts = {w: n for w, n in Counter(drawn).items() if len(w) >= 4 and n >= 2}
    for ratio in (2, 10):
        got = group_spellings(documents(enumerate(texts)), min_length=4, ratio=ratio)
        assert {tuple(r) for r in got.collect()} == expected(counts, ratio)


def test_forms_are_followed_to_the_end(spark, documents):
    text = " ".join(["LETTERS"] * 200 + ["letterz"] * 20 + ["letzerz"] * 2)
    rows = {r.word: r for r in group_spellings(documents([(1, text)])).collect()}
    assert (rows["letzerz"].form, rows["letzerz"].root, rows["letterz"].root) == ("letterz", "letters", "letters")
    assert rows["letters"].form is None and rows["letters"].n == 200 and rows["letters"].n_near == 1


def test_odd_texts(spark, documents):
    long = "x" * 60_000
    texts = [None, "", "12 34", f"{long} {long}", f"{long}y {long}y", "single!"]
    rows = {r.word: r.n_near for r in group_spellings(documents(enumerate(texts))).collect()}
    assert rows == {long: 1, f"{long}y": 1}
    assert group_spellings(documents([])).collect() == []
