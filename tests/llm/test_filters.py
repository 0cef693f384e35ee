"""Quality rules, toxicity and personal data. All texts are made up for these tests."""

import collections
import random
import re
import time

from pyspark.sql import functions as F

from plumeline.llm.pii import DEFAULT, added_spans, fit_potentials, pattern_spans, redact
from plumeline.llm.quality import fit_weights, keep_good, quality_signals
from plumeline.llm.toxicity import fit_toxicity


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_quality_counts_equal_brute_force(spark, documents):
    rng = random.Random(3)
    texts = [None, "", " ", "a", "a b", "a a a a", "x\n\nx\nx y\n \nx"]
    texts += ["".join(rng.choice(["a", "b", " ", " ", "\n", "é|", "\x0b", "\xa0"]) for _ in range(60)) for _ in range(200)]
    texts.append(" ".join(str(rng.randrange(60)) for _ in range(140_000)))
    rows = quality_signals(documents(enumerate(texts))).collect()
    names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assert {r.doc_id: tuple(r[n] for n in names) for r in rows} == {i: _counts(t) for i, t in enumerate(texts)}


def test_rules_keep_clean_texts_and_all_columns(spark, documents):
    rng = random.Random(4)
    def text():
        return " ".join("".join(rng.choice("abcdefgh") for _ in range(rng.choice([2, 3, 4, 6, 8]))) for _ in range(90))
    clean = [text() for _ in range(60)]
    junk = [text().replace(" ", " | ") for _ in range(10)] + [text().upper().replace(" ", "!! ") for _ in range(10)]
    docs = documents(enumerate([*clean, *junk, None, "short"]))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(60))
    assert fit_weights(quality_signals(documents([]))).good


def test_words_of_scripts_without_case_have_letters(spark, documents):
    rng = random.Random(9)
    def text(letters):
        return " ".join("".join(rng.choice(letters) for _ in range(rng.choice([2, 3, 4]))) for _ in range(90))
    docs = documents(enumerate([text("가나다라마바사"), text("ابتثجح"), text("कखगघङ"), text("abc"), text("12.-"), text("12.-a")]))
    shares = {r.doc_id: r.letterless_words for r in quality_signals(docs).collect()}
    assert [shares[i] for i in range(5)] == [0, 0, 0, 0, 1] and 0 < shares[5] < 1


def test_toxicity_is_learnt_from_labels(spark, documents):
    rng = random.Random(6)
    words = ["".join(rng.choice("aeioubdglmr") for _ in range(5)) for _ in range(300)]
    rows, labels = [], []
    for i in range(400):
        text = rng.sample(words, 30)
        if toxic := i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["zorgface", "Zorgs!", "zorgish"])
        rows.append((i, " ".join(text)))
        labels.append((i, 1, int(toxic)))
    docs = documents([*rows, (998, None), (999, "")])
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    scored = {r.doc_id: r.score for r in fit_toxicity(docs, table, F.col("doc_id") % 5 != 0).score(docs).collect()}
    held = [i for i in range(0, 400, 5)]
    assert sum((scored[i] >= 0.5) == (i % 4 == 0) for i in held) >= 0.95 * len(held)
    assert len(scored) == 402 and all(0 <= s <= 1 for s in scored.values())
    alone = fit_toxicity(docs, table.where("toxic = 0"), F.lit(True)).score(docs)
    assert {r.score for r in alone.collect()} == {0.0}


PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) <= 255 for p in m.split("."))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
)


def test_patterns_equal_plain_matching():
    rng = random.Random(2)
    parts = ["a", "@", "b.c", ".", "-", "1", "22", "333", "+", "(", ")", " ", "1.2.3.4", "@x.y", "%", "\n", "é", "٣"]
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 16)))
        expected = [(kind, *m.span()) for kind, pattern, passes in PATTERNS for m in re.finditer(pattern, text)
                    if passes(m[0], re.sub("[^0-9]", "", m[0]))]
        assert sorted(s for s in pattern_spans(text) if s[0] != "card") == sorted(expected)


def test_other_mentions_are_found_and_redacted(spark, documents):
    text = "Mail jo.smith42@ex.com or pay 4111 1111 1111 1111. Later jo.smith42 wrote in room 12345."
    spans = pattern_spans(text)
    assert [s[0] for s in spans] == ["email", "card"]
    assert [text[a:b] for _, a, b in added_spans(text, spans, DEFAULT)] == ["jo.smith42"]
    docs = documents([(1, text), (2, None), (3, ""), (4, "clean 12")])
    rows = {r.doc_id: r.text for r in redact(docs, DEFAULT).collect()}
    assert rows == {1: "Mail [EMAIL] or pay [CARD]. Later [EMAIL] wrote in room 12345.", 2: None, 3: "", 4: "clean 12"}


def _added(text, potentials=DEFAULT):
    return [text[a:b] for _, a, b in added_spans(text, pattern_spans(text), potentials)]


def test_mentions_without_digits_and_without_prefix_are_found():
    assert _added("Mail john.smith@example.org today. Then john.smith wrote, not john.") == ["john.smith"]
    assert _added("Call +49 30 1234 5678 now, or 030 1234 5678 from here, room 1234 at 5600.") == ["030 1234 5678"]
    assert _added("Mail info@example.org for more info on this") == []


def test_every_mention_is_found_however_many():
    for n in (3, 30, 300):
        for match, mention in (("john.smith@example.org", "john.smith"), ("jo.smith42@ex.com", "jo.smith42"),
                               ("+49 30 1234 5678", "030 1234 5678")):
            bare = f" then {mention} came" * n
            assert _added(f"First {match} wrote,{bare}") == [mention] * n
            assert _added(f"First{bare} and {match} wrote") == [mention] * n


def test_fitted_potentials_find_bare_mentions(documents):
    rng = random.Random(8)
    texts = []
    for i in range(200):
        number = f"{rng.randrange(10**4, 10**9)}"
        name = f"{rng.choice(['ann', 'bob', 'eve'])}.{rng.choice(['smith', 'jones'])}"
        texts.append(f"order {number} of {i} was sent, see {number}. Mail {name}@example.org or {name} or {name}@example.org "
                     f"or call +49 30 {i + 1000} 5678 in 2024")
    fitted = fit_potentials(documents(enumerate(texts)))
    assert _added("Mail john.smith@example.org today. Then john.smith wrote of order 123456 twice, 123456.", fitted) == ["john.smith"]
    assert _added("Call +49 30 1234 5678 now, or 030 1234 5678 from here", fitted) == ["030 1234 5678"]


def test_long_runs_of_digits_take_little_time():
    start = time.perf_counter()
    assert pattern_spans("1" * 1_000_000 + " 10.0.0.1 " + "1." * 3) == [("ip", 1_000_001, 1_000_009)]
    assert time.perf_counter() - start < 1
