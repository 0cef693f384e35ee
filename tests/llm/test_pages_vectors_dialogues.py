"""Page extraction, nearest vectors and dialogues. Pages and chat turns are made up for these tests."""

import math
import random
import time

import numpy as np
from pyspark.sql import functions as F

from plumeline.llm.extraction import main_text
from plumeline.llm.neighbours import nearest_neighbours
from plumeline.llm.perspectives import rotate_perspectives

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><p>Site name</p></header>
<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav><div class="ad">Buy now, it is cheap today.</div>
<article><h1>Title &amp; more</h1><p>First   <b>bold</b> words<br>go on.<p>Be.</p><script>var t="</p>";</script>
<div class="comments"><p>I do not agree with any of this at all.</p></div></article>
<aside>Read this too</aside><form><label>Name</label><input></form><footer>&copy; Site</footer>"""


def test_only_the_article_stays():
    assert main_text(PAGE) == "Title & more First bold words go on. Be."
    assert [main_text(h) for h in ("", "<p", "<!-- x", "<script>a")] == [""] * 4


def test_missing_end_tags_hide_no_text():
    text = "These words are the article and they go on for a while, as articles do."
    article = f"<article><h1>Heading</h1><p>{text}</article>"
    assert main_text(f"<!doctype html><title>T</title><meta charset=utf-8>{article}") == f"Heading {text}"
    for start in ("<head><title>T</title>", "<head><title>T</title><body>", "<head><title>T<body>"):
        assert main_text(start + article) == f"Heading {text}"
    for hidden in ("<select><option>One<option>Two", "<button>Menu", "<iframe src=x>", "<noscript>No", "<object>Old"):
        assert main_text(f"<body>{hidden}{article}") == f"Heading {text}"
        assert main_text(f"<body><article><div>{hidden}</div>{text}</article>") == text
        assert main_text(f"<body><article><p>{text}<p>{hidden}<p>{text}</article>") == f"{text} {text}"
    closed = "<button><div>Menu</div></button><noscript><p>Switch scripts on</p></noscript>"
    assert main_text(f"<body><article>{closed}<p>{text}</article>") == text


def test_side_names_do_not_drop_the_article():
    text = " ".join(["These words are the article and they go on for a while, as articles do."] * 3)
    comments = '<div id="comments"><article class="comment"><p>' + "I do not agree with any of this. " * 9 + "</article></div>"
    paragraphs, whole = f"<p>{text}" * 3, " ".join([text] * 3)
    for page in (
            f'<html class="no-ads"><body class="has-sidebar"><h1>Heading</h1>{paragraphs}',
            f'<main id="menu-page"><article class="post no-comments"><h1>Heading</h1>{paragraphs}</article></main>',
            f'<div class="with-sidebar"><h1>Heading</h1>{paragraphs}<div class="sidebar">Some more to read here</div></div>',
            f'<article><h1>Heading</h1><hr class="ad">{paragraphs}{comments}</article>',
            f'<article><h1>Heading</h1><p class="ad">Buy now, it is cheap.{paragraphs}</article>{comments}'):
        assert main_text(page) == f"Heading {whole}"
    assert main_text(f'<div class="has-sidebar"><div class="post">{paragraphs}</div></div>') == whole


def test_words_and_links_decide_where_elements_do_not():
    menu = "<div><a href=/>Home</a></div><div><a href=/a>About us</a></div><div><a href=/b>Prices</a></div>"
    end = "<div><a href=/c>Imprint</a></div><div>Copyright Site 2020</div>"
    for n in (12, 16, 20, 25, 30, 80):
        paragraph = " ".join(["word"] * n)
        assert main_text(f"{menu}<h1>Some heading</h1>{f'<p>{paragraph}' * 6}{end}") == " ".join(["Some heading", *[paragraph] * 6])
    text = "These words are the article and they go on for a while, as articles do."
    links = "<ul><li><a href=/1>One more story</a><li><a href=/2>Another story</a><li><a href=/3>The last story</a></ul>"
    assert main_text(f"<article><h1>Heading</h1><p>{text}{links}</article>") == f"Heading {text}"
    assert main_text(f"<article><h1>Heading</h1><p>{text}<p><a href=/1>Its source</a><p>{text}</article>") == (
        f"Heading {text} Its source {text}")


def test_a_form_around_the_page_is_a_frame():
    text = "These words are the article and they go on for a while, as articles do."
    search = "<form><label>Search this site for</label><input></form>"
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        page = f"{start}<h1>Heading</h1><p>{text}<p>{text}{end}"
        assert main_text(f"<body><form><nav><a href=/>Home</a></nav>{page}</form>") == f"Heading {text} {text}"
        assert main_text(f"<body>{search}{page}") == f"Heading {text} {text}"


def test_broken_markup_takes_little_time():
    text = "These words are the article and they go on for a while, as articles do."
    broken = ("<a ", '<a "', "<a b='>", '<a b=">"', "<!--", "<![", "</a ", "<", "&#", "<title>", "<li><div>", "<p><b>", "<td><b>")
    for piece in broken:
        start = time.perf_counter()
        assert main_text(f"<article><p>{text}</article>{piece * 50_000}").startswith(text)
        assert time.perf_counter() - start < 3
    assert main_text(f"<article><![x]><?y><p>1 < 2 &#{'1' * 5000}; &#x41;</article>") == "1 < 2 \ufffd A"


def test_neighbours_equal_brute_force(spark):
    rng = random.Random(1)
    rows = {i: [rng.gauss(0, 1) for _ in range(8)] for i in range(300)}
    rows |= {i: [1.0] * 8 for i in range(300, 340)}
    odd = {400: None, 401: [0.0] * 8, 402: [math.nan] * 8, 403: [None] * 8, 404: [1.0] * 3}
    table = spark.createDataFrame([(i, v, 0.5) for i, v in (rows | odd).items()], "vec_id long, embedding array<float>, score double")
    exact = {r.vec_id: r.embedding for r in table.collect() if r.vec_id in rows}
    found = nearest_neighbours(table, F.col("vec_id") % 20 == 0, probed=1.0).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        by_query.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert by_query.keys() == {q for q in rows if q % 20 == 0}
    hits = 0
    for query, near in by_query.items():
        best = sorted((math.dist(exact[query], v), i) for i, v in exact.items() if i != query)[:10]
        assert near == sorted(near) and len(near) == 10
        hits += len({i for _, i in near} & {i for _, i in best})
    assert hits >= 0.95 * 10 * len(by_query)
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_each_speaker_is_the_assistant_once(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"),
             (1, 3, None, None), (2, 0, "system", "alone"), (3, None, "ann", "")]
    table = spark.createDataFrame([(*t, 9) for t in turns], "conv_id long, turn int, role string, text string, speaker int")
    rows = {(r.conv_id, r.speaker): r for r in rotate_perspectives(table).collect()}
    assert rows.keys() == {(1, "ann"), (1, "bob"), (1, "unknown"), (3, "ann")}
    bob = rows[1, "bob"]
    assert bob.text == ("<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHi<|end|>\n<|assistant|>\nHello<|end|>\n"
                        "<|user name=unknown|>\n<|end|>\n")
    assert [bob.text[m.start:m.start + m.length] for m in bob["mask"]] == ["Hello<|end|>"]


def _sides(messages, segment, context):
    """What each segment of one dialogue shows: its messages, and which of them the speaker is trained on."""
    ordered = sorted(messages)
    sides = {}
    for part in range(-(-len(ordered) // segment)):
        first = part * segment
        new = ordered[first:first + segment]
        before = [m for i, m in enumerate(ordered[:first]) if i >= first - context or i < context and m[1] == "system"]
        for speaker in {m[1] for m in ordered} - {"system"}:
            sides[speaker, part] = ([m[2] for m in before + new], [m[2] + "<|end|>" for m in new if m[1] == speaker])
    return sides


def test_long_dialogues_keep_their_context(spark):
    # Made-up chat turns.
    rng = random.Random(5)
    turns = [(i, rng.choice(["ann", "bob", "eve"]) if i > 1 else "system", f"words {i}") for i in range(600)]
    turns += [(700, "late", "once"), (699, "system", "stay calm")]
    table = spark.createDataFrame([(7, *t) for t in turns] + [(8, 0, "ann", "hi")], "conv_id long, turn int, role string, text string")
    for segment, context in ((1024, 512), (50, 20), (7, 7), (601, 3)):
        found = {}
        for r in rotate_perspectives(table, segment, context).where("conv_id = 7").collect():
            shown = [m.split("|>\n", 1)[1] for m in r.text.split("<|end|>\n")[:-1]]
            found[r.speaker, r.segment] = shown, [r.text[m.start:m.start + m.length] for m in r["mask"]]
        assert found == _sides(turns, segment, context)
    one = rotate_perspectives(table).where("conv_id = 7 AND speaker = 'ann'").collect()
    assert [r.n_messages for r in one] == [602]


def test_each_side_of_a_very_long_dialogue_is_whole(spark):
    # Made-up chat turns; one speaker is heard only once, at the start.
    turns = [(0, "system", "Be kind.")] + [(i, "eve" if i == 1 else "ann" if i % 2 else "bob", f"words {i}") for i in range(1, 2500)]
    table = spark.createDataFrame([(7, *t) for t in turns], "conv_id long, turn int, role string, text string")
    sides = rotate_perspectives(table).collect()
    assert {(r.speaker, r.segment, r.n_messages) for r in sides} == {(s, 0, 2500) for s in ("ann", "bob", "eve")}
    for r in sides:
        assert [m.split("|>\n", 1)[1] for m in r.text.split("<|end|>\n")[:-1]] == [t[2] for t in turns]
        assert len(r["mask"]) == sum(t[1] == r.speaker for t in turns)

    # Where a row cannot hold all of it, every side still has every message.
    parts = rotate_perspectives(table, row_chars=8000).collect()
    assert max(r.segment for r in parts) > 2 and max(sum(map(len, r.text.split("|>\n"))) for r in parts) < 3 * 8000
    for speaker in ("ann", "bob", "eve"):
        shown = {m.split("|>\n", 1)[1] for r in parts if r.speaker == speaker for m in r.text.split("<|end|>\n")[:-1]}
        assert shown == {t[2] for t in turns}
        assert sum(len(r["mask"]) for r in parts if r.speaker == speaker) == sum(t[1] == speaker for t in turns)


def test_messages_without_a_turn_all_stay(spark):
    # Made-up chat turns.
    table = spark.createDataFrame([(1, None, "ann", "hi")] * 30 + [(1, 4, "bob", "yes")] * 2,
                                  "conv_id long, turn int, role string, text string").repartition(3)
    assert {(r.speaker, r.n_messages) for r in rotate_perspectives(table).collect()} == {("ann", 31), ("bob", 31)}
    assert sum(len(r["mask"]) for r in rotate_perspectives(table, 8, 2).collect()) == 31
    assert rotate_perspectives(table.limit(0)).count() == 0


def test_equally_near_vectors_go_by_id(spark):
    vectors = [(i, [float(i == j) for j in range(32)]) for i in range(32)]
    random.Random(2).shuffle(vectors)
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    found = nearest_neighbours(table, F.col("vec_id") % 31 == 0, probed=1.0).collect()
    ranked = {q: [r.vec_id for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] for q in (0, 31)}
    assert ranked == {0: [*range(1, 11)], 31: [*range(10)]}


def test_blocks_of_queries_find_the_same(spark):
    rng = random.Random(7)
    table = spark.createDataFrame([(i, [rng.gauss(0, 1) for _ in range(16)]) for i in range(500)], "vec_id long, embedding array<float>")
    whole, blocks = (nearest_neighbours(table, F.col("vec_id") % 5 == 0, query_rows=n).collect() for n in (1000, 9))
    assert len(whole) == 1000 and sorted(whole) == sorted(blocks)


def test_default_settings_find_nine_in_ten(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 64)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = nearest_neighbours(table, F.col("vec_id") % 50 == 0).collect()
    hits = 0
    for query in range(0, 3000, 50):
        distances = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(1))
        distances[query] = np.inf
        hits += len({r.vec_id for r in found if r.query_id == query} & set(np.argsort(distances)[:10].tolist()))
    assert hits >= 0.9 * 600
