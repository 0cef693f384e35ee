"""Personal data in texts: exact patterns, extended by a skip-chain conditional random field.

E-mail and IP addresses, card and phone numbers are found by pattern. Their
other mentions often fit no pattern: an address without its domain, a number
without its prefix. So every word with a digit or an ``@``, every name from an
address and every group of words that spells the end of a matched number is a
node of a random field. Neighbouring nodes are joined, and so are distant ones
that share a spelling: each with the next such node. Nodes inside a pattern's
match are observed, and loopy message passing carries their label to the others.

The potentials are fitted by pseudo-likelihood on a bounded sample, where the
patterns' matches are the labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from plumeline.llm.tables import read
from plumeline.sources.tables import materialize

KINDS = ("email", "ip", "card", "phone")
#: Documents that the potentials are fitted on at most.
SAMPLE = 4_000
#: Messages that change by less have settled.
SETTLED = 1e-4
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match begins where a run of digits does, so long runs without a dot are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_WORD = re.compile(r"\S+")
_NODE = re.compile(r"[0-9@]")
_PART = re.compile(r"[A-Za-z0-9]+(?:[._-][A-Za-z0-9]+)*")
_NAME = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9._%+-]*[A-Za-z0-9])?")
_LETTER = re.compile(r"[^\W\d_]")
_LEAST_KEY = 5
#: Digits of the longest number, a card's, and of the zeros that may stand for a prefix.
_MOST_DIGITS = 19 + 2
#: Mailboxes of a function, whose names are no personal data.
_FUNCTIONS = frozenset(
    "abuse admin billing contact feedback hello help hostmaster info jobs mail marketing news newsletter noreply no-reply "
    "office postmaster press privacy root sales security service support team webmaster".split())
_SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

Span = tuple[str, int, int]


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _passes_luhn(number: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Looks around each ``@``: the longest name before it, a domain behind it."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1)
        if start < at and domain:
            free = domain.end()
            yield "email", start, free
        at = text.find("@", max(at + 1, free))


def pattern_spans(text: str) -> list[Span]:
    """All matches by start, then kind; for each kind from the left, without overlaps."""
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if 14 <= len(number := _digits(m[0])) <= 19 and _passes_luhn(number):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


@dataclass
class Field:
    """The nodes of one text with what is known of them, and the edges between them."""

    places: list[tuple[int, int]]
    features: list[list[float]]
    kinds: list[str | None]
    near: list[tuple[int, int]]
    same: list[tuple[int, int]]


def _tails(digits: str) -> list[str]:
    """What is left of a number without its first digits, as long as it is telling."""
    return [digits[i:] for i in range(len(digits) - _LEAST_KEY + 1) if digits[i] != "0"]


def _known_keys(text: str, spans: list[Span]) -> tuple[set[str], set[str]]:
    """The names in the matched addresses, and the tails of the matched numbers."""
    names, tails = set(), set()
    for kind, start, end in spans:
        if kind == "email":
            name = text[start:text.index("@", start)].strip("._%+-").lower()
            if len(name) > 2 and name not in _FUNCTIONS:
                names.add(name)
        elif kind != "ip":
            tails.update(_tails(_digits(text[start:end])))
    return names, tails


def _names(word: str, known: set[str]) -> set[str]:
    """The ``known`` names in a word; a short one without digits or marks only counts with a capital."""
    return {name for m in _NAME.findall(word) if (name := m.lower()) in known
            and (len(name) >= _LEAST_KEY or not name.isalpha() or m[0].isupper())}


def _number_at(words: list[tuple[int, int, str, bool]], first: int, tails: set[str]) -> tuple[int, str]:
    """The last of the words from ``first`` on that together spell one of ``tails``, and that tail."""
    digits, found = "", (first, "")
    for i in range(first, len(words)):
        _, _, word, inside = words[i]
        if inside or not (more := _digits(word)) or _LETTER.search(word):
            break
        digits += more
        if len(digits) > _MOST_DIGITS:
            break
        if (tail := digits.lstrip("0")) in tails:
            found = i, tail
    return found


def _nearest(places: list[int], node: int) -> int:
    at = bisect(places, node)
    return min(places[max(at - 1, 0):at + 1], key=lambda other: abs(other - node))


def _shape(word: str) -> list[float]:
    digits = len(_digits(word))
    return [float("@" in word), digits / len(word), float(digits >= 7), min(len(word), 40) / 40,
            float(any(c in word for c in ".-()"))]


def build_field(text: str, spans: list[Span]) -> Field:
    """Nodes are keyed by their words' parts and digits, and by what they share with a match."""
    field = Field([], [], [], [], [])
    following = iter([*spans, ("", len(text) + 1, len(text) + 1)])
    span = next(following)
    words, kinds = [], []
    for m in _WORD.finditer(text):
        while span[2] <= m.start():
            span = next(following)
        inside = span[1] < m.end()
        words.append((*m.span(), m[0], inside))
        kinds.append(span if inside else None)
    names, tails = _known_keys(text, spans)
    nodes: dict[str, list[int]] = {}
    matched: dict[str, list[int]] = {}
    ends: list[tuple[int, str]] = []
    used, position, before, last_span = set(), 0, -2, None
    while position < len(words):
        start, end, word, inside = words[position]
        last = position
        keys = _names(word, names) if names else set()
        if not inside and tails and _NODE.search(word):
            last, tail = _number_at(words, position, tails)
            if tail:
                keys.add(tail)
                used.add(tail)
                end = words[last][1]
                word = text[start:end]
        if inside or keys or _NODE.search(word):
            node = len(field.places)
            field.places.append((start, end))
            field.kinds.append(kinds[position][0] if inside else None)
            field.features.append(_shape(word))
            if before == position - 1:
                field.near.append((node - 1, node))
            before = last
            keys |= {k for part in (*_PART.findall(word), _digits(word))
                     if len(k := part.lower()) >= _LEAST_KEY and _NODE.search(k)}
            for key in keys:
                nodes.setdefault(key, []).append(node)
                if inside:
                    matched.setdefault(key, []).append(node)
            if inside and kinds[position] is not last_span:
                last_span = kinds[position]
                if last_span[0] in ("card", "phone"):
                    ends.append((node, _digits(text[last_span[1]:last_span[2]])))
        position = last + 1
    for node, digits in ends:
        for tail in {digits, *used.intersection(_tails(digits))}:
            for known in (nodes, matched):
                if node not in (places := known.setdefault(tail, []))[-1:]:
                    insort(places, node)
    same = set()
    for key, places in nodes.items():
        same.update(zip(places, places[1:]))
        if key in matched:
            same.update(tuple(sorted((node, _nearest(matched[key], node)))) for node in places if not field.kinds[node])
    field.same = sorted(edge for edge in same if edge[0] != edge[1])
    return field


@dataclass(frozen=True)
class Potentials:
    """Log odds of being personal: a constant, one per feature, and for each agreeing neighbour."""

    start: float
    features: tuple[float, ...]
    near: float
    same: float


#: Where nothing could be fitted: only shared spellings carry a label on.
DEFAULT = Potentials(-2.0, (0.0,) * 5, 0.0, 4.0)


def added_spans(text: str, spans: list[Span], potentials: Potentials) -> list[Span]:
    """Words outside the patterns' matches that message passing labels as personal.

    Each gets the kind of the match that it shares a spelling with, directly or
    through others. Without a match in the text nothing is added.
    """
    if not spans:
        return []
    field = build_field(text, spans)
    kinds = _carried_kinds(field)
    if kinds == field.kinds:
        return []
    total = _beliefs(field, potentials)
    return [(kinds[i], *place) for i, place in enumerate(field.places)
            if total[i] > 0 and not field.kinds[i] and kinds[i]]


def _carried_kinds(field: Field) -> list[str | None]:
    """Each node's kind, or that of the match it shares a spelling with, directly or through others."""
    linked: dict[int, list[int]] = {}
    for a, b in field.same:
        linked.setdefault(a, []).append(b)
        linked.setdefault(b, []).append(a)
    kinds = field.kinds[:]
    reached = [i for i, kind in enumerate(kinds) if kind]
    for i in reached:
        for j in linked.get(i, ()):
            if not kinds[j]:
                kinds[j] = kinds[i]
                reached.append(j)
    return kinds


def _beliefs(field: Field, potentials: Potentials) -> list[float]:
    """Half the log odds of each node being personal, once the messages have settled.

    Matches are observed, so they only send. All messages start at their least
    value; as no potential rewards disagreement, they can only rise from there,
    and so they settle.
    """
    total = [10.0 if kind else (potentials.start + sum(w * x for w, x in zip(potentials.features, f, strict=True))) / 2
             for kind, f in zip(field.kinds, field.features, strict=True)]
    edges = []
    for pairs, weight in ((field.near, potentials.near), (field.same, potentials.same)):
        for a, b in pairs if weight else ():
            if field.kinds[a] and field.kinds[b]:
                continue
            if field.kinds[a] or field.kinds[b]:
                total[b if field.kinds[a] else a] += weight / 2
            else:
                edges.append([a, b, math.tanh(weight / 2), -weight / 2, -weight / 2])
                total[a] -= weight / 2
                total[b] -= weight / 2
    edges.sort()
    change = 1.0
    while change > SETTLED:
        change = 0.0
        for sweep, i, j, to_j, to_i in ((edges, 0, 1, 3, 4), (reversed(edges), 1, 0, 4, 3)):
            for edge in sweep:
                a, b = edge[i], edge[j]
                message = math.atanh(max(-0.999999, min(0.999999, edge[2] * math.tanh(total[a] - edge[to_i]))))
                if (rise := message - edge[to_j]) > 0:
                    edge[to_j] = message
                    total[b] += rise
                    change = max(change, rise)
    return total


def _short(kind: str, match: str) -> str:
    return match[:match.index("@")] if kind == "email" else match[3:]


@F.arrow_udf(returnType=ArrayType(ArrayType(DoubleType())))
def _examples(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For each node its label, its features and how its neighbours' labels agree.

    What shares a spelling with a match but fits no pattern has no known label,
    so it is no example, and its neighbours do not count it. How such mentions
    look is shown by the matches themselves, cut to a name without its domain
    or a number without its prefix and joined with the whole match.
    """
    for texts in batches:
        rows = []
        for text in texts.to_pylist():
            spans = pattern_spans(text or "")
            field = build_field(text or "", spans)
            signs = [1.0 if kind else 0.0 if carried else -1.0
                     for kind, carried in zip(field.kinds, _carried_kinds(field), strict=True)]
            sums = [[0.0, 0.0] for _ in signs]
            for which, edges in enumerate((field.near, field.same)):
                for a, b in edges:
                    sums[a][which] += signs[b]
                    sums[b][which] += signs[a]
            rows.append([[float(s > 0), *f, *n] for s, f, n in zip(signs, field.features, sums, strict=True) if s]
                        + [[1.0, *_shape(_short(kind, text[a:b])), 0.0, 1.0] for kind, a, b in spans if kind != "ip"])
        yield pa.array(rows, pa.list_(pa.list_(pa.float64())))


def fit_potentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   sample: int = SAMPLE) -> Potentials:
    """Fit on at most ``sample`` documents that have a digit; :data:`DEFAULT` if they show one label only."""
    able = (docs.select(F.col(f"`{text_col}`").alias("text"), F.xxhash64(F.col(f"`{id_col}`")).alias("place"))
            .where(F.col("text").rlike("[0-9@]")))
    # Only texts up to the last wanted hash are sorted, not all.
    last = able.select("place").orderBy("place").limit(sample).agg(F.max("place")).first()[0]
    some = able.where(F.col("place") <= F.lit(last).cast("long")).orderBy("place", "text").limit(sample)
    nodes = materialize(some.select(F.explode(_examples("text")).alias("node")), "pii-nodes").select(
        F.col("node")[0].alias("label"), array_to_vector(F.slice("node", 2, 7)).alias("features"))
    if nodes.select("label").distinct().count() < 2:
        return DEFAULT
    fitted = LogisticRegression(maxIter=30, regParam=0.01).fit(nodes)
    *features, near, same = map(float, fitted.coefficients)
    return Potentials(float(fitted.intercept), tuple(features), max(near, 0.0), max(same, 0.0))


def span_finder(potentials: Potentials) -> Callable[[str], Column]:
    """A column function from text to all its spans by start; null counts as empty."""

    @F.arrow_udf(_SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("by_pattern", pa.bool_())]))
        for texts in batches:
            rows = []
            for text in texts.to_pylist():
                found = pattern_spans(text or "")
                both = [(*s, True) for s in found] + [(*s, False) for s in added_spans(text or "", found, potentials)]
                both.sort(key=lambda s: (s[1], KINDS.index(s[0])))
                rows.append([dict(zip(("kind", "start", "end", "by_pattern"), s, strict=True)) for s in both])
            yield pa.array(rows, kind)

    return find


def redact(docs: DataFrame, potentials: Potentials, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; a null text stays null."""
    find = span_finder(potentials)
    cut = F.expr("""aggregate(_spans, named_struct('text', '', 'end', 0), (s, x) -> IF(x.end <= s.end, s,
        named_struct('text', IF(x.start < s.end, s.text,
            concat(s.text, substring(_text, s.end + 1, x.start - s.end), '[', upper(x.kind), ']')), 'end', x.end)))""")
    text = F.col(f"`{text_col}`")
    found = docs.withColumns({"_text": text, "_spans": find(text)}).withColumn("_cut", cut)
    clean = F.when(F.size("_spans") == 0, text).otherwise(
        F.concat("_cut.text", F.expr("substring(_text, _cut.end + 1)")))
    return found.withColumn(text_col, clean).select(*[f"`{c}`" for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", span_finder(fit_potentials(docs))("text").alias("found"))
    by_pattern = F.filter("found", lambda s: s.by_pattern)
    kinds = F.transform(by_pattern, lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(by_pattern), 256).alias("base_sha256"),
                        _listed(F.col("found")).alias("spans"))
