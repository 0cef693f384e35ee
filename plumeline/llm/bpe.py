"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a word the encoding's last token is unique. An automaton
over the vocabulary lists the tokens that end at each position; the one that
may stand after the last token of the prefix before it is stored. Following
these tokens back from the end gives exactly the ids that merging pairs by
rank would give, in time linear in the word.

Two tokens may stand side by side if no merge would have joined them: along
the right edge of the first and the left edge of the second, each pair of
parts exists until one of the two is merged into its own token, and the pair's
merge must come later than that.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.tables import read, tokenizer_file
from plumeline.sources.tables import materialize

#: The public split pattern of byte-level BPE vocabularies.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Pieces of text remembered by a Python process with their ids.
KNOWN_PIECES = 150_000
#: Pairs of tokens remembered with whether they may stand side by side.
KNOWN_PAIRS = 300_000
#: Texts handled at a time, and sent to Python at a time.
TEXTS, BATCH_TEXTS = 200, 1_000
_TWO_SPACES = re.compile(r"\s\s")
_ID_BYTES = 4
_CUT = "\x00"
#: Ranks of what is never merged: no merge exists, or nothing takes the part away.
_NEVER, _KEPT = 1 << 40, 1 << 39


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, other bytes for the
    characters from 256 on, in order.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class PrefixEncoder:
    """Encodes with the vocabulary and merges of a byte-level BPE definition."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocabulary, merges = data["model"]["vocab"], data["model"]["merges"]
        self._to_alphabet = dict(enumerate(byte_alphabet()))
        self._added = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        self._added_pattern = re.compile(
            "(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")"
        ) if self._added else None

        self._merge: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (vocabulary[left], vocabulary[right]), vocabulary[left + right]
            self._merge.setdefault(pair, rank)
            self._parts.setdefault(token, (*pair, rank))
        self._automaton = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            if len(token) == 1 or i in self._parts:
                self._automaton.add_word(token, (i, len(token)))
        self._automaton.make_automaton()
        self._edges: dict[tuple[int, int], list[tuple[int, int]]] = {}
        self._beside: dict[tuple[int, int], bool] = {}
        self._known: dict[str, tuple[bytes, bytes]] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The parts along one edge of a token, each with the rank at which it is merged away."""
        edge = self._edges.get((token, side))
        if edge is None:
            edge, part = [(token, _KEPT)], token
            while part in self._parts:
                until = self._parts[part][2]
                part = self._parts[part][side]
                edge.append((part, until))
            self._edges[token, side] = edge
        return edge

    def _may_follow(self, left: int, right: int) -> bool:
        # Of two equal merges the one further left comes first.
        return not any(
            (rank := self._merge.get((a, b), _NEVER)) < until_a and rank <= until_b
            for a, until_a in self._edge(left, 1) for b, until_b in self._edge(right, 0))

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        text = word.encode().decode("latin-1").translate(self._to_alphabet)
        last: list[tuple[int, int] | None] = [None] * (len(text) + 1)
        beside = self._beside
        for end, match in self._automaton.iter(text):
            if last[end + 1] is None:
                token, length = match
                if end + 1 == length:
                    last[end + 1] = match
                elif before := last[end + 1 - length]:
                    pair = before[0], token
                    fits = beside.get(pair)
                    if fits is None:
                        fits = beside[pair] = self._may_follow(*pair)
                    if fits:
                        last[end + 1] = match
        ids, at = [], len(text)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _split(self, text: str) -> list[str]:
        """Pieces that encode independently of one another.

        Cutting before single spaces is the common case; where white space
        meets white space the split pattern decides.
        """
        if _CUT in text or _TWO_SPACES.search(text):
            return WORDS.findall(text)
        return text.replace(" ", _CUT + " ").split(_CUT)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit integers, with the vocabulary's added tokens found first."""
        pieces = []
        for text in texts:
            if any(token in text for token in self._added):
                parts = self._added_pattern.split(text)
                pieces.append([x for i, part in enumerate(parts) for x in ([part] if i % 2 else self._split(part))])
            else:
                pieces.append(self._split(text))
        if len(self._beside) > KNOWN_PAIRS:
            self._beside.clear()
        new = set().union(*pieces) - self._known.keys()
        self._known.update((piece, self._ids(piece)) for piece in new)
        encoded = [b"".join(map(self._known.__getitem__, p)) for p in pieces]
        if len(self._known) > KNOWN_PIECES:  # the frequent ones came early and stay
            for piece in new:
                del self._known[piece]
        return encoded

    def _ids(self, piece: str) -> bytes:
        if piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
            ids = self.encode_word(piece)
        elif piece in self._added:
            ids = [self._added[piece]]
        else:
            ids = [i for word in WORDS.findall(piece) for i in self.encode_word(word)]
        return array("i", ids).tobytes()


class TokenBytes:
    """Turns ids back into bytes, many texts at once."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        to_byte = {c: b for b, c in enumerate(byte_alphabet())}
        table = {i: bytes(to_byte[c] for c in t) for t, i in data["model"]["vocab"].items()}
        table |= {t["id"]: t["content"].encode() for t in data.get("added_tokens", [])}
        tokens = [table.get(i, b"") for i in range(max(table) + 1)]
        self._lengths = np.array([*map(len, tokens)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ``ids``; what is no UTF-8 becomes U+FFFD."""
        lengths = self._lengths[ids]
        after = np.cumsum(lengths)
        places = np.repeat(self._starts[ids] - after + lengths, lengths)
        text = self._bytes[places + np.arange(len(places))].tobytes()
        cuts = np.concatenate([[0], after])[ends].tolist()
        return [text[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts, strict=False)]


@lru_cache(maxsize=1)
def prefix_encoder(definition: str) -> PrefixEncoder:
    """The encoder that the tasks of one Python process share, with the words it knows."""
    return PrefixEncoder(definition)


@lru_cache(maxsize=1)
def token_bytes(definition: str) -> TokenBytes:
    """The decoding table that the tasks of one Python process share."""
    return TokenBytes(definition)


def encoder(spark: SparkSession, definition: str) -> Callable[[str], Column]:
    """A column function from text to its token ids; null gives null, an empty text no ids."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prefixes = prefix_encoder(shared.value)
        for texts in batches:
            lists = [pa.array([], pa.list_(pa.int32()))]
            for start in range(0, len(texts), TEXTS):
                some = texts[start:start + TEXTS]
                ids = prefixes.encode([t or "" for t in some.to_pylist()])
                ends = pa.array(np.cumsum([0, *map(len, ids)]) // _ID_BYTES, pa.int32())
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                lists.append(pa.ListArray.from_arrays(ends, flat, mask=pa.array(some.is_null().to_pylist())))
            yield pa.concat_arrays(lists)

    return encode


def decoder(spark: SparkSession, definition: str) -> Callable[[str], Column]:
    """A column function from token ids to text; bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(definition)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_bytes(shared.value)
        for lists in batches:
            texts = [pa.array([], pa.string())]
            for start in range(0, len(lists), TEXTS):
                some = lists[start:start + TEXTS]
                ends = np.cumsum(some.value_lengths().fill_null(0).to_numpy())
                decoded = table.decode(some.flatten().to_numpy(), ends)
                texts.append(pa.array(decoded, pa.string(), mask=some.is_null().to_numpy(zero_copy_only=False)))
            yield pa.concat_arrays(texts)

    return decode


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to.

    A null text counts as empty. Repeated rows each give a row. Texts go to
    Python in batches of :data:`BATCH_TEXTS`, since several batches of whole
    texts and ids are in an executor's memory at once. The digests are written
    before the session gets its own batch size back.
    """
    definition = tokenizer_file("byte_bpe_50k.json").read_text()
    encode, decode = encoder(spark, definition), decoder(spark, definition)
    docs = read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = docs.select("doc_id", encode("text").alias("ids"))
    digests = coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, BATCH_TEXTS)
    try:
        return materialize(digests, "token-digests")
    finally:
        spark.conf.set(setting, before)
