"""Groups spelling variants: rare words one edit away from a much more frequent one.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Comparing all words with each other is out of reach, and so is sending
all possible edits of each word through a shuffle. Instead:

1. The vocabulary is hashed into Bloom filters, one for each word length, which
   every task gets. Their size is bounded; when words outgrow it, more false
   positives pass, but the result stays the same.
2. Each word's edits are made as hashes alone, many words at once, and looked up.
   An edit replaces a letter by a later one or leaves a letter out, so every near
   pair is found from one of its words.
3. Only edits that a filter knows become text, and a join with the vocabulary
   keeps those that are words.

A word's variants then follow their forms to the end. Forms are ever more
frequent, so this takes few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.shingles import mix
from plumeline.sources.tables import materialize

#: Runs of characters that count as words.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Bits of filter for each word, bits that a word sets, and the most 64-bit blocks of all filters (128 MB).
WORD_BITS, SET_BITS, MOST_BLOCKS = 32, 5, 1 << 24
#: Blocks that one task puts together, and letters handled at a time.
_PART, _LETTERS_AT_ONCE = 1 << 16, 1 << 18
_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_UNBASE = _U(pow(int(_BASE), -1, 1 << 64))


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2) -> DataFrame:
    """``word`` and ``n`` of the words with at least so many characters and occurrences; A-Z count as a-z."""
    runs = F.regexp_extract_all(F.col(f"`{text_col}`"), F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = docs.select(F.explode(runs).alias("word")).select(F.translate("word", upper, upper.lower()).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of words of one length, and their characters as a matrix; a bounded number of letters at a time."""
    lengths = np.array([*map(len, words)])
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        step = max(1, _LETTERS_AT_ONCE // length)
        for start in range(0, len(places), step):
            some = places[start:start + step]
            text = "".join([words[i] for i in some.tolist()])
            yield some, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, length)


def _parts(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each letter adds to its word's hash, and the weight of each place."""
    weights = np.cumprod(np.full(letters.shape[1], _BASE))
    return mix(letters.astype(_U) + _U(1)) * weights, weights


class LengthFilters:
    """Where the Bloom filter of each word length lies, and which bits a hash sets there."""

    def __init__(self, words_of_length: dict[int, int]):
        wanted = {length: n * WORD_BITS / 64 for length, n in words_of_length.items()}
        share = min(1.0, MOST_BLOCKS / max(1.0, sum(wanted.values())))
        self.blocks, self._places = 0, {}
        for length, size in wanted.items():
            size = max(1, int(size * share))
            self._places[length] = (_U(self.blocks), _U(size))
            self.blocks += size

    def has(self, length: int) -> bool:
        return length in self._places

    def bits(self, length: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The block that each hash belongs to, and its bits there."""
        start, size = self._places[length]
        spread = mix(hashes)
        mask = np.zeros(hashes.shape, _U)
        for i in range(SET_BITS):
            mask |= _U(1) << ((spread >> _U(6 * i)) & _U(63))
        return (start + (((spread >> _U(32)) * size) >> _U(32))).view(np.int64), mask


def _fill(vocabulary: DataFrame, filters: LengthFilters) -> np.ndarray:
    """The filters' blocks with the bits of all words."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                blocks, masks = filters.bits(letters.shape[1], _parts(letters)[0].sum(axis=1, dtype=_U))
                yield pa.RecordBatch.from_pydict({"part": blocks // _PART, "block": blocks % _PART, "mask": masks.view(np.int64)})

    def unite(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        united = np.zeros(_PART, np.int64)
        for batch in batches:
            np.bitwise_or.at(united, batch.column("block").to_numpy(), batch.column("mask").to_numpy())
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int64()), "blocks": [united.tobytes()]})

    placed = vocabulary.select("word").mapInArrow(place, "part long, block long, mask long")
    blocks = np.zeros(-(-filters.blocks // _PART) * _PART, _U)
    for row in placed.groupBy("part").applyInArrow(unite, "part long, blocks binary").toLocalIterator():
        blocks[row.part * _PART: (row.part + 1) * _PART] = np.frombuffer(row.blocks, _U)
    return blocks


def _edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, str, np.ndarray, np.ndarray]]:
    """New length, new letter, hashes and allowed places of all edits of words of one length."""
    parts, weights = _parts(letters)
    whole = parts.sum(axis=1, dtype=_U)[:, None]
    until = np.cumsum(parts, axis=1, dtype=_U)
    # Leaving out either of two equal letters gives the same word.
    once = np.ones(letters.shape, bool)
    once[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield letters.shape[1] - 1, "", until - parts + (whole - until) * _UNBASE, once
    others = whole - parts
    for letter, code in zip(alphabet.tolist(), mix(alphabet.astype(_U) + _U(1)), strict=True):
        yield letters.shape[1], chr(letter), others + code * weights, letters < letter


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near`` and ``near_n`` for every two words that are one edit apart, once for each pair.

    ``vocabulary`` has distinct words and their ``n``; it should be a written table, as it is read several times.
    """
    context = vocabulary.sparkSession.sparkContext
    lengths = vocabulary.groupBy(F.length("word").alias("length")).agg(F.count("*").alias("words")).collect()
    alphabet = vocabulary.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(r.letter) for r in alphabet if r.letter), np.uint32)
    filters = LengthFilters({r.length: r.words for r in lengths})
    blocks = context.broadcast(_fill(vocabulary, filters))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            for places, letters in _by_length(words):
                origins, edited = [], []
                for length, letter, hashes, allowed in _edits(letters, alphabet):
                    if not filters.has(length):
                        continue
                    block, mask = filters.bits(length, hashes[allowed])
                    known = (blocks.value[block] & mask) == mask
                    rows, cuts = (at[known] for at in np.nonzero(allowed))
                    for place, cut in zip(places[rows].tolist(), cuts.tolist(), strict=True):
                        origins.append(place)
                        edited.append(words[place][:cut] + letter + words[place][cut + 1:])
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(origins, pa.int64())) for c in batch.columns), pa.array(edited, pa.string())],
                    ["word", "n", "near"])

    found = vocabulary.select("word", "n").mapInArrow(probe, "word string, n long, near string")
    return found.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n")


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last word reached from it through ``word`` and ``root``; twice as far each round."""
    while True:
        after = forms.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = materialize(forms.join(after, "root", "left"), "word-roots")
        forms = step.select("word", F.coalesce("further", "root").alias("root"))
        if step.where("further IS NOT NULL").isEmpty():
            return forms


def group_spellings(docs: DataFrame, text_col: str = "text", min_length: int = 7, min_count: int = 2,
                    ratio: int = 10) -> DataFrame:
    """Each frequent enough word of ``docs`` with the form that it is a variant of.

    ``n`` counts the word and ``n_near`` the words near to it. ``form`` is the most
    frequent of these (of equals the first in code-point order) if it occurs at
    least ``ratio`` times as often, as ``form_n`` says, else null. ``root`` is
    reached by going on from form to form, and is the word itself if it has none.
    Null and empty texts have no words; a repeated row counts again; an empty table
    gives no rows. Other columns are ignored.
    """
    vocabulary = materialize(count_words(docs, text_col, min_length, min_count), "vocabulary")
    pairs = materialize(near_words(vocabulary), "near-words")
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"), F.lit(None).cast("long").alias("near_n"))
    best = F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    words = pairs.union(back).union(alone).groupBy("word").agg(
        F.max("n").alias("n"), F.count("near").alias("n_near"), F.min(best).alias("best"))
    outnumbered = -F.col("best.less") >= ratio * F.col("n")
    words = materialize(words.select(
        "word", "n", "n_near", F.when(outnumbered, F.col("best.form")).alias("form"),
        F.when(outnumbered, -F.col("best.less")).alias("form_n")), "word-forms")
    roots = _follow(words.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
