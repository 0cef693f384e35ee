"""Token counts of a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton lists the pieces that end at each character. Going
from left to right, each position keeps only the best score of the text up to
it and the number of pieces it took; among equal scores the piece that starts
first wins, as in the tokenizer. Characters that no piece covers cost the lowest
score less a penalty and count once, or once for each byte.

Pieces hold a space only at their start, so words are counted on their own,
and each distinct word once in a Python process.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from plumeline.llm.tables import read, tokenizer_file

SPACE = "▁"
UNKNOWN_PENALTY = 10.0
KNOWN_WORDS = 700_000
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


@dataclass(frozen=True)
class UnigramVocabulary:
    """Pieces with their scores, and whether unknown characters fall back to bytes."""

    scores: tuple[tuple[str, float], ...]
    by_bytes: bool

    @staticmethod
    def load(path: str) -> UnigramVocabulary:
        """The pieces and scores of a SentencePiece model file."""
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        return UnigramVocabulary(tuple((model.id_to_piece(i), model.get_score(i)) for i in plain),
                                 any(model.is_byte(i) for i in ids))


class TokenCounter:
    """Counts the pieces of the best segmentation."""

    def __init__(self, vocabulary: UnigramVocabulary):
        self._automaton = ahocorasick.Automaton()
        for piece, score in vocabulary.scores:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(s for _, s in vocabulary.scores) - UNKNOWN_PENALTY
        self._by_bytes = vocabulary.by_bytes
        self._by_word = not any(SPACE in p.lstrip(SPACE) for p, _ in vocabulary.scores)
        self._known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self._automaton.iter(word):  # longest first
            ends[end].append(piece)
        best, counts, fallback = [0.0], [0], [False]
        for end, pieces in enumerate(ends):
            score, count, unknown = float("-inf"), 0, False
            if not any(length == 1 for length, _ in pieces):
                pieces = [*pieces, (1, None)]
            for length, own in pieces:
                start = end + 1 - length
                total = best[start] + (self._unknown if own is None else own)
                if total > score:
                    # Neighbouring unknown characters are one piece, unless they become bytes.
                    more = 1 if own is not None else (
                        len(word[end].encode()) if self._by_bytes else int(not fallback[start]))
                    score, count, unknown = total, counts[start] + more, own is None
            best.append(score)
            counts.append(count)
            fallback.append(unknown)
        return counts[-1]

    def count(self, text: str) -> int:
        """Pieces of a whole text, which gets a space in front; none if it is empty."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if not self._by_word:
            return self.count_word(text)
        total = 0
        for word in _WORD.findall(text):
            n = self._known.get(word)
            if n is None:
                n = self.count_word(word)
                if len(self._known) < KNOWN_WORDS:
                    self._known[word] = n
            total += n
        return total


@lru_cache(maxsize=1)
def shared_counter(vocabulary: UnigramVocabulary) -> TokenCounter:
    """The counter that the tasks of one Python process share, with the words it knows."""
    return TokenCounter(vocabulary)


def counter(spark: SparkSession, vocabulary: UnigramVocabulary) -> Callable[[str], Column]:
    """A column function from text to its number of tokens; null gives null."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = shared_counter(shared.value)
        for texts in batches:
            yield pa.array([None if t is None else counter.count(t) for t in texts.to_pylist()], pa.int64())

    return count


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's length in characters and tokens; a null text has none of either."""
    count = counter(spark, UnigramVocabulary.load(str(tokenizer_file("piece_bpe_32k.model"))))
    text = F.coalesce("text", F.lit(""))
    return read(spark, sf_dir, "documents").select(
        "doc_id", F.length(text).cast("long").alias("n_chars"), count(text).alias("n_tokens"))
