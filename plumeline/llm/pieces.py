"""SentencePiece BPE in rounds of merges over flat arrays, many words at once.

All symbols of all new words lie in one array. Each round finds the best pair
of neighbours in every word, merges all its occurrences from the left, and
closes the gaps; words without a pair left are done. A merge can give a pair
that is at least as good as the one just merged. It goes first, so the word's
further occurrences then wait for the next round. The ids are exactly those of
merging one pair at a time.

Texts are cut into words where no piece reaches across, and each distinct word
is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from plumeline.llm.tables import read, slices, tokenizer_file

SPACE = "▁"
#: Letters, without the numerals that ``\w`` also takes.
_LETTER, _OTHER = r"[^\W\d_²³¹¼½¾]", r"(?:[^\w \n]|[\d_²³¹¼½¾])"
#: Letters or other characters with the spaces before them, spaces at an end, or a line break.
WORDS = re.compile(rf" *{_LETTER}+| *{_OTHER}+| +|\n")
#: The same for vocabularies with pieces that hold both.
MIXED_WORDS = re.compile(r" *[^ \n]+| +|\n")
#: Words remembered by a Python process with their ids.
KNOWN_WORDS = 500_000
#: Texts handled at a time.
TEXTS = 200
_ID_BYTES = 4
_NEVER = np.int64(1) << 40
_PIECE = ModelProto.SentencePiece


class MergeRounds:
    """Encodes with one model, remembering the words it has met.

    Takes BPE models that fall back to bytes and leave texts as they are but
    for a space in front; others raise a ValueError.
    """

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _PIECE.NORMAL}
        letters = set().union(*ids)
        if (trained.model_type != TrainerSpec.BPE or not trained.byte_fallback or rules.precompiled_charsmap
                or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not letters <= ids.keys()
                or any(p.type in (_PIECE.USER_DEFINED, _PIECE.UNUSED) for p in proto.pieces)
                or any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in ids)):
            raise ValueError("not a byte-fallback BPE model that keeps texts and words as they are")
        self._size = len(proto.pieces)
        self._single = np.full(0x110000, -1, np.int64)
        for letter in letters:
            self._single[ord(letter)] = ids[letter]
        self._single[ord(" ")] = ids[SPACE]
        self._bytes = np.array([i for i, p in enumerate(proto.pieces) if p.type == _PIECE.BYTE])

        better_first = sorted({proto.pieces[i].score for i in ids.values()}, reverse=True)
        rank = {score: i for i, score in enumerate(better_first)}
        joins = sorted((ids[p[:cut]] * self._size + ids[p[cut:]], rank[proto.pieces[i].score], i)
                       for p, i in ids.items() for cut in range(1, len(p)) if p[:cut] in ids and p[cut:] in ids)
        self._pairs, self._ranks, self._joined = (np.array(c, np.int64) for c in zip(*joins, strict=True))
        self._beside = np.unique([ids[a] * self._size + ids[b] for p in ids for a, b in zip(p, p[1:], strict=False)])

        mixed = any(re.search(f"{_LETTER}{_OTHER}|{_OTHER}{_LETTER}", p.strip(SPACE)) for p in ids)
        self._split = (MIXED_WORDS if mixed else WORDS).findall
        self._known: dict[str, bytes] = {}

        # Pieces of spaces alone share the last rank, so a long run of spaces is cut into the longest from its start.
        runs = sorted((p for p in ids if set(p) == {SPACE}), key=len)
        self._run, self._run_id = len(runs[-1]), np.int32(ids[runs[-1]]).tobytes()
        if (any(rank[proto.pieces[ids[p]].score] < len(rank) - 1 for p in runs)
                or self.encode_words([" " * self._run * 3]) != [self._run_id * 3]):
            self._run = 0

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and joined piece of pairs of symbols; the rank is ``_NEVER`` where no piece joins them."""
        pairs = left * self._size + right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._ranks[at], _NEVER), self._joined[at]

    def _symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all single characters, bytes where there is none, and where each word ends."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols, ends = self._single[codes], np.cumsum([*map(len, words)])
        strange = symbols < 0
        if strange.any():
            raw = np.frombuffer(codes[strange].tobytes().decode("utf-32-le").encode(), np.uint8)
            sizes = np.where(strange, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
            symbols, strange = np.repeat(symbols, sizes), np.repeat(strange, sizes)
            symbols[strange] = self._bytes[raw]
            ends = np.cumsum(sizes)[ends - 1]
        return symbols, ends

    def _leftmost(self, chosen: np.ndarray, joined: np.ndarray, symbols: np.ndarray, head: np.ndarray,
                  lowest: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Places of the best pairs that merge in this round: no two overlap, none comes before a better new pair."""
        at = np.arange(len(chosen))
        chosen &= (at - np.maximum.accumulate(np.where(chosen, -1, at))) % 2 == 1
        places = np.flatnonzero(chosen)
        new, best = joined[places], lowest[places]
        after, before = np.minimum(places + 2, len(at) - 1), np.maximum(places - 2, 0)
        has_after = (places + 2 < len(at)) & ~head[after]
        previous = np.where(chosen[before] & (places > 1), joined[before], symbols[places - 1])
        first = (has_after & (self._join(new, symbols[after])[0] <= best)
                 | ~head[places] & (self._join(previous, new)[0] <= best))
        if not first.any():
            return places
        earlier = np.cumsum(first) - first
        starts = np.flatnonzero(np.diff(part[places], prepend=-1))
        return places[earlier == np.repeat(earlier[starts], np.diff(starts, append=len(places)))]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each word; none of them may be empty."""
        if not words:
            return []
        symbols, ends = self._symbols(words)
        result, place = np.full(len(symbols), -1, np.int32), np.arange(len(symbols))
        # Characters that stand beside each other in no piece part a word for good.
        beside = symbols[:-1] * self._size + symbols[1:]
        head = np.ones(len(symbols), bool)
        head[1:] = self._beside[np.minimum(np.searchsorted(self._beside, beside), len(self._beside) - 1)] != beside
        head[ends[:-1]] = True
        while len(symbols):
            ranks, joined = self._join(symbols, np.append(symbols[1:], 0))
            ranks[np.append(head[1:], True)] = _NEVER
            part = np.cumsum(head) - 1
            lowest = np.minimum.reduceat(ranks, np.flatnonzero(head))[part]
            left = lowest != _NEVER
            result[place[~left]] = symbols[~left]
            if not left.any():
                break
            merged = self._leftmost(left & (ranks == lowest), joined, symbols, head, lowest, part)
            symbols[merged] = joined[merged]
            left[merged + 1] = False
            symbols, place, head = symbols[left], place[left], head[left]
        kept = result >= 0
        ids, cuts = result[kept].tobytes(), (np.cumsum(kept)[ends - 1] * _ID_BYTES).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def _without_long_runs(self, word: str) -> tuple[int, str]:
        """How many longest pieces of spaces a word begins with, and the rest of the word."""
        if not self._run or not word.startswith(" " * 2 * self._run):
            return 0, word
        runs = max(0, (len(word) - len(word.lstrip(" ")) - 1) // self._run - 1)
        return runs, word[runs * self._run:]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text; an empty text has none."""
        words = [self._split(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        distinct = set().union(*words)
        if len(self._known) + len(distinct) > KNOWN_WORDS:
            self._known.clear()
        new = list(distinct - self._known.keys())
        runs, rests = zip(*map(self._without_long_runs, new), strict=True) if new else ((), ())
        for word, n, ids in zip(new, runs, self.encode_words(list(rests)), strict=True):
            self._known[word] = self._run_id * n + ids
        return [b"".join(map(self._known.__getitem__, w)) for w in words]


class PieceText:
    """Turns ids back into text, many texts at once."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        shown = {_PIECE.CONTROL: lambda p: b"", _PIECE.BYTE: lambda p: bytes([int(p[3:5], 16)]),
                 _PIECE.UNKNOWN: lambda p: proto.trainer_spec.unk_surface.encode()}
        pieces = [shown.get(p.type, lambda p: p.replace(SPACE, " ").encode())(p.piece) for p in proto.pieces]
        self._lengths = np.array([*map(len, pieces)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._data = np.frombuffer(b"".join(pieces), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> list[str]:
        """Texts of consecutive runs of ``ids``, without the space that encoding puts in front."""
        lengths = self._lengths[ids]
        after = np.cumsum(lengths)
        places = np.repeat(self._starts[ids] - after + lengths, lengths)
        data = self._data[places + np.arange(len(places))].tobytes()
        cuts = np.concatenate([[0], after])[ends].tolist()
        return [data[a:b].removeprefix(b" ").decode("utf-8", "replace") for a, b in zip([0, *cuts], cuts, strict=False)]


@lru_cache(maxsize=1)
def merge_rounds(model: bytes) -> MergeRounds:
    """The encoder that the tasks of one Python process share, with the words it knows."""
    return MergeRounds(model)


@lru_cache(maxsize=1)
def piece_text(model: bytes) -> PieceText:
    """The decoding table that the tasks of one Python process share."""
    return PieceText(model)


def _with_column(df: DataFrame, source: str, field: StructField,
                 convert: Callable[[pa.Array], pa.Array]) -> DataFrame:
    """``df`` and a column made from ``source``, a few rows at a time, so that whole texts never pile up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS):
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], convert(batch.column(0))], names)

    names = [*df.columns, field.name]
    return df.select(F.col(f"`{source}`").alias("_source"), "*").mapInArrow(run, StructType([*df.schema.fields, field]))


def with_piece_ids(docs: DataFrame, model: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` and a column with the ids of each text under a SentencePiece BPE ``model``.

    There are no ids for begin and end. A null text gives null, an empty one an
    empty list. Repeated rows stay; an empty table stays empty. ``docs`` may not
    have a column ``ids_col`` yet.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = merge_rounds(shared.value).encode([t or "" for t in texts.to_pylist()])
        ends = pa.array(np.cumsum([0, *map(len, ids)]) // _ID_BYTES, pa.int32())
        flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
        return pa.ListArray.from_arrays(ends, flat, mask=texts.is_null())

    return _with_column(docs, text_col, StructField(ids_col, ArrayType(IntegerType())), encode)


def with_piece_text(coded: DataFrame, model: bytes, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``coded`` and a column with the text that each list of ids stands for; null stays null."""
    shared = coded.sparkSession.sparkContext.broadcast(model)

    def decode(lists: pa.Array) -> pa.Array:
        ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        texts = piece_text(shared.value).decode(lists.flatten().to_numpy(), ends)
        return pa.array(texts, pa.string(), mask=lists.is_null().to_numpy(zero_copy_only=False))

    return _with_column(coded, ids_col, StructField(text_col, StringType()), decode)


def piece_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text they decode to; a null text counts as empty."""
    model = tokenizer_file("piece_bpe_32k.model").read_bytes()
    docs = read(spark, sf_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = with_piece_ids(docs, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return with_piece_text(coded, model).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
