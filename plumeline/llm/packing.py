"""Packing token ids of documents into training sequences of a fixed length.

Each task keeps a fixed number of open windows. A document goes whole into the
window it fits best. When none has room, the fullest window is emitted, after
the document's head has filled it up if more than ``slack`` tokens were free.
Documents longer than a window fill windows of their own first. The windows
left open at the end of each task are merged by groups of tasks, so padding
stays below one window for each group.

Memory in a task is bounded by the open windows and one document.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from plumeline.llm.bpe import byte_alphabet
from plumeline.llm.tables import SLICE_ROWS, read, slices, tokenizer_file
from plumeline.sources.tables import materialize

#: Tasks whose open windows are merged together; bounds the rows of one merge.
MERGED_TASKS = 64
#: Words remembered by a Python process with their ids.
KNOWN_WORDS = 900_000
_MARKS = ",.;:!?#*$%&"
_ID_BYTES = 4
#: Added to a merge group's number, so that its sequence ids follow those of the tasks.
_MERGED = 1 << 30
_PIECE = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Remembered(dict):
    """Values by key, each made when it is first asked for."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self._make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self._make(key)
        return value


class WordTokenizer:
    """Ids of whole texts as little-endian 32-bit integers, encoding each distinct word once.

    Splitting at white space is exact only for tokenizers that drop it, which
    is tested at the start; others get whole texts. Words of Latin letters
    with marks behind them go straight to the tokenizer's model, the letters in
    lower case and apart from the marks, so that few of them are new.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = not self._tokenizer.encode(" \n", add_special_tokens=False).ids
        self._model = self._tokenizer.model
        self._letters = dict(enumerate(byte_alphabet()))
        self._parts = _Remembered(self._part)
        self._plain = self._by_word and self._whole("Aé,!") == self._latin("Aé,!")
        self._words = _Remembered(self._word)

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _part(self, part: str) -> bytes:
        """Ids of lower-case Latin letters, or of marks, by the model alone."""
        tokens = self._model.tokenize(part.encode().decode("latin-1").translate(self._letters))
        return array("I", [t.id for t in tokens]).tobytes()

    def _latin(self, word: str) -> bytes | None:
        """Ids of a plain Latin word; None if it isn't one."""
        core = word.rstrip(_MARKS)
        if not (core.isalpha() and max(core) < "\u0100"):
            return None
        letters = self._parts[core.lower()]
        return letters if len(core) == len(word) else letters + self._parts[word[len(core):]]

    def _word(self, word: str) -> bytes:
        return self._plain and self._latin(word) or self._whole(word)

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self._by_word:
            return [self._whole(t) for t in texts]
        if len(self._words) > KNOWN_WORDS:
            self._words.clear()
            self._parts.clear()
        ids = self._words.__getitem__
        # Python splits at these four separators, tokenizers do not.
        return [self._whole(t) if any(c in t for c in "\x1c\x1d\x1e\x1f") else b"".join(map(ids, t.split()))
                for t in texts]


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer that the tasks of one Python process share, with the words it knows."""
    return WordTokenizer(definition)


class Packer:
    """Places runs of ids into open windows and hands out the windows that are done."""

    def __init__(self, capacity: int, open_windows: int, slack: int):
        self.capacity, self.limit, self.slack = capacity, open_windows, slack
        self.open: list[list] = []  # [used, pieces]; a piece is (doc, start, ids, doc_tokens)

    def add(self, doc, start: int, ids: bytes, doc_tokens: int) -> Iterator[list]:
        """Place one run of ids; yields the pieces of every window that is emitted."""
        while ids:
            size = len(ids) // _ID_BYTES
            if size >= self.capacity:
                head = ids[: self.capacity * _ID_BYTES]
                yield [(doc, start, head, doc_tokens)]
                start, ids = start + self.capacity, ids[len(head):]
                continue
            fitting = [w for w in self.open if w[0] + size <= self.capacity]
            if fitting:
                best = max(fitting, key=lambda w: w[0])
            elif len(self.open) < self.limit:
                best = [0, []]
                self.open.append(best)
            else:
                fullest = max(self.open, key=lambda w: w[0])
                free = self.capacity - fullest[0]
                if free > self.slack:
                    head = ids[: free * _ID_BYTES]
                    fullest[1].append((doc, start, head, doc_tokens))
                    start, ids = start + free, ids[len(head):]
                self.open.remove(fullest)
                yield fullest[1]
                continue
            best[0] += size
            best[1].append((doc, start, ids, doc_tokens))
            if best[0] == self.capacity:
                self.open.remove(best)
                yield best[1]
            return

    def drain(self) -> Iterator[list]:
        """Pour the emptiest windows into the fullest; all but the last come out full."""
        left = sorted(self.open, key=lambda w: -w[0])
        self.open = []
        while left:
            used, pieces = left.pop(0)
            while used < self.capacity and left:
                source = left[-1]
                doc, start, ids, doc_tokens = source[1].pop()
                head = ids[: (self.capacity - used) * _ID_BYTES]
                taken = len(head) // _ID_BYTES
                pieces.append((doc, start, head, doc_tokens))
                used, source[0] = used + taken, source[0] - taken
                if len(head) < len(ids):
                    source[1].append((doc, start + taken, ids[len(head):], doc_tokens))
                if not source[1]:
                    left.pop()
            yield pieces


def _batches(windows: Iterator[tuple[int, list, bool]], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Arrow batches with a row for each piece, from (sequence id, pieces, still open)."""
    def batch():
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    rows: list[tuple] = []
    for sequence, pieces, is_open in windows:
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            length = len(ids) // _ID_BYTES
            rows.append((doc, start, length, doc_tokens, sequence, offset, ids, is_open))
            offset += length
        if len(rows) >= SLICE_ROWS:
            yield batch()
            rows = []
    if rows:
        yield batch()


def pack_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, open_windows: int = 32, slack: int = 16,
                   end_id: int = 1) -> DataFrame:
    """One row per piece of a document: where it lies in the document and in its sequence.

    ``tokenizer`` is the definition (JSON text) of a public tokenizer. Every
    document's ids end with ``end_id``, so a null or empty text is that id
    alone. A repeated row is a document of its own. Offsets in a sequence run
    from 0 without gaps; a sequence shorter than ``capacity`` is to be padded.
    ``ids`` holds the piece's ids as little-endian 32-bit integers. Other
    columns of ``docs`` are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer)
    end = end_id.to_bytes(_ID_BYTES, "little")
    source = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = StructType.fromDDL(
        f"doc {source.schema['doc'].dataType.simpleString()}, {_PIECE}, is_open boolean")
    arrow = to_arrow_schema(schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokenizer(definition.value), Packer(capacity, open_windows, slack)

        def windows():
            number = TaskContext.get().partitionId() << 32
            for batch in slices(batches):
                texts = words.encode(batch.column(1).to_pylist())
                for doc, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                    ids += end
                    for pieces in packer.add(doc, 0, ids, len(ids) // _ID_BYTES):
                        yield number, pieces, False
                        number += 1
            for _, pieces in packer.open:
                yield number, pieces, True
                number += 1

        yield from _batches(windows(), arrow)

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(capacity, open_windows, slack)

        def windows():
            number = (key[0].as_py() + _MERGED) << 32
            for batch in batches:
                for r in batch.to_pylist():
                    for pieces in packer.add(r["doc"], r["start"], r["ids"], r["doc_tokens"]):
                        yield number, pieces, False
                        number += 1
            for pieces in packer.drain():
                yield number, pieces, False
                number += 1

        yield from _batches(windows(), arrow)

    packed = materialize(source.mapInArrow(pack, schema), "packed-documents")
    tasks = F.floor(F.shiftright("sequence_id", 32) / MERGED_TASKS)
    merged = packed.where("is_open").groupBy(tasks.alias("tasks")).applyInArrow(merge, schema)
    return (packed.where("NOT is_open").unionByName(merged)
            .drop("is_open").withColumnRenamed("doc", id_col))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json").read_text()
    pieces = pack_documents(read(spark, sf_dir, "documents"), tokenizer)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
