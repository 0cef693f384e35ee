"""The merge rounds against the library that defines the ids."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from plumeline.llm.pieces import MergeRounds, PieceText, piece_round_trips, with_piece_ids, with_piece_text
from plumeline.llm.tables import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model").read_bytes()
LIBRARY, ROUNDS, TEXT = SentencePieceProcessor(model_proto=MODEL), MergeRounds(MODEL), PieceText(MODEL)
PARTS = ["a", "the", "ing", " ", "  ", " " * 40, "\n", "\t", "\x00", "\xa0", "é", "́", "中文", "🙂", "'s", "12", "²", "²s",
         "--", "▁", "<s>", "aaa", "abab", "er", "tion", "Ω"]
TEXTS = (st.lists(st.sampled_from(PARTS), max_size=16).map("".join) | st.text("eaton ", max_size=40)
         | st.text(max_size=30))


def same(texts):
    ids = [np.frombuffer(i, np.int32).tolist() for i in ROUNDS.encode(texts)]
    assert ids == LIBRARY.encode(texts)
    assert TEXT.decode(np.array(sum(ids, []), np.int64), np.cumsum([*map(len, ids)])) == LIBRARY.decode(ids)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_ids_and_texts_equal_the_library(texts):
    same(texts)


@pytest.mark.parametrize("text", ["a" * 100_000, " " * 100_001 + "b", "日本" * 30_000, "Ab3/" * 20_000,
                                  "".join(random.Random(3).choices("abcdefghij", k=20_000))])
def test_very_long_words(text):
    same([text])


def test_columns_keep_rows_and_nulls(spark, documents):
    texts = [None, "", " ", "Plain words.", "Plain words.", "".join(PARTS) * 50]
    coded = with_piece_text(with_piece_ids(documents(enumerate(texts)), MODEL), MODEL)
    rows = {r.doc_id: r for r in coded.collect()}
    assert rows[0].ids is None and rows[1].ids == []
    assert [rows[i].decoded for i in range(5)] == texts[:5]
    assert rows[5].ids == LIBRARY.encode(texts[5]) and "n_words" in coded.columns
    assert with_piece_ids(documents([]), MODEL).collect() == []


def test_digests_of_a_table(spark, documents, tmp_path):
    texts = ["One text,\r\ntwo lines", None, ""]
    documents(enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    for row in piece_round_trips(spark, str(tmp_path)).collect():
        text = texts[row.doc_id] or ""
        ids = LIBRARY.encode(text)
        assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_other_models_are_refused():
    proto = ModelProto.FromString(MODEL)
    proto.normalizer_spec.remove_extra_whitespaces = True
    with pytest.raises(ValueError):
        MergeRounds(proto.SerializeToString())
