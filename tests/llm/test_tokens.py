import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from plumeline.llm.bpe import decoder, encoder, prefix_encoder
from plumeline.llm.tables import tokenizer_file
from plumeline.llm.token_counts import SPACE, TokenCounter, UnigramVocabulary

PARTS = ["a", "the", "ing", " ", "  ", "\n", "\x00", "\x1c", "\xa0", "é", "́", "中文", "🙂", "'s", "12", "--", "<|endoftext|>"]
TEXTS = st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(max_size=30)
DEFINITION = tokenizer_file("byte_bpe_50k.json").read_text()
LIBRARY = Tokenizer.from_str(DEFINITION)


@settings(max_examples=400, deadline=None)
@given(TEXTS)
def test_prefix_encoding_equals_merging(text):
    ids = np.frombuffer(prefix_encoder(DEFINITION).encode([text])[0], np.int32).tolist()
    assert ids == LIBRARY.encode(text, add_special_tokens=False).ids


def test_columns_round_trip(spark, documents):
    texts = [None, "", "Plain words.", "".join(PARTS) * 3, "x" * 3000]
    encode, decode = encoder(spark, DEFINITION), decoder(spark, DEFINITION)
    coded = documents(enumerate(texts)).select("doc_id", encode("text").alias("ids"))
    rows = {r.doc_id: r for r in coded.select("doc_id", "ids", decode("ids").alias("back")).collect()}
    assert [rows[i].back for i in range(5)] == texts
    assert rows[3].ids == LIBRARY.encode(texts[3], add_special_tokens=False).ids


@pytest.mark.parametrize("by_bytes", [True, False])
def test_counts_equal_the_best_segmentation(by_bytes):
    scores = UnigramVocabulary.load(str(tokenizer_file("piece_bpe_32k.model"))).scores
    special = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256) if by_bytes)]
    library = Tokenizer(models.Unigram([*special, *scores], 0, by_bytes))
    counter = TokenCounter(UnigramVocabulary(scores, by_bytes))

    @settings(max_examples=200, deadline=None)
    @given(TEXTS.filter(bool))
    def same(text):
        assert counter.count(text) == len(library.encode(SPACE + text.replace(" ", SPACE)).ids)

    same()
    assert counter.count("") == 0
