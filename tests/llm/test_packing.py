import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm.packing import Packer, WordTokenizer, pack_documents
from plumeline.llm.tables import tokenizer_file

DEFINITION = tokenizer_file("word_bpe_49k.json").read_text()
LIBRARY, WORD_IDS = Tokenizer.from_str(DEFINITION), WordTokenizer(DEFINITION)

WORDS = "Packing is FUN, isn't it? été 12 <|endoftext|> "


def test_every_id_lies_in_one_gapless_sequence(spark, documents):
    definition = tokenizer_file("word_bpe_49k.json").read_text()
    texts = {1: None, 2: "", 3: WORDS, 4: WORDS * 400, 5: "x\x1cy  z\n", 6: WORDS}
    rows = pack_documents(documents(texts.items()), definition, capacity=64, open_windows=3, slack=2).collect()
    tokenizer = Tokenizer.from_str(definition)
    for doc, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert b"".join(r.ids for r in pieces) == np.array(ids, np.uint32).tobytes()
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(ids)}
    lengths = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == lengths.get(r.sequence_id, 0)
        lengths[r.sequence_id] = r.offset + r.length
    assert max(lengths.values()) <= 64
    assert sum(n < 62 for n in lengths.values()) <= 1


PARTS = ["the", "Word", "été", "ß", "İ", "'s", "don't", ",", "!!", "...", "###", "$%&", "-", "12", " ", "\n", "\x1f", "中", "<|endoftext|>"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join) | st.text(max_size=20))
def test_ids_of_words_equal_those_of_whole_texts(text):
    assert WORD_IDS.encode([text])[0] == np.array(LIBRARY.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()


def test_a_piece_goes_where_it_fits_best():
    packer = Packer(capacity=10, open_windows=2, slack=0)
    for doc, size in (("a", 6), ("b", 7), ("c", 3)):
        done = list(packer.add(doc, 0, b"0000" * size, size))
    assert [[p[0] for p in window] for window in done] == [["b", "c"]]


def test_no_documents_give_no_pieces(spark, documents):
    assert pack_documents(documents([]), tokenizer_file("word_bpe_49k.json").read_text()).count() == 0
