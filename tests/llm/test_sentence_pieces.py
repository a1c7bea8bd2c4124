import os
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents
from sentencepiece import SentencePieceProcessor

from layerflow.llm.sentence_pieces import PieceCodec, piece_digest

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)


@pytest.fixture(scope="module")
def codec():
    with open(MODEL, "rb") as f:
        return PieceCodec(f.read())


def ids_of(codec, text):
    return np.frombuffer(codec.encode([text])[0], "<u4")


def assert_like_library(codec, text):
    want = LIBRARY.encode(text, add_bos=True, add_eos=True)
    ids = ids_of(codec, text)
    assert ids.tolist() == want
    assert codec.decode(ids) == LIBRARY.decode(want)


@settings(max_examples=300, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aabenorst  ▁\n\t\x00.,'-İıß中é😀"), st.characters(exclude_categories=["Cs"])), max_size=80))
def test_ids_and_text_are_those_of_the_library(codec, text):
    assert_like_library(codec, text)


@pytest.mark.parametrize("text", ["", "a▁▁b", "<s> </s> <0x0A> <unk>", "中文字符没有空格的文本", "a" * 5000, " " * 5003 + "x",
                                  "anotherstretchwithoutanyblanks" * 300, *(" " * n + "\n" for n in range(1, 40))])
def test_blanks_and_long_words(codec, text):
    assert_like_library(codec, text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 262), st.integers(0, 31999)), max_size=12))
def test_any_ids_decode_as_in_the_library(codec, ids):
    assert codec.decode(np.array(ids, np.int64)) == LIBRARY.decode(ids)


def test_documents(spark, odd_documents):
    texts = {r.doc_id: r.text or "" for r in odd_documents.collect()}
    rows = piece_digest(odd_documents).collect()
    assert len(rows) == 8
    for row in rows:
        ids = LIBRARY.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == sha256(LIBRARY.decode(ids).encode()).hexdigest()
    assert piece_digest(odd_documents.limit(0)).count() == 0
