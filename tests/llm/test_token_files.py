import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from odd_rows import odd_documents
from tokenizers import Tokenizer

from layerflow.llm.huffman import MAX_BITS, Codebook, code_lengths
from layerflow.llm.token_files import WordEncoder, read_token_files, write_token_files

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LIBRARY = Tokenizer.from_file(TOKENIZER)
with open(TOKENIZER, encoding="utf-8") as f:
    ENCODER = WordEncoder(f.read())


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 10**9), min_size=1, max_size=300), st.integers(1, 40))
def test_codes_round_trip(counts, every):
    lengths = code_lengths(np.array(counts))
    assert lengths.max() <= MAX_BITS and sum(2.0 ** -int(n) for n in lengths) <= 1
    symbols = np.arange(len(counts)) * 7 + 3
    ids = np.random.default_rng(0).choice(symbols, 500)
    book = Codebook(symbols, lengths)
    payload, offsets = book.pack(ids, every)
    assert (book.unpack(payload, offsets, len(ids), every) == ids).all()


def test_lengths_are_optimal_without_a_limit():
    counts = np.array([5, 9, 12, 13, 16, 45])
    assert (code_lengths(counts) * counts).sum() == 224


def test_words_are_encoded_like_whole_texts():
    tokenizer = Tokenizer.from_file(TOKENIZER)
    with open(TOKENIZER, encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    texts = ["It's 12, (so) they'LL go--on...", "<|endoftext|> <|ENDOFTEXT|>x", "İx Straße \x1c\x85y", "a\x0bb é 'tis it' ''", ""]
    want = [np.array(tokenizer.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert encoder.encode(texts) == want == encoder.encode(texts)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("aÀİıßΣς'-,.!12 ", max_size=9), max_size=5))
def test_any_texts_are_encoded_like_by_the_tokenizer(texts):
    want = [np.array(LIBRARY.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert ENCODER.encode(texts) == want


def test_files_hold_every_document(spark, odd_documents, tmp_path):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    write_token_files(odd_documents, TOKENIZER, f"file:{tmp_path}/corpus")
    rows = sorted(read_token_files(spark, f"file:{tmp_path}/corpus").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6]
    texts = {r.doc_id: r.text for r in odd_documents.collect()}
    start = 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert r.start == start and r.n_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids
        start += len(ids)


def test_files_keep_the_order_asked_for(spark, tmp_path):
    rows = [(3, "one", 0.1), (None, "two", 0.2), (1, "three", 0.3), (3, "one", 0.4), (None, "four", 0.5), (2, "five", 0.6)]
    docs = spark.createDataFrame(rows[::-1], "doc_id long, text string, position double")
    write_token_files(docs, TOKENIZER, f"file:{tmp_path}/ordered", order=["position", "doc_id"])
    read = sorted(read_token_files(spark, f"file:{tmp_path}/ordered").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in read] == [r[0] for r in rows]


def test_an_empty_table(spark, odd_documents, tmp_path):
    write_token_files(odd_documents.limit(0), TOKENIZER, f"file:{tmp_path}/none")
    assert read_token_files(spark, f"file:{tmp_path}/none").count() == 0
