"""Encoding through distinct words gives what the tokenizer gives for whole texts, and decodes back."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditlens.llm import bpe
from tests.llm.conftest import odd_texts

SPACES = "".join(bpe.WIDE_SPACES)


def whole_text_ids(text, special=False):
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found.encode_special_tokens = not special
    return found.encode(text, add_special_tokens=False).ids


MORE = ["a   b \t c\n\nd  \n e", "it's  we'll\n\n x'S 'tis ''s", "1st 2.5'9", " ", "a  ", "<|endoftext|> a<|endoftext|>", " " * 200_000 + "x", f"a{SPACES} b {SPACES}c\n{SPACES}"]


def test_ids_and_texts_of_whole_documents(spark):
    texts = odd_texts() + MORE
    docs = spark.createDataFrame([(i if i % 7 else None, text, "x", [1]) for i, text in enumerate(texts)], "doc_id long, text string, word string, ids array<int>").repartition(3)
    key = lambda row: (row[0] is not None, row[0] or 0, row[1])
    encoded = bpe.encode_documents(docs)
    assert sorted([(row.doc_id, list(row.ids)) for row in encoded.collect()], key=key) == \
        sorted([(i if i % 7 else None, whole_text_ids(text or "")) for i, text in enumerate(texts)], key=key)
    assert sorted([tuple(row) for row in bpe.decode_documents(encoded).collect()], key=key) == \
        sorted([(i if i % 7 else None, text or "") for i, text in enumerate(texts)], key=key)


def test_special_tokens_on_request(spark):
    text = "one<|endoftext|> two"
    row = bpe.encode_documents(spark.createDataFrame([(1, text)], "doc_id long, text string"), special_tokens=True).first()
    assert row.ids == whole_text_ids(text, special=True) and 50256 in row.ids
    assert bpe.decode_documents(spark.createDataFrame([row])).first().text == text


def test_decoding_ids_from_elsewhere(spark):
    rows = [(1, [15496, 99_999, -1, 995]), (2, []), (3, None), (4, whole_text_ids("é")[:1] if len(whole_text_ids("é")) > 1 else [127])]
    found = {row.k: row.text for row in bpe.decode_documents(spark.createDataFrame(rows, "k int, ids array<int>")).collect()}
    assert found[1] == "Hello world" and found[2] == "" and found[3] is None and "�" in found[4]


def test_empty_table(no_docs):
    assert bpe.decode_documents(bpe.encode_documents(no_docs)).collect() == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("ab'sS19.,-é中\n\r\t  " + SPACES), max_size=12))
def test_words_encode_alone_as_in_their_text(text):
    data = text.encode()
    bounds = bpe.word_bounds(bpe.np.frombuffer(data, bpe.np.uint8), bpe.np.array([0, len(data)]))
    words = [data[a:b].decode() for a, b in zip(bounds, bounds[1:])]
    encode = bpe.tokenizer(bpe.vocabulary_path(None), False).encode
    assert [i for word in words for i in encode(word, add_special_tokens=False).ids] == encode(text, add_special_tokens=False).ids
