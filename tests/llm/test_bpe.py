"""The encoder against the tokenizers library, and the round trip."""

from __future__ import annotations

import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from activity_metrics.llm import bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(VOCABULARY)


@pytest.fixture(scope="module")
def own():
    with open(VOCABULARY, "rb") as file:
        return bpe.BytePairCodec(file.read())


ODD_TEXT = ["", " \n\t", "it's they're <|endoftext|>x<|startoftext|>", "Σίσυφος ΣΣ İstanbul", "é 가 漢字 😀😀",
            "aaaaaaaaaaaaaaaaa", "!!!!???...", "1234 5", "x" * 50_000, "\x1c\x85\xa0a"]


@pytest.mark.parametrize("text", ODD_TEXT)
def test_odd_text(own, library, text):
    expected = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == expected
    assert own.decode(expected) == library.decode(expected, skip_special_tokens=False)


@settings(max_examples=500, deadline=None)
@given(st.one_of(st.text(st.characters(exclude_categories=("Cs", "Cn")), max_size=30), st.text(alphabet="aeinorsthlabc '", max_size=40)))
def test_any_text(own, library, text):
    assert own.encode(text) == library.encode(text, add_special_tokens=False).ids


def test_documents(spark, library):
    texts = ["The cat sat.", None, "", "same", "same", "long word " * 3000]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)],
                                 "doc_id long, text string, token_ids string, n_tokens int")
    expected = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    encoded = bpe.encode_documents(docs)
    assert {r["doc_id"]: list(r["token_ids"]) for r in encoded.collect()} == dict(enumerate(expected))
    decoded = {r["doc_id"]: r["text"] for r in bpe.decode_documents(encoded).collect()}
    assert decoded == {i: library.decode(ids, skip_special_tokens=False) for i, ids in enumerate(expected)}
    for row in bpe.round_trip_digests(docs).collect():
        ids = expected[row["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256(decoded[row["doc_id"]].encode()).hexdigest()
    assert bpe.round_trip_digests(docs.limit(0)).count() == 0
