"""Piece encoding against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece

from ledgerlake.llm.piece_encoding import MODEL_FILE, encode_documents, encoder_of


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def odd_texts():
    """Invented strings of letters, runs of spaces, signs of many scripts and control characters."""
    rng = random.Random(2)
    signs = ["a", "e", "th", "ing", " ", "  ", "\n", "\t", "\u2581", "\u00e9", "e\u0301", "\u4e2d\u6587", "\U0001f600", "\u0000", "\u200b", "\ufb01", "1", "99", ".", "http://", "<s>", "</s>", "<0x41>", "<unk>", "=" * 9]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 60))) for _ in range(3000)] + ["", " ", "   ", "a" * 5000, " " * 3000, "ab" * 3000, "\u2581"]


def test_ids_equal_the_library(model_path):
    with open(model_path, "rb") as file:
        encoder = encoder_of(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    for text in odd_texts():
        assert encoder.encode(text) == library.encode(text), repr(text[:80])


def test_documents_equal_the_library(spark, data_root, model_path):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = encode_documents(docs, model_path).collect()
    assert len(got) == len(texts)
    for row in got:
        assert row.ids == library.encode(texts[row.doc_id])
        assert row.decoded == library.decode(row.ids)


def test_null_and_empty(spark, model_path):
    docs = spark.createDataFrame([(1, None, 0), (2, "", 0)], "doc_id long, text string, ids int")
    assert [(r.doc_id, r.ids, r.decoded) for r in encode_documents(docs, model_path).orderBy("doc_id").collect()] == [(1, [], ""), (2, [], "")]
    assert encode_documents(docs.limit(0), model_path).count() == 0
