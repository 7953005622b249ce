"""Packed sequences against the tokenizer itself.  All texts are made up for the tests."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from receiptlens.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = [*"abcXYZ '.,:;!?-<|>_0129²½ßİΣςé日本한🎉\n\t\r\x0b\x0c\x1c\x85\0", "̸", "̈", "क़", "　", "'s", "'ll", " the ", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(TOKENIZER)


def test_ids_equal_the_tokenizer(tokenizer):
    rng = random.Random(1)
    texts = ["", *("".join(rng.choices(PARTS, k=rng.randrange(40))) for _ in range(20_000))]
    ids, places = packing.encoder(tokenizer.to_str())(texts)
    for text, encoded, a, b in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False), places, places[1:]):
        assert ids[a:b].tolist() == [*encoded.ids, packing.END], text


def test_lengths_are_the_binary_digits():
    for n in range(1, 5000):
        sizes = packing.piece_lengths(n)
        assert sum(sizes) == n and sizes == sorted(sizes, reverse=True) and all(s & (s - 1) == 0 and s <= packing.LONGEST for s in sizes)
        assert len(sizes) == n // packing.LONGEST + (n % packing.LONGEST).bit_count()


def test_pieces_make_up_every_document(spark, tokenizer, tmp_path):
    rng = random.Random(2)
    texts = [None, "", " ", "one", "many words " * 5000, *("".join(rng.choices(PARTS, k=300)) for _ in range(40))]
    rows = [*enumerate(texts), (3, "one"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("length", F.lit("kept out"))
    pieces = packing.pack(docs, str(tmp_path / "packed"), tokenizer.to_str()).collect()
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert all(len(p.ids) == 4 * p.length and p.length.bit_count() == 1 for p in pieces)
    for doc, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END]
        own = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        copies = 1 + (doc == 3)
        assert b"".join(p.ids for p in own[::copies]) == np.array(ids, "<u4").tobytes()
        assert len(own) == copies * len(own[::copies]) and {p.doc_tokens for p in own} == {len(ids)}
    assert sum(p.length for p in pieces if p.doc_id is None) == 3


def test_no_documents(spark, tokenizer, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(none, str(tmp_path / "none"), tokenizer.to_str()).count() == 0
