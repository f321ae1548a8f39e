"""Encoding against the public tokenizer library on the same vocabulary, and round trips."""

import os

import numpy as np
import pytest

from nightjar.llm.bpe import BytePairs, decode, encode, read_vocabulary, token_digests

tokenizers = pytest.importorskip("tokenizers")
TEXTS = [
    None, "", " ", "a", "aaaaaaa", "  a  b\n\n c ", "it's they'LL we'll", "日本語 テスト 🎉🎉",
    "x<|endoftext|> y<|endoftext|>", "!\x1c!\x85 a᠎b　", "=" * 300, "é ñ ǅ ⅷ ² \x00\x01",
    "same text", "same text", "word and another " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_table_matches_library(spark, vocabulary, library):
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, ids int")
    rows = decode(encode(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        want = library.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == want
        assert row.decoded == library.decode(want, skip_special_tokens=False) == (row.text or "")


def test_every_code_point(vocabulary, library):
    coder = BytePairs(vocabulary)
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["! ".join(letters[i:i + 2000]) for i in range(0, len(letters), 2000)]
    want = library.encode_batch(texts, add_special_tokens=False)
    for ids, expected in zip(coder.encode(texts), want, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids


def test_cut_ids_decode_like_the_library(vocabulary, library):
    coder = BytePairs(vocabulary)
    ids = np.frombuffer(coder.encode(["🎉é日"])[0], "<u4")
    for a in range(len(ids)):
        for b in range(a, len(ids) + 1):
            assert coder.decode(ids[a:b].tobytes()) == library.decode(
                ids[a:b].tolist(), skip_special_tokens=False)


def test_empty_table(spark, vocabulary):
    assert token_digests(spark.createDataFrame([], "doc_id long, text string"),
                         vocabulary).count() == 0
