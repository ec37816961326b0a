"""Encoding, decoding and counting against the tokenizer libraries."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quire.llm.pieces import PieceModel, encode_and_decode
from quire.llm.token_counts import TokenCounter, count_tokens
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _random_texts(parts: list[str], count: int) -> list[str]:
    chance = random.Random(7)
    return ["".join(chance.choice(parts) for _ in range(chance.randint(0, 40))) for _ in range(count)]


@pytest.fixture(scope="module")
def piece_library():
    return SentencePieceProcessor(model_file=_path("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def piece_model():
    with open(_path("piece_bpe_32k.model"), "rb") as file:
        return PieceModel(file.read())


def test_pieces_equal_the_library(piece_model, piece_library):
    parts = ["a", "b", " ", "  ", "▁", "\n", "\r", ");", "{", "é", "ß", "梦", "😀", "́", "the", "ing", "\x00"]
    texts = _random_texts(parts, 3000) + [t for t in ODD_TEXTS if t] + [" " * n for n in range(40)]
    found, bounds = piece_model.encode(pa.array(texts), [piece_model.end_id])
    decoded = piece_model.decode(found, bounds)
    for n, text in enumerate(texts):
        ids = piece_library.encode(text)
        assert found[bounds[n] : bounds[n + 1]].tolist() == [*ids, piece_model.end_id], text[:80]
        assert decoded[n] == piece_library.decode(ids)


def test_any_ids_decode_like_the_library(piece_model, piece_library):
    chance = random.Random(3)
    rows = [
        [chance.choice([0, 1, 2, 35, 29871, chance.randint(3, 258), chance.randint(3, 31999)]) for _ in range(6)]
        for _ in range(3000)
    ]
    decoded = piece_model.decode(np.array(sum(rows, []), np.int32), np.arange(0, 6 * len(rows) + 1, 6))
    for ids, text in zip(rows, decoded):
        assert text == piece_library.decode(ids), ids


def test_piece_columns_on_odd_rows(spark, piece_library):
    coded = encode_and_decode("text", _path("piece_bpe_32k.model"))
    rows = odd_documents(spark).select("text", coded.alias("coded")).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        ids = piece_library.encode(row["text"] or "", add_eos=True)
        assert row["coded"]["ids"] == ids
        assert row["coded"]["decoded"] == piece_library.decode(ids)
    assert no_documents(spark).select(coded).count() == 0


@pytest.fixture(scope="module")
def word_library():
    return Tokenizer.from_file(_path("word_bpe_49k.json"))


def test_token_counts_equal_the_library_in_chunks_of_any_size(word_library):
    with open(_path("word_bpe_49k.json"), "rb") as file:
        counter = TokenCounter(file.read())
    parts = ["'s", "'ll", "Σ", "İ", "é", "<|endoftext|>", "<|", "the", "ing", " ", "\n", "\x1c", "1", "²", "中", "😀", "𝒜", "!"]
    for text in _random_texts(parts, 3000) + [t for t in ODD_TEXTS if t]:
        expected = len(word_library.encode(text, add_special_tokens=False).ids)
        assert counter.count(text) == expected, text[:80]
        if len(text) < 1000:
            assert counter.count(text, chunk=5) == expected, text[:80]


def test_token_count_column_on_odd_rows(spark, word_library):
    counted = count_tokens("text", _path("word_bpe_49k.json"))
    for row in odd_documents(spark).select("text", counted.alias("n")).collect():
        assert row["n"] == len(word_library.encode(row["text"] or "", add_special_tokens=False).ids)
    assert no_documents(spark).select(counted).count() == 0
