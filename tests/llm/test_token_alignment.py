"""Token alignment against the tokenizer libraries and a plain comparison of byte ranges."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from quire.llm import token_alignment as alignment
from tests.llm.samples import ODD_TEXTS, no_documents, odd_documents


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


FILES = "byte_bpe_50k.json", "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def plainly():
    """Ids, byte ranges and groups of a text, from whole texts; None when bytes are lost."""
    a_library, b_library = Tokenizer.from_file(_path(FILES[0])), SentencePieceProcessor(model_file=_path(FILES[1]))
    a_library.encode_special_tokens = True
    aligner = alignment.Aligner(*(open(_path(name), "rb").read() for name in FILES))

    def ranges(tokens: list[bytes]) -> list[tuple[int, int]]:
        ends = np.cumsum([len(token) for token in tokens]).tolist()
        return list(zip([0, *ends], ends))

    def align(text: str | None):
        if not text:
            return None
        a, b = a_library.encode(f" {text}", add_special_tokens=False).ids, b_library.encode(text)
        a_bytes, b_bytes = [aligner._a_bytes[i] for i in a], [aligner._b_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            return None
        a_at, b_at = ranges(a_bytes), ranges(b_bytes)
        links, first = [], 0
        for i, (start, end) in enumerate(a_at):
            while b_at[first][1] <= start:
                first += 1
            j = first
            while j < len(b) and b_at[j][0] < end:
                links.append((a[i], b[j]))
                j += 1
        groups, done = [], 0
        for end in sorted({e for _, e in a_at} & {e for _, e in b_at}):
            own = [",".join(str(i) for i, (_, e) in zip(ids, at) if done < e <= end) for ids, at in ((a, a_at), (b, b_at))]
            groups.append("|".join(own))
            done = end
        return len(a), len(b), links, groups

    return aligner, align


def test_matrix_product_equals_dense_product():
    chance = np.random.default_rng(3)
    a, b = (chance.random((9, 12)) < 0.3), (chance.random((7, 12)) < 0.3)
    rows = [alignment.Rows(np.r_[0, np.cumsum(m.sum(1))], np.nonzero(m)[1], 12) for m in (a, b)]
    at, to, values = alignment.product(rows[0], rows[1].transposed())
    dense = np.zeros((9, 7), int)
    dense[at, to] = values
    assert (dense == a.astype(int) @ b.T.astype(int)).all()


def test_links_within_groups():
    a, b = np.array([2, 5, 6]), np.array([1, 5, 6])
    assert [*zip(*map(np.ndarray.tolist, alignment.overlap_links(a, b)))] == [(0, 0, 1), (0, 1, 1), (1, 1, 3), (2, 2, 1)]
    groups = alignment.token_groups(a, b)
    assert [*zip(*map(np.ndarray.tolist, alignment.group_links(*groups)))] == [(0, 0), (0, 1), (1, 0), (1, 1), (2, 2)]


def test_words_give_the_same_groups_as_whole_texts(plainly):
    aligner, align = plainly
    chance = random.Random(5)
    parts = ["a", "b", " ", "  ", "▁", "\n", "\r", "\r\n", ");", "é", "梦", "😀", "́", " the", "ing", "\x00", "'s", "1", "\t", "\xa0", "\x85"]
    texts = ["".join(chance.choice([*parts, "<|endoftext|>", "</s>"]) for _ in range(chance.randint(1, 30))) for _ in range(2000)]
    known = alignment._Known(aligner, lambda words: words.sizes)
    for at in range(0, len(texts), 50):
        codes, starts = known.read(texts[at : at + 50])
        for text, x, y in zip(texts[at : at + 50], starts, starts[1:]):
            want = align(text)
            assert "".join(known.groups[c] for c in codes[x:y])[1:] == (";".join(want[3]) if want else ""), text


@pytest.mark.parametrize("most", [8_000_000, 40])
def test_corpus_counts_on_odd_rows(spark, plainly, monkeypatch, most):
    monkeypatch.setattr(alignment, "MAX_PAIRS", most)
    docs = odd_documents(spark).where("length(text) < 40000 OR text IS NULL").repartition(3)
    found = {n: plainly[1](text) for n, text in enumerate(ODD_TEXTS) if len(text or "") < 40_000}
    counts = Counter(link for own in found.values() if own for link in own[2])
    best: dict[int, int] = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    want = {n: (0, 0, 0, 0, 0, 0, "") for n in found}
    for n, own in found.items():
        if own:
            a, b, links, groups = own
            top = sum(counts[link] == best[link[1]] for link in links)
            want[n] = (a, b, len(groups), len(links), top, sum(counts[link] for link in links), ";".join(groups))
    got = alignment.align(docs, _path(FILES[0]), _path(FILES[1])).drop("text").collect()
    assert {row["doc"]: tuple(row)[1:] for row in got} == want


def test_no_rows(spark):
    assert alignment.align(no_documents(spark), _path(FILES[0]), _path(FILES[1])).count() == 0
