"""SentencePiece BPE encoding and decoding of text columns.

A merge-type SentencePiece model cuts a text by merging neighbouring symbols,
best score first.  The same pieces are found here without replaying all
merges: a sequence of pieces is the model's answer exactly when every piece
and every pair of neighbours survives re-merging.  So the encoder walks the
text with the longest piece at each position (Aho-Corasick), checks it
against its left neighbour, tries shorter pieces when they clash, steps back
when none fits, and marks positions found impossible in a bit field so that
none is tried twice.  The work is linear in the length of the text.

Pieces never reach across the start of a word, so texts are cut there.  Each
different word of a batch is looked up once, and the codes of frequent words
are remembered (a bounded table in each Python worker).
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from quire.llm.remembered import Remembered

_NEVER = float("-inf")
TEXTS_AT_ONCE = 500
SPACE = "▁"  # how the models write a blank


class PieceModel:
    """Encoder and decoder for one merge-type SentencePiece model."""

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        self.end_id = library.eos_id()
        self._normalize = library.normalize
        self._plain = library.normalize(" a  BéＡ\n ") == f"{SPACE * 2}a{SPACE * 2}BéＡ\n{SPACE}"
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._surface: list[str] = [""] * size
        self._bytes: dict[int, int] = {}
        for i in range(size):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self._bytes[i] = value = int(piece[1:-1], 16)
                self._surface[i] = chr(value) if value < 128 else ""
            elif library.is_unknown(i):
                self._surface[i] = library.decode([i])
            elif not library.is_control(i):
                piece = piece.replace(SPACE, " ")
                self._ids[piece] = i
                self._scores[piece] = library.get_score(i)
                self._surface[i] = piece
        self._byte_ids = {value: i for i, value in self._bytes.items()}
        self._wide_bytes = np.zeros(size, bool)
        self._wide_bytes[[i for i, value in self._bytes.items() if value >= 128]] = True
        self._unknown_id = library.unk_id()
        self._trie = ahocorasick.Automaton()
        for piece in self._ids:
            if self._merge(piece) == [piece]:  # a few pieces can never come out of merging
                self._trie.add_word(piece, piece)
        self._trie.make_automaton()
        # A cut before a blank is safe when no piece holds a blank after another character.
        self._crossing = any(re.search("[^ ] ", piece) for piece in self._ids)
        self._surfaces = pa.array(self._surface, pa.string())
        self._prefixes = Remembered(
            lambda piece: next((piece[:n] for n in range(len(piece) - 1, 0, -1) if n == 1 or piece[:n] in self._trie), None)
        )
        self._fits = Remembered(lambda pair: self._merge(pair[0] + pair[1]) == list(pair))
        self._codes = Remembered(self._word_codes, size=250_000)  # at most some 120 MB in a worker

    def _merge(self, text: str) -> list[str]:
        """The model's own procedure, for strings of one or two pieces."""
        parts = list(text)
        score = self._scores.get
        scores = [score(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while scores and (best := max(scores)) > _NEVER:
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], _NEVER)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], _NEVER)
        return parts

    def _shorter(self, piece: str) -> str | None:
        """The longest proper prefix that is a piece; a single character always is."""
        return self._prefixes[piece]

    def _longest(self, text: str, at: int) -> str:
        """The longest piece that starts at a position, else the character there."""
        match = next(self._trie.iter_long(text, at), None)
        if match is None or match[0] - len(match[1]) + 1 != at:
            return text[at]
        return match[1]

    def split(self, text: str) -> list[str]:
        """The pieces of a normalised text, in order."""
        length = len(text)
        fits = self._fits
        pieces: list[str] = []
        left = ""
        at = 0
        for end, piece in self._trie.iter_long(text):  # mostly the longest pieces fit at once
            if end - len(piece) + 1 != at or (left and not fits[left, piece]):
                break
            pieces.append(piece)
            left = piece
            at = end + 1
        if at == length:
            return pieces
        ahead = {end - len(piece) + 1: piece for end, piece in self._trie.iter_long(text, at)}
        failed = bytearray(length // 8 + 1)
        piece: str | None = ahead.get(at) or text[at]
        while piece is not None:
            end = at + len(piece)
            if not failed[end >> 3] >> (end & 7) & 1 and (not left or fits[left, piece]):
                pieces.append(piece)
                left = piece
                at = end
                piece = (ahead.get(at) or self._longest(text, at)) if at < length else None
                continue
            piece = self._shorter(piece)
            while piece is None:  # nothing fits here: the piece to the left was too long
                failed[at >> 3] |= 1 << (at & 7)
                last = pieces.pop()
                left = pieces[-1] if pieces else ""
                at -= len(last)
                piece = self._shorter(last)
        return pieces

    def _word_codes(self, word: str) -> bytes:
        pieces = self.split(word)
        ids = [self._ids.get(piece) for piece in pieces]
        if None not in ids:
            return array("i", ids).tobytes()
        ids = []
        for piece in pieces:
            known = self._ids.get(piece)
            if known is not None:
                ids.append(known)
            elif self._byte_ids:
                ids.extend(self._byte_ids[b] for b in piece.encode("utf-8", "replace"))
            elif not ids or ids[-1] != self._unknown_id:
                ids.append(self._unknown_id)
        return array("i", ids).tobytes()

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The normalised words of all texts, and where each text's words begin and end.

        A text's first word is always an empty one, which stands for nothing.
        """
        if self._plain:
            normal = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
        else:
            normal = pa.array([self._normalize(text) if text else "" for text in texts.to_pylist()], pa.string())
        normal = pc.replace_substring(normal, SPACE, " ")
        # The first blank of every run becomes a mark to cut at; the word's code puts it back.
        cuts = "^ " if self._crossing else " ( *)"
        marked = pc.replace_substring_regex(normal, cuts, SPACE if self._crossing else SPACE + r"\1")
        words = pc.split_pattern(marked, SPACE)
        return words.flatten(), np.cumsum([0, *pc.list_value_length(words).to_pylist()])

    def encode(self, texts: pa.Array, last: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all texts in a row, each text's followed by ``last``, and their bounds."""
        words, bounds = self._words(texts)
        different = words.dictionary_encode()
        codes = [self._codes[" " + word] for word in different.dictionary.to_pylist()]
        starts = np.cumsum([0, *map(len, codes)]) // 4
        at = different.indices.to_numpy()
        sizes = np.diff(starts)[at]
        sizes[bounds[:-1]] = 0
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts[at] - ends[:-1], sizes) + np.arange(ends[-1])
        ids = np.frombuffer(b"".join(codes), np.int32)[places]
        ids = np.insert(ids, np.repeat(ends[bounds[1:]], len(last)), last * len(texts))
        return ids, ends[bounds] + len(last) * np.arange(len(bounds))

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of piece ids; control ids stand for nothing."""
        pieces = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), self._surfaces.take(pa.array(ids)))
        texts = pc.binary_join(pieces, "").to_pylist()
        wide = np.concatenate([[0], np.cumsum(self._wide_bytes[ids])])[bounds]
        for n in np.flatnonzero(np.diff(wide)):
            texts[n] = self._decode_with_bytes(ids[bounds[n] : bounds[n + 1]])
        for n, text in enumerate(texts):
            if text.startswith(" "):  # only a piece's own blank is the added one
                first = next(i for i in ids[bounds[n] : bounds[n + 1]] if self._surface[i])
                if first != self._unknown_id and first not in self._bytes:
                    texts[n] = text[1:]
        return texts

    def _decode_with_bytes(self, ids: np.ndarray) -> str:
        """Joins pieces of which some are single bytes of longer characters."""
        parts: list[str] = []
        run = bytearray()
        for i in ids.tolist():
            if i in self._bytes:
                run.append(self._bytes[i])
                continue
            if run:
                parts.append(_decode_bytes(run))
                run.clear()
            parts.append(self._surface[i])
        return "".join(parts) + _decode_bytes(run)


def _decode_bytes(run: bytearray) -> str:
    """UTF-8 with one replacement character for every byte that fits nowhere."""
    try:
        return run.decode()
    except UnicodeDecodeError as error:
        bad = "�" * (error.end - error.start)
        return run[: error.start].decode() + bad + _decode_bytes(run[error.end :])


@lru_cache(maxsize=2)
def _loaded(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_and_decode(text: Column | str, model_path: str, add_end: bool = True) -> Column:
    """Encode a text column and decode it again: ``struct<ids, decoded>``.

    ``ids`` are the piece ids of the whole text, with the model's end id last
    if ``add_end``; ``decoded`` is the text they stand for.  NULL and empty
    texts have no pieces (``ids`` holds the end id alone) and decode to ``''``.
    The model file is read on the driver and travels with the job.
    """
    model = Path(model_path).read_bytes()

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _loaded(model)
        last = [pieces.end_id] if add_end else []

        def coded(texts: pa.Array) -> pa.Array:
            ids, bounds = pieces.encode(texts.fill_null(""), last)
            codes = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))
            return pa.StructArray.from_arrays([codes, pa.array(pieces.decode(ids, bounds), pa.string())], ["ids", "decoded"])

        for texts in batches:
            # Some texts at a time, since their words and pieces take many times their size.
            yield pa.concat_arrays([coded(texts[n : n + TEXTS_AT_ONCE]) for n in range(0, max(len(texts), 1), TEXTS_AT_ONCE)])

    return run(text)
