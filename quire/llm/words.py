"""Words between ASCII white space, and hashes of runs of words.

Words are the longest runs of characters other than U+0020 and U+0009 to
U+000D.  They are handled as UTF-8 bytes, whose ``split()`` and ``lower()``
follow exactly this rule and change ASCII letters only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(32)


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts of an Arrow array as UTF-8; NULL counts as empty."""
    return [value or b"" for value in texts.cast(pa.binary()).to_pylist()]


def shingle_hashes(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``width`` words.

    A shorter sequence counts as one run; no words give an empty array.
    """
    if not words:
        return np.empty(0, np.uint64)
    single = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    last = len(words) - width + 1
    mixed = np.full(last, width, np.uint64)
    for at in range(width):
        mixed = (mixed ^ mixed >> _SHIFT) * _MIX + single[at : at + last]
    return np.unique(mixed ^ mixed >> _SHIFT)
