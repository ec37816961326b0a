"""Text normalisation for review texts, titles and names.

Spark's `trim` removes only U+0020, which is the rule the lake uses: tabs,
line feeds and no-break spaces are content, not padding.  `lower` applies the
Unicode default full case mapping (final sigma, dotted capital I).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 only."""
    return F.trim(_col(c))


def normalize_text(c: Column | str) -> Column:
    """Lower-case (Unicode default mapping), then strip U+0020 at both ends."""
    return F.trim(F.lower(_col(c)))


def text_length(c: Column | str) -> Column:
    """Length in code points, not bytes."""
    return F.length(_col(c))


def word_count(c: Column | str) -> Column:
    """Number of pieces when the text is split at every single U+0020.

    Empty pieces count, so 'a  b' has 3 words; line feeds and tabs do not
    separate words.  This is the stored `review_length` definition.
    """
    return F.size(F.split(_col(c), " ", -1))


def space_words(c: Column | str) -> Column:
    """Array of the non-empty pieces of a text split at single U+0020."""
    return F.filter(F.split(_col(c), " ", -1), lambda w: w != F.lit(""))


def whitespace_words(c: Column | str) -> Column:
    """Array of the words of a lower-cased text split at runs of Unicode white space."""
    pieces = F.split(F.lower(_col(c)), r"(?U)\s+", -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def title_case(c: Column | str) -> Column:
    """Strip U+0020, then upper-case each character that starts the text or
    follows a space and lower-case every other one ("o'neil mc-coy" ->
    "O'neil Mc-coy").

    Each word is cased on its own (Unicode default full mappings), so a
    word-initial 'İ' stays 'İ'; Spark's ``initcap`` lower-cases the whole
    text first and would turn it into 'I' plus a combining dot.
    """
    words = F.split(F.trim(_col(c)), " ", -1)
    cased = F.transform(
        words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))
    )
    return F.array_join(cased, " ")
