"""Text column expressions: word counts, normalisation and word tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the White_Space property), which only separates tokens.
WHITE_SPACE_CLASS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# One word token: a run of letters, digits, marks and underscores, where an
# ASCII apostrophe between two such characters stays inside (don't); otherwise
# every single non-space character is a token of its own.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}_]+(?:'[\p{L}\p{N}\p{M}_]+)*|[^" + WHITE_SPACE_CLASS + "]"

# Characters removed before tokenising: ASCII comma and ASCII double quote.
STRIPPED_CHARACTERS = ',"'

LABEL_PREFIX = "__label__"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_count(text, sep: str = " ") -> Column:
    """Number of pieces when ``text`` is split at every ``sep``.

    Empty pieces count, so an empty text gives 1; a null text gives null.
    """
    t = _col(text)
    return F.when(t.isNotNull(), F.size(F.split(t, re.escape(sep), -1)))


def normalize_text(text) -> Column:
    """Lower-case and delete ASCII commas and double quotes."""
    return F.translate(F.lower(_col(text)), STRIPPED_CHARACTERS, "")


def word_tokens(text) -> Column:
    """Array of word tokens of the normalised text (null for null text)."""
    return F.regexp_extract_all(normalize_text(text), F.lit(WORD_TOKEN_PATTERN), 0)


def tokenize(text) -> Column:
    """Word tokens joined by single spaces; blank text gives ''."""
    return F.array_join(word_tokens(text), " ")


def with_label_prefix(label) -> Column:
    """``__label__<label>`` for a classifier's labelled-line format."""
    return F.concat(F.lit(LABEL_PREFIX), _col(label).cast("string"))


def strip_label_prefix(text) -> Column:
    """Inverse of :func:`with_label_prefix`."""
    return F.regexp_replace(_col(text), "^" + re.escape(LABEL_PREFIX), "")
