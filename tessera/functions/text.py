"""Tokenizers and character clean-up for prose, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters of the two tokenizers.
ASCII_NON_WORD = r"[^A-Za-z0-9_]+"
UNICODE_NON_WORD = r"[^\p{L}\p{N}_]+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_tokens(text: str | Column, keep_empty: bool = False) -> Column:
    """Array of lower-cased tokens between runs of non-ASCII-word characters.

    The text is split first and lower-cased afterwards, so a non-ASCII letter
    always separates words (``"Üiix"`` gives ``"iix"``).  Empty tokens, which
    appear at the ends of a line, are dropped unless ``keep_empty``.
    """
    tokens = F.transform(F.split(_col(text), ASCII_NON_WORD), lambda t: F.lower(t))
    if keep_empty:
        return tokens
    return F.filter(tokens, lambda t: t != F.lit(""))


def unicode_tokens(text: str | Column) -> Column:
    """Array of non-empty tokens of the Unicode-lower-cased text.

    Words are runs of Unicode letters, Unicode digits and underscore.
    """
    tokens = F.split(F.lower(_col(text)), UNICODE_NON_WORD)
    return F.filter(tokens, lambda t: t != F.lit(""))


def strip_non_ascii(text: str | Column) -> Column:
    """The text with every character outside ASCII deleted."""
    return F.regexp_replace(_col(text), r"[^\x00-\x7F]", "")


def is_alpha(text: str | Column) -> Column:
    """True for one or more ASCII letters and nothing else."""
    return _col(text).rlike(r"^[A-Za-z]+$")


def non_space_tokens(text: str | Column) -> Column:
    """Array of the runs of non-white-space characters (empty for a blank line)."""
    return F.regexp_extract_all(_col(text), F.lit(r"(\S+)"), 1)
