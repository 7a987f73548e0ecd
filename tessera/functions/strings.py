"""String column functions: positional tokens, regex captures, URL parts, labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_at(text: str | Column, pattern: str, index: int) -> Column:
    """The 0-based ``index``-th piece of ``text`` split at ``pattern``; NULL when absent.

    Empty pieces count, so ``"a//b"`` split at ``"/"`` has ``""`` at index 1.
    """
    return F.get(F.split(_col(text), pattern), index)


def token_count(text: str | Column, pattern: str) -> Column:
    """Number of pieces of ``text`` split at ``pattern`` (empty pieces included), as BIGINT."""
    return F.size(F.split(_col(text), pattern)).cast("bigint")


def capture(text: str | Column, pattern: str, group: int = 1, dtype: str | None = None) -> Column:
    """Group ``group`` of the first match of ``pattern``; ``""`` when nothing matches.

    With ``dtype`` the capture is cast and an empty or unreadable capture
    gives NULL instead of failing.
    """
    found = F.regexp_extract(_col(text), pattern, group)
    if dtype is None:
        return found
    return F.nullif(found, F.lit("")).try_cast(dtype)


def with_scheme(url: str | Column, scheme: str = "https://") -> Column:
    """``url`` unchanged when it contains ``://`` anywhere, else prefixed by ``scheme``.

    NULL stays NULL.
    """
    u = _col(url)
    return F.when(u.contains("://"), u).otherwise(F.concat(F.lit(scheme), u))


def host_domain(host: str | Column) -> Column:
    """Second and third dot-separated labels of a host joined by ``"."``.

    ``www.example.com`` gives ``example.com`` and ``m.shop.example.org`` gives
    ``shop.example``; a host with fewer than three labels, or NULL, gives NULL.
    """
    labels = F.split(_col(host), r"\.")
    return F.when(F.size(labels) >= 3, F.concat(F.get(labels, 1), F.lit("."), F.get(labels, 2)))


def label(template: str, *cols: str | Column) -> Column:
    """printf-style text for display, e.g. ``label("%-30s %6.2f", "name", "score")``."""
    return F.format_string(template, *[_col(c) for c in cols])
