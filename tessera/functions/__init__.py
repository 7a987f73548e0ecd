"""Column expressions built from Spark's own functions (no Python per row)."""
from tessera.functions.strings import capture, host_domain, label, token_at, token_count, with_scheme
from tessera.functions.text import ascii_tokens, is_alpha, non_space_tokens, strip_non_ascii, unicode_tokens
from tessera.functions.time import (
    epoch_utc_date,
    epoch_utc_month,
    epoch_utc_year,
    hour_bucket,
    instant_utc_date,
    month_bucket,
    ntz_text,
    parse_clf_time,
    parse_dmy_time,
    reformat_time,
    truncate_instant,
)

__all__ = [
    "ascii_tokens",
    "capture",
    "epoch_utc_date",
    "epoch_utc_month",
    "epoch_utc_year",
    "host_domain",
    "hour_bucket",
    "instant_utc_date",
    "is_alpha",
    "label",
    "month_bucket",
    "non_space_tokens",
    "ntz_text",
    "parse_clf_time",
    "parse_dmy_time",
    "reformat_time",
    "strip_non_ascii",
    "token_at",
    "token_count",
    "truncate_instant",
    "unicode_tokens",
    "with_scheme",
]
