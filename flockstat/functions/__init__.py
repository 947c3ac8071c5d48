"""Column expressions used across the jobs; all are built-in Spark functions."""

from flockstat.functions.digest import salted_digest, verify_digest
from flockstat.functions.text import hashtags_of, tokens_of, utf16_length
from flockstat.functions.times import (
    display_time,
    format_created_at,
    parse_created_at,
    signup_date_text,
)

__all__ = [
    "display_time",
    "format_created_at",
    "hashtags_of",
    "parse_created_at",
    "salted_digest",
    "signup_date_text",
    "tokens_of",
    "utf16_length",
    "verify_digest",
]
