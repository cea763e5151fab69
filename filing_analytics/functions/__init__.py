"""Reusable column expressions."""

from filing_analytics.functions.hashing import java_hash, java_hash_bucket
from filing_analytics.functions.text import (
    char_class,
    delete_chars,
    is_decimal_text,
    lower_tokens,
    remove_index_rejected,
    split_nonempty,
    strip_whitespace,
)

__all__ = [
    "char_class",
    "delete_chars",
    "is_decimal_text",
    "java_hash",
    "java_hash_bucket",
    "lower_tokens",
    "remove_index_rejected",
    "split_nonempty",
    "strip_whitespace",
]
