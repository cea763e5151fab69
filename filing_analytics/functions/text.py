"""String column expressions shared by the table, index and text jobs.

All are built-in Spark expressions (regular expressions and higher-order
array functions), so they run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression for the white space tokens are split on.
WHITESPACE = r"\s+"

# Characters removed from index fields: C0 controls except tab, line feed and
# carriage return; the non-characters U+FDD1..U+FDEE, U+FFFE and U+FFFF; and
# the ASCII space.
INDEX_REJECTED = r"[\x{0}-\x{8}\x{B}\x{C}\x{E}-\x{1F}\x{FDD1}-\x{FDEE}\x{FFFE}\x{FFFF} ]"

_CLASS_SPECIAL = set("\\^-[]&")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def char_class(chars: Iterable[str]) -> str:
    """A Java regex character class matching any of ``chars`` literally."""
    body = "".join("\\" + ch if ch in _CLASS_SPECIAL else ch for ch in chars)
    return f"[{body}]"


def delete_chars(col: Column | str, chars: Iterable[str]) -> Column:
    """Remove every occurrence of the given characters."""
    return F.regexp_replace(_col(col), char_class(chars), "")


def split_nonempty(col: Column | str, pattern: str) -> Column:
    """Split on a Java regex and drop empty pieces; order and repeats kept."""
    return F.filter(F.split(_col(col), pattern, -1), lambda t: t != F.lit(""))


def lower_tokens(col: Column | str) -> Column:
    """Lower-case (Unicode) and split on white space, dropping empty tokens."""
    return split_nonempty(F.lower(_col(col)), WHITESPACE)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space (not only ASCII spaces)."""
    return F.regexp_replace(_col(col), r"^\s+|\s+$", "")


def remove_index_rejected(col: Column | str) -> Column:
    """Delete the characters a search index rejects, and every ASCII space."""
    return F.regexp_replace(_col(col), INDEX_REJECTED, "")


def is_decimal_text(col: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``-12.50``."""
    return F.coalesce(_col(col).rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), F.lit(False))
