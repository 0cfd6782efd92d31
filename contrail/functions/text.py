"""Text predicates on raw column values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020; a value without one is blank.
VISIBLE_CHAR = r"[^\x00-\x20]"


def has_visible_char(value: Column) -> Column:
    """True when the value holds at least one character above U+0020."""
    return value.rlike(VISIBLE_CHAR)


def is_blank(value: Column) -> Column:
    """True for a non-NULL value made only of characters at or below U+0020."""
    return value.isNotNull() & ~value.rlike(VISIBLE_CHAR)


def is_padded(value: Column) -> Column:
    """True for a non-blank value that starts or ends with a character at or below U+0020."""
    return has_visible_char(value) & value.rlike(r"(?s)^[\x00-\x20]|[\x00-\x20]\z")


def strip_control(value: Column) -> Column:
    """Remove surrounding characters at or below U+0020 (Java's String.trim)."""
    return F.regexp_replace(value, r"(?s)^[\x00-\x20]+|[\x00-\x20]+\z", "")


def java_regex_quote(literal: str) -> str:
    """Quote a literal for use as a Java regular expression (Pattern.quote)."""
    return "\\Q" + literal.replace("\\E", "\\E\\\\E\\Q") + "\\E"
