"""Parsing of the free-text flight date.

A date parses when, after removing surrounding spaces, it is ``yyyy``,
``yyyy-M`` or ``yyyy-M-d`` (four-digit year, one- or two-digit month and day)
naming a real calendar day, optionally followed by a space or ``T`` and
anything else (a time of day). A missing month or day means 1. Everything
else, the empty string and NULL give no date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date part of an accepted text: yyyy, yyyy-M or yyyy-M-d, then a space, 'T' or the end.
DATE_PREFIX_PATTERN = r"^([0-9]{4}(?:-[0-9]{1,2}){0,2})(?=[ T]|\z)"


def _is_digit(ch: Column) -> Column:
    return (ch >= "0") & (ch <= "9")


def _is_control(ch: Column) -> Column:
    # At or below U+0020, or in U+007F..U+009F (binary order of one-character strings).
    return (ch <= " ") | ((ch >= "\x7f") & (ch <= "\x9f"))


def _parse_by_parts(text: Column) -> Column:
    """Exact rule: isolate the date part with one regular expression, then build the day."""
    head = F.regexp_extract(text, DATE_PREFIX_PATTERN, 1)
    parts = F.split(head, "-", -1)
    year = F.element_at(parts, 1).try_cast("int")
    month = F.coalesce(F.try_element_at(parts, F.lit(2)).try_cast("int"), F.lit(1))
    day = F.coalesce(F.try_element_at(parts, F.lit(3)).try_cast("int"), F.lit(1))
    stamp = F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))
    return F.when(head != "", stamp.cast("date"))


def flight_date(date_text: Column | str) -> Column:
    """DateType value of a date text, NULL when it does not parse.

    Spark's own string-to-date cast reads the same forms (year, month and
    day segments, then a space or 'T' and anything) without regular
    expressions; it also accepts a sign, years of five to seven digits and
    surrounding control characters, and it rejects a year or year-month
    followed by a time. Rows that start with a digit and have a four-digit
    year take the cast; the rare ones the cast cannot settle (ending in a
    control character, or failing with a time part) take the exact, slower
    rule; everything else has no date.
    """
    raw = F.col(date_text) if isinstance(date_text, str) else date_text
    text = F.trim(raw)
    first = F.substring(text, 1, 1)
    fifth = F.substring(text, 5, 1)
    last = F.substring(text, -1, 1)
    candidate = _is_digit(first) & ~_is_digit(fifth)
    # The cast does not read a year or year-month followed by a time; those go the exact way.
    timed = text.contains(" ") | text.contains("T")
    fast = F.coalesce(text.try_cast("date"), F.when(timed, _parse_by_parts(text)))
    return (
        F.when(candidate & ~_is_control(last), fast)
        .when(candidate, _parse_by_parts(text))
    )


def flight_month(date_text: Column | str) -> Column:
    """Month of year (1-12) of a date text, NULL when it does not parse."""
    return F.month(flight_date(date_text))


def flight_year(date_text: Column | str) -> Column:
    """Calendar year of a date text, NULL when it does not parse."""
    return F.year(flight_date(date_text))


# DuckDB form of the same rule, used by the reference SQL of the queries.
DUCKDB_FLIGHT_DATE = r"""
CASE WHEN regexp_matches(trim("date", ' '), '^(\d{4})(-(\d{1,2})(-(\d{1,2}))?)?([ T].*)?$', 's')
THEN try_cast(
    regexp_extract(trim("date", ' '), '^(\d{4})(-(\d{1,2})(-(\d{1,2}))?)?', 1) || '-' ||
    lpad(coalesce(nullif(regexp_extract(trim("date", ' '), '^(\d{4})(-(\d{1,2})(-(\d{1,2}))?)?', 3), ''), '1'), 2, '0') || '-' ||
    lpad(coalesce(nullif(regexp_extract(trim("date", ' '), '^(\d{4})(-(\d{1,2})(-(\d{1,2}))?)?', 5), ''), '1'), 2, '0')
    AS DATE)
END
"""
