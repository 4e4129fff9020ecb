"""Strict parsers for raw strings. Leading and trailing spaces are ignored, and malformed input returns null.

Spark's casts alone are too permissive: they accept ``1e3`` and ``NaN`` as numbers and ``2026`` as a date.
Each parser therefore validates the format first. None depends on ANSI mode or the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex ``pattern``."""
    return text.rlike(rf"\A{pattern}\z")


def is_blank(text: Column) -> Column:
    """Check whether the string is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal string as a double. Adding zero normalizes ``-0.0`` to ``0.0``."""
    return F.when(
        is_full_match(text, f" *{DECIMAL_PATTERN} *"), text.cast("double") + 0.0
    )


def parse_whole_number(text: Column, kind: str = "int") -> Column:
    """Parse a plain decimal string as the integer type ``kind``, truncating any fraction. Overflow returns null."""
    return F.when(
        is_full_match(text, f" *{DECIMAL_PATTERN} *"),
        F.substring_index(text, ".", 1).try_cast(kind),
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, ignoring any suffix that starts with a space or ``T``."""
    return F.when(text.rlike(rf"\A *{DATE_PATTERN}(?:[ T]|\z)"), text.try_cast("date"))


def parse_utc_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC timestamp. ``T`` is also accepted as the separator."""
    utc_text = F.concat(F.trim(text), F.lit("Z"))
    return F.when(
        is_full_match(text, f" *{DATE_PATTERN}[ T]{_TIME_PATTERN} *"),
        utc_text.try_cast("timestamp"),
    )
