"""Column expressions over texts, their words and spans of them."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Two kinds of word: runs between ASCII white space, and runs of lower-case letters, digits and non-ASCII characters.
NON_WHITESPACE_PATTERN = r"\S+"
# The separators are listed one by one, since Java tests such a list far faster than a union of ranges.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not re.match("[0-9a-z]", chr(code))
)
ALPHANUMERIC_PATTERN = f"[^{_SEPARATORS}]+"

# Ranges of bytes or words, counted from 0. ``end`` is the first one that is outside.
SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once. A loop that merely mentions it would repeat it for each element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """The text, with null taken as empty."""
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column | str, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """All matches of ``pattern``; null has none."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), 0)


def windows_of(words: Column, width: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every ``width`` consecutive words. ``words`` must be a stored column or bound by ``let``."""
    firsts = F.slice(words, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))
    return F.transform(
        firsts,
        lambda word, place: combine(
            word, *(words[place + step] for step in range(1, width))
        ),
    )


def total(numbers: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(
        numbers, F.lit(0).cast("bigint"), lambda so_far, number: so_far + number
    )


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Whole-number division, exact beyond the range of doubles."""
    return F.call_function("div", dividend, F.lit(divisor))


def digest(text: Column | str) -> Column:
    """128 bits of the text's SHA-256, which stand in for the text in shuffles. Null is taken as empty."""
    # A key that cannot be null spares joins the filter for nulls, which would compute it a second time.
    return F.coalesce(
        F.unhex(F.substring(F.sha2(null_to_empty(text), 256), 1, 32)), F.lit(b"")
    )


def span(start: Column, end: Column) -> Column:
    """One element of ``SPANS``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """An empty list of spans."""
    return F.array().cast(SPANS_SCHEMA)


def merge_spans(spans: Column) -> Column:
    """The maximal runs that the spans cover, in order; spans that touch are one run. Null has none."""

    def runs(starts: Column, ends: Column) -> Column:
        opening = F.filter(
            starts, lambda start, place: (place == 0) | (start > F.get(ends, place - 1))
        )
        closing = F.filter(
            ends,
            lambda end, place: F.coalesce(F.get(starts, place + 1) > end, F.lit(True)),
        )
        return F.zip_with(opening, closing, span)

    def sorted_apart(own: Column) -> Column:
        starts = F.sort_array(own["start"])
        ends = F.sort_array(own["end"])
        return let(starts, lambda starts: let(ends, lambda ends: runs(starts, ends)))

    return F.coalesce(let(spans, sorted_apart), empty_spans())


def total_span_length(runs: Column) -> Column:
    """The total length of spans that do not overlap."""
    return total(F.transform(runs, lambda run: run["end"] - run["start"]))


def slice_bytes(data: Column, start: Column, end: Column) -> Column:
    """The bytes of a span."""
    return F.substr(data, start + 1, end - start)


def remove_spans(text: Column, runs: Column) -> Column:
    """The UTF-8 bytes of the text outside some runs, which are in order and do not overlap. Null is taken as empty."""

    def gaps(data: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), runs["end"])
        ends = F.concat(runs["start"], F.array(F.length(data)))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: slice_bytes(data, start, end).cast("string"),
        )

    return F.array_join(let(null_to_empty(text).cast("binary"), gaps), "").cast(
        "binary"
    )
