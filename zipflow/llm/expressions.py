"""Column expressions shared by the text operators: everything runs inside the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = "\\x20\\x09-\\x0D"
SPANS = "array<struct<start:int,end:int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def whole_text(text: Column) -> Column:
    """The text, null read as empty."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, f"[{SPACE}]+", -1), lambda w: w != "")


def match_spans(text: Column, pattern: str, value_group: int = 0, min_value: int = 1) -> Column:
    """Spans (code points, end exclusive) of the leftmost non-overlapping matches of a pattern.

    A match whose group ``value_group`` has fewer than ``min_value`` characters is
    dropped after matching, so the text it covers stays used up.
    """
    pieces = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))

    def step(acc: Column, piece: Column) -> Column:
        start = acc["at"] + F.char_length(piece["gap"])
        end = start + F.coalesce(F.char_length(piece["hit"]), F.lit(0))
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        long_enough = F.coalesce(F.char_length(piece["value"]) >= min_value, F.lit(False))
        return F.struct(end.alias("at"),
                        F.when(long_enough, F.concat(acc["spans"], found)).otherwise(acc["spans"]).alias("spans"))

    none = F.array().cast(SPANS)
    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)
