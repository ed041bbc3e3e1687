"""Strict CSV parsing of whole lines.

A field either contains no quote or comma, or is fully enclosed in double quotes with inner quotes doubled. Nothing is
trimmed, and an empty field is null whether quoted or not. Spark's CSV parser tolerates malformed quoting and needs one
schema per scan. These expressions reject malformed lines and take field counts and positions as columns, so one scan
can handle files with different headers and only the requested fields are extracted.

A *raw* field still has its quotes. Everything except ``is_record`` expects a line that passed ``is_record``.
"""

from __future__ import annotations

from collections.abc import Collection
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeload.functions.lines import has_line_break

# All quantifiers are possessive, so matching takes linear time and cannot overflow the stack on long lines.
_QUOTED_BODY = r'(?:[^"]++|"")*+"'
_RAW_FIELD = rf'(?>"{_QUOTED_BODY}|[^,]*+)'
_QUOTED_FIELD_OR_REST = rf'"(?:(?<![^,]"){_QUOTED_BODY}(?=,)|(?s:.*+))'

# Contains a line break, so it cannot collide with any field of a valid record.
_END_SENTINEL = "\nend of line"

# Spark SQL type of a ``FieldRemoval`` column.
FIELD_REMOVAL_TYPE = "struct<pattern: string, replacement: string>"


def is_record(line: Column, field_count: Column) -> Column:
    """Check whether ``line`` is a correctly quoted record with exactly ``field_count`` fields.

    A sentinel is appended and quoted fields are emptied, while an invalid quote removes everything after it. The
    line is valid if the sentinel ends up at position ``field_count + 1``.
    """
    with_sentinel = F.concat(line, F.lit(f",{_END_SENTINEL}"))
    stripped = F.when(
        line.contains('"'), F.regexp_replace(with_sentinel, _QUOTED_FIELD_OR_REST, "")
    ).otherwise(with_sentinel)
    return ~has_line_break(line) & (
        F.find_in_set(F.lit(_END_SENTINEL), stripped) == field_count + 1
    )


def unquote_field(raw: Column) -> Column:
    """Unquote and unescape a raw field, returning null if it is empty."""
    return F.nullif(F.regexp_replace(raw, r'\A"|"\z|"(")', "$1"), F.lit(""))


def field_at(line: Column, position: Column) -> Column:
    """Return the value at the 1-based ``position``, or null if ``position`` is null.

    If no quote occurs before the end of the field, it is located by counting commas and the regex is skipped.
    """
    prefix = F.call_function(
        "substring_index", F.concat(line, F.lit(",")), F.lit(","), position
    )
    split_value = F.nullif(F.substring_index(prefix, ",", -1), F.lit(""))
    pattern = F.concat(
        F.lit(rf"\A(?:{_RAW_FIELD},){{"),
        (position - 1).cast("string"),
        F.lit(f"}}+({_RAW_FIELD})"),
    )
    regex_value = unquote_field(
        F.call_function("regexp_extract", line, pattern, F.lit(1))
    )
    return F.when(prefix.contains('"'), regex_value).otherwise(split_value)


def raw_fields(line: Column) -> Column:
    """Split a line into its raw fields, in order."""
    # Splitting on quotes yields segments that alternate between unquoted and quoted text.
    segments = F.transform(
        F.split(line, '"'),
        lambda segment, index: F.when(
            index % 2 == 0, F.replace(segment, F.lit(","), F.lit("\n"))
        ).otherwise(segment),
    )
    return F.when(
        line.contains('"'), F.split(F.array_join(segments, '"'), "\n")
    ).otherwise(F.split(line, ","))


def number_fields(line: Column) -> Column:
    """Split a line into fields for numeric parsing. Lossy, but cheaper than ``raw_fields``.

    Enclosing quotes are removed, and a field containing a comma or a quote is replaced with one ``"`` character.
    """
    simplified = F.regexp_replace(
        line, r'"(?:([^",]*+)"(?!")|(?:[^"]++|"")*+("))', "$1$2"
    )
    return F.split(F.when(line.contains('"'), simplified).otherwise(line), ",")


def join_field_values(line: Column, separator: str) -> Column:
    """Concatenate the unquoted values in order with a single-character ``separator``. Nulls become empty strings."""

    def unquote_segment(segment: Column, index: Column) -> Column:
        # An empty segment between two quoted segments is an escaped (doubled) quote.
        return (
            F.when(index % 2 == 1, segment)
            .when(segment == "", '"')
            .otherwise(F.replace(segment, comma, F.lit(separator)))
        )

    comma = F.lit(",")
    joined = F.array_join(
        F.transform(F.split(F.concat(comma, line, comma), '"'), unquote_segment), ""
    )
    return F.substr(joined, F.lit(2), F.length(joined) - 2)


class FieldRemoval(NamedTuple):
    """Regex pattern and replacement that ``drop_fields`` uses to remove a fixed set of field positions."""

    pattern: str
    replacement: str

    @classmethod
    def of(cls, positions: Collection[int]) -> FieldRemoval:
        """Build the pattern and replacement that remove the fields at the 1-based ``positions``."""
        pattern, group_count = r"\A", 0
        for is_dropped, run in groupby(
            range(1, max(positions, default=0) + 1),
            key=lambda position: position in positions,
        ):
            run_pattern = f"(?:,{_RAW_FIELD}){{{len(list(run))}}}+"
            pattern += run_pattern if is_dropped else f"({run_pattern})"
            group_count += not is_dropped
        return cls(pattern, "".join(f"${group}" for group in range(1, group_count + 1)))


def drop_fields(line: Column, pattern: Column, replacement: Column) -> Column:
    """Apply a ``FieldRemoval`` to a record. The remaining fields keep their exact text, including quotes.

    The one exception is a single remaining empty or whitespace-only field, which is quoted so it is not read as a blank line.
    """
    remaining = F.substr(
        F.regexp_replace(F.concat(F.lit(","), line), pattern, replacement), F.lit(2)
    )
    return F.regexp_replace(remaining, r"\A([\x00-\x20]*+)\z", '"$1"')
