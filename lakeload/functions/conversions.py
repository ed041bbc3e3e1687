"""Strict type conversions for raw text. Invalid values become null, with or without ANSI mode."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ordered from narrowest to widest; a column is inferred as the widest type that any of its values needs.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Matches a raw CSV field with an optional minus sign, digits, and an optional fractional part.
PLAIN_NUMBER = r'\A"?-?[0-9]+(?:\.[0-9]+)?"?\z'

# 90% of bureau attribute values are empty or one of these literals. Equality checks are far cheaper than a regex.
_COMMON_LITERALS = ("0", "-1", "0.00")


def whole_number(text: Column) -> Column:
    """Parse an optionally signed 32-bit integer, ignoring surrounding spaces."""
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("int"))


def compact_date(value: Column) -> Column:
    """Parse a valid ``yyyyMMdd`` date from a string or integer of exactly eight digits."""
    text = value.cast("string")
    iso_date = F.regexp_replace(text, r"\A(....)(..)", "$1-$2-")
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def _match_common_literals(raw: Column, convert: Callable[[str], float]) -> Column:
    """Build a conversion's fast-path branches: null for an empty field, ``convert(literal)`` for each common literal."""
    branches = F.when(raw == "", None)
    for literal in _COMMON_LITERALS:
        branches = branches.when(raw == literal, convert(literal))
    return branches


def plain_number(raw: Column) -> Column:
    """Parse a raw CSV field matching ``PLAIN_NUMBER`` as a double, normalizing -0 to 0."""
    return _match_common_literals(raw, float).when(
        raw.rlike(PLAIN_NUMBER), F.replace(raw, F.lit('"')).cast("double") + 0.0
    )


def is_empty_field(raw: Column) -> Column:
    """Check whether a raw CSV field is empty and therefore represents null."""
    return raw.isin("", '""')


def type_rank(raw: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits a raw CSV field, or null if it is empty."""
    unquoted = F.replace(raw, F.lit('"'))
    integer_rank = (
        F.when(unquoted.try_cast("int").isNotNull(), 0)
        .when(unquoted.try_cast("bigint").isNotNull(), 1)
        .otherwise(2)
    )
    return (
        _match_common_literals(raw, lambda literal: 2 if "." in literal else 0)
        .when(is_empty_field(raw), None)
        .when(raw.rlike(r'\A"?[+-]?[0-9]++"?\z'), integer_rank)
        .when(
            raw.rlike(
                r'\A"?[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"?\z'
            ),
            2,
        )
        .otherwise(3)
    )


def join_codes(codes: Column, separator: str = ",") -> Column:
    """Concatenate an array of codes in order, skipping nulls. A null or empty array yields an empty string."""
    return F.concat_ws(separator, codes)
