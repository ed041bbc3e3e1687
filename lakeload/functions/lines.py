"""Classify text lines as record, malformed or blank, regardless of the record format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD = "record"
MALFORMED = "malformed"
BLANK = "blank"


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.ltrim(line) == ""


def has_line_break(line: Column) -> Column:
    """Check for a line feed or carriage return, neither of which is allowed in a record."""
    return line.contains("\n") | line.contains("\r")


def classify_line(line: Column, is_valid: Column) -> Column:
    """Return ``BLANK`` for a blank line, otherwise ``RECORD`` if ``is_valid`` is true, otherwise ``MALFORMED``."""
    return F.when(is_blank(line), BLANK).when(is_valid, RECORD).otherwise(MALFORMED)
