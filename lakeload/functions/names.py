"""Quoting for SQL identifiers and literals. Source column names may contain spaces, dots and other special characters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def quote_name(name: str) -> str:
    """Quote ``name`` as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(name: str) -> str:
    """Quote ``table`` or ``database.table`` as a SQL identifier."""
    return ".".join(quote_name(part) for part in name.split("."))


def quote_text(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str) -> Column:
    """Return the top-level column with this exact name; dots are not treated as struct field access."""
    return F.col(quote_name(name))
