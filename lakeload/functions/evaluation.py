"""Helpers for controlling where the optimizer evaluates an expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project the named ``columns`` so that each is evaluated once per row: ``df.select("id", evaluate_once(x=...))``.

    Predicate pushdown through a plain projection inlines the projected expressions into the filter, which would
    re-parse a line for every condition on its fields. Spark never pushes a filter below the generator that emits its input.
    """
    return F.inline(
        F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
    )
