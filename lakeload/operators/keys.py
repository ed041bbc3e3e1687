"""Key utilities: null checks, deduplication and skew-tolerant lookup joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.names import column, quote_name


def has_complete_key(keys: Sequence[str]) -> Column:
    """Return true where all key columns are non-null. As in SQL, a key containing a null never matches."""
    return reduce(and_, (column(key).isNotNull() for key in keys))


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """One whole row per key: the greatest by ``order_by``, then by the other columns. Nulls rank lowest.

    This is an aggregate and not a window, so a hot key shrinks to one row per task before it is shuffled.
    """
    sort_cols_sql = ", ".join(
        quote_name(name)
        for name in dict.fromkeys((*order_by, *df.columns))
        if name not in keys
    )
    if not sort_cols_sql:
        return df.distinct()
    deduplicated_df = df.groupBy(*map(column, keys)).agg(
        F.expr(f"max(struct({sort_cols_sql}))").alias("_winner")
    )
    return deduplicated_df.selectExpr(
        *(
            ("" if name in keys else "_winner.") + quote_name(name)
            for name in df.columns
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once in ``df``, with their ``row_count``."""
    counts_df = (
        df.where(has_complete_key(keys))
        .groupBy(*map(column, keys))
        .agg(F.count("*").alias("row_count"))
    )
    return counts_df.where(F.col("row_count") > 1)


def look_up(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which must have at most one row per key.

    AQE splits a skewed partition only if both sides were shuffled for the join itself. ``lookup_df`` is usually an
    aggregate whose shuffle would be reused, so its join keys are regenerated to force a new shuffle.
    """
    value_cols = [quote_name(name) for name in lookup_df.columns if name not in keys]
    return df.join(
        lookup_df.select(
            evaluate_once(**{key: column(key) for key in keys}), *value_cols
        ),
        list(keys),
        how,
    )
