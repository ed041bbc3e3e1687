"""Exact column statistics that scan the data without shuffling its values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.functions.times import month_start
from lakeload.profiling.columns import (
    NUMERIC_KINDS,
    ROW_COLUMN,
    VALUE_COLUMN,
    unpivot_columns,
    get_profiled_columns,
    finite_or_null,
    aggregate_columns,
)
from lakeload.session import create_small_df

# Space, tab, line feed, vertical tab, form feed and carriage return.
_WHITESPACE_CHARS = " \t\n\v\f\r"


def null_stats(df: DataFrame) -> DataFrame:
    """Return the row count, null count and null fraction of each column, regardless of type."""
    row_count = F.count(ROW_COLUMN)
    null_count = row_count - F.count(VALUE_COLUMN)
    metrics = {
        "row_count": row_count,
        "null_count": null_count,
        "null_fraction": F.try_divide(null_count, row_count),
    }
    return aggregate_columns(
        df, get_profiled_columns(df), lambda col: col.presence_sql, metrics
    )


def numeric_stats(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return null, non-finite and finite counts per ``by`` group and numeric column, with the range, mean and sample
    standard deviation of the finite values. If ``by`` is given, ``df`` may be a streaming DataFrame.
    """
    finite_value = finite_or_null(VALUE_COLUMN)
    metrics = {
        "null_count": F.count(ROW_COLUMN) - F.count(VALUE_COLUMN),
        "non_finite_count": F.count(VALUE_COLUMN) - F.count(finite_value),
        "value_count": F.count(finite_value),
        "min_value": F.min(finite_value),
        "max_value": F.max(finite_value),
        "mean_value": F.avg(finite_value),
        # Force zero for constant values, where merging partial aggregates can leave a small floating-point error.
        "stddev_value": F.stddev_samp(finite_value)
        * (F.min(finite_value) < F.max(finite_value)).cast("int"),
    }
    return aggregate_columns(
        df,
        get_profiled_columns(df, NUMERIC_KINDS, without=by),
        lambda col: col.number_sql,
        metrics,
        by,
    )


def compute_monthly_stats(
    df: DataFrame, date_column: str, month_column: str
) -> DataFrame:
    """Return ``numeric_stats`` and the row count for each month of ``date_column``. Null dates form one group."""
    with_month_df = df.withColumn(month_column, month_start(column(date_column)))
    row_count = (
        F.col("null_count") + F.col("non_finite_count") + F.col("value_count")
    ).alias("row_count")
    return numeric_stats(with_month_df, by=[month_column]).select(
        month_column,
        "column_name",
        row_count,
        "null_count",
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
    )


def string_stats(df: DataFrame) -> DataFrame:
    """Return each string column's min and max length and its counts of non-null, empty and whitespace-padded values."""
    value = F.col(VALUE_COLUMN)
    metrics = {
        "value_count": F.count(value),
        "min_length": F.min(F.length(value)),
        "max_length": F.max(F.length(value)),
        "empty_count": F.count_if(value == ""),
        "padded_count": F.count_if(F.btrim(value, F.lit(_WHITESPACE_CHARS)) != value),
    }
    return aggregate_columns(
        df, get_profiled_columns(df, ["string"]), lambda col: col.text_sql, metrics
    )


def time_range(df: DataFrame) -> DataFrame:
    """Return the non-null count and the earliest and latest value of each date or timestamp column."""
    metrics = {
        "value_count": F.count(VALUE_COLUMN),
        "earliest": F.min(VALUE_COLUMN),
        "latest": F.max(VALUE_COLUMN),
    }
    return aggregate_columns(
        df, get_profiled_columns(df, ["datetime"]), lambda col: col.moment_sql, metrics
    )


def _compute_numeric_bounds(df: DataFrame) -> DataFrame:
    """Eagerly compute the ``low`` and ``high`` bounds of each numeric column that has finite values."""
    columns_by_name = {col.name: col for col in get_profiled_columns(df, NUMERIC_KINDS)}
    metrics = {
        "low": F.min(finite_or_null(VALUE_COLUMN)),
        "high": F.max(finite_or_null(VALUE_COLUMN)),
    }
    bounds = aggregate_columns(
        df, list(columns_by_name.values()), lambda col: col.number_sql, metrics
    ).collect()
    rows = [
        (columns_by_name[name].position, name, low, high)
        for name, low, high in bounds
        if low is not None
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        "column_position int, column_name string, low double, high double",
    )


def histogram(df: DataFrame, bins: int = 10) -> DataFrame:
    """Count each numeric column's finite values in ``bins`` equal-width bins, including empty bins.

    The maximum falls in the last bin. A constant column has a single bin, and one without finite values has none.
    An eager first scan computes each column's bounds, which the returned DataFrame uses to bin the values.
    """
    bounds_df = _compute_numeric_bounds(df)
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin_number")
    bin_index = F.zeroifnull(
        F.floor(F.try_divide(bins * (F.col("number") - low), high - low))
    )
    counts_df = (
        unpivot_columns(df, get_profiled_columns(df, NUMERIC_KINDS))
        .where(finite_or_null("number").isNotNull())
        # The bounds are small enough to broadcast: one row per column.
        .join(F.broadcast(bounds_df), "column_position")
        .groupBy(
            "column_position",
            (F.least(bin_index, F.lit(bins - 1)) + 1).cast("int").alias("bin_number"),
        )
        .count()
    )

    def get_bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    all_bins_df = bounds_df.withColumn(
        "bin_number",
        F.explode(F.sequence(F.lit(1), F.when(low == high, 1).otherwise(bins))),
    )
    return all_bins_df.join(
        counts_df, ["column_position", "bin_number"], "left"
    ).select(
        "column_name",
        "bin_number",
        get_bin_edge(bin_number - 1).alias("lower_bound"),
        F.when(bin_number == bins, high)
        .otherwise(get_bin_edge(bin_number))
        .alias("upper_bound"),
        F.zeroifnull("count").alias("value_count"),
    )
