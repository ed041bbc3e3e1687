"""Approximate profile metrics from mergeable sketches, for tables that are too large to shuffle.

Each task emits only a few kilobytes per column, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.profiling.columns import (
    NUMERIC_KINDS,
    SCALAR_KINDS,
    VALUE_COLUMN,
    get_profiled_columns,
    finite_or_null,
    aggregate_columns,
)
from lakeload.profiling.quantiles import PERCENTILES

# HyperLogLog with 2 ** 14 registers has a standard error of 0.8 percent.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error within 0.3 percent at 99 percent confidence.
KLL_SKETCH_SIZE = 1000


def estimate_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each scalar column."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(VALUE_COLUMN, HLL_PRECISION))
    metrics = {
        "value_count": F.count(VALUE_COLUMN),
        "distinct_estimate": F.least(estimate, F.count(VALUE_COLUMN)),
    }
    return aggregate_columns(
        df, get_profiled_columns(df, SCALAR_KINDS), lambda col: col.hash_sql, metrics
    )


def estimate_quantiles(
    df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the exact count and approximate quantile of finite values for each numeric column and percentile."""
    metrics = {
        "value_count": F.count(finite_or_null(VALUE_COLUMN)),
        "sketch": F.kll_sketch_agg_double(
            finite_or_null(VALUE_COLUMN), KLL_SKETCH_SIZE
        ),
    }
    sketches_df = aggregate_columns(
        df, get_profiled_columns(df, NUMERIC_KINDS), lambda col: col.number_sql, metrics
    )

    def build_quantile_struct(percentile: int) -> Column:
        estimate = F.when(
            F.col("value_count") > 0,
            F.kll_sketch_get_quantile_double("sketch", F.lit(percentile / 100)),
        )
        return F.struct(
            F.lit(percentile).alias("percent_level"),
            "value_count",
            estimate.alias("quantile_estimate"),
        )

    return sketches_df.select(
        "column_name", F.inline(F.array(*map(build_quantile_struct, percentiles)))
    )


def find_heavy_hitters(
    df: DataFrame, column_names: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return the values (as strings) that occur in at least ``min_support`` of all rows, with counts, per given column.

    The first scan finds candidates with a fixed number of counters per column (Misra and Gries, 1982) and has no
    false negatives. The second computes exact counts for those candidates only.
    """
    strings_df = df.select(
        *(
            column(name).cast("string").alias(f"c{index}")
            for index, name in enumerate(column_names)
        )
    )
    candidates = strings_df.freqItems(strings_df.columns, min_support / 2).first()
    candidate_exprs = [
        F.when(F.col(name).isin(values), F.col(name))
        for name, values in zip(strings_df.columns, candidates)
    ]
    counts_df = strings_df.select(
        F.posexplode(F.array(*candidate_exprs)).alias("index", "value_text")
    )
    counts_df = counts_df.groupBy("index", "value_text").agg(
        F.count("*").alias("count_estimate")
    )
    # Non-candidate values were counted as null, so each column's counts sum to the table's row count.
    min_count = F.sum("count_estimate").over(Window.partitionBy("index")) * F.lit(
        Decimal(str(min_support))
    )
    return (
        counts_df.withColumn("enough", min_count)
        .where(
            F.col("value_text").isNotNull()
            & (F.col("count_estimate") >= F.col("enough"))
        )
        .select(
            F.get(F.lit(list(column_names)), "index").alias("column_name"),
            "value_text",
            "count_estimate",
        )
    )
