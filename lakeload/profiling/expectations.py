"""Infer data quality expectations from a known-good baseline and validate other data against them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import quote_name
from lakeload.profiling.columns import (
    NUMERIC_KINDS,
    unpivot_columns,
    build_column_metadata,
    get_profiled_columns,
)
from lakeload.profiling.frequencies import LOW_CARDINALITY_THRESHOLD, ValueFrequencies
from lakeload.profiling.statistics import numeric_stats

_CHECKED_KINDS = (*NUMERIC_KINDS, "string")


def infer_expectations(baseline_df: DataFrame) -> DataFrame:
    """Return one row per numeric or string column with ``allows_null``, the range of finite numeric values, and the
    allowed ``categories`` for low-cardinality strings (null if any string is allowed).
    """
    allows_null = (F.col("null_count") > 0).alias("allows_null")
    numeric_rules_df = numeric_stats(baseline_df).select(
        "column_name", allows_null, "min_value", "max_value"
    )

    frequencies = ValueFrequencies.of(baseline_df, ["string"])
    top_values_df = frequencies.most_frequent(LOW_CARDINALITY_THRESHOLD)
    observed_df = top_values_df.groupBy("column_name").agg(
        F.sort_array(F.collect_list("value_text")).alias("seen")
    )
    categories = F.when(
        F.col("distinct_count") <= LOW_CARDINALITY_THRESHOLD,
        F.coalesce("seen", F.array()),
    ).alias("categories")
    string_rules_df = (
        frequencies.overview()
        .join(observed_df, "column_name", "left")
        .select("column_name", allows_null, categories)
    )
    return numeric_rules_df.unionByName(string_rules_df, allowMissingColumns=True)


def validate(
    df: DataFrame, expectations_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return row, null and unexpected counts and a ``passed`` flag per ``by`` group and column with an expectation."""
    columns = get_profiled_columns(df, _CHECKED_KINDS, without=by)
    # Small enough to broadcast: one row per column, with at most LOW_CARDINALITY_THRESHOLD categories.
    rules_df = F.broadcast(
        build_column_metadata(df.sparkSession, columns).join(
            expectations_df, "column_name"
        )
    )
    in_range = (
        F.col("number").between(F.col("min_value"), F.col("max_value")).eqNullSafe(True)
    )
    in_categories = F.array_contains("categories", F.col("text"))
    is_unexpected = F.when(F.col("number").isNotNull(), ~in_range).otherwise(
        ~in_categories
    )
    group_keys = list(map(quote_name, by))
    counts_df = (
        unpivot_columns(df, columns, keep=by)
        .join(rules_df, "column_position")
        .groupBy(*group_keys, "column_name", "allows_null")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("number").isNull() & F.col("text").isNull()).alias(
                "null_count"
            ),
            F.count_if(is_unexpected).alias("unexpected_count"),
        )
    )
    passed = (F.col("unexpected_count") == 0) & (
        (F.col("null_count") == 0) | F.col("allows_null")
    )
    return counts_df.withColumn("passed", passed).drop("allows_null")
