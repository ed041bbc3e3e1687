"""Distributed exact quantiles that, unlike Spark's ``percentile``, avoid collecting a column in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.session import checkpoint

PERCENTILES = (5, 25, 50, 75, 95)


def _scaled_quantile_rank(percentile: Column) -> Column:
    """Return the quantile's 0-based rank times 100, as an integer so that it stays exact for any row count."""
    return (F.col("total") - 1) * percentile


def _contains_quantile_neighbour(
    percentile: Column, start: Column, end: Column
) -> Column:
    """Check whether the rank range ``[start, end)`` contains either of the quantile's two neighbouring values."""
    return (_scaled_quantile_rank(percentile) > (start - 1) * 100) & (
        _scaled_quantile_rank(percentile) < end * 100
    )


def find_quantile_neighbours(
    counts_df: DataFrame, group_key: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the values ``below`` and ``above`` the quantile, and the interpolation ``fraction`` between them, for
    each ``group_key`` and ``percent_level``.

    ``counts_df`` holds each group's ``number`` values with their ``value_count``. It is range-partitioned, the
    partition sizes determine which ranges contain a quantile, and only those ranges are sorted.
    """
    partitioned_df = counts_df.repartitionByRange(group_key, "number")
    partitioned_df = checkpoint(
        partitioned_df.select(
            F.struct(group_key, F.spark_partition_id()).alias("range"),
            "number",
            "value_count",
        )
    )

    group_window = Window.partitionBy(F.col("range")[group_key])
    ranges_df = partitioned_df.groupBy("range").agg(F.sum("value_count").alias("size"))
    ranges_df = ranges_df.withColumns(
        {
            "total": F.sum("size").over(group_window),
            "start": F.sum("size").over(group_window.orderBy("range")) - F.col("size"),
        }
    )
    start = F.col("start")
    percentile_array = F.lit(list(percentiles))
    target_ranges_df = ranges_df.where(
        F.exists(
            percentile_array,
            lambda p: _contains_quantile_neighbour(p, start, start + F.col("size")),
        )
    )

    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    percentile = F.col("percent_level")
    end = F.col("end")
    neighbours_df = (
        partitioned_df.join(target_ranges_df, "range")
        .withColumn("end", start + F.sum("value_count").over(cumulative_window))
        .withColumn("percent_level", F.explode(percentile_array))
        .where(
            _contains_quantile_neighbour(percentile, end - F.col("value_count"), end)
        )
    )
    return neighbours_df.groupBy(
        F.col("range")[group_key].alias(group_key), "percent_level"
    ).agg(
        F.min("number").alias("below"),
        F.max("number").alias("above"),
        (F.first(F.pmod(_scaled_quantile_rank(percentile), 100)) / 100).alias(
            "fraction"
        ),
    )


def compute_exact_quantiles(
    counts_df: DataFrame, group_key: str, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return the linearly interpolated ``quantile_value`` of finite values per ``group_key`` and ``percent_level``."""
    lower = F.col("below")
    upper = F.col("above")
    fraction = F.col("fraction")
    quantile = lower + (fraction * upper - fraction * lower)
    return find_quantile_neighbours(counts_df, group_key, percentiles).select(
        group_key, "percent_level", quantile.alias("quantile_value")
    )
