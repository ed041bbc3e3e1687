"""Exact metrics derived from value frequencies: distinct counts, most frequent values and quantiles."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.profiling.columns import (
    NUMERIC_KINDS,
    SCALAR_KINDS,
    ProfiledColumn,
    unpivot_columns,
    build_column_metadata,
    get_profiled_columns,
    finite_or_null,
)
from lakeload.profiling.quantiles import PERCENTILES, compute_exact_quantiles
from lakeload.session import checkpoint

# A column with at most this many distinct values is treated as categorical.
LOW_CARDINALITY_THRESHOLD = 60

_VALUE_COLUMNS = ("number", "moment", "text")
_NOT_NULL_PREDICATE = " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS)


@dataclass(frozen=True)
class ValueFrequencies:
    """The ``value_count`` of every distinct value, including null, in the selected ``columns`` of a table.

    All columns share one scan and one shuffle, keyed by value with map-side partial aggregation, so neither a skewed
    value nor a column of unique values overloads a task.
    """

    columns: Sequence[ProfiledColumn]
    counts: DataFrame

    @classmethod
    def of(cls, df: DataFrame, kinds: Sequence[str] = ()) -> ValueFrequencies:
        """Compute value frequencies for all columns, or only those of the given ``kinds``."""
        columns = get_profiled_columns(df, kinds)
        counts_df = (
            unpivot_columns(df, columns)
            .groupBy("column_position", *_VALUE_COLUMNS)
            .agg(F.count("*").alias("value_count"))
        )
        return cls(columns, counts_df)

    def stored(self) -> ValueFrequencies:
        """Return a copy with the counts eagerly checkpointed so that several metrics can reuse them."""
        return replace(self, counts=checkpoint(self.counts))

    def overview(self) -> DataFrame:
        """Return each column's kind, its row, null and distinct counts, and the range and mean of its finite values."""
        is_not_null = F.expr(_NOT_NULL_PREDICATE)
        finite_value = finite_or_null("number")
        frequency = F.col("value_count")
        metrics_df = self.counts.groupBy("column_position").agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(~is_not_null, frequency)).alias("null_count"),
            F.count_if(is_not_null).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            (
                F.sum(finite_value * frequency)
                / F.sum(F.when(finite_value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
        joined_df = self._column_list().join(metrics_df, "column_position", "left")
        return joined_df.fillna(
            0, ["row_count", "null_count", "distinct_count"]
        ).select(
            "column_name",
            "column_position",
            "kind",
            "row_count",
            "null_count",
            F.try_divide("null_count", "row_count").alias("null_fraction"),
            F.when(F.col("kind") != "other", F.col("distinct_count")).alias(
                "distinct_count"
            ),
            "min_value",
            "max_value",
            "mean_value",
        )

    def cardinality(self) -> DataFrame:
        """Return each scalar column's non-null and distinct counts and label: empty, constant, unique, low or high."""
        non_null_count = F.col("row_count") - F.col("null_count")
        distinct_count = F.col("distinct_count")
        label = (
            F.when(non_null_count == 0, "empty")
            .when(distinct_count == 1, "constant")
            .when(distinct_count == non_null_count, "unique")
            .when(distinct_count <= LOW_CARDINALITY_THRESHOLD, "low")
            .otherwise("high")
        )
        scalar_df = self.overview().where(F.col("kind") != "other")
        return scalar_df.select(
            "column_name",
            non_null_count.alias("value_count"),
            distinct_count,
            F.try_divide(distinct_count, non_null_count).alias("distinct_ratio"),
            label.alias("cardinality"),
        )

    def most_frequent(self, limit: int = 10) -> DataFrame:
        """Return the ``limit`` most frequent values of each scalar column, breaking ties by ascending value.

        Spark applies a ranking window's limit within each task before the shuffle.
        """
        rank_window = Window.partitionBy("column_position").orderBy(
            F.desc("value_count"), *_VALUE_COLUMNS
        )
        ranked_df = self.counts.where(_NOT_NULL_PREDICATE).withColumn(
            "value_rank", F.row_number().over(rank_window)
        )
        top_values_df = ranked_df.where(F.col("value_rank") <= limit).join(
            self._column_list(SCALAR_KINDS), "column_position"
        )
        timestamp_str = F.col("moment").cast("string")
        whole_seconds = F.substring_index(timestamp_str, ".", 1)
        fraction = F.regexp_extract(timestamp_str, r"\.([0-9]+)", 1)
        value_text = (
            F.when(
                F.col("data_type") == "date", F.substring_index(timestamp_str, " ", 1)
            )
            .when(
                F.col("kind") == "datetime",
                F.concat(whole_seconds, F.lit("."), F.rpad(fraction, 6, "0")),
            )
            .when(F.col("number").isNull(), F.col("text"))
        )
        return top_values_df.select(
            "column_name",
            "value_rank",
            value_text.alias("value_text"),
            F.col("number").alias("value_number"),
            "value_count",
        )

    def quantiles(self, percentiles: Sequence[int] = PERCENTILES) -> DataFrame:
        """Return the exact quantile of finite values per numeric column and percentile, or null if there are none."""
        finite_counts_df = self.counts.where(finite_or_null("number").isNotNull())
        quantiles_df = compute_exact_quantiles(
            finite_counts_df, "column_position", percentiles
        )
        requested_df = self._column_list(NUMERIC_KINDS).withColumn(
            "percent_level", F.explode(F.lit(list(percentiles)))
        )
        joined_df = requested_df.join(
            quantiles_df, ["column_position", "percent_level"], "left"
        )
        return joined_df.select("column_name", "percent_level", "quantile_value")

    def _column_list(self, kinds: Sequence[str] = ()) -> DataFrame:
        return build_column_metadata(
            self.counts.sparkSession,
            [col for col in self.columns if not kinds or col.kind in kinds],
        )
