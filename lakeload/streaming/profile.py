"""Incrementally update the monthly numeric profile of a growing dataset without rereading earlier rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructField, StructType

from lakeload.profiling.statistics import compute_monthly_stats
from lakeload.sources.table import LakeTable
from lakeload.streaming.progress import (
    STATE_PARTITIONS,
    Progress,
    with_state_partitions,
)

_STATS_SCHEMA = """
    column_name string, row_count bigint, null_count bigint,
    min_value double, max_value double, mean_value double, stddev_value double
"""


def get_profile_table(spark: SparkSession, path: str, month_column: str) -> LakeTable:
    """Return the output table of ``start_profile_stream``, partitioned by month."""
    schema = StructType(
        [StructField(month_column, DateType()), *StructType.fromDDL(_STATS_SCHEMA)]
    )
    return LakeTable(spark, path, schema, month_column)


def start_profile_stream(
    df: DataFrame,
    date_column: str,
    month_column: str,
    path: str,
    stream_config: Progress,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Stream statistics to a table at ``path``, with one row per month of ``date_column`` and numeric column of ``df``.

    The state holds each month's counts and moments, which merge exactly like partial aggregates from two tasks. Each
    row updates every column's statistics, so a micro-batch emits complete months and overwrites only those partitions.
    """
    table = get_profile_table(df.sparkSession, path, month_column).create()

    def write_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite_partitions(batch_df)

    monthly_stats_df = with_state_partitions(
        compute_monthly_stats(df, date_column, month_column), state_partitions
    )
    return stream_config.start(monthly_stats_df, write_batch, "update")
