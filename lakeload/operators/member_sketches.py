"""Approximate distinct member counts over any month range, using sketches of a few kilobytes per month and load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.times import month_start
from lakeload.lake import HIGH_SCORE, MEMBER, SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import has_complete_key
from lakeload.profiling.estimates import HLL_PRECISION


def sketch_months(scores_df: DataFrame) -> DataFrame:
    """Compute each month's scored row count and HyperLogLog sketches of all members and of high-scoring members."""
    member_hash = F.xxhash64(MEMBER)
    by_month = scores_df.where(has_complete_key([*SCORE_KEY, SCORE])).groupBy(
        month_start(F.col(TRADE_DATE)).alias("trade_month")
    )
    return by_month.agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(member_hash, HLL_PRECISION).alias("members"),
        F.hll_sketch_agg(
            F.when(F.col(SCORE) > HIGH_SCORE, member_hash), HLL_PRECISION
        ).alias("high_members"),
    )


def estimate_by_month(sketches_df: DataFrame) -> DataFrame:
    """Merge sketches across loads and estimate each month's total, high-scoring and cumulative distinct members."""
    monthly_df = sketches_df.groupBy("trade_month").agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("members").alias("members"),
        F.hll_union_agg("high_members").alias("high_members"),
    )
    # The unpartitioned window is safe because there is only one row per month.
    cumulative_sketch = F.hll_union_agg("members").over(Window.orderBy("trade_month"))
    return monthly_df.select(
        "trade_month",
        "row_count",
        F.hll_sketch_estimate("members").alias("member_estimate"),
        F.hll_sketch_estimate("high_members").alias(f"above_{HIGH_SCORE}_estimate"),
        F.hll_sketch_estimate(cumulative_sketch).alias("to_date_estimate"),
    )


def estimate_range(sketches_df: DataFrame, first_month: date, last_month: date) -> int:
    """Estimate the distinct members scored from the month of ``first_month`` through the month of ``last_month``."""
    in_range_df = sketches_df.where(
        F.col("trade_month").between(first_month.replace(day=1), last_month)
    )
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("members"))).first()[0]
