"""Audit the effect of a series of merges on the score table in a single pass, without running the merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lake import SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import deduplicate_by_key, has_complete_key
from lakeload.operators.score_history import build_score_timeline

BATCH_SCORE_KEY = ("batch_date", *SCORE_KEY)


def _key_history_window() -> Window:
    """Return a window over each key's existing state and batches, oldest first. Expects one row per key and batch."""
    return Window.partitionBy(*SCORE_KEY).orderBy(F.asc_nulls_first("batch_date"))


def find_duplicate_keys(updates_df: DataFrame) -> DataFrame:
    """Find keys duplicated within a batch, with their row, update and score counts and the latest update's ID and score."""
    # All rows of an update share one score, so distinct update counts can be computed per score and then summed.
    per_score_df = (
        updates_df.where(has_complete_key(SCORE_KEY))
        .groupBy(*BATCH_SCORE_KEY, SCORE)
        .agg(
            F.count("*").alias("rows"),
            F.count_distinct("update_id").alias("ids"),
            F.max("update_id").alias("last"),
        )
    )
    per_key_df = per_score_df.groupBy(*BATCH_SCORE_KEY).agg(
        F.sum("rows").alias("row_count"),
        F.sum("ids").alias("update_count"),
        F.count("*").alias("score_count"),
        F.max("last").alias("winning_update_id"),
        F.max_by(SCORE, "last").alias("winning_score"),
    )
    return per_key_df.where(F.col("row_count") > 1)


def compute_batch_metrics(scores_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Count each batch's source and rejected rows, matched and inserted keys, affected dates and post-merge table rows."""
    has_key = has_complete_key(SCORE_KEY)
    row_count = F.col("rows")
    is_new = F.col("is_new")
    per_key_df = (
        build_score_timeline(scores_df, updates_df)
        .groupBy(*BATCH_SCORE_KEY)
        .agg(F.count("*").alias("rows"))
    )
    per_batch_df = (
        per_key_df.withColumn("is_new", F.row_number().over(_key_history_window()) == 1)
        .groupBy("batch_date")
        .agg(
            F.sum(row_count).alias("source_rows"),
            F.sum(F.when(has_key, 0).otherwise(row_count)).alias("rejected_rows"),
            F.count_if(has_key & ~is_new).alias("matched_keys"),
            F.count_if(has_key & is_new).alias("inserted_keys"),
            F.count_distinct(F.when(has_key, F.col(TRADE_DATE))).alias("touched_dates"),
        )
    )
    # The running total covers only one row per batch date; the row with a null date represents the existing table.
    added_rows = F.when(F.col("batch_date").isNull(), F.col("source_rows")).otherwise(
        F.col("inserted_keys")
    )
    table_rows = F.sum(added_rows).over(Window.orderBy(F.asc_nulls_first("batch_date")))
    return per_batch_df.withColumn("table_rows", table_rows).where(
        F.col("batch_date").isNotNull()
    )


def build_change_log(scores_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return one row per batch and key for each insert and each update that changes the score."""
    versions_df = deduplicate_by_key(
        build_score_timeline(scores_df, updates_df).where(has_complete_key(SCORE_KEY)),
        BATCH_SCORE_KEY,
        ["update_id"],
    )
    transitions_df = versions_df.select(
        *BATCH_SCORE_KEY,
        F.when(F.row_number().over(_key_history_window()) == 1, "insert")
        .otherwise("update")
        .alias("change_type"),
        F.lag(SCORE).over(_key_history_window()).alias("old_score"),
        F.col(SCORE).alias("new_score"),
    )
    is_changed = (F.col("change_type") == "insert") | ~F.col("old_score").eqNullSafe(
        F.col("new_score")
    )
    return transitions_df.where(F.col("batch_date").isNotNull() & is_changed)


def summarise_late_arrivals(scores_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """For each batch and trade date, report the lag in days, the member count, how many of those members are already
    in the table, and how many existing rows a merge would rewrite."""
    existing_keys_df = scores_df.select(
        *SCORE_KEY, F.lit(True).alias("stored")
    ).distinct()
    arrivals_df = (
        updates_df.where(has_complete_key(SCORE_KEY))
        .select(*BATCH_SCORE_KEY)
        .distinct()
        .join(existing_keys_df, list(SCORE_KEY), "left")
        .groupBy("batch_date", TRADE_DATE)
        .agg(
            F.count("*").alias("member_count"),
            F.count("stored").alias("stored_members"),
        )
    )
    return arrivals_df.join(
        scores_df.groupBy(TRADE_DATE).count(), TRADE_DATE, "left"
    ).select(
        "batch_date",
        TRADE_DATE,
        F.datediff("batch_date", TRADE_DATE).alias("lag_days"),
        "member_count",
        "stored_members",
        F.zeroifnull("count").alias("stored_rows"),
    )
