"""Track the scores that each load writes and overwrites, and roll back selected loads.

The history has one row per key and delivery that wrote it, with ``load`` identifying the delivery and its time. Rows
with a null ``load`` are baseline rows: the table's rows for a key before its first tracked load.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.lake import SCORE, SCORE_KEY, SCORE_SCHEMA
from lakeload.operators.keys import look_up


def is_from_deliveries(paths: Collection[str]) -> Column:
    """Return true for history rows written by a delivery at one of ``paths``, or by a scrubbed copy of one."""
    return (
        F.col("load.file_path").isin(*paths)
        | F.col("load.origin.original_path").isin(*paths)
    ).eqNullSafe(True)


def build_history_entries(
    incoming_df: DataFrame, history_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the incoming scores, plus baseline rows from ``existing_df`` for incoming keys not yet in the history."""
    new_keys_df = (
        incoming_df.select(*SCORE_KEY)
        .distinct()
        .subtract(history_df.select(*SCORE_KEY).distinct())
    )
    return incoming_df.unionByName(
        look_up(existing_df, new_keys_df, SCORE_KEY, "left_semi"),
        allowMissingColumns=True,
    )


def find_rollback_keys(
    history_df: DataFrame, existing_df: DataFrame, is_withdrawn: Column
) -> DataFrame:
    """Find keys whose score came from a withdrawn delivery and would change on rollback. The ``fallback`` struct holds
    the score from the latest remaining delivery, or is null if there is none.

    Keys whose rows no longer all have the withdrawn score are skipped: they were since overwritten by another job or
    already rolled back.
    """
    score = F.struct(SCORE)
    entry = F.struct("load", score.alias("score"), is_withdrawn.alias("withdrawn"))
    loads_by_key = history_df.where(F.col("load").isNotNull()).groupBy(*SCORE_KEY)
    loads_by_key = loads_by_key.agg(
        F.max(entry).alias("last"),
        F.max(F.when(~is_withdrawn, entry))["score"].alias("fallback"),
    )
    candidates_df = loads_by_key.where(
        F.col("last.withdrawn") & ~F.col("last.score").eqNullSafe(F.col("fallback"))
    )
    current_scores_df = existing_df.groupBy(*SCORE_KEY).agg(
        F.when(F.min(score) == F.max(score), F.max(score)).alias("held")
    )
    return (
        candidates_df.join(current_scores_df, list(SCORE_KEY))
        .where("held = last.score")
        .select(*SCORE_KEY, "fallback")
    )


def apply_rollback(
    existing_df: DataFrame, history_df: DataFrame, rollback_keys_df: DataFrame
) -> DataFrame:
    """Return ``existing_df`` with each key from ``find_rollback_keys`` reverted to its fallback score, or to its
    baseline rows if it has no fallback."""
    fallback = F.col("fallback")
    is_rolled_back = F.col("is_undone").isNotNull()
    flagged_df = look_up(
        existing_df, rollback_keys_df.withColumn("is_undone", F.lit(True)), SCORE_KEY
    )
    retained_df = flagged_df.where(~is_rolled_back | fallback.isNotNull())
    retained_df = retained_df.withColumn(
        SCORE, F.when(is_rolled_back, fallback[SCORE]).otherwise(F.col(SCORE))
    )
    baseline_df = look_up(
        history_df.where(F.col("load").isNull()),
        rollback_keys_df.where(fallback.isNull()),
        SCORE_KEY,
        "left_semi",
    )
    return retained_df.select(*SCORE_SCHEMA.names).union(
        baseline_df.select(*SCORE_SCHEMA.names)
    )


def drop_rolled_back_entries(history_df: DataFrame, is_withdrawn: Column) -> DataFrame:
    """Remove withdrawn deliveries from the history, along with the baseline rows of keys with no remaining loads."""
    retained_df = history_df.where(F.col("load").isNotNull() & ~is_withdrawn)
    keys_df = retained_df.select(*SCORE_KEY).distinct()
    return retained_df.unionByName(
        look_up(
            history_df.where(F.col("load").isNull()), keys_df, SCORE_KEY, "left_semi"
        )
    )
