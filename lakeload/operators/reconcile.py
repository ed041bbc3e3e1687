"""Reconciliation between pipeline stages: deliveries, the score table and the serving database."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lake import SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import has_complete_key, look_up
from lakeload.operators.score_history import get_max_score_per_key
from lakeload.operators.score_lines import (
    FILE_ORDER,
    get_accepted_scores,
    validate_lines,
    parse_score_records,
)
from lakeload.sources.feed import BureauFeed


def deliveries_against_earlier(feed: BureauFeed) -> DataFrame:
    """Count each file's accepted keys as new, repeated or corrected relative to the previous file with that key."""
    # Each window partition has one row per file containing the key.
    previous_score = F.lag(F.struct(SCORE)).over(
        Window.partitionBy(*SCORE_KEY).orderBy(*FILE_ORDER)
    )
    compared = get_accepted_scores(feed, validate_lines(feed)).withColumn(
        "same", previous_score == F.struct(SCORE)
    )
    counts = compared.groupBy("file_id").agg(
        F.count_if(F.col("same").isNull()).alias("new_keys"),
        F.count_if("same").alias("repeated_keys"),
        F.count_if(~F.col("same")).alias("corrected_keys"),
    )
    return feed.files.select("file_id").join(counts, "file_id", "left").fillna(0)


def reconcile_deliveries_with_lake(feed: BureauFeed, scores: DataFrame) -> DataFrame:
    """Count each file's distinct (member, date, score) entries that are missing, equal or different in the lake."""
    # Wrap the score in a struct to make the join on it null-safe.
    entry_columns = (*SCORE_KEY, F.struct(SCORE).alias("score"))
    entries = (
        parse_score_records(feed)
        .where(has_complete_key([*SCORE_KEY, "score_at"]))
        .select("file_id", *entry_columns)
        .distinct()
    )
    stored_keys = scores.select(*SCORE_KEY, F.lit(True).alias("known")).distinct()
    stored_entries = scores.select(
        *entry_columns, F.lit(True).alias("equal")
    ).distinct()
    compared = look_up(
        look_up(entries, stored_keys, SCORE_KEY), stored_entries, [*SCORE_KEY, "score"]
    )
    counts = compared.groupBy("file_id").agg(
        F.count("*").alias("entry_count"),
        (F.count("*") - F.count("known")).alias("missing_count"),
        F.count("equal").alias("equal_count"),
        (F.count("known") - F.count("equal")).alias("different_count"),
    )
    return feed.files.select("file_id").join(counts, "file_id", "left").fillna(0)


def reconcile_lake_with_serving(scores: DataFrame, serving: DataFrame) -> DataFrame:
    """Count equal, different, lake-only and serving-only keys per trade date, and flag the dates that are in sync."""
    lake_rows = get_max_score_per_key(scores).select(
        *SCORE_KEY, F.struct(SCORE).alias("lake")
    )
    serving_rows = serving.select(*SCORE_KEY, F.struct(SCORE).alias("serving"))
    lake_score = F.col("lake")
    serving_score = F.col("serving")
    return (
        lake_rows.join(serving_rows, list(SCORE_KEY), "full")
        .groupBy(TRADE_DATE)
        .agg(
            F.count_if(lake_score == serving_score).alias("equal_keys"),
            F.count_if(lake_score != serving_score).alias("different_keys"),
            F.count_if(serving_score.isNull()).alias("lake_only_keys"),
            F.count_if(lake_score.isNull()).alias("serving_only_keys"),
            F.every(lake_score.eqNullSafe(serving_score)).alias("in_sync"),
        )
    )


def get_serving_changes(source: DataFrame, serving: DataFrame) -> DataFrame:
    """Return the ``source`` rows to upsert into ``serving``: new keys (``insert``) and changed scores (``update``).

    Keys must be unique in both inputs.
    """
    existing_rows = serving.select(
        *SCORE_KEY, F.lit("update").alias("action"), F.col(SCORE).alias("old_score")
    )
    # Force a sort-merge join: Spark cannot estimate the size of a database table and must not broadcast it.
    compared = source.join(existing_rows.hint("merge"), list(SCORE_KEY), "left")
    changed_rows = compared.where(
        F.col("action").isNull() | ~F.col("old_score").eqNullSafe(F.col(SCORE))
    )
    action = F.coalesce("action", F.lit("insert")).alias("action")
    return changed_rows.select(
        *SCORE_KEY, action, "old_score", F.col(SCORE).alias("new_score")
    )
