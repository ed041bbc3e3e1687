"""Score history queries. Rows are deduplicated by key before windowing, so each window partition covers one member's
distinct dates and its size is bounded by the number of dates, however many rows the member has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeload.lake import HIGH_SCORE, MEMBER, SCORE, SCORE_KEY, TRADE_DATE, UPDATE_ORDER
from lakeload.operators.keys import deduplicate_by_key, has_complete_key, look_up


def get_max_score_per_key(scores: DataFrame) -> DataFrame:
    """Return the maximum score for each complete key, or null if all of its scores are null."""
    return (
        scores.where(has_complete_key(SCORE_KEY))
        .groupBy(*SCORE_KEY)
        .agg(F.max(SCORE).alias(SCORE))
    )


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest staged update for each complete key."""
    return deduplicate_by_key(
        updates.where(has_complete_key(SCORE_KEY)), SCORE_KEY, UPDATE_ORDER
    )


def build_score_timeline(scores: DataFrame, updates: DataFrame) -> DataFrame:
    """Union stored scores with staged updates. Stored rows have a null batch, so they sort before every update."""
    staged_updates = updates.select(*SCORE_KEY, *UPDATE_ORDER, SCORE)
    return staged_updates.unionByName(
        scores.select(*SCORE_KEY, SCORE), allowMissingColumns=True
    )


def get_latest_scores(
    scores: DataFrame, updates: DataFrame, threshold: int = HIGH_SCORE
) -> DataFrame:
    """Return each member's latest score and number of scored dates after merging all updates."""
    merged_scores = get_latest_updates(build_score_timeline(scores, updates)).where(
        F.col(SCORE).isNotNull()
    )
    latest_scores = merged_scores.groupBy(MEMBER).agg(
        F.max(TRADE_DATE).alias(TRADE_DATE),
        F.max_by(SCORE, TRADE_DATE).alias(SCORE),
        F.count("*").alias("scored_dates"),
    )
    return latest_scores.withColumn(f"above_{threshold}", F.col(SCORE) > threshold)


def find_threshold_crossings(
    scores: DataFrame, threshold: int = HIGH_SCORE
) -> DataFrame:
    """Return the dates when a member's score crossed ``threshold`` (``up`` or ``down``), with the previous score."""
    member_window = Window.partitionBy(MEMBER).orderBy(TRADE_DATE)
    with_previous = get_max_score_per_key(
        scores.where(F.col(SCORE).isNotNull())
    ).withColumns(
        {
            "previous_date": F.lag(TRADE_DATE).over(member_window),
            "previous_score": F.lag(SCORE).over(member_window),
        }
    )
    is_above = F.col(SCORE) > threshold
    crossings = with_previous.where(is_above != (F.col("previous_score") > threshold))
    return crossings.withColumn("direction", F.when(is_above, "up").otherwise("down"))


def join_scores_as_of(
    events: DataFrame, scores: DataFrame, member_column: str, date_column: str
) -> DataFrame:
    """As-of join each event to its member's latest score and ``score_date`` on or before ``date_column``.

    The distinct (member, date) keys are unioned with the scores, forward-filled, then equi-joined back to the
    events. This avoids a range join that would pair each event with all of the member's dates.
    """
    known_scores = get_max_score_per_key(scores.where(F.col(SCORE).isNotNull())).select(
        F.col(MEMBER).alias(member_column),
        F.col(TRADE_DATE).alias(date_column),
        F.struct(F.col(TRADE_DATE).alias("score_date"), SCORE).alias("known"),
    )
    event_keys = (
        events.select(member_column, date_column)
        .where(has_complete_key([member_column, date_column]))
        .distinct()
    )
    is_event_key = F.col("known").isNull()
    fill_window = (
        Window.partitionBy(member_column)
        .orderBy(date_column, is_event_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    as_of_scores = (
        known_scores.unionByName(event_keys, allowMissingColumns=True)
        .withColumn("latest", F.last("known", ignorenulls=True).over(fill_window))
        .where(is_event_key & F.col("latest").isNotNull())
        .select(member_column, date_column, "latest.*")
    )
    return look_up(events, as_of_scores, [member_column, date_column]).select(
        *events.columns, "score_date", SCORE
    )
