"""Parse and validate wide bureau lines, producing scores ready to merge and rejected lines with reasons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.conversions import compact_date, whole_number
from lakeload.functions.csv_text import field_at
from lakeload.functions.evaluation import evaluate_once
from lakeload.functions.lines import BLANK, MALFORMED, RECORD
from lakeload.lake import MEMBER, SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import has_complete_key, look_up
from lakeload.sources.feed import BureauFeed, HeaderProperty, field_position
from lakeload.sources.header import DATE_FIELD, MEMBER_FIELD, SCORE_FIELD

# When two files contain the same key, the later one in this sort order takes precedence.
FILE_ORDER = ("received_at", "file_id")

_FILE_SCORE_KEY = ("file_id", *SCORE_KEY)
_FIELD_POSITIONS = {
    "member_at": field_position(MEMBER_FIELD),
    "score_at": field_position(SCORE_FIELD),
    "date_at": field_position(DATE_FIELD),
}


def _with_score_fields(lines: DataFrame, record_text: Column) -> DataFrame:
    with_raw_fields = lines.select(
        "*",
        evaluate_once(
            member_uuid=field_at(record_text, F.col("member_at")),
            score_text=field_at(record_text, F.col("score_at")),
            date_text=field_at(record_text, F.col("date_at")),
        ),
    )
    typed_columns = {
        SCORE: whole_number(F.col("score_text")),
        TRADE_DATE: compact_date(F.col("date_text")),
    }
    return with_raw_fields.withColumns(typed_columns).drop("score_text", "date_text")


def parse_score_records(feed: BureauFeed, **properties: HeaderProperty) -> DataFrame:
    """Return ``feed.records`` with parsed member, score and date columns. Missing or unparseable values are null."""
    return _with_score_fields(
        feed.records(**_FIELD_POSITIONS, **properties), F.col("line_text")
    )


def validate_lines(feed: BureauFeed) -> DataFrame:
    """Return one narrow row per non-blank line, with a rejection ``reason`` if it fails line-level validation.

    The result contains no PII fields. No fields are extracted from malformed lines because they may be shifted;
    use ``line_hash`` (``xxhash64`` of the text) to locate such a line in the delivery.
    """
    lines = feed.classified_lines(**_FIELD_POSITIONS).where(F.col("kind") != BLANK)
    reason = (
        F.when(F.col("kind") == MALFORMED, "malformed")
        .when(~has_complete_key(list(_FIELD_POSITIONS)), "missing_column")
        .when(F.col(MEMBER).isNull(), "no_member")
        .when(F.col(TRADE_DATE).isNull(), "bad_date")
    )
    return _with_score_fields(
        lines, F.when(F.col("kind") == RECORD, F.col("line_text"))
    ).select(
        *_FILE_SCORE_KEY,
        SCORE,
        "line_id",
        F.xxhash64("line_text").alias("line_hash"),
        reason.alias("reason"),
    )


def _aggregate_scores_per_file(validated_lines: DataFrame) -> DataFrame:
    """Aggregate to one score per file and key, flagging conflicts. A null score conflicts with any non-null score."""
    all_null = F.count(SCORE) == 0
    all_equal = (F.count(SCORE) == F.count("*")) & (F.min(SCORE) == F.max(SCORE))
    valid_lines = validated_lines.where(F.col("reason").isNull())
    return valid_lines.groupBy(*_FILE_SCORE_KEY).agg(
        F.max(SCORE).alias(SCORE), (~(all_null | all_equal)).alias("conflict")
    )


def get_accepted_scores(feed: BureauFeed, validated_lines: DataFrame) -> DataFrame:
    """Return one row per file and key whose valid lines have the same score, with the file's path and arrival time."""
    return feed.with_files(
        _aggregate_scores_per_file(validated_lines)
        .where(~F.col("conflict"))
        .drop("conflict")
    )


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the invalid lines, plus those with conflicting scores for a key within a file (reason ``conflict``)."""
    conflicting_keys = (
        _aggregate_scores_per_file(validated_lines)
        .where("conflict")
        .select(*_FILE_SCORE_KEY)
    )
    conflicting_lines = look_up(
        validated_lines.where(F.col("reason").isNull()),
        conflicting_keys,
        _FILE_SCORE_KEY,
        "left_semi",
    )
    return validated_lines.where(F.col("reason").isNotNull()).unionByName(
        conflicting_lines.withColumn("reason", F.lit("conflict"))
    )
