"""Data quality checks for the completeness and plausibility of the score table, by date and by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.times import month_start
from lakeload.lake import HIGH_SCORE, MIN_SCORE, MEMBER, SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import has_complete_key
from lakeload.profiling.quantiles import compute_exact_quantiles

SCORE_BAND_WIDTH = 50
NUM_SCORE_BANDS = 11


def score_band(score: Column) -> Column:
    """Return the 0-based band of a non-null score. Out-of-range scores are clamped to the first or last band."""
    band = F.floor((score.cast("bigint") - MIN_SCORE) / SCORE_BAND_WIDTH)
    return F.least(F.greatest(band, F.lit(0)), F.lit(NUM_SCORE_BANDS - 1)).cast("int")


def compute_totals_by_date(scores: DataFrame) -> DataFrame:
    """Return the row count and score sum per trade date, as a cheap checksum for comparing two versions of a table."""
    return scores.groupBy(TRADE_DATE).agg(
        F.count("*").alias("row_count"), F.zeroifnull(F.sum(SCORE)).alias("score_sum")
    )


def profile_scores_by_date(scores: DataFrame, threshold: int = HIGH_SCORE) -> DataFrame:
    """Return row, member, null and high-score counts and the min, max, mean and exact median score per trade date."""
    daily_stats = scores.groupBy(TRADE_DATE).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(MEMBER).alias("member_count"),
        F.count_if(F.col(MEMBER).isNull()).alias("null_members"),
        F.count_if(F.col(SCORE).isNull()).alias("null_scores"),
        F.count_if(F.col(SCORE) > threshold).alias(f"above_{threshold}"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        F.avg(SCORE).alias("mean_score"),
    )
    value_counts = (
        scores.where(F.col(SCORE).isNotNull())
        .groupBy(
            F.col(TRADE_DATE).alias("day"), F.col(SCORE).cast("double").alias("number")
        )
        .agg(F.count("*").alias("value_count"))
    )
    medians = compute_exact_quantiles(value_counts, "day", [50]).select(
        "day", F.col("quantile_value").alias("median_score")
    )
    return daily_stats.join(
        medians, F.col(TRADE_DATE).eqNullSafe(F.col("day")), "left"
    ).drop("day")


def compute_coverage_by_date(scores: DataFrame) -> DataFrame:
    """Count the members present, first seen, last seen and missing per trade date. ``missing_members`` have both an
    earlier and a later date but not this one; a high count suggests a truncated delivery.

    To avoid joining members to the dates they lack, the missing count is the running total of active members
    minus those present.
    """
    trade_date = F.col(TRADE_DATE)
    # The first window covers one member's distinct dates; the second has one row per date.
    member_window = Window.partitionBy(MEMBER)
    cumulative_window = Window.orderBy(TRADE_DATE)
    keys = scores.where(has_complete_key(SCORE_KEY)).select(*SCORE_KEY).distinct()
    flagged_keys = keys.withColumns(
        {
            "is_first": trade_date == F.min(trade_date).over(member_window),
            "is_last": trade_date == F.max(trade_date).over(member_window),
        }
    )
    daily_counts = flagged_keys.groupBy(TRADE_DATE).agg(
        F.count("*").alias("member_count"),
        F.count_if("is_first").alias("first_seen"),
        F.count_if("is_last").alias("last_seen"),
    )
    expected_count = F.sum(F.col("first_seen") - F.col("last_seen")).over(
        cumulative_window
    ) + F.col("last_seen")
    return daily_counts.withColumn(
        "missing_members", expected_count - F.col("member_count")
    )


def compute_monthly_psi(scores: DataFrame) -> DataFrame:
    """Compute the population stability index (PSI) of each month's score bands against the previous available month.

    Add-one smoothing keeps the index finite when a band is empty.
    """
    banded_scores = scores.where(has_complete_key([SCORE, TRADE_DATE])).select(
        month_start(F.col(TRADE_DATE)).alias("trade_month"),
        score_band(F.col(SCORE)).alias("band"),
    )
    shares = F.array(
        *(
            (F.count_if(F.col("band") == band) + 1) / (F.count("*") + NUM_SCORE_BANDS)
            for band in range(NUM_SCORE_BANDS)
        )
    )
    monthly_shares = banded_scores.groupBy("trade_month").agg(
        F.count("*").alias("score_count"), shares.alias("shares")
    )
    # This unpartitioned window has only one row per month.
    month_window = Window.orderBy("trade_month")
    with_previous = monthly_shares.withColumns(
        {
            "previous_month": F.lag("trade_month").over(month_window),
            "previous": F.lag("shares").over(month_window),
        }
    )
    psi_terms = F.zip_with(
        "shares",
        "previous",
        lambda current, previous: (current - previous) * F.ln(current / previous),
    )
    psi = F.aggregate(psi_terms, F.lit(0.0), lambda total, term: total + term)
    return with_previous.select(
        "trade_month", "score_count", "previous_month", psi.alias("stability_index")
    )


def compute_band_migration(scores: DataFrame) -> DataFrame:
    """Count member transitions between score bands in consecutive calendar months, with each transition's
    ``share`` of the source band. Unlike PSI, this reveals movements that offset each other.

    A member's band for a month is based on the highest score on their last scored date in that month.
    """
    month_end_bands = (
        scores.where(has_complete_key([*SCORE_KEY, SCORE]))
        .groupBy(MEMBER, month_start(F.col(TRADE_DATE)).alias("trade_month"))
        .agg(score_band(F.max(F.struct(TRADE_DATE, SCORE))[SCORE]).alias("to_band"))
    )
    # The first window covers one member's months; the second has at most NUM_SCORE_BANDS rows per partition.
    member_window = Window.partitionBy(MEMBER).orderBy("trade_month")
    from_band_window = Window.partitionBy("trade_month", "from_band")
    is_consecutive_month = F.add_months(
        F.lag("trade_month").over(member_window), 1
    ) == F.col("trade_month")
    return (
        month_end_bands.withColumn(
            "from_band",
            F.when(is_consecutive_month, F.lag("to_band").over(member_window)),
        )
        .where(F.col("from_band").isNotNull())
        .groupBy("trade_month", "from_band", "to_band")
        .agg(F.count("*").alias("member_count"))
        .withColumn(
            "share",
            F.col("member_count") / F.sum("member_count").over(from_band_window),
        )
    )
