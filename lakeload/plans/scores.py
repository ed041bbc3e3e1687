"""Queries on members' credit scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.lake import SCORE_SCHEMA
from lakeload.operators import member_sketches, score_history, score_quality
from lakeload.plans.sql_parts import LAKE_KEYS_CTE, LATEST_UPDATES_CTE, build_merge_cte
from lakeload.profiling.estimates import find_heavy_hitters
from lakeload.session import new_scratch_path
from lakeload.sources.datasets import Datasets


def report_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's latest non-null score after merging all staged batches, with a high-score flag."""
    datasets = Datasets(spark, data_dir)
    return score_history.get_latest_scores(
        datasets.credit_scores(), datasets.score_updates()
    )


LATEST_SCORES_SQL = f"""
WITH {LAKE_KEYS_CTE}, {LATEST_UPDATES_CTE}, {build_merge_cte("lake_keys", "winners")}
SELECT member_uuid, trade_date, vantage_v3_score, count(*) OVER (PARTITION BY member_uuid) AS scored_dates,
       vantage_v3_score > 700 AS above_700
FROM merged WHERE vantage_v3_score IS NOT NULL
QUALIFY trade_date = max(trade_date) OVER (PARTITION BY member_uuid)
"""


def report_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when members crossed the high-score threshold in either direction."""
    return score_history.find_threshold_crossings(
        Datasets(spark, data_dir).credit_scores()
    )


THRESHOLD_CROSSINGS_SQL = f"""
WITH {LAKE_KEYS_CTE}, scored AS (FROM lake_keys WHERE vantage_v3_score IS NOT NULL)
SELECT later.member_uuid, later.trade_date, later.vantage_v3_score, earlier.trade_date AS previous_date,
       earlier.vantage_v3_score AS previous_score, if(later.vantage_v3_score > 700, 'up', 'down') AS direction
FROM scored later ASOF JOIN scored earlier
    ON later.member_uuid = earlier.member_uuid AND later.trade_date > earlier.trade_date
WHERE (later.vantage_v3_score > 700) <> (earlier.vantage_v3_score > 700)
"""


def date_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the score table by date for post-load completeness and sanity checks."""
    return score_quality.profile_scores_by_date(
        Datasets(spark, data_dir).credit_scores()
    )


DATE_PROFILES_SQL = """
SELECT trade_date, count(*) AS row_count, count(DISTINCT member_uuid) AS member_count,
       count(*) - count(member_uuid) AS null_members, count(*) - count(vantage_v3_score) AS null_scores,
       count(*) FILTER (vantage_v3_score > 700) AS above_700,
       min(vantage_v3_score) AS min_score, max(vantage_v3_score) AS max_score,
       avg(vantage_v3_score) AS mean_score, median(vantage_v3_score::DOUBLE) AS median_score
FROM credit_scores GROUP BY ALL
"""


def report_date_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members missing from each date who appear on both an earlier and a later date."""
    return score_quality.compute_coverage_by_date(
        Datasets(spark, data_dir).credit_scores()
    )


DATE_COVERAGE_SQL = f"""
WITH {LAKE_KEYS_CTE},
spans AS (SELECT member_uuid, min(trade_date) AS first_day, max(trade_date) AS last_day FROM lake_keys GROUP BY ALL),
expected AS (FROM spans JOIN (SELECT DISTINCT trade_date FROM lake_keys) ON trade_date BETWEEN first_day AND last_day)
SELECT trade_date, count(k.member_uuid) AS member_count, count(*) FILTER (trade_date = first_day) AS first_seen,
       count(*) FILTER (trade_date = last_day) AS last_seen, count(*) FILTER (k.member_uuid IS NULL) AS missing_members
FROM expected LEFT JOIN lake_keys k USING (member_uuid, trade_date) GROUP BY ALL
"""


def report_monthly_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the score distribution with the population stability index (PSI)."""
    return score_quality.compute_monthly_psi(Datasets(spark, data_dir).credit_scores())


MONTHLY_STABILITY_SQL = """
WITH banded AS (
    SELECT date_trunc('month', trade_date)::DATE AS trade_month,
           least(greatest(floor((vantage_v3_score::BIGINT - 300) / 50), 0), 10) AS band, count(*) AS band_rows
    FROM credit_scores WHERE vantage_v3_score IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL
),
grid AS (SELECT trade_month, sum(band_rows)::BIGINT AS score_count, unnest(range(11)) AS band FROM banded GROUP BY 1),
shares AS (
    SELECT trade_month, score_count, (coalesce(band_rows, 0) + 1) / (score_count + 11) AS p,
           lag(p) OVER months AS q, lag(trade_month) OVER months AS previous_month
    FROM grid LEFT JOIN banded USING (trade_month, band) WINDOW months AS (PARTITION BY band ORDER BY trade_month)
)
SELECT trade_month, score_count, previous_month, sum((p - q) * ln(p / q)) AS stability_index FROM shares GROUP BY ALL
"""


def report_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report month-over-month member migration between score bands."""
    return score_quality.compute_band_migration(
        Datasets(spark, data_dir).credit_scores()
    )


BAND_MOVES_SQL = f"""
WITH {LAKE_KEYS_CTE},
closing AS (
    SELECT member_uuid, date_trunc('month', trade_date)::DATE AS trade_month,
           least(greatest(floor((arg_max(vantage_v3_score, trade_date)::BIGINT - 300) / 50), 0), 10)::INT AS band
    FROM lake_keys WHERE vantage_v3_score IS NOT NULL GROUP BY 1, 2
)
SELECT later.trade_month, earlier.band AS from_band, later.band AS to_band, count(*) AS member_count,
       count(*) / sum(count(*)) OVER (PARTITION BY later.trade_month, earlier.band) AS share
FROM closing later JOIN closing earlier
    ON later.member_uuid = earlier.member_uuid AND date_diff('month', earlier.trade_month, later.trade_month) = 1
GROUP BY 1, 2, 3
"""


def report_approx_member_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct member counts from stored sketches that later loads can append to."""
    sketches = member_sketches.sketch_months(Datasets(spark, data_dir).credit_scores())
    sketch_dir = new_scratch_path(spark, "member-sketches")
    sketches.write.mode("append").parquet(sketch_dir)
    return member_sketches.estimate_by_month(
        spark.read.schema(sketches.schema).parquet(sketch_dir)
    )


def report_frequent_update_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that occur in at least 1% of staged updates, such as placeholder member IDs and high-volume dates."""
    return find_heavy_hitters(
        Datasets(spark, data_dir).score_updates(),
        [*SCORE_SCHEMA.names, "score_segment"],
    )
