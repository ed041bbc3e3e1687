"""Queries over the delivered bureau files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeload.lake import SCORE_KEY, SCORE_SCHEMA
from lakeload.operators import (
    attributes,
    delivery_checks,
    identity,
    privacy,
    reconcile,
    score_lines,
)
from lakeload.operators.score_model import ScoreModel
from lakeload.plans.sql_parts import ACCEPTED_CTE, ATTRIBUTE_CTES, BUREAU_CTES, PII_CTE
from lakeload.session import checkpoint, new_scratch_path
from lakeload.sources.datasets import Datasets
from lakeload.sources.quarantine import write_quarantine

TRAINING_CUTOFF = date(2022, 11, 16)


def file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the columns, records, malformed lines and blank lines in each file."""
    return delivery_checks.file_shapes(Datasets(spark, data_dir).bureau())


FILE_SHAPES_SQL = f"""
WITH {BUREAU_CTES}
SELECT file_id, len(names)::INT AS column_count,
       count(*) FILTER (kind = 'record') AS record_count,
       count(*) FILTER (kind = 'malformed') AS malformed_count,
       count(*) FILTER (kind = 'blank') AS blank_count
FROM headers LEFT JOIN line_kinds USING (file_id) GROUP BY ALL
"""


def column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each file from all of its values."""
    return delivery_checks.infer_types(Datasets(spark, data_dir).bureau())


COLUMN_TYPES_SQL = rf"""
WITH {BUREAU_CTES},
typed AS (
    SELECT file_id, place, regexp_full_match(val, '[+-]?[0-9]+') AS whole,
           whole AND try_cast(val AS INT) IS NOT NULL AS is_int,
           whole AND try_cast(val AS BIGINT) IS NOT NULL AS is_bigint,
           regexp_full_match(val, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_double
    FROM fields WHERE val IS NOT NULL
)
SELECT file_id, place AS column_position, name AS column_name,
       CASE WHEN bool_and(is_int) THEN 'int' WHEN bool_and(is_bigint) THEN 'bigint'
            WHEN bool_and(is_double) THEN 'double' ELSE 'string' END AS inferred_type,
       count(whole) AS value_count
FROM header_columns LEFT JOIN typed USING (file_id, place) GROUP BY ALL
"""


def get_delivered_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member, score and date of every well-formed line in the lake's schema, before validation."""
    return score_lines.parse_score_records(Datasets(spark, data_dir).bureau()).select(
        "line_id", *SCORE_SCHEMA.names
    )


DELIVERED_SCORES_SQL = f"WITH {BUREAU_CTES} SELECT line_id, member_uuid, vantage_v3_score, trade_date FROM records"


def get_score_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected score lines and their rejection reasons to a quarantine table, then read them back."""
    validated_lines = checkpoint(
        score_lines.validate_lines(Datasets(spark, data_dir).bureau())
    )
    rejected_lines = score_lines.get_rejected_lines(validated_lines).select(
        "line_id", "file_id", "reason"
    )
    quarantine_path = new_scratch_path(spark, "quarantine")
    write_quarantine(rejected_lines, quarantine_path, "file_id")
    return (
        spark.read.schema(rejected_lines.schema)
        .parquet(quarantine_path)
        .select(*rejected_lines.columns)
    )


SCORE_REJECTS_SQL = f"""
WITH {BUREAU_CTES},
reasons AS (
    SELECT line_id, file_id, 'malformed' AS reason FROM line_kinds WHERE kind = 'malformed'
    UNION ALL
    SELECT line_id, file_id,
           CASE WHEN NOT has_columns THEN 'missing_column'
                WHEN member_uuid IS NULL THEN 'no_member'
                WHEN trade_date IS NULL THEN 'bad_date'
                WHEN count(DISTINCT coalesce(vantage_v3_score::VARCHAR, ''))
                     OVER (PARTITION BY file_id, member_uuid, trade_date) > 1 THEN 'conflict' END
    FROM records
)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""


def leaked_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the columns that would still contain social security numbers after scrubbing."""
    return privacy.find_leaks(Datasets(spark, data_dir).bureau())


LEAKED_NUMBERS_SQL = rf"""
WITH {BUREAU_CTES}, {PII_CTE}
SELECT file_id, place AS column_position, name AS column_name, count(*) AS hit_count, min(line_id) AS first_line_id
FROM fields JOIN kept_columns USING (file_id, place)
WHERE regexp_matches(val, '(^|\D)\d\d\d-\d\d-\d\d\d\d($|\D)') GROUP BY ALL
"""


def missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each file against the lake's score table to show how much of it is already loaded."""
    datasets = Datasets(spark, data_dir)
    return reconcile.reconcile_deliveries_with_lake(
        datasets.bureau(), datasets.credit_scores()
    )


MISSED_LOADS_SQL = f"""
WITH {BUREAU_CTES},
entries AS (
    SELECT r.file_id, bool_or(s.trade_date IS NOT NULL) AS known,
           bool_or(s.vantage_v3_score IS NOT DISTINCT FROM r.vantage_v3_score) AS same
    FROM records r LEFT JOIN credit_scores s USING (member_uuid, trade_date)
    WHERE has_columns AND r.member_uuid IS NOT NULL AND r.trade_date IS NOT NULL
    GROUP BY r.file_id, r.member_uuid, r.trade_date, r.vantage_v3_score
)
SELECT file_id, count(known) AS entry_count, count(*) FILTER (NOT known) AS missing_count,
       count(*) FILTER (known AND same) AS equal_count, count(*) FILTER (known AND NOT same) AS different_count
FROM bureau_files LEFT JOIN entries USING (file_id) GROUP BY ALL
"""


def audit_resent_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, resent and corrected scores in each file."""
    return reconcile.deliveries_against_earlier(Datasets(spark, data_dir).bureau())


RESENT_SCORES_SQL = f"""
WITH {BUREAU_CTES}, {ACCEPTED_CTE},
compared AS (
    SELECT a.file_id, e.file_id IS NULL AS is_new, a.vantage_v3_score IS NOT DISTINCT FROM e.vantage_v3_score AS same
    FROM accepted a LEFT JOIN accepted e
        ON a.member_uuid = e.member_uuid AND a.trade_date = e.trade_date
       AND (e.received_at, e.file_id) < (a.received_at, a.file_id)
    QUALIFY row_number() OVER (
        PARTITION BY a.file_id, a.member_uuid, a.trade_date ORDER BY e.received_at DESC, e.file_id DESC
    ) = 1
)
SELECT file_id, count(*) FILTER (is_new) AS new_keys, count(*) FILTER (NOT is_new AND same) AS repeated_keys,
       count(*) FILTER (NOT is_new AND NOT same) AS corrected_keys
FROM bureau_files LEFT JOIN compared USING (file_id) GROUP BY ALL
"""


def build_attribute_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every credit attribute across all files."""
    return attributes.profile_attributes(Datasets(spark, data_dir).bureau())


ATTRIBUTE_PROFILE_SQL = f"""
WITH {BUREAU_CTES}, {ATTRIBUTE_CTES}
SELECT column_name, count(line_id) AS row_count, count(line_id) - count(val) AS null_count,
       count(val) - count(number) AS unreadable_count, count(DISTINCT number) AS distinct_count,
       min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value, stddev_samp(number) AS stddev_value
FROM attribute_names LEFT JOIN attribute_fields USING (column_name) GROUP BY ALL
"""


def attribute_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate distinct count, median and 95th percentile of every credit attribute."""
    return attributes.estimate_attributes(Datasets(spark, data_dir).bureau())


def attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each attribute's monthly fill rate and mean with the previous month's."""
    return attributes.attribute_drift(Datasets(spark, data_dir).bureau())


ATTRIBUTE_DRIFT_SQL = f"""
WITH {BUREAU_CTES}, {ATTRIBUTE_CTES},
dated AS (SELECT line_id, date_trunc('month', trade_date)::DATE AS trade_month FROM records WHERE trade_date NOTNULL),
grid AS (
    SELECT trade_month, count(*) AS line_count, unnest((SELECT list(column_name) FROM attribute_names)) AS column_name
    FROM dated GROUP BY trade_month
),
sums AS (
    SELECT trade_month, column_name, count(number) AS filled, avg(number) AS mean_value
    FROM dated JOIN attribute_fields USING (line_id) GROUP BY ALL
)
SELECT trade_month, column_name, line_count, coalesce(filled, 0) / line_count AS fill_rate, mean_value,
       lag(fill_rate) OVER months AS previous_fill_rate, lag(mean_value) OVER months AS previous_mean
FROM grid LEFT JOIN sums USING (trade_month, column_name)
WINDOW months AS (PARTITION BY column_name ORDER BY trade_month)
"""


def get_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of member ids linked by the bureau's person token."""
    return identity.identity_groups(
        identity.member_pins(Datasets(spark, data_dir).bureau())
    )


IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE {BUREAU_CTES},
pairs AS MATERIALIZED (SELECT DISTINCT member_uuid, pin FROM records WHERE member_uuid IS NOT NULL),
reached AS (
    SELECT member_uuid, member_uuid AS other FROM pairs
    UNION
    SELECT reached.member_uuid, sharing.member_uuid
    FROM reached JOIN pairs own ON own.member_uuid = reached.other JOIN pairs sharing USING (pin)
)
SELECT reached.member_uuid, min(other) AS group_member,
       count(DISTINCT other) AS group_size, count(DISTINCT pin) AS pin_count
FROM reached JOIN pairs ON pairs.member_uuid = reached.other GROUP BY ALL
"""


def train_and_predict_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on labelled records dated before ``cutoff``, save it, and predict scores for all other records."""
    feed = Datasets(spark, data_dir).bureau()
    model = ScoreModel.train(feed, cutoff)
    model.save(spark, new_scratch_path(spark, "score-model"))
    return model.estimate(feed, trained_before=cutoff).drop(*SCORE_KEY)
