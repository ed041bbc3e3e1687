"""Queries on the screening service's responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeload.operators import responses
from lakeload.operators.documents import discover_schema
from lakeload.operators.responses import ENTITY_ID_COLUMN
from lakeload.operators.score_history import join_scores_as_of
from lakeload.plans.sql_parts import RESPONSE_CTES
from lakeload.session import checkpoint
from lakeload.sources.datasets import Datasets


def _read_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return responses.filter_valid_responses(
        responses.parse_lines(Datasets(spark, data_dir).response_lines())
    )


def flat_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the well-formed responses from all files to one row each, keeping the source line ID."""
    return responses.flatten_responses(
        _read_valid_responses(spark, data_dir), "line_id"
    )


FLAT_ROWS_SQL = f"WITH {RESPONSE_CTES} SELECT * EXCLUDE (file_name) FROM flat_responses"


def json_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the nested schema of the responses by counting occurrences of each JSON path and type."""
    return discover_schema(Datasets(spark, data_dir).response_lines())


JSON_PATHS_SQL = f"""
WITH RECURSIVE {RESPONSE_CTES},
nodes AS (
    SELECT line_id, NULL::VARCHAR AS json_path, doc AS node FROM response_kinds WHERE kind = 'record'
    UNION ALL
    SELECT line_id, if(json_type(node) = 'ARRAY', json_path || '[]', concat_ws('.', json_path, child.key)), child.value
    FROM nodes, LATERAL json_each(node) AS child WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT json_path,
       CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
            WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(node)) END AS json_type,
       count(*) AS value_count, count(DISTINCT line_id) AS line_count
FROM nodes WHERE json_path IS NOT NULL GROUP BY ALL
"""


def code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and distinct entities per day for each alert, reason and score code."""
    return responses.count_codes_by_day(_read_valid_responses(spark, data_dir))


CODE_COUNTS_SQL = f"""
WITH {RESPONSE_CTES},
codes AS (
    SELECT line_id, request_date, external_entity_id, code_list, unnest(listed) AS code
    FROM responses UNPIVOT (listed FOR code_list IN (alert_codes, all_reason_codes, score_codes))
)
SELECT request_date, code_list, code,
       count(DISTINCT line_id) AS response_count, count(DISTINCT external_entity_id) AS entity_count
FROM codes WHERE code IS NOT NULL GROUP BY ALL
"""


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entity's current screening status from its most recent response."""
    return responses.get_latest_status(_read_valid_responses(spark, data_dir))


LATEST_STATUS_SQL = f"""
WITH {RESPONSE_CTES}
SELECT external_entity_id, request_time, snapshot_id, alert_codes, all_reason_codes, score_codes,
       count(*) OVER (PARTITION BY external_entity_id) AS response_count
FROM flat_responses WHERE request_time IS NOT NULL AND external_entity_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY external_entity_id ORDER BY request_time DESC, line_id DESC) = 1
"""


def score_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each response to the member's credit score as of the request date."""
    requests = checkpoint(
        flat_rows(spark, data_dir).select("line_id", ENTITY_ID_COLUMN, "request_date")
    )
    return join_scores_as_of(
        requests,
        Datasets(spark, data_dir).credit_scores(),
        ENTITY_ID_COLUMN,
        "request_date",
    )


SCORE_AT_REQUEST_SQL = f"""
WITH {RESPONSE_CTES}
SELECT line_id, external_entity_id, request_date, trade_date AS score_date, vantage_v3_score
FROM responses LEFT JOIN (FROM credit_scores WHERE vantage_v3_score IS NOT NULL)
    ON member_uuid = external_entity_id AND trade_date <= request_date
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY trade_date DESC, vantage_v3_score DESC) = 1
"""
