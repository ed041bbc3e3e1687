"""Exports to a copy of the serving database, and the reconciliation that identifies which exports are needed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeload.jobs.serving_export import export_changes, export_date, get_serving_table
from lakeload.operators.reconcile import reconcile_lake_with_serving
from lakeload.operators.score_history import get_latest_updates
from lakeload.plans.rehearsal import filled, new_database, create_scratch_lake
from lakeload.plans.sql_parts import LAKE_KEYS_CTE, LATEST_UPDATES_CTE, build_merge_cte
from lakeload.session import run_concurrently
from lakeload.sources.datasets import Datasets

EXPORT_DAY = date(2022, 10, 12)


def run_serving_export(
    spark: SparkSession, data_dir: str, day: date = EXPORT_DAY
) -> DataFrame:
    """Export one trade date from the lake's score table and return the full serving table."""
    datasets = Datasets(spark, data_dir)
    lake = create_scratch_lake(spark)
    database, _ = run_concurrently(
        spark,
        [
            lambda: new_database(datasets.serving_scores()),
            lambda: filled(lake.scores_by_path(), datasets.credit_scores()),
        ],
    )
    export_date(lake, database, day)
    return get_serving_table(database).read(spark)


AFTER_EXPORT_SQL = f"""
WITH {LAKE_KEYS_CTE}, sent AS (FROM lake_keys WHERE trade_date = DATE '2022-10-12'), {build_merge_cte("serving_scores", "sent")}
SELECT * FROM merged
"""


def get_exported_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the late-arriving and corrected scores that are missing or different in the serving table."""
    datasets = Datasets(spark, data_dir)
    return export_changes(
        get_latest_updates(datasets.score_updates()),
        new_database(datasets.serving_scores()),
    )


EXPORTED_CHANGES_SQL = f"""
WITH {LATEST_UPDATES_CTE}
SELECT member_uuid, trade_date, if(s.trade_date IS NULL, 'insert', 'update') AS action,
       s.vantage_v3_score AS old_score, w.vantage_v3_score AS new_score
FROM winners w LEFT JOIN serving_scores s USING (member_uuid, trade_date)
WHERE action = 'insert' OR old_score IS DISTINCT FROM new_score
"""


def reconcile_serving_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake's scores with the serving table for each trade date."""
    datasets = Datasets(spark, data_dir)
    return reconcile_lake_with_serving(
        datasets.credit_scores(), datasets.serving_scores()
    )


SYNC_BY_DATE_SQL = f"""
WITH {LAKE_KEYS_CTE},
compared AS (
    SELECT trade_date,
           CASE WHEN s.trade_date IS NULL THEN 'lake' WHEN l.trade_date IS NULL THEN 'serving'
                WHEN l.vantage_v3_score IS DISTINCT FROM s.vantage_v3_score THEN 'different' ELSE 'equal' END AS state
    FROM lake_keys l FULL JOIN serving_scores s USING (member_uuid, trade_date)
)
SELECT trade_date, count(*) FILTER (state = 'equal') AS equal_keys,
       count(*) FILTER (state = 'different') AS different_keys, count(*) FILTER (state = 'lake') AS lake_only_keys,
       count(*) FILTER (state = 'serving') AS serving_only_keys, bool_and(state = 'equal') AS in_sync
FROM compared GROUP BY ALL
"""
