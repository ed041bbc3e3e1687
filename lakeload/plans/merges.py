"""Queries that merge staged updates into a copy of the score table and audit the results."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.errors import DuplicateKeys
from lakeload.functions.times import month_start
from lakeload.lake import SCORE, SCORE_KEY, TRADE_DATE, UPDATE_ORDER
from lakeload.operators import merge_audit
from lakeload.operators.keys import has_complete_key
from lakeload.operators.merge import (
    merge_by_table_name,
    merge_into,
    deduplicate_source,
    preview_merge,
)
from lakeload.plans.rehearsal import filled, create_scratch_lake
from lakeload.plans.sql_parts import LAKE_KEYS_CTE, LATEST_UPDATES_CTE, build_merge_cte
from lakeload.sources.datasets import Datasets
from lakeload.sources.table import LakeTable

log = logging.getLogger(__name__)

_KEYLESS = "keyless AS (SELECT DISTINCT * FROM score_updates WHERE member_uuid IS NULL OR trade_date IS NULL)"
_PAIRED = f"""
{LATEST_UPDATES_CTE}, {_KEYLESS},
paired AS (
    SELECT member_uuid, trade_date, t.stored IS NOT NULL AS stored, s.update_id IS NOT NULL AS sent,
           t.vantage_v3_score AS old_score, if(sent, s.vantage_v3_score, t.vantage_v3_score) AS new_score,
           t.score_segment AS old_segment, s.score_segment AS sent_segment
    FROM (SELECT *, true AS stored FROM credit_scores) t
    FULL JOIN (FROM winners UNION ALL FROM keyless) s USING (member_uuid, trade_date)
)"""


def run_upsert(spark: SparkSession, data_dir: str, times: int = 1) -> DataFrame:
    """Upsert all updates by table path and return the table. Matched rows take all columns from their latest update."""
    datasets = Datasets(spark, data_dir)
    scores = datasets.credit_scores()
    table = filled(
        create_scratch_lake(spark).scores_by_path(schema=scores.schema), scores
    )
    for _ in range(times):
        merge_into(table, datasets.score_updates(), order_by=UPDATE_ORDER)
    return table.read()


UPSERTED_SQL = f"""
WITH {_PAIRED}
SELECT member_uuid, new_score AS vantage_v3_score, trade_date, if(sent, sent_segment, old_segment) AS score_segment
FROM paired
"""


def replay_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same upsert twice and return the table. The upsert is idempotent except that updates with a null key
    are inserted again, which is why the load jobs reject them."""
    return run_upsert(spark, data_dir, times=2)


UPSERTED_TWICE_SQL = f"""
{UPSERTED_SQL} UNION ALL SELECT member_uuid, vantage_v3_score, trade_date, score_segment FROM keyless
"""


def upsert_score_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a view of all updates by table name and return the table. Only the score is updated in matched rows."""
    datasets = Datasets(spark, data_dir)
    lake = create_scratch_lake(spark)
    scores = datasets.credit_scores()
    table = filled(lake.scores_by_name(schema=scores.schema), scores)
    view_name = f"updates_for_{lake.database}"
    datasets.score_updates().createTempView(view_name)
    try:
        merge_by_table_name(
            spark,
            table.name,
            f"SELECT * FROM {view_name}",
            update=[SCORE],
            order_by=UPDATE_ORDER,
        )
    finally:
        spark.catalog.dropTempView(view_name)
    return table.read()


SCORES_UPDATED_SQL = f"""
WITH {_PAIRED}
SELECT member_uuid, new_score AS vantage_v3_score, trade_date, if(stored, old_segment, sent_segment) AS score_segment
FROM paired
"""


def get_merged_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily updates into a table partitioned by month and return its monthly totals."""
    datasets = Datasets(spark, data_dir)
    scores = datasets.credit_scores()
    table = filled(
        create_scratch_lake(spark)
        .scores_by_path(schema=scores.schema, monthly=True)
        .create(),
        scores,
    )
    written_partitions = merge_into(
        table,
        datasets.score_updates().where(has_complete_key(SCORE_KEY)),
        [SCORE],
        UPDATE_ORDER,
    )
    grouped_by_month = table.read().groupBy(
        month_start(F.col(TRADE_DATE)).alias("trade_month")
    )
    return grouped_by_month.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(TRADE_DATE).alias("date_count"),
        F.zeroifnull(F.sum(SCORE)).alias("score_sum"),
    ).withColumn(
        "touched",
        F.col("trade_month").cast("string").isin(written_partitions).eqNullSafe(True),
    )


MONTH_TOTALS_SQL = f"""
WITH {LATEST_UPDATES_CTE}, {build_merge_cte("credit_scores", "winners")}
SELECT date_trunc('month', trade_date)::DATE AS trade_month, count(*) AS row_count,
       count(DISTINCT trade_date) AS date_count, coalesce(sum(merged.vantage_v3_score), 0)::BIGINT AS score_sum,
       count(update_id) > 0 AS touched
FROM merged LEFT JOIN winners USING (member_uuid, trade_date) GROUP BY ALL
"""


def dry_run_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rows the merge would update, insert or leave unchanged, without writing anything."""
    datasets = Datasets(spark, data_dir)
    source = deduplicate_source(
        datasets.score_updates().select(*SCORE_KEY, *UPDATE_ORDER, SCORE),
        SCORE_KEY,
        UPDATE_ORDER,
    )
    return preview_merge(
        datasets.credit_scores().select(*SCORE_KEY, SCORE), source, SCORE_KEY
    ).select(
        *SCORE_KEY,
        "action",
        F.col("before")[SCORE].alias("old_score"),
        F.col("after")[SCORE].alias("new_score"),
    )


PLANNED_ACTIONS_SQL = f"""
WITH {_PAIRED}
SELECT member_uuid, trade_date, CASE WHEN NOT stored THEN 'insert' WHEN sent THEN 'update' ELSE 'keep' END AS action,
       old_score, new_score
FROM paired
"""


def report_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate merge keys in each batch. First attempt a merge with no deduplication order into an empty
    table whose key includes the batch date, and log any ``DuplicateKeys`` error."""
    updates = Datasets(spark, data_dir).score_updates()
    batch_table = LakeTable(
        spark,
        create_scratch_lake(spark).path("batches"),
        updates.schema,
        "batch_date",
        merge_audit.BATCH_SCORE_KEY,
    )
    try:
        merge_into(batch_table.create(), updates)
    except DuplicateKeys as exc:
        log.info("the batches need a rule for winners: %s", exc)
    return merge_audit.find_duplicate_keys(updates)


DUPLICATE_KEYS_SQL = """
SELECT batch_date, member_uuid, trade_date, count(*) AS row_count, count(DISTINCT update_id) AS update_count,
       count(DISTINCT coalesce(vantage_v3_score::VARCHAR, '')) AS score_count,
       max(update_id) AS winning_update_id, first(vantage_v3_score ORDER BY update_id DESC) AS winning_score
FROM score_updates WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merge metrics for each batch, including the table's row count after the merge."""
    datasets = Datasets(spark, data_dir)
    return merge_audit.compute_batch_metrics(
        datasets.credit_scores(), datasets.score_updates()
    )


BATCH_COUNTS_SQL = """
WITH first_batches AS (
    SELECT min(batch_date) AS batch_date
    FROM score_updates ANTI JOIN credit_scores USING (member_uuid, trade_date)
    WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL GROUP BY member_uuid, trade_date
),
batches AS (
    SELECT batch_date, count(*) AS source_rows, count(*) FILTER (NOT keyed) AS rejected_rows,
           count(DISTINCT (member_uuid, trade_date)) FILTER (keyed) AS all_keys,
           (SELECT count(*) FROM first_batches f WHERE f.batch_date = u.batch_date) AS inserted_keys,
           count(DISTINCT trade_date) FILTER (keyed) AS touched_dates
    FROM (SELECT *, member_uuid IS NOT NULL AND trade_date IS NOT NULL AS keyed FROM score_updates) u
    GROUP BY batch_date
)
SELECT batch_date, source_rows, rejected_rows, all_keys - inserted_keys AS matched_keys, inserted_keys, touched_dates,
       ((SELECT count(*) FROM credit_scores) + sum(inserted_keys) OVER (ORDER BY batch_date))::BIGINT AS table_rows
FROM batches
"""


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch's changes, excluding no-op updates, so that overwritten scores can be audited."""
    datasets = Datasets(spark, data_dir)
    return merge_audit.build_change_log(
        datasets.credit_scores(), datasets.score_updates()
    )


CHANGE_LOG_SQL = f"""
WITH {LAKE_KEYS_CTE},
steps AS (
    SELECT * FROM score_updates WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY batch_date, member_uuid, trade_date ORDER BY update_id DESC) = 1
),
compared AS (
    SELECT s.batch_date, s.member_uuid, s.trade_date,
           if(coalesce(earlier.trade_date, t.trade_date) IS NULL, 'insert', 'update') AS change_type,
           if(earlier.trade_date IS NULL, t.vantage_v3_score, earlier.vantage_v3_score) AS old_score,
           s.vantage_v3_score AS new_score
    FROM steps s LEFT JOIN lake_keys t USING (member_uuid, trade_date)
    ASOF LEFT JOIN steps earlier
        ON s.member_uuid = earlier.member_uuid AND s.trade_date = earlier.trade_date
       AND s.batch_date > earlier.batch_date
)
SELECT * FROM compared WHERE change_type = 'insert' OR old_score IS DISTINCT FROM new_score
"""


def report_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival lag and existing row count for each trade date affected by each batch."""
    datasets = Datasets(spark, data_dir)
    return merge_audit.summarise_late_arrivals(
        datasets.credit_scores(), datasets.score_updates()
    )


LATE_ARRIVALS_SQL = f"""
WITH {LAKE_KEYS_CTE}
SELECT batch_date, u.trade_date, (batch_date - u.trade_date)::INT AS lag_days,
       count(DISTINCT u.member_uuid) AS member_count, count(DISTINCT t.member_uuid) AS stored_members,
       (SELECT count(*) FROM credit_scores c WHERE c.trade_date = u.trade_date) AS stored_rows
FROM score_updates u LEFT JOIN lake_keys t USING (member_uuid, trade_date)
WHERE u.member_uuid IS NOT NULL AND u.trade_date IS NOT NULL GROUP BY batch_date, u.trade_date
"""
