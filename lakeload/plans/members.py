"""Queries for member erasure requests."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs.erasure import SERVING, erase_members, iter_member_tables
from lakeload.jobs.serving_export import get_serving_table
from lakeload.lake import MEMBER, TRADE_DATE
from lakeload.operators.responses import (
    flatten_responses,
    parse_lines,
    filter_valid_responses,
)
from lakeload.operators.score_lines import parse_score_records
from lakeload.plans.rehearsal import filled, new_database, create_scratch_lake
from lakeload.plans.sql_parts import BUREAU_CTES, RESPONSE_CTES
from lakeload.session import run_concurrently
from lakeload.sources.datasets import Datasets
from lakeload.sources.manifest import publish_manifest

WITHDRAWN_SUFFIX = "-withdrawn.csv"


def audit_member_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase the members listed in withdrawn bureau files and count erased and retained rows per store and date."""
    datasets = Datasets(spark, data_dir)
    lake = create_scratch_lake(spark)
    scores = datasets.credit_scores()
    responses = flatten_responses(
        filter_valid_responses(parse_lines(datasets.response_lines()))
    )
    database, *_ = run_concurrently(
        spark,
        [
            partial(new_database, datasets.serving_scores()),
            partial(filled, lake.responses(), responses),
            lambda: publish_manifest(
                filled(lake.scores_by_path(schema=scores.schema), scores)
            ),
        ],
    )
    withdrawn_df = parse_score_records(datasets.bureau()).where(
        F.col("file_path").endswith(WITHDRAWN_SUFFIX)
    )
    erased_counts = erase_members(lake, withdrawn_df, database)

    retained_by_store = {
        store: table.read().select(table.date_column, member_column)
        for store, table, member_column in iter_member_tables(lake)
    }
    retained_by_store[SERVING] = (
        get_serving_table(database).read(spark).select(TRADE_DATE, MEMBER)
    )
    retained_dfs = (
        df.toDF("row_date", "member").withColumn("store_name", F.lit(store))
        for store, df in retained_by_store.items()
    )
    audit_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        retained_dfs,
        erased_counts,
    )
    return audit_df.groupBy("store_name", "row_date").agg(
        F.zeroifnull(F.sum("erased_rows")).alias("erased_rows"),
        F.count_if(F.col("erased_rows").isNull()).alias("kept_rows"),
        F.count_distinct("member").alias("kept_members"),
    )


ERASURE_ACCOUNT_SQL = f"""
WITH {BUREAU_CTES}, {RESPONSE_CTES},
leaving AS (
    SELECT DISTINCT member_uuid AS member, true AS goes FROM records JOIN headers USING (file_id)
    WHERE ends_with(file_path, '-withdrawn.csv')
),
held AS (
    SELECT 'scores' AS store_name, trade_date AS row_date, member_uuid AS member FROM credit_scores
    UNION ALL SELECT 'serving', trade_date, member_uuid FROM serving_scores
    UNION ALL SELECT 'responses', request_date, external_entity_id FROM responses
)
SELECT store_name, row_date, count(goes) AS erased_rows, count(*) - count(goes) AS kept_rows,
       count(DISTINCT member) FILTER (goes IS NULL) AS kept_members
FROM held LEFT JOIN leaving USING (member) GROUP BY ALL
"""
