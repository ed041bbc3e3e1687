"""Table maintenance plans: create, overwrite, truncate, repair, publish and query stored tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.jobs import score_load
from lakeload.jobs.table_repair import repair_keys
from lakeload.lake import (
    HIGH_SCORE,
    SCORE,
    SCORE_KEY,
    SCORE_SCHEMA,
    SCORES_BY_PATH,
    TRADE_DATE,
    UPDATE_ORDER,
)
from lakeload.operators.keys import has_complete_key
from lakeload.operators.merge import merge_into
from lakeload.operators.responses import (
    flatten_responses,
    parse_lines,
    filter_valid_responses,
)
from lakeload.operators.score_history import get_latest_updates
from lakeload.operators.score_quality import compute_totals_by_date
from lakeload.plans.rehearsal import filled, create_scratch_lake
from lakeload.plans.sql_parts import RESPONSE_CTES, LATEST_UPDATES_CTE, build_merge_cte
from lakeload.session import checkpoint, run_concurrently, new_scratch_path
from lakeload.sources import catalog
from lakeload.sources.datasets import Datasets
from lakeload.sources.deliveries import read_csv, write_csv
from lakeload.sources.manifest import (
    audit_manifest,
    publish_manifest,
    read_from_manifest,
)


def create_and_describe_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the lake database and its three tables, and return their columns and row counts from the catalog."""
    datasets = Datasets(spark, data_dir)
    lake = create_scratch_lake(spark)
    scores_df = datasets.credit_scores().select(*SCORE_SCHEMA.names)
    table_loads = [
        (lake.scores_by_name(SCORES_BY_PATH, scores_df.schema), scores_df),
        (lake.scores_by_name(), scores_df),
        (
            lake.responses(),
            flatten_responses(
                filter_valid_responses(parse_lines(datasets.response_lines()))
            ),
        ),
    ]
    for table in run_concurrently(
        spark, [partial(filled, table.create(), df) for table, df in table_loads]
    ):
        # Every job calls create() at startup, so it must preserve the rows of an existing table.
        table.create()
    return catalog.describe_tables(spark, lake.database)


DESCRIBED_TABLES_SQL = f"""
WITH {RESPONSE_CTES},
tables AS (
    SELECT unnest(['credit_score_delta', 'credit_score_iceberg']) AS table_name, count(*) AS table_rows,
           ['member_uuid string', 'vantage_v3_score int', 'trade_date date'] AS declared
    FROM credit_scores
    UNION ALL
    SELECT 'mla_status', count(*),
           ['request_time timestamp', 'external_entity_id string', 'snapshot_id string', 'alert_codes string',
            'all_reason_codes string', 'score_codes string', 'request_date date']
    FROM responses
)
SELECT table_name, split_part(item, ' ', 1) AS column_name, split_part(item, ' ', 2) AS data_type,
       data_type = 'date' AS is_partition, table_rows
FROM (SELECT *, unnest(declared) AS item FROM tables)
"""


def compare_overwrite_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily totals after restating scores by full overwrite (``table``) and partition overwrite (``dates``)."""
    datasets = Datasets(spark, data_dir)
    lake = create_scratch_lake(spark)
    scores_df = datasets.credit_scores()
    restated_df = checkpoint(get_latest_updates(datasets.score_updates()))
    tables = {
        mode: lake.scores_by_name(f"restated_{mode}", scores_df.schema)
        for mode in ("table", "dates")
    }
    run_concurrently(
        spark,
        [
            lambda: filled(tables["table"], scores_df).overwrite(restated_df),
            lambda: filled(tables["dates"], scores_df).overwrite_partitions(
                restated_df
            ),
        ],
    )
    full_overwrite_df, partition_overwrite_df = (
        compute_totals_by_date(table.read()).select(
            F.lit(mode).alias("overwrite_mode"), "*"
        )
        for mode, table in tables.items()
    )
    return full_overwrite_df.union(partition_overwrite_df)


OVERWRITTEN_SQL = f"""
WITH {LATEST_UPDATES_CTE},
final_rows AS (
    SELECT unnest(['table', 'dates']) AS overwrite_mode, trade_date, vantage_v3_score FROM winners
    UNION ALL
    SELECT 'dates', trade_date, vantage_v3_score FROM credit_scores ANTI JOIN winners USING (trade_date)
)
SELECT overwrite_mode, trade_date, count(*) AS row_count, coalesce(sum(vantage_v3_score), 0)::BIGINT AS score_sum
FROM final_rows GROUP BY ALL
"""


def truncate_and_reload_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate the score table, reload it from the staged updates and return its rows."""
    datasets = Datasets(spark, data_dir)
    scores_df = datasets.credit_scores()
    table = filled(
        create_scratch_lake(spark).scores_by_path(schema=scores_df.schema), scores_df
    )
    table.truncate()
    merge_into(
        table,
        datasets.score_updates().where(has_complete_key(SCORE_KEY)),
        order_by=UPDATE_ORDER,
    )
    return table.read()


RELOADED_SQL = f"WITH {LATEST_UPDATES_CTE} SELECT member_uuid, vantage_v3_score, trade_date, score_segment FROM winners"


def run_score_table_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows with a duplicate or incomplete key and return the repaired score table."""
    scores_df = Datasets(spark, data_dir).credit_scores()
    lake = create_scratch_lake(spark)
    table = filled(lake.scores_by_path(schema=scores_df.schema), scores_df)
    repair_keys(table, [SCORE, "score_segment"], lake.quarantine_path(SCORES_BY_PATH))
    return table.read()


REPAIRED_SQL = """
SELECT * FROM credit_scores WHERE member_uuid IS NOT NULL AND trade_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY member_uuid, trade_date ORDER BY vantage_v3_score DESC NULLS LAST, score_segment DESC NULLS LAST
) = 1
"""


def merge_and_refresh_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge updates, refresh the manifest, and return each date's refresh state and totals read via the manifest."""
    datasets = Datasets(spark, data_dir)
    scores_df = datasets.credit_scores()
    table = filled(
        create_scratch_lake(spark).scores_by_path(schema=scores_df.schema), scores_df
    )
    publish_manifest(table)
    existing_partitions = table.partitions()
    written_partitions = merge_into(
        table,
        datasets.score_updates().where(has_complete_key(SCORE_KEY)),
        [SCORE],
        UPDATE_ORDER,
    )
    publish_manifest(table, written_partitions)
    partition = F.col(TRADE_DATE).cast("string")
    state = (
        F.when(partition.isin(written_partitions - existing_partitions), "new")
        .when(partition.isin(written_partitions), "refreshed")
        .otherwise("unchanged")
    )
    totals_df = compute_totals_by_date(read_from_manifest(table))
    return totals_df.select(
        TRADE_DATE, state.alias("manifest_state"), "row_count", "score_sum"
    )


REPUBLISHED_SQL = f"""
WITH {LATEST_UPDATES_CTE}, {build_merge_cte("credit_scores", "winners")}
SELECT trade_date,
       CASE WHEN NOT EXISTS (FROM winners w WHERE w.trade_date = merged.trade_date) THEN 'unchanged'
            WHEN EXISTS (FROM credit_scores c WHERE c.trade_date = merged.trade_date) THEN 'refreshed'
            ELSE 'new' END AS manifest_state,
       count(*) AS row_count, coalesce(sum(vantage_v3_score), 0)::BIGINT AS score_sum
FROM merged GROUP BY trade_date
"""


def audit_stale_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each date's manifest state as external readers would see it after an unpublished merge."""
    datasets = Datasets(spark, data_dir)
    table = filled(
        create_scratch_lake(spark).scores_by_path(), datasets.credit_scores()
    )
    publish_manifest(table)
    merge_into(
        table,
        datasets.score_updates().where(has_complete_key(SCORE_KEY)),
        order_by=UPDATE_ORDER,
    )
    return audit_manifest(table)


STALE_DATES_SQL = f"""
WITH {LATEST_UPDATES_CTE}
SELECT trade_date, CASE WHEN bool_and(stored) THEN 'current' WHEN bool_or(stored) THEN 'broken' ELSE 'behind' END
           AS manifest_state
FROM (SELECT trade_date, true AS stored FROM credit_scores UNION ALL SELECT trade_date, false FROM winners) GROUP BY ALL
"""


def query_high_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query high scores from the catalog table with SQL; the predicate is pushed down to the Parquet scan."""
    table = filled(
        create_scratch_lake(spark).scores_by_name(),
        Datasets(spark, data_dir).credit_scores(),
    )
    return score_load.get_high_scores(spark, table.name)


HIGH_SCORES_SQL = "SELECT member_uuid, vantage_v3_score, trade_date FROM credit_scores WHERE vantage_v3_score > 700"


def query_high_scores_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2022, 9, 15),
    end_date: date = date(2022, 10, 12),
) -> DataFrame:
    """Query high scores in a date range from a month-partitioned catalog table, pruning all other partitions."""
    table = filled(
        create_scratch_lake(spark).scores_by_name(monthly=True),
        Datasets(spark, data_dir).credit_scores(),
    )
    query = "SELECT * FROM {days} WHERE vantage_v3_score > :threshold"
    return spark.sql(
        query,
        args={"threshold": HIGH_SCORE},
        days=table.read_days(start_date, end_date),
    )


HIGH_SCORES_IN_DAYS_SQL = (
    f"{HIGH_SCORES_SQL} AND trade_date BETWEEN DATE '2022-09-15' AND DATE '2022-10-12'"
)


def read_scores_for_date(
    spark: SparkSession, data_dir: str, day: date = date(2022, 10, 12)
) -> DataFrame:
    """Read one date from the path-based score table, listing and scanning only that partition directory."""
    return filled(
        create_scratch_lake(spark).scores_by_path(),
        Datasets(spark, data_dir).credit_scores(),
    ).read_days(day, day)


SCORES_OF_DAY_SQL = """
SELECT member_uuid, vantage_v3_score, trade_date FROM credit_scores WHERE trade_date = DATE '2022-10-12'
"""


def round_trip_scores_via_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores to a CSV extract and read them back, preserving padding, quotes and leading zeros."""
    extract_path = new_scratch_path(spark, "extract")
    write_csv(Datasets(spark, data_dir).credit_scores(), extract_path)
    return read_csv(spark, extract_path)


SCORES_THROUGH_CSV_SQL = "SELECT nullif(COLUMNS(*)::VARCHAR, '') FROM credit_scores"
