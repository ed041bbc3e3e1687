"""Erase members from the lake tables and the serving database, and report the deleted row counts.

Every step is idempotent, so an interrupted erasure can be completed by rerunning it. Delivered files and the
quarantine are not member tables and are left to their own retention policies.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.jobs.serving_export import get_serving_table
from lakeload.jobs.wide_load import list_stored_attributes, get_wide_table
from lakeload.lake import (
    MEMBER,
    RESPONSES,
    SCORES_BY_NAME,
    SCORES_BY_PATH,
    TRADE_DATE,
    Lake,
)
from lakeload.operators.responses import ENTITY_ID_COLUMN
from lakeload.session import run_concurrently, create_small_df, stored
from lakeload.sources.connections import Database
from lakeload.sources.manifest import refresh_manifest
from lakeload.sources.partitioned import find_orphaned_staging_dirs
from lakeload.sources.storage import Storage, escape_glob
from lakeload.sources.table import LakeTable

log = logging.getLogger(__name__)

SERVING = "serving"

_STORE_NAMES = {SCORES_BY_PATH: "scores", RESPONSES: "responses"}

PartitionCounts = list[tuple[date | None, int]]


def _get_default_tables(lake: Lake) -> list[LakeTable]:
    """Return the tables that the jobs maintain, located by path in case they were registered in another database."""
    monthly_glob = f"{escape_glob(lake.path(SCORES_BY_NAME))}/{TRADE_DATE}_month=*"
    tables = [
        lake.scores_by_path(),
        lake.load_history(),
        lake.score_origins(),
        lake.scores_by_path(
            SCORES_BY_NAME,
            monthly=Storage(lake.spark, lake.root).count_matches(monthly_glob) > 0,
        ),
        replace(lake.responses(), name=None),
    ]
    existing = [table.with_stored_columns() for table in tables if table.exists()]
    return (
        [*existing, get_wide_table(lake, list_stored_attributes(lake))]
        if get_wide_table(lake, []).exists()
        else existing
    )


def iter_member_tables(lake: Lake) -> Iterator[tuple[str, LakeTable, str]]:
    """Yield the store name, table and member column name for each lake table that has a member column."""
    for path, table in {
        table.path: table
        for table in [*_get_default_tables(lake), *lake.named_tables()]
    }.items():
        relative_path = path.removeprefix(f"{lake.path()}/")
        if member_column := next(
            (name for name in (MEMBER, ENTITY_ID_COLUMN) if name in table.schema.names),
            None,
        ):
            yield _STORE_NAMES.get(relative_path, relative_path), table, member_column


def _erase_from_table(
    table: LakeTable, member: str, members: DataFrame
) -> PartitionCounts:
    """Delete rows matched on the ``member`` column alone, rewrite only the affected partitions, and return counts by date."""
    member_ids_df = members.toDF(member)
    matched_df = (
        table.create()
        .read_partitions(table.partitions())
        .join(member_ids_df, member, "left_semi")
    )
    date_col = column(table.date_column)
    date_counts = (
        matched_df.groupBy(
            date_col, table.partition_of(date_col).cast("string").alias("first_day")
        )
        .count()
        .collect()
    )
    affected_partitions = {row.first_day for row in date_counts}
    table.replace_partitions(
        table.read_partitions(affected_partitions).join(
            member_ids_df, member, "left_anti"
        ),
        affected_partitions,
    )
    refresh_manifest(table)
    for staging_dir in find_orphaned_staging_dirs(table.spark, table.path):
        log.warning(
            "%s is left from an interrupted write and may still hold erased rows; remove it",
            staging_dir,
        )
    return [(row_date, count) for row_date, _, count in date_counts]


def _erase_from_database(database: Database, members: DataFrame) -> PartitionCounts:
    """Delete the members' serving rows and return counts by date. Count first, since a retried task would find no rows."""
    table = get_serving_table(database)
    date_counts = table.look_up(members).groupBy(TRADE_DATE).count().collect()
    table.delete(members)
    return list(map(tuple, date_counts))


def erase_members(lake: Lake, members: DataFrame, database: Database) -> DataFrame:
    """Delete all rows for the ``member_uuid`` values in ``members`` from the serving table and every table in
    ``iter_member_tables``. ``members`` can be any size. IDs are matched exactly, and null IDs are ignored.

    Returns the ``erased_rows`` count for each ``store_name`` and ``row_date`` with deletions.
    """
    members = stored(
        members.select(MEMBER).where(F.col(MEMBER).isNotNull()).distinct(), "members"
    )
    erase_tasks = {SERVING: partial(_erase_from_database, database, members)}
    erase_tasks |= {
        store: partial(_erase_from_table, *table_and_column, members)
        for store, *table_and_column in iter_member_tables(lake)
    }
    counts_by_store = dict(
        zip(erase_tasks, run_concurrently(lake.spark, erase_tasks.values()))
    )
    for store, date_counts in counts_by_store.items():
        log.info("%s: erased %d rows", store, sum(count for _, count in date_counts))
    rows = (
        (store, *row)
        for store, date_counts in counts_by_store.items()
        for row in date_counts
    )
    return create_small_df(
        lake.spark, rows, "store_name string, row_date date, erased_rows bigint"
    )
