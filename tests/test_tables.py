"""Tests for lake tables, catalog registration, manifests and table repair."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from lakeload.errors import NoInput, TableMismatch
from lakeload.jobs.compaction import compact
from lakeload.jobs.table_repair import repair_keys
from lakeload.lake import SCORE, SCORE_SCHEMA, Lake
from lakeload.operators.merge import merge_into
from lakeload.sources import catalog
from lakeload.sources.manifest import (
    audit_manifest,
    read_manifest_entries,
    get_manifest_path,
    publish_manifest,
    read_from_manifest,
)
from lakeload.sources.table import LakeTable
from tests.support import (
    NOV_2,
    OCT_5,
    OCT_12,
    OCT_19,
    to_multiset,
    get_file_mtimes,
    to_local_path,
    scores,
    write_file,
)

PRIOR_YEAR_DATE = date(2021, 10, 12)
ROWS = [
    ("a", 1, OCT_5),
    ("b", 2, OCT_12),
    ("b", 2, OCT_12),
    ("c", 3, NOV_2),
    ("d", 4, PRIOR_YEAR_DATE),
    ("e", 5, None),
]


@pytest.fixture(params=["by path", "by name", "by path and month", "by name and month"])
def any_table(request, spark, lake):
    table_factory = (
        lake.scores_by_name if "name" in request.param else lake.scores_by_path
    )
    table = table_factory(monthly="month" in request.param).create()
    table.append(scores(spark, *ROWS))
    return table


@pytest.fixture
def table(spark, lake):
    scores_table = lake.scores_by_name()
    scores_table.append(scores(spark, *ROWS))
    return scores_table


def test_create_preserves_existing_rows(any_table):
    assert to_multiset(any_table.create().read()) == to_multiset(ROWS)


def test_truncated_table_preserves_schema_and_accepts_new_rows(spark, any_table):
    any_table.truncate()
    assert (any_table.read().count(), any_table.read().schema) == (0, SCORE_SCHEMA)
    merge_into(any_table, scores(spark, ROWS[0]))
    assert to_multiset(any_table.read()) == to_multiset(ROWS[:1])


def test_date_range_read_prunes_partitions_of_other_months(any_table):
    for path in to_local_path(any_table.path).glob("*/*.parquet"):
        if "=2022-10" not in path.parent.name:
            path.write_bytes(b"damaged on purpose")
    assert to_multiset(any_table.read_days(date(2022, 10, 6), OCT_19)) == to_multiset(
        ROWS[1:3]
    )
    assert any_table.read_days(date(2020, 1, 1), date(2020, 12, 31)).count() == 0


def test_overwrite_keeps_catalog_partitions_in_sync(spark, table):
    restated_rows = [("z", 9, OCT_12), ("z", 9, OCT_19)]
    table.overwrite_partitions(scores(spark, *restated_rows))
    assert to_multiset(table.read()) == to_multiset(
        [row for row in ROWS if row[2] != OCT_12] + restated_rows
    )
    assert catalog.list_partitions(spark, table.name) == table.partitions_of(
        table.read()
    )
    table.overwrite(scores(spark, *restated_rows))
    assert to_multiset(table.read()) == to_multiset(restated_rows)
    assert catalog.list_partitions(spark, table.name) == {str(OCT_12), str(OCT_19)}


def test_sync_registers_externally_written_partitions_once_without_rewriting(
    spark, table
):
    replace(table, name=None).append(scores(spark, ("z", 9, OCT_19), ("z", 9, OCT_5)))
    mtimes_before = get_file_mtimes(table.path)
    assert table.read_days(OCT_19, OCT_19).count() == 0
    assert catalog.sync_partitions(spark, table.name) == {str(OCT_19)}
    assert catalog.sync_partitions(spark, table.name) == set()
    assert table.read().count() == len(ROWS) + 2
    assert get_file_mtimes(table.path) == mtimes_before


def test_create_discovers_existing_partitions(lake, table):
    assert to_multiset(
        replace(table, name=lake.catalog_name("alias")).create().read()
    ) == to_multiset(ROWS)


@pytest.mark.parametrize("monthly", [False, True])
def test_table_layout_round_trips_through_catalog(spark, lake, monthly):
    table = lake.scores_by_name(monthly=monthly).create()
    assert LakeTable.from_catalog(spark, table.name) == table


def test_sql_query_hides_month_column_and_prunes_partitions(spark, lake):
    table = lake.scores_by_name(monthly=True)
    table.append(scores(spark, *ROWS))
    assert to_multiset(spark.sql(f"SELECT * FROM {table.name}")) == to_multiset(ROWS)
    for path in to_local_path(table.path).glob("*/*.parquet"):
        if "=2022-10" not in path.parent.name:
            path.write_bytes(b"damaged on purpose")
    query = f"SELECT * FROM {table.name} WHERE trade_date BETWEEN '2022-10-06' AND '2022-10-31'"
    assert to_multiset(spark.sql(query)) == to_multiset(ROWS[1:3])


def test_sql_query_includes_externally_registered_month_partitions(spark, lake):
    table = lake.scores_by_name(monthly=True).create()
    replace(table, name=None).append(scores(spark, *ROWS))
    catalog.sync_partitions(spark, table.stored_name)
    assert to_multiset(spark.table(table.name)) == to_multiset(ROWS)


def test_reopen_restores_catalog_tables_from_storage(spark, lake):
    tables = [
        lake.scores_by_name("by_day"),
        lake.scores_by_name("by_year_and_month", monthly=True),
    ]
    for table in tables:
        table.append(scores(spark, *ROWS))
    mtimes_before = get_file_mtimes(lake.path())
    # Unlike newSession(), this creates a session that does not share the original session's catalog.
    isolated_jvm_session = getattr(
        spark._jvm, "org.apache.spark.sql.classic.SparkSession"
    )(spark._jsc.sc())
    new_lake = Lake(
        SparkSession(spark.sparkContext, isolated_jvm_session), lake.root, lake.database
    )
    assert not new_lake.spark.catalog.databaseExists(lake.database)
    for _ in range(2):
        assert new_lake.reopen() == tables
        assert all(
            to_multiset(new_lake.spark.sql(f"SELECT * FROM {table.name}"))
            == to_multiset(ROWS)
            for table in tables
        )
    assert get_file_mtimes(lake.path()) == mtimes_before


def test_rejects_existing_table_name_with_different_path_or_schema(spark, lake, table):
    conflicting_table = replace(table, path=lake.path("elsewhere"))
    with pytest.raises(TableMismatch, match="registered at"):
        conflicting_table.create()
    with pytest.raises(TableMismatch, match="registered at"):
        conflicting_table.append(scores(spark, *ROWS))
    assert get_file_mtimes(conflicting_table.path) == {}
    with pytest.raises(TableMismatch, match="other columns"):
        replace(
            table, schema=StructType.fromDDL("member_uuid string, trade_date date")
        ).create()


def test_rejects_mixed_daily_and_monthly_partitioning(spark, any_table):
    with pytest.raises(TableMismatch, match="is partitioned by"):
        replace(any_table, name=None, monthly=not any_table.monthly).append(
            scores(spark, *ROWS)
        )
    assert to_multiset(any_table.read()) == to_multiset(ROWS)


@pytest.mark.parametrize(
    "foreign", ["_delta_log/0.json", "metadata/v1.metadata.json", "notes.txt"]
)
def test_truncate_and_read_reject_directory_with_unrecognized_files(lake, foreign):
    table = lake.scores_by_path()
    write_file(to_local_path(table.path) / foreign, "someone else's")
    mtimes_before = get_file_mtimes(table.path)
    for action in (table.truncate, lambda: table.read_days(OCT_5, OCT_5)):
        with pytest.raises(TableMismatch, match=foreign.split("/")[0]):
            action()
    assert get_file_mtimes(table.path) == mtimes_before


def test_describe_tables_excludes_temp_views(spark, lake, table):
    scores(spark).createOrReplaceTempView("passing_view")
    assert to_multiset(catalog.describe_tables(spark, lake.database)) == to_multiset(
        ("credit_score_iceberg", name, data_type, name == "trade_date", len(ROWS))
        for name, data_type in table.read().dtypes
    )


def test_unqualified_names_resolve_in_current_database(spark, lake, table):
    catalog.use_database(spark, lake.database, lake.path())
    try:
        assert spark.sql("SELECT * FROM credit_score_iceberg").count() == len(ROWS)
    finally:
        spark.catalog.setCurrentDatabase("default")


def test_manifest_read_excludes_unpublished_files(spark, any_table):
    publish_manifest(any_table)
    any_table.append(scores(spark, ("z", 9, OCT_12), ("z", 9, OCT_19)))
    assert to_multiset(read_from_manifest(any_table)) == to_multiset(ROWS)
    assert to_multiset(read_from_manifest(any_table, [None])) == to_multiset(ROWS[-1:])


def test_refreshed_manifest_lists_each_live_file_once(spark, table):
    publish_manifest(table)
    untouched_mtimes = get_file_mtimes(f"{get_manifest_path(table)}/trade_date={OCT_5}")
    publish_manifest(
        table, merge_into(table, scores(spark, ("b", 9, OCT_12), ("z", 9, OCT_19)))
    )
    listed_files = sorted(
        to_local_path(row.file_path) for row in read_manifest_entries(table).collect()
    )
    assert listed_files == sorted(
        to_local_path(table.path).glob("trade_date=*/*.parquet")
    )
    assert (
        get_file_mtimes(f"{get_manifest_path(table)}/trade_date={OCT_5}")
        == untouched_mtimes
    )


def test_reading_stale_or_missing_manifest_raises(spark, table):
    with pytest.raises(NoInput):
        read_from_manifest(table)
    publish_manifest(table)
    merge_into(table, scores(spark, ("b", 9, OCT_12)))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_from_manifest(table).collect()


def test_audit_distinguishes_broken_from_incomplete_manifests(spark, table):
    publish_manifest(table)
    merge_into(table, scores(spark, ("b", 9, OCT_12), ("z", 9, OCT_19)))
    table.append(scores(spark, ("z", 9, None)))
    stale_filter = "manifest_state <> 'current'"
    assert to_multiset(audit_manifest(table).where(stale_filter)) == to_multiset(
        [(OCT_12, "broken"), (OCT_19, "behind"), (None, "behind")]
    )
    publish_manifest(table)
    assert audit_manifest(table).where(stale_filter).isEmpty()


def test_compaction_preserves_rows_and_rewrites_only_fragmented_partitions(
    spark, any_table
):
    appended_rows = [("b", 2, OCT_12), ("z", 9, None)]
    any_table.append(scores(spark, *appended_rows))
    publish_manifest(any_table)
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(any_table.path).items()
        if "=2022-11" in path.parent.name
    }
    assert compact(any_table, small_file_bytes=1) == set()

    assert len(compact(any_table)) == 2
    assert (
        to_multiset(any_table.read())
        == to_multiset(read_from_manifest(any_table))
        == to_multiset(ROWS + appended_rows)
    )
    assert len(
        list(to_local_path(any_table.path).glob("trade_date*/*.parquet"))
    ) == len(any_table.partitions())
    assert untouched_mtimes.items() <= get_file_mtimes(any_table.path).items()
    assert compact(any_table) == set()


def test_repair_quarantines_only_duplicate_and_null_key_rows(spark, lake, any_table):
    any_table.append(
        scores(spark, ("b", None, OCT_12), ("b", 1, OCT_12), (None, 7, OCT_19))
    )
    publish_manifest(any_table)
    rows_before = to_multiset(any_table.read())
    quarantine_path = lake.quarantine_path("scores")
    untouched_mtimes = {
        path: mtime
        for path, mtime in get_file_mtimes(any_table.path).items()
        if "=2022-11" in path.parent.name
    }

    assert repair_keys(any_table, [SCORE], quarantine_path)
    assert (
        to_multiset(any_table.read())
        == to_multiset(read_from_manifest(any_table))
        == to_multiset(set(ROWS[:-1]))
    )
    assert (
        to_multiset(any_table.read())
        + to_multiset(spark.read.parquet(quarantine_path).select(*SCORE_SCHEMA.names))
        == rows_before
    )
    assert untouched_mtimes.items() <= get_file_mtimes(any_table.path).items()

    mtimes_after_repair = get_file_mtimes(lake.path())
    assert repair_keys(any_table, [SCORE], quarantine_path) == set()
    assert get_file_mtimes(lake.path()) == mtimes_after_repair


@pytest.mark.parametrize("stopped_at", ["overwrite_partitions", "truncate"])
def test_retrying_interrupted_repair_does_not_duplicate_quarantined_rows(
    spark, lake, table, monkeypatch, stopped_at
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    quarantine_path = lake.quarantine_path("scores")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LakeTable, stopped_at, raise_interrupt)
        repair_keys(table, [SCORE], quarantine_path)
    repair_keys(table, [SCORE], quarantine_path)
    assert to_multiset(table.read()) + to_multiset(
        spark.read.parquet(quarantine_path).select(*SCORE_SCHEMA.names)
    ) == to_multiset(ROWS)
