"""Tests for the score load jobs. All PII is synthetic test data."""

import pytest
from pyspark.sql import functions as F

from lakeload.errors import NoInput
from lakeload.jobs.batch_load import REJECTED_UPDATES, BatchJournal, load_batches
from lakeload.jobs.bronze_to_serving import bronze_to_serving
from lakeload.jobs.score_load import (
    REJECTED_LINES,
    get_high_scores,
    load_by_name,
    load_by_path,
)
from lakeload.jobs.wide_load import load_wide
from lakeload.lake import SCORE_SCHEMA
from lakeload.session import get_shared_dir
from lakeload.sources.manifest import read_from_manifest
from tests.support import (
    NOV_2,
    OCT_5,
    OCT_12,
    OCT_19,
    SCORE_HEADER,
    to_multiset,
    get_file_mtimes,
    scores,
    read_serving_rows,
    get_shuffled_columns,
    make_updates_df,
    write_file,
)

MALFORMED_LINE = "Doe,Jane,e,1,20221012"
LOADED_ROWS = [("a", None, OCT_12), ("b", 701, OCT_12), ("c", 700, OCT_19)]


@pytest.fixture
def bronze(tmp_path):
    write_file(
        tmp_path / "bronze/z-first.csv",
        f"Last Name,{SCORE_HEADER}",
        "Doe,a,650,20221012",
        "Doe,b,701,20221012",
        "Doe,b, 0701,20221012",
        "Doe,,600,20221012",
        "Doe,d,600,20220230",
        MALFORMED_LINE,
        received=10,
    )
    write_file(
        tmp_path / "bronze/a-second.csv",
        "trade_date,member uuid,vantage_v3_score",
        "20221012,a,unreadable",
        "20221012,b,800",
        "20221012,b,",
        "20221019,c,700",
        received=20,
    )
    write_file(
        tmp_path / "bronze/trial.csv",
        "Member UUID,TRADE_DATE",
        "b,20221012",
        received=30,
    )
    return str(tmp_path / "bronze")


def test_load_merges_reports_and_publishes_idempotently(spark, lake, bronze):
    lake.scores_by_path().append(scores(spark, ("a", 1, OCT_5), ("a", 1, OCT_12)))
    partition_mtimes = get_file_mtimes(
        f"{lake.scores_by_path().path}/trade_date={OCT_5}"
    )
    for _ in range(2):
        report = load_by_path(lake, bronze)
        assert to_multiset(read_from_manifest(report.table)) == to_multiset(
            [("a", 1, OCT_5), *LOADED_ROWS]
        )
        assert (report.written, report.row_count) == ({str(OCT_12), str(OCT_19)}, 4)
        shapes = [
            (item.column_count, item.record_count, item.malformed_count)
            for item in report.inputs
        ]
        assert shapes == [(4, 5, 1), (3, 4, 0), (2, 1, 0)]
        rejected_df = spark.read.parquet(lake.quarantine_path(REJECTED_LINES))
        expected_reasons = [
            "bad_date",
            "conflict",
            "conflict",
            "malformed",
            "missing_column",
            "no_member",
        ]
        assert sorted(row.reason for row in rejected_df.collect()) == expected_reasons
    assert (
        get_file_mtimes(f"{report.table.path}/trade_date={OCT_5}") == partition_mtimes
    )


def test_quarantine_identifies_lines_by_hash_without_storing_pii(spark, lake, bronze):
    load_by_path(lake, bronze)
    rejected_df = spark.read.parquet(lake.quarantine_path(REJECTED_LINES))
    assert "Doe" not in str(rejected_df.collect()) and "Jane" not in str(
        rejected_df.collect()
    )
    assert (
        rejected_df.where(F.col("line_hash") == F.xxhash64(F.lit(MALFORMED_LINE)))
        .first()
        .reason
        == "malformed"
    )


@pytest.mark.parametrize("monthly", [False, True])
def test_load_by_name_is_queryable_with_sql(spark, lake, bronze, monthly):
    table = load_by_name(lake, bronze, monthly=monthly).table
    assert to_multiset(table.read()) == to_multiset(LOADED_ROWS)
    assert to_multiset(get_high_scores(spark, table.name)) == to_multiset(
        [("b", 701, OCT_12)]
    )
    assert not [
        view for view in spark.catalog.listTables() if view.name.startswith("accepted")
    ]


def test_truncate_and_load_replaces_rows_and_keeps_declared_schema(
    lake, bronze, tmp_path
):
    load_by_path(lake, bronze)
    table = load_by_path(
        lake,
        write_file(tmp_path / "blank.csv", SCORE_HEADER, "x,,20221005"),
        truncate=True,
    ).table
    assert (to_multiset(read_from_manifest(table)), table.read().schema) == (
        to_multiset([("x", None, OCT_5)]),
        SCORE_SCHEMA,
    )


def test_empty_input_directory_does_not_truncate_table(lake, bronze, tmp_path):
    table = load_by_path(lake, bronze).table
    (tmp_path / "nothing").mkdir()
    with pytest.raises(NoInput):
        load_by_path(lake, str(tmp_path / "nothing"), truncate=True)
    assert to_multiset(table.read()) == to_multiset(LOADED_ROWS)


def test_bronze_to_serving_applies_files_in_arrival_order(lake, bronze, database):
    for _ in range(2):
        assert bronze_to_serving(lake, bronze, database, OCT_12) == 2
        assert read_serving_rows(database) == to_multiset(LOADED_ROWS[:2])


def test_bronze_to_serving_reloads_corrected_file_with_quoted_header(
    lake, database, tmp_path
):
    header = '"Last Name","Member UUID","VANTAGE_V3_SCORE","TRADE_DATE"'
    for score in (600, 750):
        source = write_file(
            tmp_path / "bronze/a.csv",
            header,
            f'"Doe","a","{score}","20221012"',
            received=score,
        )
        bronze_to_serving(lake, source, database, OCT_12)
        assert read_serving_rows(database) == to_multiset([("a", score, OCT_12)])


def test_wide_load_shuffles_attributes_once_and_excludes_pii(
    spark, lake, tmp_path, settings, all_plans
):
    settings({"spark.sql.parquet.compression.codec": "none"})
    shared_dir = get_shared_dir(spark)
    ssn = "000-12-3456"
    mtimes_before = get_file_mtimes(shared_dir)
    header = f"Social Security Number,{SCORE_HEADER},TV_A,Remark"
    table = load_wide(
        lake,
        write_file(tmp_path / "1.csv", header, f"{ssn},a,1,20221012,4321.25,{ssn}"),
    )
    assert (
        sum(
            "line_text" in columns
            for columns in get_shuffled_columns(all_plans(table.read()))
        )
        == 1
    )
    written_bytes = b"".join(
        path.read_bytes()
        for path in [
            *get_file_mtimes(shared_dir).keys() - mtimes_before,
            *get_file_mtimes(lake.path()),
        ]
    )
    assert b"4321.25" in written_bytes and ssn.encode() not in written_bytes


def test_wide_load_evolves_schema_and_fully_replaces_matched_rows(lake, tmp_path):
    initial_lines = [
        "Doe,a,1,20221012,9,9",
        "Doe,a,2,20221012,1.5,N/A",
        "Doe,b,3,20221012,-1,4",
        "Doe,c,4,20221005,5,6",
    ]
    load_wide(
        lake,
        write_file(
            tmp_path / "1.csv", f"Last Name,{SCORE_HEADER},TV_A,pv12_b", *initial_lines
        ),
    )
    table = load_wide(
        lake, write_file(tmp_path / "2.csv", f"TV_NEW,{SCORE_HEADER}", "7,b,,20221012")
    )
    result_df = table.read().select(
        "member_uuid", "vantage_v3_score", "tv_a", "pv12_b", "tv_new"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            ("a", 2, 1.5, None, None),
            ("b", None, None, None, 7.0),
            ("c", 4, 5.0, 6.0, None),
        ]
    )
    assert len(table.schema) == 6


class InterruptingJournal(BatchJournal):
    def record(self, batches):
        if OCT_12 in batches:
            raise KeyboardInterrupt
        super().record(batches)


def test_interrupted_batch_load_resumes_without_reprocessing_or_duplicates(spark, lake):
    staged_df = make_updates_df(
        spark,
        (9, OCT_5, "a", 1, OCT_5),
        (1, OCT_12, "b", 2, OCT_12),
        (2, OCT_12, None, 3, OCT_12),
        (0, OCT_19, "b", None, OCT_12),
    )
    table = lake.scores_by_path()
    with pytest.raises(KeyboardInterrupt):
        load_batches(lake, staged_df, InterruptingJournal.of(lake), batches_per_merge=1)
    assert (BatchJournal.of(lake).finished(), table.read().count()) == ({OCT_5}, 2)
    first_batch_mtimes = get_file_mtimes(f"{table.path}/trade_date={OCT_5}")

    assert load_batches(lake, staged_df) == [OCT_12, OCT_19]
    assert to_multiset(read_from_manifest(table)) == to_multiset(
        [("a", 1, OCT_5), ("b", None, OCT_12)]
    )
    assert get_file_mtimes(f"{table.path}/trade_date={OCT_5}") == first_batch_mtimes
    assert spark.read.parquet(lake.quarantine_path(REJECTED_UPDATES)).count() == 1

    lake_mtimes = get_file_mtimes(lake.path())
    assert load_batches(lake, staged_df) == []
    assert get_file_mtimes(lake.path()) == lake_mtimes


def test_batches_are_reloaded_after_truncate(spark, lake):
    staged_df = make_updates_df(spark, (1, OCT_5, "a", 1, OCT_5))
    load_batches(lake, staged_df)
    lake.scores_by_path().truncate()
    assert load_batches(lake, staged_df) == [OCT_5]
    assert to_multiset(read_from_manifest(lake.scores_by_path())) == to_multiset(
        [("a", 1, OCT_5)]
    )


def test_late_arriving_batch_does_not_overwrite_newer_batches(spark, lake):
    on_time_updates = [(1, OCT_19, "a", 1, OCT_5), (2, OCT_19, "c", 1, OCT_5)]
    load_batches(lake, make_updates_df(spark, *on_time_updates))
    incoming_updates = [
        (3, OCT_12, "a", 2, OCT_5),
        (4, OCT_12, "b", 2, OCT_5),
        (5, NOV_2, "c", 3, OCT_5),
    ]
    load_batches(lake, make_updates_df(spark, *on_time_updates, *incoming_updates))
    assert to_multiset(lake.scores_by_path().read()) == to_multiset(
        [("a", 1, OCT_5), ("b", 2, OCT_5), ("c", 3, OCT_5)]
    )
