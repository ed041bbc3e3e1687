from dataclasses import replace

import pyarrow.parquet as pq

from lakeload.jobs.erasure import erase_members
from lakeload.jobs.rollback import roll_back_deliveries
from lakeload.jobs.score_load import load_by_name, load_by_path
from lakeload.jobs.serving_export import get_serving_table
from lakeload.jobs.wide_load import load_wide
from lakeload.operators.responses import (
    flatten_responses,
    parse_lines,
    filter_valid_responses,
)
from lakeload.session import create_small_df
from lakeload.sources.manifest import publish_manifest, read_from_manifest
from tests.awkward_data import make_response_json
from tests.support import (
    OCT_5,
    OCT_12,
    SCORE_HEADER,
    to_multiset,
    get_file_mtimes,
    to_local_path,
    scores,
    read_serving_rows,
    make_lines_df,
    write_file,
)
from tests.test_serving import SQL_INJECTION_PAYLOAD


def members(spark, *member_ids):
    return create_small_df(
        spark, [(member_id,) for member_id in member_ids], "member_uuid string"
    )


def test_erases_only_requested_members_and_preserves_other_rows(spark, lake, database):
    erased_rows = [
        ("a", 1, OCT_12),
        ("a", 1, OCT_12),
        (SQL_INJECTION_PAYLOAD, 2, OCT_12),
        ("a", None, None),
    ]
    retained_rows = [
        ("A", 3, OCT_12),
        ("a ", 4, OCT_12),
        (None, 5, OCT_12),
        (None, 5, OCT_12),
        ("b", 6, OCT_5),
    ]
    scores_df = scores(spark, *erased_rows, *retained_rows).selectExpr(
        "*", "'01' AS score_segment"
    )
    table = lake.scores_by_path(schema=scores_df.schema)
    table.append(scores_df)
    publish_manifest(table)
    get_serving_table(database).upsert(
        scores(spark, *erased_rows[1:3], *retained_rows[:2])
    )
    mtimes_before = get_file_mtimes(f"{table.path}/trade_date={OCT_5}")

    requested_df = members(
        spark,
        "a",
        "a",
        SQL_INJECTION_PAYLOAD,
        None,
        *(f"absent{n}" for n in range(40_000)),
    )
    expected_report = [
        ("scores", OCT_12, 3),
        ("scores", None, 1),
        ("serving", OCT_12, 2),
    ]
    assert to_multiset(erase_members(lake, requested_df, database)) == to_multiset(
        expected_report
    )
    assert (
        to_multiset(table.read())
        == to_multiset(read_from_manifest(table))
        == to_multiset((*row, "01") for row in retained_rows)
    )
    assert read_serving_rows(database) == to_multiset(retained_rows[:2])
    assert get_file_mtimes(f"{table.path}/trade_date={OCT_5}") == mtimes_before
    assert erase_members(lake, requested_df, database).isEmpty()


def test_erasure_covers_all_tables_and_is_not_undone_by_rollback(
    spark, lake, database, tmp_path
):
    delivery_path = write_file(
        tmp_path / "a.csv",
        f"{SCORE_HEADER},TV_A",
        "leaver,1,20221012,1",
        "stayer,2,20221012,2",
    )
    lake.scores_by_path().append(scores(spark, ("leaver", 9, OCT_12)))
    load_by_path(lake, delivery_path, keep_history=True)
    catalog_table = load_by_name(lake, delivery_path, monthly=True).table
    wide_table = load_wide(lake, delivery_path)
    lake.responses().append(
        flatten_responses(
            filter_valid_responses(
                parse_lines(make_lines_df(spark, make_response_json(entity="leaver")))
            )
        )
    )

    assert erase_members(lake, members(spark, "leaver"), database).count() == 5
    files = to_local_path(lake.path()).rglob("*.parquet")
    assert "leaver" not in str(
        [pq.ParquetFile(path).read().to_pylist() for path in files]
    )
    assert to_multiset(wide_table.read()) == to_multiset([("stayer", 2, 2.0, OCT_12)])
    assert to_multiset(spark.table(catalog_table.name)) == to_multiset(
        [("stayer", 2, OCT_12)]
    )
    assert lake.responses().read().isEmpty()
    roll_back_deliveries(lake, delivery_path)
    assert lake.scores_by_path().read().isEmpty()


def test_erasure_covers_tables_registered_in_another_database(spark, lake, database):
    lake.scores_by_name(monthly=True).append(scores(spark, ("a", 1, OCT_12)))
    lake.responses().append(
        flatten_responses(
            filter_valid_responses(
                parse_lines(make_lines_df(spark, make_response_json(entity="a")))
            )
        )
    )
    report_df = erase_members(
        replace(lake, database=f"{lake.database}_other"), members(spark, "a"), database
    )
    assert to_multiset(report_df) == to_multiset(
        [("credit_score_iceberg", OCT_12, 1), ("responses", OCT_12, 1)]
    )
