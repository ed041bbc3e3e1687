from dataclasses import replace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.errors import DuplicateKeys
from lakeload.lake import SCORE, SCORE_KEY, UPDATE_ORDER
from lakeload.operators import footprint
from lakeload.operators.merge import (
    append_new,
    merge_by_table_name,
    merge_into,
    deduplicate_source,
    preview_merge,
    upsert,
)
from lakeload.session import create_small_df
from tests.support import (
    NOV_2,
    OCT_5,
    OCT_12,
    OCT_19,
    to_multiset,
    get_file_mtimes,
    scores,
    make_updates_df,
)

ROWS = st.tuples(
    st.sampled_from(["a", "A", "a ", None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([OCT_5, OCT_12, None]),
)


def reference_merge(target, source):
    source_scores = {
        (member, trade_date): score
        for member, score, trade_date in source
        if member and trade_date
    }
    target_keys = {
        (member, trade_date)
        for member, _, trade_date in target
        if member and trade_date
    }
    updated_rows = [
        (member, source_scores.get((member, trade_date), score), trade_date)
        for member, score, trade_date in target
    ]
    return updated_rows + [row for row in source if (row[0], row[2]) not in target_keys]


@settings(max_examples=20, deadline=None, database=None, derandomize=True)
@given(
    target=st.lists(ROWS, max_size=12),
    source=st.lists(ROWS, max_size=8, unique_by=lambda row: (row[0], row[2])),
)
def test_upsert_and_preview_match_reference(spark, target, source):
    input_dfs = (scores(spark, *target), scores(spark, *source))
    expected = to_multiset(reference_merge(target, source))
    assert (
        to_multiset(upsert(*input_dfs, SCORE_KEY))
        == to_multiset(upsert(*input_dfs, SCORE_KEY, source_is_small=True))
        == expected
    )
    preview = preview_merge(*input_dfs, SCORE_KEY).collect()
    assert (
        to_multiset(
            (row.member_uuid, row.after[SCORE], row.trade_date) for row in preview
        )
        == expected
    )
    rows_before = [
        (row.member_uuid, row.before[SCORE], row.trade_date)
        for row in preview
        if row.action != "insert"
    ]
    assert to_multiset(rows_before) == to_multiset(target)


@pytest.fixture
def table(spark, lake):
    scores_table = lake.scores_by_path()
    scores_table.append(
        scores(
            spark,
            ("a", 1, OCT_5),
            ("a", 2, OCT_12),
            ("a", 3, OCT_12),
            ("b", 4, OCT_12),
            ("c", 5, None),
        )
    )
    return scores_table


def test_null_score_overwrites_all_matches_without_rewriting_other_partitions(
    spark, table
):
    mtimes_before = get_file_mtimes(f"{table.path}/trade_date={OCT_5}")
    assert merge_into(table, scores(spark, ("a", None, OCT_12), ("d", 6, OCT_19))) == {
        str(OCT_12),
        str(OCT_19),
    }
    assert to_multiset(table.read()) == to_multiset(
        [
            ("a", 1, OCT_5),
            ("a", None, OCT_12),
            ("a", None, OCT_12),
            ("b", 4, OCT_12),
            ("c", 5, None),
            ("d", 6, OCT_19),
        ]
    )
    assert get_file_mtimes(f"{table.path}/trade_date={OCT_5}") == mtimes_before


def test_replay_inserts_only_null_key_rows_and_preserves_existing_ones(spark, table):
    source_df = scores(spark, ("b", 9, OCT_12), ("c", 6, None))
    merge_into(table, source_df)
    after_first_merge = to_multiset(table.read())
    merge_into(table, source_df)
    assert to_multiset(table.read()) == after_first_merge + to_multiset(
        [("c", 6, None)]
    )
    assert after_first_merge["c", 5, None] == 1


@pytest.mark.parametrize("broadcast_bytes", [0, footprint.MAX_BROADCAST_BYTES])
def test_result_is_independent_of_broadcast_threshold(
    spark, table, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(footprint, "MAX_BROADCAST_BYTES", broadcast_bytes)
    merge_into(table, scores(spark, ("a", None, OCT_12), ("d", 6, OCT_12)))
    append_new(
        table,
        scores(
            spark, ("a", None, OCT_12), ("c", 5, None), (None, 5, None), (None, 5, None)
        ),
    )
    assert to_multiset(table.read()) == to_multiset(
        [
            ("a", 1, OCT_5),
            *[("a", None, OCT_12)] * 2,
            ("b", 4, OCT_12),
            ("d", 6, OCT_12),
        ]
    ) + to_multiset([("c", 5, None), (None, 5, None)])


def test_disjoint_sources_commute(spark, lake):
    source_dfs = scores(spark, ("a", 1, OCT_5)), scores(
        spark, ("b", 2, OCT_5), ("a", 3, OCT_12)
    )
    results = []
    for name, ordered_dfs in (
        ("forward", source_dfs),
        ("backward", reversed(source_dfs)),
    ):
        table = lake.scores_by_path(name).create()
        for source_df in ordered_dfs:
            merge_into(table, source_df)
        results.append(to_multiset(table.read()))
    assert results[0] == results[1] == to_multiset(source_dfs[0].union(source_dfs[1]))


def test_duplicate_source_keys_are_rejected_before_writing(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    with pytest.raises(DuplicateKeys):
        merge_into(
            table, scores(spark, ("z", 1, OCT_12), ("z", 1, OCT_12), ("y", 1, OCT_5))
        )
    assert get_file_mtimes(table.path) == mtimes_before


def test_null_keys_are_not_treated_as_duplicates(spark, table):
    merge_into(table, scores(spark, (None, 1, OCT_19), (None, 1, OCT_19)))
    assert table.read_days(OCT_19, OCT_19).count() == 2


def test_empty_source_writes_nothing(spark, table):
    mtimes_before = get_file_mtimes(table.path)
    assert merge_into(table, scores(spark)) == set()
    assert get_file_mtimes(table.path) == mtimes_before


def test_failed_write_leaves_table_unchanged(spark, table):
    rows_before = to_multiset(table.read())
    failing_df = table.read().withColumn(
        SCORE, F.when(F.col("member_uuid") == "b", F.raise_error("broken")).otherwise(0)
    )
    with pytest.raises(Exception, match="broken"):
        table.overwrite_partitions(failing_df)
    assert to_multiset(table.read()) == rows_before


def test_deduplicate_source_prefers_latest_batch_then_highest_update_id(spark):
    source_df = make_updates_df(
        spark,
        (9, OCT_5, "a", 1, OCT_5),
        (1, OCT_12, "a", 2, OCT_5),
        (2, OCT_12, "a", None, OCT_5),
        *[(3, OCT_12, None, 7, OCT_5), (4, OCT_12, None, 7, OCT_5)] * 2,
    )
    assert to_multiset(
        deduplicate_source(source_df, SCORE_KEY, UPDATE_ORDER).select("update_id")
    ) == to_multiset([(2,), (3,), (4,)])


@pytest.mark.parametrize("monthly", [False, True])
def test_merge_by_table_name_updates_listed_columns_and_preserves_other_dates(
    spark, lake, monthly
):
    schema = StructType.fromDDL(
        "member_uuid string, trade_date date, vantage_v3_score int, `odd.name x` string"
    )
    table = lake.scores_by_name(schema=schema, monthly=monthly)
    table.append(
        create_small_df(
            spark, [("a", OCT_5, 1, "kept"), ("a", OCT_12, 2, None)], schema
        )
    )
    source_df = create_small_df(
        spark, [("a", OCT_12, 3, "ignored"), ("a", NOV_2, 4, "own")], schema
    )
    source_df.createOrReplaceTempView("incoming")
    merge_by_table_name(
        spark, table.name, "SELECT * FROM (SELECT * FROM incoming)", update=[SCORE]
    )
    assert to_multiset(table.read()) == to_multiset(
        [("a", OCT_5, 1, "kept"), ("a", OCT_12, 3, None), ("a", NOV_2, 4, "own")]
    )


def test_invalid_arguments_are_rejected(spark, table):
    source_df = scores(spark, ("a", 1, OCT_5))
    with pytest.raises(ValueError, match="outside the key"):
        merge_into(table, source_df, update=["trade_date"])
    with pytest.raises(ValueError, match="lack the columns"):
        merge_into(table, source_df.drop(SCORE))
    with pytest.raises(ValueError, match="no keys"):
        merge_into(replace(table, keys=()), source_df)
    with pytest.raises(ValueError, match="must include trade_date"):
        replace(table, keys=("member_uuid",))


@pytest.mark.parametrize("by_name", [False, True])
def test_next_merge_completes_interrupted_partition_overwrite(spark, lake, by_name):
    table = lake.scores_by_name() if by_name else lake.scores_by_path()
    table.append(scores(spark, ("old", 1, OCT_5), ("kept", 1, NOV_2)))
    # Simulate an interrupted Spark commit: one partition is stale, two are missing, and their replacements are in a hidden staging directory.
    staged_rows = [
        ("new", 2, OCT_5),
        ("a", 2, OCT_12),
        ("b", 2, OCT_12),
        ("c", 2, None),
    ]
    scores(spark, *staged_rows).write.partitionBy("trade_date").parquet(
        f"{table.path}/.spark-staging-complete"
    )
    scores(spark, ("torn", 3, NOV_2)).write.parquet(
        f"{table.path}/.spark-staging-torn/trade_date={NOV_2}"
    )

    merge_into(table, scores(spark, ("a", 4, OCT_12)))
    merge_into(table, scores(spark, ("b", 5, OCT_12)))
    assert to_multiset(table.read()) == to_multiset(
        [
            ("new", 2, OCT_5),
            ("a", 4, OCT_12),
            ("b", 5, OCT_12),
            ("c", 2, None),
            ("kept", 1, NOV_2),
        ]
    )
