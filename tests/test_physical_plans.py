"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from dataclasses import replace
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lakeload.lake import SCORE_KEY
from lakeload.operators import footprint
from lakeload.operators.delivery_checks import file_shapes
from lakeload.operators.footprint import (
    MAX_BROADCAST_BYTES,
    Footprint,
    read_candidate_matches,
)
from lakeload.operators.identity import identity_groups
from lakeload.operators.merge import upsert
from lakeload.operators.privacy import scrub_lines
from lakeload.operators.score_history import get_max_score_per_key, join_scores_as_of
from lakeload.operators.score_lines import validate_lines
from lakeload.plans import bureau, merges, profiles, responses, scores, tables
from lakeload.sources import feed as feed_module
from lakeload.sources.datasets import Datasets
from lakeload.sources.deliveries import find_deliveries, read_deliveries
from lakeload.sources.manifest import list_data_files
from tests.support import (
    OCT_5,
    OCT_12,
    SCORE_HEADER,
    to_multiset,
    make_feed,
    get_physical_plan,
    get_shuffled_columns,
    write_file,
)
from tests.support import scores as score_rows


@pytest.fixture(scope="module")
def small(tables_root):
    return f"{tables_root}/sf0.001"


@pytest.mark.parametrize(
    "query",
    [
        bureau.column_types,
        bureau.attribute_drift,
        bureau.attribute_estimates,
        bureau.leaked_numbers,
        bureau.missed_loads,
        merges.change_log,
        merges.batch_counts,
        profiles.baseline_checks,
        profiles.quantiles,
        profiles.histograms,
        responses.json_paths,
        responses.score_at_request,
        scores.date_profiles,
    ],
)
def test_query_has_no_python_udfs_or_cross_joins(spark, small, query, all_plans):
    assert not re.search(
        "EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop",
        all_plans(query(spark, small)),
    )


def test_all_plans_includes_operators_before_checkpoint(spark, small, all_plans):
    profile_df = bureau.build_attribute_profile(spark, small)
    assert "MapInArrow" in all_plans(
        profile_df
    ) and "MapInArrow" not in get_physical_plan(profile_df)


def test_score_and_month_filters_are_pushed_down(spark, small):
    plan = get_physical_plan(tables.query_high_scores_in_date_range(spark, small))
    assert "GreaterThan(vantage_v3_score,700)" in plan
    assert re.search(
        r"PartitionFilters: .*trade_date_month#\d+ >= 2022-09-01.*<= 2022-10-12", plan
    )


def test_unused_columns_are_pruned(spark, small):
    assert "score_segment" not in get_physical_plan(merges.dry_run_merge(spark, small))
    assert "fare_amount" not in get_physical_plan(profiles.time_ranges(spark, small))


@pytest.mark.parametrize(
    "query", [responses.flat_rows, responses.latest_status, responses.code_counts]
)
def test_json_is_parsed_once(spark, small, query):
    """Each line is parsed once with the schema; only possibly malformed lines are reparsed to check their syntax."""
    assert re.findall(
        r"from_json\(StructField\((\w+)", get_physical_plan(query(spark, small))
    ) == ["elements", "doubtful"]


@pytest.mark.parametrize(
    "query", [bureau.file_shapes, bureau.missed_loads, bureau.attribute_drift]
)
def test_csv_line_is_validated_once(spark, small, query):
    assert get_physical_plan(query(spark, small)).count("find_in_set(") == 1


def test_scrub_does_not_shuffle(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = read_deliveries(
        spark, find_deliveries(spark, write_file(tmp_path / "in.csv", "id,City", "1,x"))
    )
    assert "hashpartitioning" not in get_physical_plan(scrub_lines(feed))


def test_many_wide_deliveries_use_single_scan_without_shuffle(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n in range(6):
        write_file(
            tmp_path / f"{n}.csv",
            ",".join([SCORE_HEADER, *(f"TV_{n % 3}_{i:08}" for i in range(1000))]),
        )
    deliveries = find_deliveries(spark, str(tmp_path))
    assert len({id(delivery.header) for delivery in deliveries}) == 3
    # Only the plan is checked, so reuse a few files to simulate all 20,000 deliveries.
    feed = read_deliveries(
        spark,
        [
            replace(deliveries[n % 6], uri=f"{deliveries[0].uri}-{n}")
            for n in range(20_000)
        ],
    )
    plan = get_physical_plan(validate_lines(feed))
    assert plan.count(") Scan csv") == 1 and get_shuffled_columns(plan) == []
    assert len(feed.headers) == 3 and feed.listing.n_bytes < 10 << 20


def test_reads_many_distinct_headers(spark):
    shapes_df = file_shapes(
        make_feed(spark, *([f"id,c{n}", "1,2"] for n in range(10_001)))
    )
    assert to_multiset(shapes_df.select("column_count", "record_count")) == {
        (2, 1): 10_001
    }


@pytest.mark.parametrize(("rows_per_group", "dealt_out"), [(1000, True), (1, False)])
def test_repartitions_lines_when_row_groups_limit_parallelism(
    spark, tmp_path, rows_per_group, dealt_out
):
    lines = pa.table(
        {"line_id": range(1000), "file_name": ["a"] * 1000, "line_text": ["{}"] * 1000}
    )
    pq.write_table(
        lines, tmp_path / "response_lines.parquet", row_group_size=rows_per_group
    )
    shuffles = get_shuffled_columns(
        get_physical_plan(Datasets(spark, str(tmp_path)).response_lines())
    )
    assert bool(shuffles) == (dealt_out and spark.sparkContext.defaultParallelism > 1)


def test_header_lookup_over_size_limit_is_not_broadcast(
    spark, small, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    feed = Datasets(spark, small).bureau()
    expected = to_multiset(file_shapes(feed))
    monkeypatch.setattr(feed_module, "MAX_LOOKUP_BYTES", 0)
    assert "Broadcast" not in get_physical_plan(file_shapes(feed))
    assert to_multiset(file_shapes(feed)) == expected


def test_top_n_limit_is_applied_before_shuffle(spark, small):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_physical_plan(profiles.frequent_values(spark, small)),
    )
    assert "TakeOrderedAndProject" in get_physical_plan(
        profiles.preview_trips(spark, small)
    )


@pytest.fixture
def as_if_large(settings):
    """Lower Spark's size thresholds so that a megabyte of data is planned like many gigabytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.usefixtures("as_if_large")
def test_write_splits_skewed_partition_but_not_small_partition(spark, lake):
    day_offset = (
        F.when(F.col("id") < 8, 1)
        .when(F.pmod("id", 3) == 0, 0)
        .otherwise(F.pmod("id", 20) + 2)
    )
    scores_df = spark.range(0, 90_000, 1, 8).select(
        F.col("id").cast("string").alias("member_uuid"),
        F.hash("id").alias("vantage_v3_score"),
        F.date_add(F.lit(OCT_12), day_offset.cast("int")).alias("trade_date"),
    )
    table = lake.scores_by_path()
    table.append(scores_df)
    file_counts = dict(list_data_files(table).groupBy("trade_date").count().collect())
    assert (file_counts[OCT_12], file_counts[date(2022, 10, 13)]) == (8, 1)


@pytest.mark.usefixtures("as_if_large")
def test_identity_groups_uses_skew_join_for_large_group(spark, settings):
    # The join reads shuffle output, which Spark would otherwise coalesce into one partition at this size.
    settings({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"})
    pin = F.when(F.pmod("id", 3) == 0, 0).otherwise(F.col("id"))
    pairs_df = spark.range(0, 90_000, 1, 8).select(
        F.col("id").cast("string").alias("member_uuid"), pin.alias("pin")
    )
    groups_df = identity_groups(pairs_df)
    assert len(groups_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(groups_df)


@pytest.mark.usefixtures("as_if_large")
def test_as_of_join_uses_skew_join_for_hot_key(spark):
    member = F.when(F.pmod("id", 3) == 0, "placeholder").otherwise(
        F.col("id").cast("string")
    )
    day = F.date_add(F.lit(OCT_12), (F.col("id") < 0).cast("int"))
    requests_df = spark.range(0, 90_000, 1, 8).select(
        "id", member.alias("who"), day.alias("day")
    )
    history_df = requests_df.selectExpr(
        "who AS member_uuid", "1 AS vantage_v3_score", "day AS trade_date"
    )
    joined_df = join_scores_as_of(requests_df, history_df, "who", "day")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.usefixtures("as_if_large")
def test_upsert_uses_skew_join_for_hot_key(spark):
    target_df = spark.range(0, 90_000, 1, 8).select(
        F.when(F.pmod("id", 3) == 0, "placeholder")
        .otherwise(F.col("id").cast("string"))
        .alias("member_uuid"),
        F.hash("id").alias("vantage_v3_score"),
        F.date_add(F.lit(date(2022, 10, 12)), (F.col("id") < 0).cast("int")).alias(
            "trade_date"
        ),
    )
    merged_df = upsert(target_df, get_max_score_per_key(target_df), SCORE_KEY)
    assert len(merged_df.collect()) == 90_000
    assert "skew=true" in get_physical_plan(merged_df)


def test_upsert_of_small_source_does_not_shuffle_target(spark, lake, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = lake.scores_by_path()
    table.append(score_rows(spark, ("a", 1, OCT_12)))
    plan = get_physical_plan(
        upsert(
            table.read(),
            score_rows(spark, ("a", 2, OCT_12)),
            SCORE_KEY,
            source_is_small=True,
        )
    )
    assert (
        "BroadcastHashJoin LeftOuter" in plan and "BroadcastHashJoin LeftSemi" in plan
    )


def test_source_size_is_measured_in_bytes_not_rows(spark, lake):
    small_df = score_rows(spark, ("a", 1, OCT_12), (None, None, None))
    assert Footprint.of(lake.scores_by_path(), small_df) == ({str(OCT_12), None}, True)
    long_keys_df = small_df.withColumn(
        "member_uuid", F.repeat("member_uuid", MAX_BROADCAST_BYTES)
    )
    assert not Footprint.of(lake.scores_by_path(), long_keys_df).is_small


def test_few_late_rows_in_large_source_do_not_shuffle_their_target_partitions(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(footprint, "MAX_BROADCAST_BYTES", 1000)
    table = lake.scores_by_path()
    on_time_rows = [(f"m{n}", n, OCT_12) for n in range(500)]
    table.append(
        score_rows(
            spark,
            *((f"m{n}", n, day) for n in range(500) for day in (None, OCT_5, OCT_12)),
        )
    )
    late_rows = [("m1", 1, OCT_5), ("m2", 2, None)]
    affected_partitions, candidates_df = read_candidate_matches(
        table,
        score_rows(spark, *on_time_rows, *late_rows, ("new", 1, OCT_5)),
        SCORE_KEY,
    )
    assert (affected_partitions, to_multiset(candidates_df)) == (
        {None, str(OCT_5), str(OCT_12)},
        to_multiset(on_time_rows + late_rows),
    )
