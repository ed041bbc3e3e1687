"""Check that estimates match exact results within their documented tolerances."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lakeload.operators import member_sketches
from lakeload.plans import bureau, profiles, scores
from lakeload.plans.sql_parts import ATTRIBUTE_CTES, BUREAU_CTES
from lakeload.profiling import estimates
from tests.support import run_sql


def is_within_tolerance(estimate, exact, rel_tol=0.05):
    return abs(estimate - exact) <= max(rel_tol * exact, 2)


def is_within_rank_tolerance(estimate, sorted_values, rank):
    if not sorted_values:
        return estimate is None
    lower_rank = bisect_left(sorted_values, estimate)
    upper_rank = bisect_right(sorted_values, estimate)
    count = len(sorted_values)
    return (
        lower_rank < upper_rank
        and lower_rank <= (rank + 0.01) * count + 1
        and upper_rank >= (rank - 0.01) * count - 1
    )


def read_parquet_columns(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pydict()


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact = {
        row["column_name"]: row
        for row in run_sql(profiles.CARDINALITY_SQL, data_dir).to_pylist()
    }
    actual = profiles.profile_approx_cardinality(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(exact)
    for name, count, estimate in actual:
        assert count == exact[name]["value_count"]
        assert (
            is_within_tolerance(estimate, exact[name]["distinct_count"])
            and min(count, 1) <= estimate <= count
        )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    trips = read_parquet_columns(data_dir, "taxi_trips")
    actual = sorted(profiles.profile_approx_quantiles(spark, data_dir).collect())
    assert len(actual) == run_sql(profiles.QUANTILES_SQL, data_dir).num_rows
    for name, percentile, count, estimate in actual:
        sorted_values = sorted(
            float(value)
            for value in trips[name]
            if value is not None and math.isfinite(value)
        )
        assert count == len(sorted_values) and is_within_rank_tolerance(
            estimate, sorted_values, percentile / 100
        )


def test_estimates_stay_within_tolerance_when_input_far_exceeds_sketch_size(spark):
    row_count = 2_000_000
    df = spark.range(0, row_count, 1, 16)
    assert is_within_tolerance(
        estimates.estimate_cardinality(df).first().distinct_estimate, row_count
    )
    actual = sorted(estimates.estimate_quantiles(df).collect())
    assert all(
        is_within_rank_tolerance(
            row.quantile_estimate, range(row_count), row.percent_level / 100
        )
        for row in actual
    )


def test_attribute_estimates_are_within_tolerance(spark, data_dir):
    query = f"""
        WITH {BUREAU_CTES}, {ATTRIBUTE_CTES}
        SELECT column_name, coalesce(list(number ORDER BY number) FILTER (number IS NOT NULL), [])
        FROM attribute_names LEFT JOIN attribute_fields USING (column_name) GROUP BY ALL
    """
    exact = dict(zip(*run_sql(query, data_dir).to_pydict().values()))
    actual = bureau.attribute_estimates(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == sorted(exact)
    for name, count, distinct, median, p95 in actual:
        sorted_values = exact[name]
        assert (
            count == len(sorted_values)
            and is_within_tolerance(distinct, len(set(sorted_values)), 0.1)
            and distinct <= count
        )
        assert is_within_rank_tolerance(
            median, sorted_values, 0.5
        ) and is_within_rank_tolerance(p95, sorted_values, 0.95)


def test_frequent_values_match_exact_counts(spark, data_dir):
    updates = read_parquet_columns(data_dir, "score_updates")
    expected = {
        (name, str(value), count)
        for name in ("member_uuid", "vantage_v3_score", "trade_date", "score_segment")
        for value, count in Counter(updates[name]).items()
        if value is not None and 100 * count >= len(updates[name])
    }
    assert (
        set(map(tuple, scores.report_frequent_update_values(spark, data_dir).collect()))
        == expected
    )


def test_finds_heavy_hitter_at_exact_threshold_among_unique_values(spark):
    df = spark.range(0, 70_000, 1, 9).select(
        F.when(F.pmod("id", 100) == 0, -1).otherwise(F.col("id")).alias("spread"),
        F.greatest("id", F.lit(699)).alias("at_the_start"),
    )
    heavy_hitters_df = estimates.find_heavy_hitters(df, df.columns)
    assert set(map(tuple, heavy_hitters_df.collect())) == {
        ("spread", "-1", 700),
        ("at_the_start", "699", 700),
    }


def test_monthly_member_estimates_are_within_tolerance(spark, data_dir):
    rows_by_month = defaultdict(list)
    seen_members = set()
    for member, score, trade_date, _ in zip(
        *read_parquet_columns(data_dir, "credit_scores").values()
    ):
        if None not in (member, score, trade_date):
            rows_by_month[trade_date.replace(day=1)].append((member, score))
    actual = sorted(scores.report_approx_member_counts(spark, data_dir).collect())
    assert [row.trade_month for row in actual] == sorted(rows_by_month)
    for (
        month,
        row_count,
        member_estimate,
        above_700_estimate,
        to_date_estimate,
    ) in actual:
        seen_members |= (
            month_members := {member for member, _ in rows_by_month[month]}
        )
        assert (
            row_count == len(rows_by_month[month])
            and is_within_tolerance(member_estimate, len(month_members))
            and is_within_tolerance(to_date_estimate, len(seen_members))
        )
        assert is_within_tolerance(
            above_700_estimate,
            len({member for member, score in rows_by_month[month] if score > 700}),
        )


def test_sketches_merge_across_incremental_loads(spark):
    def build_sketches(start, end, trade_date):
        members_df = spark.range(start, end).selectExpr(
            "string(id) AS member_uuid", "600 AS vantage_v3_score"
        )
        return member_sketches.sketch_months(
            members_df.withColumn("trade_date", F.lit(trade_date))
        )

    sketches_df = build_sketches(0, 40_000, date(2022, 9, 7)).union(
        build_sketches(20_000, 60_000, date(2022, 10, 5))
    )
    sketches_df = sketches_df.union(build_sketches(50_000, 90_000, date(2022, 10, 12)))
    october = max(member_sketches.estimate_by_month(sketches_df).collect())
    assert (october.row_count, october.above_700_estimate) == (80_000, 0)
    assert is_within_tolerance(october.member_estimate, 70_000) and is_within_tolerance(
        october.to_date_estimate, 90_000
    )
    assert is_within_tolerance(
        member_sketches.estimate_range(
            sketches_df, date(2022, 9, 30), date(2022, 10, 1)
        ),
        90_000,
    )
    assert (
        member_sketches.estimate_range(sketches_df, date(2020, 1, 1), date(2020, 2, 1))
        == 0
    )
