import math
import random
from datetime import datetime
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lakeload.jobs.profile_report import profile_dataset
from lakeload.plans import profiles
from lakeload.profiling import statistics
from lakeload.profiling.expectations import infer_expectations, validate
from lakeload.profiling.frequencies import ValueFrequencies
from lakeload.profiling.report import Profile
from lakeload.profiling.sampling import materialise_sample
from lakeload.session import create_small_df
from tests.support import to_multiset, to_local_path, run_sql

ALL_TYPE_EXPRESSIONS = [
    "9007199254740992 + id AS `big.int`",
    "CAST(id AS decimal(38, 10)) + 100000000000000000000 AS `wide ``decimal`",
    "tinyint(id) AS tiny",
    "float(id) / 0.3F AS single",
    "timestamp_micros(1667723400000001 + id * 3600000000) AS instant",
    "map('k', id) AS mapping",
    "binary(string(id)) AS bytes",
    "parse_json(string(id)) AS document",
    "make_dt_interval(id) AS span",
    "'<script>alert(1)</script>' AS `<b>it's</b>`",
    "string(NULL) AS count",
]


@pytest.fixture
def mixed(spark):
    return spark.range(3).selectExpr(*ALL_TYPE_EXPRESSIONS)


def get_metric_by_column(profile, section, metric):
    return {row["column_name"]: row[metric] for row in profile.rows(section)}


@pytest.mark.parametrize("exact", [True, False])
def test_profile_supports_any_column_type_and_name(mixed, exact):
    profile = Profile.of(mixed, exact)
    assert get_metric_by_column(profile, "overview", "null_count") == {
        **dict.fromkeys(mixed.columns, 0),
        "count": 3,
    }
    distinct_counts = get_metric_by_column(
        profile, "cardinality", "distinct_count" if exact else "distinct_estimate"
    )
    assert distinct_counts == {
        **dict.fromkeys(mixed.columns[:5], 3),
        "<b>it's</b>": 1,
        "count": 0,
    }
    # The first two timestamps span the end of DST, so they have the same local time in the session time zone.
    assert get_metric_by_column(profile, "time_ranges", "earliest") == {
        "instant": datetime(2022, 11, 6, 8, 30, 0, 1)
    }


def test_profile_without_scalar_columns_has_empty_sections(mixed):
    profile = Profile.of(mixed.select("mapping"))
    assert [name for name, table in profile.sections.items() if table.num_rows] == [
        "types",
        "overview",
    ]


def test_profiles_wide_table(spark):
    wide_df = spark.range(20).selectExpr(
        *(f"if(id < 2, NULL, int(id * {n})) AS c{n}" for n in range(1000))
    )
    overview = {
        row.column_name: row
        for row in ValueFrequencies.of(wide_df).overview().collect()
    }
    assert all(
        (overview[f"c{n}"].null_count, overview[f"c{n}"].max_value) == (2, 19 * n)
        for n in range(1000)
    )
    means_df = statistics.numeric_stats(wide_df.select(wide_df.columns[:150])).select(
        "column_name", "mean_value"
    )
    assert to_multiset(means_df) == to_multiset((f"c{n}", 10.5 * n) for n in range(150))


@pytest.mark.parametrize("size", [1, 2, 3, 21, 2000])
def test_exact_quantiles_match_numpy_across_range_partitions(spark, settings, size):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "23",
        }
    )
    rng = random.Random(size)
    percentiles = [0, 1, 5, 33, 50, 95, 100]
    rows = [
        (rng.gauss(0, 1e6), rng.choice([7.0, 7.0, rng.random(), 10 + rng.random()]))
        for _ in range(size)
    ]
    df = create_small_df(
        spark,
        [*rows, (None, math.nan), (math.inf, -math.inf)],
        "spread double, hot double",
    )
    actual = {
        (name, percentile): value
        for name, percentile, value in ValueFrequencies.of(df)
        .quantiles(percentiles)
        .collect()
    }
    expected = {
        (name, percentile): np.percentile(values, percentile)
        for name, values in zip(df.columns, zip(*rows))
        for percentile in percentiles
    }
    assert actual == pytest.approx(expected, rel=1e-12)


def test_stddev_is_numerically_stable_with_large_mean(spark):
    df = spark.range(0, 700, 1, 7).selectExpr(
        "1e12 + pmod(id, 2) AS large", "0.3D AS constant"
    )
    stddevs = {
        row.column_name: row.stddev_value
        for row in statistics.numeric_stats(df).collect()
    }
    assert stddevs == {"large": pytest.approx(0.5, rel=1e-2), "constant": 0.0}


def test_histogram_includes_maximum_in_last_bin(spark):
    df = create_small_df(
        spark, [(Decimal(n), 5) for n in (0, 1, 2, 8)], "x decimal(3, 1), constant int"
    )
    assert to_multiset(statistics.histogram(df, bins=4)) == to_multiset(
        [
            ("x", 1, 0, 2, 2),
            ("x", 2, 2, 4, 1),
            ("x", 3, 4, 6, 0),
            ("x", 4, 6, 8, 1),
            ("constant", 1, 5, 5, 4),
        ]
    )


def test_expectations_round_trip_and_track_up_to_sixty_categories(spark, tmp_path):
    baseline_df = spark.range(61).selectExpr(
        "string(least(id, 59)) AS few", "string(id) AS many", "int(id) AS n"
    )
    infer_expectations(baseline_df).write.parquet(str(tmp_path / "expected"))
    new_df = create_small_df(
        spark, [("new", "new", 60), ("59", None, 61)], "few string, many string, n int"
    )
    assert to_multiset(
        validate(new_df, spark.read.parquet(str(tmp_path / "expected")))
    ) == to_multiset(
        [("few", 2, 0, 1, False), ("many", 2, 1, 0, False), ("n", 2, 0, 1, False)]
    )
    assert all(
        row.passed
        for row in validate(baseline_df, infer_expectations(baseline_df)).collect()
    )


def test_sample_is_subset_of_source(mixed):
    sample_df = materialise_sample(mixed, 2)
    assert sample_df.dtypes == mixed.dtypes
    assert sample_df.count() == 2
    assert set(sample_df.toJSON().collect()) < set(mixed.toJSON().collect())


def test_sample_is_file_backed_and_skips_unneeded_files(spark, tmp_path):
    for name, count in [("large", 50_000), ("broken", 1)]:
        pq.write_table(pa.table({"id": range(count)}), tmp_path / f"{name}.parquet")
    df = spark.read.schema("id bigint").parquet(str(tmp_path))
    # Corrupt the small file on purpose. Spark reads the largest files first, so it should never be opened.
    (tmp_path / "broken.parquet").write_bytes(b"no Parquet")
    sample_df = materialise_sample(df, 20_000)
    assert sample_df.inputFiles() and sample_df.distinct().count() == 20_000


def test_sample_profile_is_bounded_by_full_profile(spark, data_dir):
    full_profile = {
        row["column_name"]: row
        for row in run_sql(profiles.OVERVIEW_SQL, data_dir).to_pylist()
    }
    sample_profile = profiles.profile_sample(spark, data_dir).collect()
    assert {row.column_name for row in sample_profile} == set(full_profile)
    for name, kind, row_count, null_count, distinct_count in sample_profile:
        full_stats = full_profile[name]
        assert (kind, row_count) == (
            full_stats["kind"],
            min(full_stats["row_count"], 1000),
        )
        assert null_count <= full_stats["null_count"] and (distinct_count or 0) <= min(
            full_stats["distinct_count"] or 0, row_count - null_count
        )
        if row_count == full_stats["row_count"]:
            assert (null_count, distinct_count) == (
                full_stats["null_count"],
                full_stats["distinct_count"],
            )


def test_report_is_single_escaped_html_file_in_timestamped_directory(
    spark, mixed, tmp_path
):
    mixed.write.parquet(str(tmp_path / "data"))
    path, profile = profile_dataset(
        spark, str(tmp_path / "data"), str(tmp_path / "reports")
    )
    assert list((tmp_path / "reports").glob("*/*.html")) == [to_local_path(path)]
    datetime.strptime(to_local_path(path).parent.name, "%Y-%m-%dT%H-%M-%S.%fZ")
    html = to_local_path(path).read_text()
    assert "&lt;script&gt;alert(1)" in html and "&lt;b&gt;it" in html
    assert "<script" not in html and "<b>" not in html
    assert (
        all(f'<h2 id="{section}">' in html for section in profile.sections)
        and len(profile.sections) == 9
    )
    metrics = to_multiset(profile.figures(spark))
    assert metrics["quantiles", "tiny", 25, "quantile_value", 0.5, None] == 1
    assert metrics["cardinality", "count", 0, "cardinality", None, "empty"] == 1
