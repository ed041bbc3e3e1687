"""Profiling queries on the trips table, an example external dataset. Most do not depend on its column names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.times import month_start
from lakeload.jobs.profile_report import profile_dataset
from lakeload.profiling import estimates, statistics
from lakeload.profiling.columns import NUMERIC_KINDS, SCALAR_KINDS
from lakeload.profiling.expectations import infer_expectations, validate
from lakeload.profiling.frequencies import ValueFrequencies
from lakeload.profiling.report import Profile
from lakeload.profiling.sampling import (
    PREVIEW_ROWS,
    materialise_sample,
    get_first_n_rows,
)
from lakeload.session import new_scratch_path
from lakeload.sources.datasets import Datasets

TRIP_ORDER = ("pickup_at", "dropoff_at", "pickup_zone", "dropoff_zone", "total_amount")

# Defines trip_columns (column metadata) and trip_cells (unpivoted to one row per trip and column).
_CELLS = """
trip_columns AS (
    SELECT column_name, column_type, (row_number() OVER ())::INT AS column_position,
           CASE WHEN column_type IN ('INTEGER', 'BIGINT') THEN 'integer'
                WHEN regexp_full_match(column_type, 'DOUBLE|DECIMAL.*[)]') THEN 'float'
                WHEN column_type = 'VARCHAR' THEN 'string' WHEN column_type = 'BOOLEAN' THEN 'boolean'
                WHEN column_type IN ('DATE', 'TIMESTAMP') THEN 'datetime' ELSE 'other' END AS kind
    FROM (DESCRIBE taxi_trips)
),
numeric_columns AS (SELECT column_name FROM trip_columns WHERE kind IN ('integer', 'float')),
trip_cells AS (
    SELECT billing_month, column_name, 1 AS cell, val,
           if(kind IN ('integer', 'float'), try_cast(val AS DOUBLE), NULL) AS number,
           if(isfinite(number), number, NULL) AS finite,
           if(kind = 'datetime', try_cast(val AS TIMESTAMP), NULL) AS moment,
           CASE WHEN number = 0 THEN '0' WHEN isnan(number) THEN 'nan' ELSE val END AS identity
    FROM (SELECT date_trunc('month', billing_date)::DATE AS billing_month, COLUMNS(*)::VARCHAR FROM taxi_trips)
         UNPIVOT INCLUDE NULLS (val FOR column_name IN (COLUMNS(* EXCLUDE (billing_month))))
    JOIN trip_columns USING (column_name)
)"""


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job with the single-scan overview and return the metrics shown in its HTML report."""
    source_path = Datasets(spark, data_dir).path("taxi_trips")
    report = profile_dataset(
        spark, source_path, new_scratch_path(spark, "reports"), Profile.overview_of
    )
    return spark.createDataFrame(report.profile.sections["overview"])


OVERVIEW_SQL = f"""
WITH {_CELLS}
SELECT column_name, column_position, kind, count(cell) AS row_count, count(cell) - count(val) AS null_count,
       null_count / nullif(row_count, 0) AS null_fraction,
       if(kind = 'other', NULL, count(DISTINCT identity)) AS distinct_count,
       min(finite) AS min_value, max(finite) AS max_value, avg(finite) AS mean_value
FROM trip_columns LEFT JOIN trip_cells USING (column_name) GROUP BY column_name, column_position, kind
"""


def build_full_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the profile job with all sections and return one row per metric in its HTML report."""
    source_path = Datasets(spark, data_dir).path("taxi_trips")
    return profile_dataset(
        spark, source_path, new_scratch_path(spark, "reports")
    ).profile.figures(spark)


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each column's null count and null fraction in a single scan, without shuffling values."""
    return statistics.null_stats(Datasets(spark, data_dir).taxi_trips())


NULLS_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(cell) AS row_count, count(cell) - count(val) AS null_count,
       null_count / nullif(row_count, 0) AS null_fraction
FROM trip_columns LEFT JOIN trip_cells USING (column_name) GROUP BY column_name
"""


def cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scalar column's exact distinct count and classify it as empty, constant, unique, low or high."""
    return ValueFrequencies.of(
        Datasets(spark, data_dir).taxi_trips(), SCALAR_KINDS
    ).cardinality()


CARDINALITY_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(val) AS value_count, count(DISTINCT identity) AS distinct_count,
       distinct_count / nullif(value_count, 0) AS distinct_ratio,
       CASE WHEN value_count = 0 THEN 'empty' WHEN distinct_count = 1 THEN 'constant'
            WHEN distinct_count = value_count THEN 'unique' WHEN distinct_count <= 60 THEN 'low' ELSE 'high' END
           AS cardinality
FROM trip_columns LEFT JOIN trip_cells USING (column_name) WHERE kind <> 'other' GROUP BY column_name
"""


def numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's range, mean and sample standard deviation."""
    return statistics.numeric_stats(Datasets(spark, data_dir).taxi_trips())


NUMBERS_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(cell) - count(val) AS null_count, count(val) - count(finite) AS non_finite_count,
       count(finite) AS value_count, min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM numeric_columns LEFT JOIN trip_cells USING (column_name) GROUP BY column_name
"""


def profile_numeric_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute numeric statistics per billing month from all rows, as a batch reference for the streaming profile."""
    return statistics.compute_monthly_stats(
        Datasets(spark, data_dir).taxi_trips(), "billing_date", "billing_month"
    )


MONTHLY_NUMBERS_SQL = f"""
WITH {_CELLS}
SELECT billing_month, column_name, count(*) AS row_count, count(*) - count(val) AS null_count,
       min(finite) AS min_value, max(finite) AS max_value,
       avg(finite) AS mean_value, stddev_samp(finite) AS stddev_value
FROM numeric_columns JOIN trip_cells USING (column_name) GROUP BY ALL
"""


def quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric column's exact 5th, 25th, 50th, 75th and 95th percentiles."""
    return ValueFrequencies.of(
        Datasets(spark, data_dir).taxi_trips(), NUMERIC_KINDS
    ).quantiles()


QUANTILES_SQL = f"""
WITH {_CELLS}
SELECT column_name, unnest([5, 25, 50, 75, 95]) AS percent_level,
       unnest(quantile_cont(finite, [0.05, 0.25, 0.5, 0.75, 0.95])) AS quantile_value
FROM numeric_columns LEFT JOIN trip_cells USING (column_name) GROUP BY column_name
"""


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each numeric column."""
    return statistics.histogram(Datasets(spark, data_dir).taxi_trips())


HISTOGRAMS_SQL = f"""
WITH {_CELLS},
bounds AS (SELECT column_name, min(finite) AS lo, max(finite) AS hi FROM trip_cells WHERE finite NOTNULL GROUP BY 1),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 10)))::INT AS bin_number FROM bounds),
binned AS (
    SELECT column_name, cell, if(lo = hi, 1, least(floor(10 * (finite - lo) / (hi - lo)) + 1, 10)) AS bin_number
    FROM trip_cells JOIN bounds USING (column_name) WHERE finite NOTNULL
)
SELECT column_name, bins.bin_number, lo + (bins.bin_number - 1) * (hi - lo) / 10 AS lower_bound,
       if(bins.bin_number = 10, hi, lo + bins.bin_number * (hi - lo) / 10) AS upper_bound, count(cell) AS value_count
FROM bins LEFT JOIN binned USING (column_name, bin_number) GROUP BY ALL
"""


def frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each scalar column."""
    return ValueFrequencies.of(
        Datasets(spark, data_dir).taxi_trips(), SCALAR_KINDS
    ).most_frequent()


FREQUENT_VALUES_SQL = f"""
WITH {_CELLS},
counted AS (
    SELECT column_name, identity, min(number) AS value_number, min(moment) AS moment, count(*) AS value_count
    FROM trip_cells WHERE val IS NOT NULL GROUP BY column_name, identity
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY value_count DESC, value_number, moment, identity))::INT
           AS value_rank,
       CASE WHEN column_type = 'TIMESTAMP' THEN strftime(moment, '%Y-%m-%d %H:%M:%S.%f')
            WHEN value_number IS NULL THEN identity END AS value_text,
       value_number, value_count
FROM counted JOIN trip_columns USING (column_name) WHERE kind <> 'other' QUALIFY value_rank <= 10
"""


def time_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest value of each date and timestamp column."""
    return statistics.time_range(Datasets(spark, data_dir).taxi_trips())


TIME_RANGES_SQL = f"""
WITH {_CELLS}
SELECT column_name, count(moment) AS value_count, min(moment) AS earliest, max(moment) AS latest
FROM trip_columns LEFT JOIN trip_cells USING (column_name) WHERE kind = 'datetime' GROUP BY column_name
"""


def text_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each string column's length range and its counts of empty and whitespace-padded values."""
    return statistics.string_stats(Datasets(spark, data_dir).taxi_trips())


TEXT_CHECKS_SQL = rf"""
WITH {_CELLS}
SELECT column_name, count(val) AS value_count, min(length(val))::INT AS min_length, max(length(val))::INT AS max_length,
       count(*) FILTER (val = '') AS empty_count,
       count(*) FILTER (regexp_matches(val, '^[ \t-\r]|[ \t-\r]$')) AS padded_count
FROM trip_columns LEFT JOIN trip_cells USING (column_name) WHERE kind = 'string' GROUP BY column_name
"""


def baseline_checks(
    spark: SparkSession, data_dir: str, baseline_month: date = date(2020, 4, 1)
) -> DataFrame:
    """Infer expectations from ``baseline_month`` and validate all other billing months against them."""
    trips = (
        Datasets(spark, data_dir)
        .taxi_trips()
        .withColumn("billing_month", month_start(F.col("billing_date")))
    )
    in_baseline = F.col("billing_date").between(
        baseline_month, F.last_day(F.lit(baseline_month))
    )
    non_baseline_trips = trips.where(~in_baseline | F.col("billing_date").isNull())
    return validate(
        non_baseline_trips,
        infer_expectations(trips.where(in_baseline)),
        by=["billing_month"],
    )


BASELINE_CHECKS_SQL = f"""
WITH {_CELLS},
baseline AS (
    SELECT column_name, kind, count(val) < count(cell) AS has_null, min(finite) AS lo, max(finite) AS hi,
           coalesce(list(DISTINCT val) FILTER (val IS NOT NULL AND kind = 'string'), []) AS seen
    FROM trip_columns LEFT JOIN (FROM trip_cells WHERE billing_month = DATE '2020-04-01') USING (column_name)
    WHERE kind IN ('integer', 'float', 'string') GROUP BY column_name, kind
)
SELECT billing_month, column_name, count(*) AS row_count, count(*) - count(val) AS null_count,
       count(val) FILTER (if(kind = 'string', len(seen) <= 60 AND NOT list_contains(seen, val),
                             (finite BETWEEN lo AND hi) IS NOT TRUE)) AS unexpected_count,
       unexpected_count = 0 AND (null_count = 0 OR has_null) AS passed
FROM trip_cells JOIN baseline USING (column_name) WHERE billing_month IS DISTINCT FROM DATE '2020-04-01'
GROUP BY billing_month, column_name, has_null
"""


def profile_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in an arbitrary 1,000-row sample, as a quick profile of a large dataset."""
    sample_stats = ValueFrequencies.of(
        materialise_sample(Datasets(spark, data_dir).taxi_trips())
    ).overview()
    return sample_stats.select(
        "column_name",
        "kind",
        F.col("row_count").alias("sample_rows"),
        "null_count",
        "distinct_count",
    )


def preview_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 rows in a deterministic order, flagging the first 20 as the preview."""
    first_trips = get_first_n_rows(
        Datasets(spark, data_dir).taxi_trips().select(*TRIP_ORDER), TRIP_ORDER
    )
    return first_trips.withColumn("in_preview", F.col("row_position") <= PREVIEW_ROWS)


FIRST_TRIPS_SQL = """
SELECT (row_number() OVER (ORDER BY pickup_at, dropoff_at, pickup_zone, dropoff_zone, total_amount))::INT
           AS row_position,
       pickup_at, dropoff_at, pickup_zone, dropoff_zone, total_amount, row_position <= 20 AS in_preview
FROM taxi_trips QUALIFY row_position <= 1000
"""


def profile_approx_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each scalar column's distinct count in a single scan."""
    return estimates.estimate_cardinality(Datasets(spark, data_dir).taxi_trips())


def profile_approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five quantiles for each numeric column in a single scan, with at most 1% rank error."""
    return estimates.estimate_quantiles(Datasets(spark, data_dir).taxi_trips())
