"""Test helpers for building small inputs and comparing results."""

import math
import os
import re
from collections import Counter
from contextlib import closing
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa

from lakeload.lake import SCORE_SCHEMA
from lakeload.session import create_small_df
from lakeload.sources.datasets import UPDATES_SCHEMA
from lakeload.sources.deliveries import FILES_SCHEMA, LINES_SCHEMA
from lakeload.sources.feed import BureauFeed

OCT_5 = date(2022, 10, 5)
OCT_12 = date(2022, 10, 12)
OCT_19 = date(2022, 10, 19)
NOV_2 = date(2022, 11, 2)
SCORE_HEADER = "Member UUID,VANTAGE_V3_SCORE,TRADE_DATE"


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def scores(spark, *rows):
    return create_small_df(spark, rows, SCORE_SCHEMA)


def make_updates_df(spark, *rows):
    """Build a DataFrame of staged updates from (update_id, batch_date, member, score, trade_date) tuples."""
    return create_small_df(spark, [(*row, None) for row in rows], UPDATES_SCHEMA)


def make_lines_df(spark, *lines):
    return create_small_df(spark, enumerate(lines), "line_id bigint, line_text string")


def make_bureau_tables(spark, *files):
    """Build the files and lines DataFrames from [header, *lines] lists. Files are numbered from 0 and received a day apart."""
    file_rows = [
        (file_id, f"{file_id}.csv", datetime(2022, 1, 1) + timedelta(file_id), file[0])
        for file_id, file in enumerate(files)
    ]
    file_lines = [
        (file_id, text) for file_id, file in enumerate(files) for text in file[1:]
    ]
    line_rows = [(line_id, *line) for line_id, line in enumerate(file_lines)]
    return create_small_df(spark, file_rows, FILES_SCHEMA), create_small_df(
        spark, line_rows, LINES_SCHEMA
    )


def make_feed(spark, *files):
    return BureauFeed.of(*make_bureau_tables(spark, *files))


def write_file(path, *lines, received=None):
    """Write a text file; ``received`` is its modification time in epoch seconds."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if received is not None:
        os.utime(path, (received, received))
    return str(path)


def to_local_path(path):
    return Path(str(path).removeprefix("file:"))


def get_file_mtimes(directory):
    """Return the modification time of every file under ``directory``, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in to_local_path(directory).rglob("*")
        if path.is_file()
    }


def read_part_lines(directory):
    """Read the lines of all part files in a directory, including headers."""
    return [
        line
        for part_file in sorted(to_local_path(directory).glob("part-*"))
        for line in part_file.read_text().split("\n")[:-1]
    ]


def read_serving_rows(database):
    """Read the serving table into a multiset of rows without using Spark."""
    with closing(database.connect()) as connection:
        rows = connection.execute(
            "SELECT member_uuid, vantage_v3_score, trade_date FROM credit_score_delta"
        )
        return Counter(
            (member, score, date.fromisoformat(trade_date))
            for member, score, trade_date in rows
        )


def get_physical_plan(df):
    """Return the formatted physical plan, which is the final adaptive plan if ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_shuffled_columns(plan):
    """Return the set of input column names for each shuffle in a plan."""
    return [
        set(re.findall(r"(\w+)#", exchange_input))
        for exchange_input in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def run_sql(query, data_dir):
    """Run a DuckDB query over the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(query))


def _normalise_for_comparison(table):
    """Return the column types and sorted rows of an Arrow table, with timestamps normalised to naive UTC."""
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    ]
    rows = zip(
        *(
            column.cast(data_type).to_pylist()
            for column, data_type in zip(table.columns, types)
        )
    )
    sort_key_mask = [not pa.types.is_floating(data_type) for data_type in types]
    return types, sorted(
        rows,
        key=lambda row: repr(
            [value for value, is_sort_key in zip(row, sort_key_mask) if is_sort_key]
        ),
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_matches_sql(df, query, data_dir):
    """Assert that ``df`` has the same columns, types and rows as the DuckDB result of ``query``."""
    actual = df.toArrow()
    expected = run_sql(query, data_dir)
    assert actual.column_names == expected.column_names
    (actual_types, actual_rows), (expected_types, expected_rows) = (
        _normalise_for_comparison(actual),
        _normalise_for_comparison(expected),
    )
    assert actual_types == expected_types
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert len(actual_rows) == len(expected_rows)
