import sqlite3
import subprocess
import sys
from contextlib import closing
from dataclasses import replace
from datetime import timedelta
from functools import partial
from tempfile import mkdtemp
from unittest.mock import MagicMock

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.errors import PythonException

from lakeload.jobs.serving_export import (
    backfill,
    export_changes,
    export_date,
    get_serving_table,
)
from lakeload.sources import database as database_module
from lakeload.sources.connections import ROWS_PER_FETCH, Database, write_batches
from tests.support import (
    OCT_5,
    OCT_12,
    OCT_19,
    to_multiset,
    to_local_path,
    scores,
    read_serving_rows,
)

# Synthetic SQL injection payload.
SQL_INJECTION_PAYLOAD = "o'x\"); DROP TABLE credit_score_delta; -- %s ?"
BULK_ROWS = [(f"m{n}", n, OCT_12) for n in range(1200)]


def execute(database, statement):
    with closing(database.connect()) as connection:
        connection.executescript(statement)


def test_export_preserves_values_and_is_idempotent(spark, lake, database):
    get_serving_table(database).upsert(
        scores(spark, ("a", 1, OCT_12), ("gone", 2, OCT_12), ("a", 3, OCT_5))
    )
    exported_rows = [
        ("a", None, OCT_12),
        ("A ", 9, OCT_12),
        (SQL_INJECTION_PAYLOAD, 5, OCT_12),
        ("007", 6, OCT_12),
        ("ü", 7, OCT_12),
    ]
    table = lake.scores_by_path()
    table.append(
        scores(
            spark, *exported_rows, ("A ", 8, OCT_12), (None, 1, OCT_12), ("b", 1, OCT_5)
        )
    )
    for other_date_file in to_local_path(table.path).glob(
        f"trade_date={OCT_5}/*.parquet"
    ):
        other_date_file.write_bytes(b"damaged on purpose")
    for _ in range(2):
        assert export_date(lake, database, OCT_12) == len(exported_rows)
        assert read_serving_rows(database) == to_multiset(
            [*exported_rows, ("gone", 2, OCT_12), ("a", 3, OCT_5)]
        )


def test_upsert_caps_connections_at_ten_and_opens_none_for_empty_input(
    spark, database, tmp_path
):
    marker_dir = tmp_path / "connections"
    connect = database.connect
    marker_dir.mkdir()

    def counting_connect():
        mkdtemp(dir=marker_dir)
        return connect()

    table = get_serving_table(Database(counting_connect, "?"))
    assert table.upsert(scores(spark)) == 0
    assert not list(marker_dir.iterdir())
    assert table.upsert(scores(spark, *BULK_ROWS).repartition(40)) == len(BULK_ROWS)
    assert len(list(marker_dir.iterdir())) == 10


def test_writer_rolls_back_and_closes_connection_on_error():
    connection = MagicMock()
    connection.cursor().execute.side_effect = [None, sqlite3.OperationalError("gone")]
    batches = [
        pa.record_batch({"member": [SQL_INJECTION_PAYLOAD], "score": [n]})
        for n in (1, 2)
    ]
    with pytest.raises(sqlite3.OperationalError):
        list(
            write_batches(
                Database(lambda: connection), "INSERT INTO t", "ON CONFLICT", batches
            )
        )
    assert [name for name, *_ in connection.method_calls if name != "cursor"] == [
        "rollback",
        "close",
    ]
    connection.cursor().execute.assert_called_with(
        "INSERT INTO t VALUES (%s, %s) ON CONFLICT", [SQL_INJECTION_PAYLOAD, 2]
    )


def test_writer_commits_nothing_when_last_row_fails(spark, database):
    execute(
        database,
        """CREATE TRIGGER disk_full BEFORE INSERT ON credit_score_delta
           WHEN new.vantage_v3_score = 25000 BEGIN SELECT RAISE(ABORT, 'no space'); END""",
    )
    scores_df = scores(spark, *((f"m{n:05}", n, OCT_12) for n in range(1, 25_001)))
    with pytest.raises(PythonException, match="no space"):
        replace(get_serving_table(database), max_connections=1).upsert(scores_df)
    assert not read_serving_rows(database)


def test_writer_does_not_block_other_writers_while_receiving_batches(database):
    def generate_batches():
        yield pa.record_batch({"member": ["a"], "score": [1], "day": [str(OCT_5)]})
        execute(
            database,
            f"PRAGMA busy_timeout = 0; INSERT INTO credit_score_delta VALUES ('other', 2, '{OCT_5}')",
        )
        assert read_serving_rows(database) == to_multiset([("other", 2, OCT_5)])
        yield pa.record_batch({"member": ["007"], "score": [3], "day": [str(OCT_5)]})

    list(
        write_batches(
            database, "INSERT INTO credit_score_delta", "", generate_batches()
        )
    )
    assert read_serving_rows(database) == to_multiset(
        [("a", 1, OCT_5), ("other", 2, OCT_5), ("007", 3, OCT_5)]
    )


def test_backfill_retry_exports_only_remaining_rows(spark, lake, database):
    lake.scores_by_path().append(scores(spark, *BULK_ROWS))
    execute(
        database,
        """CREATE TRIGGER disk_full BEFORE INSERT ON credit_score_delta
           WHEN (SELECT count(*) FROM credit_score_delta) >= 500 BEGIN SELECT RAISE(ABORT, 'no space'); END""",
    )
    with pytest.raises(PythonException, match="no space"):
        backfill(lake, database)
    committed_count = len(read_serving_rows(database))
    assert 0 < committed_count <= 500
    execute(database, "DROP TRIGGER disk_full")
    assert backfill(lake, database).count() <= len(BULK_ROWS) - committed_count
    assert read_serving_rows(database) == to_multiset(BULK_ROWS)


def test_export_changes_skips_unchanged_rows(spark, database):
    get_serving_table(database).upsert(
        scores(spark, ("same", None, OCT_12), ("other", 1, OCT_12))
    )
    source_df = scores(
        spark, ("same", None, OCT_12), ("other", None, OCT_12), ("new", None, OCT_12)
    )
    assert to_multiset(export_changes(source_df, database)) == to_multiset(
        [("other", OCT_12, "update", 1, None), ("new", OCT_12, "insert", None, None)]
    )
    assert read_serving_rows(database) == to_multiset(source_df)
    assert export_changes(source_df, database).count() == 0


def test_export_changes_pushes_down_member_and_date_filters(spark, database, tmp_path):
    log_path = tmp_path / "statements"
    connect = database.connect

    def log_statement(statement):
        with log_path.open("a") as log_file:
            print(statement, file=log_file)

    def traced_connect():
        connection = connect()
        connection.set_trace_callback(log_statement)
        return connection

    get_serving_table(database).upsert(scores(spark, *BULK_ROWS, ("m7", 1, OCT_5)))
    export_changes(scores(spark, ("m7", 2, OCT_5)), Database(traced_connect, "?"))
    [query] = [
        line for line in log_path.read_text().splitlines() if line.startswith("SELECT")
    ]
    assert query.endswith(
        """WHERE "member_uuid" IN ('m7') AND "trade_date" IN ('2022-10-05')"""
    )


def test_lookup_returns_only_requested_rows_without_duplicates(spark, database):
    rows = [
        (f"m{n}", n, day) for n in range(700) for day in (OCT_5, OCT_12, OCT_19)
    ] + [(SQL_INJECTION_PAYLOAD, None, OCT_5)]
    table = replace(get_serving_table(database), max_connections=1)
    requested_rows = [*rows[::2], *rows[1::6]]
    table.upsert(scores(spark, *rows))
    assert to_multiset(
        table.look_up(scores(spark, *requested_rows, ("absent", 1, OCT_5)))
    ) == to_multiset(requested_rows)
    assert to_multiset(
        get_serving_table(database).read(spark, trade_date=OCT_19)
    ) == to_multiset(rows[2::3])


def test_lookup_does_not_fetch_cross_product_of_members_and_dates(
    spark, database, tmp_path
):
    log_path = tmp_path / "fetched"
    connect = database.connect

    def log_row(_, row):
        with log_path.open("a") as log_file:
            print(row, file=log_file)
        return row

    def traced_connect():
        connection = connect()
        connection.row_factory = log_row
        return connection

    rows = [
        (f"m{n}", n, OCT_5 + timedelta(days)) for n in range(40) for days in range(40)
    ]
    get_serving_table(database).upsert(scores(spark, *rows))
    table = get_serving_table(Database(traced_connect, "?"))
    requested_rows = rows[::41]
    assert to_multiset(table.look_up(scores(spark, *requested_rows))) == to_multiset(
        requested_rows
    )
    assert len(log_path.read_text().splitlines()) == len(requested_rows)


def test_lookup_spanning_multiple_fetches_returns_each_row_once(spark, database):
    rows = [(f"m{n}", n, OCT_5) for n in range(ROWS_PER_FETCH + 700)]
    table = replace(get_serving_table(database), max_connections=1)
    table.upsert(scores(spark, *rows))
    assert to_multiset(table.look_up(scores(spark, *rows))) == to_multiset(rows)


def test_nullable_columns_bind_exact_values_as_native_python_types():
    connection = MagicMock()
    batch = pa.record_batch(
        {
            "text": ["ü", None],
            "long": [None, 2**63 - 1],
            "real": [0.1, None],
            "full": [1, 2],
        }
    )
    list(write_batches(Database(lambda: connection), "", "", [batch]))
    bound_params = connection.cursor().execute.call_args.args[1]
    assert repr(bound_params) == repr(["ü", None, 0.1, 1, None, 2**63 - 1, None, 2])


def test_range_partitioned_read_returns_each_row_once_within_connection_limit(
    spark, database, monkeypatch
):
    monkeypatch.setattr(database_module, "MAX_ROWS_PER_RANGE", 25)
    table = get_serving_table(database)
    assert table.read(spark).count() == 0
    table.upsert(scores(spark, *BULK_ROWS, ("m7", None, OCT_5)))
    execute(database, "INSERT INTO credit_score_delta VALUES (NULL, 1, '2022-10-05')")
    assert to_multiset(table.read(spark)) == read_serving_rows(database)
    assert table.read(spark).selectExpr("spark_partition_id()").distinct().count() <= 10


def test_upsert_supports_schema_qualified_table_name(spark, database):
    replace(get_serving_table(database), name="main.credit_score_delta").upsert(
        scores(spark, *BULK_ROWS[:2])
    )
    assert read_serving_rows(database) == to_multiset(BULK_ROWS[:2])


def test_executor_task_unpickles_without_importing_lakeload(database, tmp_path):
    pickled_task = cloudpickle.dumps(partial(write_batches, database, "", ""))
    unpickle_script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'lakeload' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
        timeout=120,
    )


def test_postgres_url_uses_psycopg2(monkeypatch):
    mock_psycopg2 = MagicMock()
    monkeypatch.setitem(sys.modules, "psycopg2", mock_psycopg2)
    database = Database.at("postgresql://loader@db.invalid/scores")
    assert (database.connect(), database.placeholder) == (
        mock_psycopg2.connect.return_value,
        "%s",
    )
    mock_psycopg2.connect.assert_called_once_with(
        "postgresql://loader@db.invalid/scores"
    )
