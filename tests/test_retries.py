"""Check that retrying partially completed tasks, as after executor loss, neither drops nor duplicates rows."""

import pytest
from pyspark import TaskContext

from lakeload.jobs.serving_export import get_serving_table
from lakeload.operators.merge import merge_into
from lakeload.sources.connections import Database
from tests.support import OCT_5, OCT_12, to_multiset, scores, read_serving_rows

ROWS = [(f"m{n}", n, day) for n in range(300) for day in (OCT_5, OCT_12)]


@pytest.fixture(autouse=True)
def small_batches(settings):
    """Make each task process several Arrow batches and write rows as they arrive, without sorting first."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
            "spark.sql.maxConcurrentOutputFileWriters": "4",
        }
    )


def fail_first_task_attempt(df):
    """Wrap ``df`` so that the first attempt of every task fails after yielding all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def test_partition_overwrite_is_retry_safe(spark, lake):
    table = lake.scores_by_path()
    table.append(scores(spark, *ROWS))
    table.overwrite_partitions(fail_first_task_attempt(table.read()), arrange=False)
    assert to_multiset(table.read()) == to_multiset(ROWS)


def test_merge_is_retry_safe(spark, lake):
    table = lake.scores_by_path()
    table.append(scores(spark, ("m1", None, OCT_5), ("kept", 1, OCT_5)))
    merge_into(table, fail_first_task_attempt(scores(spark, *ROWS)))
    assert to_multiset(table.read()) == to_multiset([*ROWS, ("kept", 1, OCT_5)])


def test_export_is_retry_safe_when_writers_fail_after_first_commit(spark, database):
    connect = database.connect

    class FlakyConnection:
        def __init__(self):
            self.connection = connect()

        def __getattr__(self, name):
            return getattr(self.connection, name)

        def commit(self):
            self.connection.commit()
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    assert get_serving_table(Database(FlakyConnection, "?")).upsert(
        scores(spark, *ROWS)
    ) == len(ROWS)
    assert read_serving_rows(database) == to_multiset(ROWS)
