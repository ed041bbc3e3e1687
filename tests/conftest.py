import os
import uuid

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lakeload.jobs.serving_export import get_serving_table
from lakeload.lake import Lake
from lakeload.session import build_session
from lakeload.sources.connections import Database
from tests import awkward_data
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A session that retries failed tasks, as on a cluster. Its non-UTC time zone exposes zone-dependent results."""
    if active_session := SparkSession.getActiveSession():
        # Another suite in this process created the session; reconfiguring it would change its directories mid-run.
        return active_session
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "lakeload tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.checkpoint.compress": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables_root():
    """The root directory of the sample datasets, with one subdirectory per scale factor."""
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the sample data"
    )


@pytest.fixture(scope="session", params=["sf0.01", "awkward", "empty"])
def data_dir(request, tables_root, tmp_path_factory):
    """The input directory, parametrized over sample data, synthetic edge cases and empty datasets."""
    if request.param == "sf0.01":
        return f"{tables_root}/sf0.01"
    output_dir = tmp_path_factory.mktemp(request.param)
    awkward_data.write(output_dir, empty=request.param == "empty")
    return str(output_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"), f"lake_{uuid.uuid4().hex}")


@pytest.fixture
def database(tmp_path):
    """A SQLite database with an empty serving table."""
    return (
        get_serving_table(Database.at(f"sqlite://{tmp_path}/serving.db"))
        .create()
        .database
    )


@pytest.fixture
def settings(spark):
    """A function that overrides Spark configuration values for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def all_plans(spark, monkeypatch):
    """A function that returns the physical plans of all checkpointed or saved DataFrames, then of the given one."""
    plans = []

    def capture_plans(cls, method_name, get_df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self)))
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    capture_plans(type(spark.range(0)), "checkpoint", lambda df: df)
    for method_name in ("parquet", "save"):
        capture_plans(DataFrameWriter, method_name, lambda writer: writer._df)
    return lambda df: "\n".join([*plans, get_physical_plan(df)])
