"""Spark session helpers and the shared directory for intermediate job results."""

from __future__ import annotations

import functools
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.errors import LakeError
from lakeload.sources.storage import escape_glob

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8

# Deliveries with different headers are intentionally read in one scan, and this logger would warn about each header.
_CSV_HEADER_LOGGER = "org.apache.spark.sql.catalyst.csv.CSVHeaderChecker"


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Build a session with the library's default config. The master and resources come from ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(conf or {})})
        .getOrCreate()
    )
    getattr(spark._jvm, "org.apache.logging.log4j.core.config.Configurator").setLevel(
        _CSV_HEADER_LOGGER, "ERROR"
    )
    return spark


def clone_session(
    spark: SparkSession, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the config of ``spark`` plus the overrides in ``conf``, leaving ``spark`` unchanged."""
    new_session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **(conf or {}),
    }.items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def tuned(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries in ``conf`` that are not already set on the session.

    They also apply to concurrent actions, so they must only affect performance.
    """
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@functools.cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="lakeload-", ignore_cleanup_errors=True)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Where that is unset, a session on one machine gets a temporary folder that lasts as long as the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise LakeError("set spark.checkpoint.dir to a folder that all executors share")
    return _get_process_temp_dir().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory so that downstream reads see the same rows, even if
    executors are lost or the source files are replaced."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


def stored(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared directory and read it back. Unlike ``checkpoint``, this enables
    column pruning and gives Spark accurate size statistics for planning broadcast joins.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Convert ``rows`` to an Arrow table with the types in ``schema``."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame for metadata such as column or file names.

    Using Arrow gives the optimizer the relation's size and avoids starting a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(to_arrow_table(rows, struct_type), struct_type)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable[[], T]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, pending actions are skipped and the error is raised once the running ones finish.
    """
    failed = threading.Event()

    def run_action(action: Callable[[], T]) -> T | None:
        try:
            return None if failed.is_set() else action()
        except BaseException:
            failed.set()
            raise

    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(run_action, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
