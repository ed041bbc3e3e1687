"""Shared Structured Streaming helpers: file sources, triggers and checkpointing."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from lakeload.functions.lines import MALFORMED
from lakeload.session import clone_session
from lakeload.sources.quarantine import write_quarantine

FILES_PER_INCREMENT = 1000

# The stateful streams hold only a few rows per hour or month. By default, Spark would create one state store per
# shuffle partition and commit all of them in every micro-batch.
STATE_PARTITIONS = 2

_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _create_stream_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataStreamReader:
    """Create a recursive reader. Moved files keep their mtime, so ``maxFileAge`` is raised from its 7-day default."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, maxFileAge="36500d")
    )


def read_inbox_stream(
    spark: SparkSession, inbox: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Stream the rows of files moved into ``inbox`` or any of its subdirectories."""
    return (
        _create_stream_reader(spark, file_format, schema)
        .option("maxFilesPerTrigger", FILES_PER_INCREMENT)
        .load(inbox)
    )


def read_file_listing_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream file metadata from ``inbox``. A micro-batch takes all new files, so it never splits a moved directory."""
    return (
        _create_stream_reader(spark, "binaryFile", _LISTING_SCHEMA)
        .load(inbox)
        .drop("content")
    )


def with_state_partitions(stream_df: DataFrame, count: int) -> DataFrame:
    """Return ``stream_df`` in a cloned session that differs only in using ``count`` shuffle (state) partitions.

    The partition count is fixed when the query first starts and does not change on restart.
    """
    spark = stream_df.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": str(count)})
    stream_df.createGlobalTempView(view_name)
    try:
        return cloned_session.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


@dataclass(frozen=True)
class Progress:
    """Checkpoint location and trigger for a streaming query. The checkpoint ``folder`` must be on shared storage.

    With an ``interval`` such as ``"5 minutes"``, the query runs until stopped. Without one, it processes the
    available data and terminates, and the next run with the same folder resumes from the checkpoint.
    """

    folder: str
    interval: str | None = None

    def start(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``process_batch`` with each micro-batch and its batch ID.

        An interrupted micro-batch is replayed with the same rows and ID, so ``process_batch`` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
            process_batch
        )
        return (
            writer.option("checkpointLocation", self.folder).trigger(**trigger).start()
        )


def count_malformed(lines: DataFrame, increment: int, path: str, *by: str) -> None:
    """Write a micro-batch's ``malformed_count``, grouped by the ``by`` columns, to the Parquet table at ``path``."""
    counts_df = lines.groupBy(*by).agg(
        F.count_if(F.col("kind") == MALFORMED).alias("malformed_count")
    )
    write_quarantine(
        counts_df.withColumn("increment", F.lit(increment)), path, "increment"
    )
