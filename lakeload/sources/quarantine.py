"""Quarantine tables for rejected records, partitioned by source."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeload.sources.partitioned import WriteMode, save
from lakeload.sources.storage import Storage


def write_quarantine(df: DataFrame, path: str, source_col: str) -> None:
    """Write ``df`` as Parquet, partitioned by ``source_col``.

    Existing partitions for the same sources are overwritten, so reruns are idempotent.
    """
    Storage(df.sparkSession, path).make_folder(path)
    writer = (
        df.hint("rebalance", source_col).write.format("parquet").partitionBy(source_col)
    )
    save(df.sparkSession, writer, path, WriteMode.WRITTEN_PARTITIONS)
