"""Compact partitions that have accumulated small files from frequent appends, such as streaming writes."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.sources.manifest import list_data_files, refresh_manifest
from lakeload.sources.table import LakeTable, Partition

log = logging.getLogger(__name__)

# Well below the size of the files written for a large partition, so that a second compaction is a no-op.
SMALL_FILE_BYTES = 8 << 20


def find_fragmented_partitions(
    table: LakeTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> set[Partition]:
    """Return the partitions with multiple files averaging less than ``small_file_bytes``. No files are opened."""
    files_by_partition = list_data_files(table).groupBy(
        column(table.partition_column).alias(table.date_column)
    )
    flagged_df = files_by_partition.agg(
        ((F.count("*") > 1) & (F.avg("length") < small_file_bytes)).alias("_fragmented")
    )
    return table.partitions_of(flagged_df.where("_fragmented"))


def compact(
    table: LakeTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> set[Partition]:
    """Rewrite and return the fragmented partitions, preserving their rows. Like any write, this must not run
    concurrently with another write to the same table."""
    table.recover()
    fragmented = find_fragmented_partitions(table, small_file_bytes)
    if fragmented:
        table.overwrite_partitions(table.read_partitions(fragmented), fragmented)
        refresh_manifest(table, fragmented)
    log.info("%s: compacted %d partitions", table.path, len(fragmented))
    return fragmented
