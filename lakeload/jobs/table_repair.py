"""Repair a table that has duplicate or null keys from unvalidated loads."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.operators.keys import deduplicate_by_key, has_complete_key, look_up
from lakeload.session import checkpoint
from lakeload.sources.manifest import refresh_manifest
from lakeload.sources.quarantine import write_quarantine
from lakeload.sources.table import LakeTable, Partition

log = logging.getLogger(__name__)


def find_invalid_key_partitions(table: LakeTable) -> set[Partition]:
    """Return the partitions that contain duplicate or incomplete keys. Only the key columns are read."""
    key_counts_df = (
        table.read()
        .groupBy(*map(column, table.keys))
        .agg(F.count("*").alias("_copies"))
    )
    return table.partitions_of(
        key_counts_df.where((F.col("_copies") > 1) | ~has_complete_key(table.keys))
    )


def repair_keys(
    table: LakeTable, order_by: Sequence[str], quarantine_path: str
) -> set[Partition]:
    """Keep the row with the highest ``order_by`` values for each complete key and quarantine all other rows. Return
    the repaired partitions; valid partitions are not rewritten.

    Removed rows are quarantined before the table is modified, partitioned by source file. Rerunning an interrupted
    repair therefore neither loses nor duplicates them.
    """
    table.recover()
    invalid_partitions = find_invalid_key_partitions(table)
    if not invalid_partitions:
        return invalid_partitions
    # Identify rows by source file and row index to distinguish exact duplicates.
    row_id = F.struct(
        F.xxhash64("_metadata.file_path").alias("source_file"), "_metadata.row_index"
    )
    df = table.read_partitions(invalid_partitions).withColumn("_place", row_id)
    deduped_df = checkpoint(
        deduplicate_by_key(df.where(has_complete_key(table.keys)), table.keys, order_by)
    )
    retained_ids_df = deduped_df.select(
        *map(column, table.keys), F.col("_place").alias("_kept")
    )
    removed_df = look_up(df, retained_ids_df, table.keys).where(
        ~F.col("_place").eqNullSafe(F.col("_kept"))
    )
    write_quarantine(
        removed_df.select(*map(column, table.schema.names), "_place.source_file"),
        quarantine_path,
        "source_file",
    )

    non_empty_partitions = table.partitions_of(deduped_df)
    table.overwrite_partitions(deduped_df, non_empty_partitions)
    table.truncate(invalid_partitions - non_empty_partitions)
    refresh_manifest(table, invalid_partitions)
    log.info("%s: repaired %d partitions", table.path, len(invalid_partitions))
    return invalid_partitions
