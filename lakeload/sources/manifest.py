"""Symlink manifests: per-partition text files listing a table's live data files.

Engines that support Hive's symlink format (Presto, Trino and others) read manifests instead of listing directories,
so they never see unpublished files. Writes replace data files, so republish the manifest after each write.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.errors import NoInput
from lakeload.functions.names import column, quote_name
from lakeload.session import create_small_df
from lakeload.sources.partitioned import WriteMode, save
from lakeload.sources.storage import Storage, escape_glob
from lakeload.sources.table import LakeTable, Partition

MANIFEST_FOLDER = "_symlink_format_manifest"
STATE_CURRENT = "current"


def get_manifest_path(table: LakeTable) -> str:
    """Return the manifest directory, which external readers use as the table location."""
    return f"{table.path}/{MANIFEST_FOLDER}"


def is_published(table: LakeTable) -> bool:
    """Return whether a full-table manifest has been written successfully."""
    return Storage(table.spark, table.path).exists(
        f"{get_manifest_path(table)}/_SUCCESS"
    )


def list_data_files(
    table: LakeTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return ``file_path``, ``length`` and the partition column for each stored data file, without opening it."""
    paths = table.folders(table.partitions() if partitions is None else partitions)
    if paths:
        files_df = (
            table.spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(paths)
        )
    else:
        files_df = create_small_df(table.spark, [], "path string, length bigint")
    partition = F.regexp_extract("path", r"=([^/=]+)/[^/]+\z", 1).try_cast("date")
    return files_df.select(
        F.col("path").alias("file_path"),
        "length",
        partition.alias(table.partition_column),
    )


def publish_manifest(
    table: LakeTable, partitions: Collection[Partition] | None = None
) -> None:
    """Regenerate the manifest for ``partitions``, leaving other partitions unchanged.

    Covers the whole table if ``partitions`` is None or no manifest has been published yet.
    """
    full_refresh = partitions is None or not is_published(table)
    files_df = list_data_files(table, None if full_refresh else partitions).drop(
        "length"
    )
    # Manifest files are small but numerous, so base write parallelism on core count rather than data size.
    manifest_df = files_df.repartition(
        table.spark.sparkContext.defaultParallelism, column(table.partition_column)
    )
    writer = manifest_df.write.format("text").partitionBy(table.partition_column)
    save(
        table.spark,
        writer,
        get_manifest_path(table),
        WriteMode.EVERYTHING if full_refresh else WriteMode.WRITTEN_PARTITIONS,
    )


def refresh_manifest(
    table: LakeTable, partitions: Collection[Partition] | None = None
) -> None:
    """Republish the manifest for ``partitions`` (default: all). Do nothing if the table has no manifest."""
    if is_published(table):
        publish_manifest(table, partitions)


def read_manifest_entries(
    table: LakeTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Return ``file_path`` and the partition column for each manifest entry."""
    if not is_published(table):
        raise NoInput(f"{table.path} has no manifest")
    root = get_manifest_path(table)
    names = {
        name
        for name in Storage(table.spark, root).names_in(root)
        if name.startswith(table.partition_column)
    }
    if partitions is not None:
        names &= set(map(table.folder_name, partitions))
    schema = f"file_path string, {quote_name(table.partition_column)} date"
    if not names:
        return create_small_df(table.spark, [], schema)
    return (
        table.spark.read.schema(schema)
        .option("basePath", root)
        .text([f"{root}/{name}" for name in sorted(names)])
    )


def read_from_manifest(
    table: LakeTable, partitions: Collection[Partition] | None = None
) -> DataFrame:
    """Read only the data files listed in the manifest. Fail if a listed file is missing.

    File paths are collected to the driver to plan the scan, as with any Spark scan.
    """
    entries = read_manifest_entries(table, partitions).select("file_path").collect()
    return table.read_paths([escape_glob(entry.file_path) for entry in entries])


def audit_manifest(table: LakeTable) -> DataFrame:
    """Compare the manifest with storage and return each partition's ``manifest_state``, without opening data files.

    In order of precedence, the state is ``broken`` if a listed file is missing (external readers fail), ``behind``
    if a data file is unlisted (external readers miss rows), and ``current`` otherwise.
    """
    # Wrapping the join keys in a struct makes the join null-safe for the null partition.
    join_key = F.struct(
        "file_path", column(table.partition_column).alias("partition")
    ).alias("entry")
    stored_df = list_data_files(table).select(join_key, F.lit(True).alias("stored"))
    listed_df = read_manifest_entries(table).select(
        join_key, F.lit(True).alias("listed")
    )
    state = (
        F.when(F.some(F.isnull("stored")), "broken")
        .when(F.some(F.isnull("listed")), "behind")
        .otherwise(STATE_CURRENT)
    )
    grouped = stored_df.join(listed_df, "entry", "full").groupBy(
        F.col("entry.partition").alias(table.partition_column)
    )
    return grouped.agg(state.alias("manifest_state"))
