"""Write datasets with Hive-style ``column=value`` partitions.

In a dynamic partition overwrite, Spark writes all new partitions to a staging directory, then commits them one at a
time. This tolerates executor loss. However, an application killed during the commit can leave a partition deleted
while its replacement is still in staging. ``recover_interrupted_commits`` repairs that state.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from enum import Enum

from pyspark.sql import DataFrameWriter, SparkSession

from lakeload.session import tuned
from lakeload.sources.storage import Storage, escape_glob

log = logging.getLogger(__name__)

# Writes have per-file overhead as well as per-byte cost, so even small writes benefit from using all cores.
_PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k"}

_STAGING_GLOB = ".spark-staging-*"
_FINISHED_MARKER = "_FINISHED"


class WriteMode(Enum):
    """The overwrite scope of a write, as a pair of Spark save mode and partition overwrite mode."""

    NOTHING = ("append", "static")
    WRITTEN_PARTITIONS = ("overwrite", "dynamic")
    EVERYTHING = ("overwrite", "static")


def save(
    spark: SparkSession, writer: DataFrameWriter, path: str, write_mode: WriteMode
) -> None:
    """Run a partitioned ``writer`` with ``write_mode``, overriding the session's partition overwrite mode."""
    save_mode, overwrite_mode = write_mode.value
    with tuned(spark, _PARALLEL_WRITE_CONF):
        writer.mode(save_mode).option("partitionOverwriteMode", overwrite_mode).save(
            path
        )


def recover_interrupted_commits(
    spark: SparkSession, path: str, replay_write: Callable[[str], None]
) -> None:
    """Call ``replay_write`` once per staging directory in ``path`` that was fully written but not fully committed.

    The directory is only marked as recovered; an operator must delete it.
    """
    storage = Storage(spark, path)
    for success_marker in storage.matches(
        f"{escape_glob(path)}/{_STAGING_GLOB}/_SUCCESS"
    ):
        staging_dir = success_marker.rpartition("/")[0]
        if not storage.exists(f"{staging_dir}/{_FINISHED_MARKER}"):
            replay_write(staging_dir)
            storage.write_text(f"{staging_dir}/{_FINISHED_MARKER}", "")
            log.warning(
                "finished an interrupted write to %s; %s is no longer needed",
                path,
                staging_dir,
            )


def find_orphaned_staging_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the staging directories left in ``path`` by interrupted writes, whether complete or partial."""
    return Storage(spark, path).matches(f"{escape_glob(path)}/{_STAGING_GLOB}")
