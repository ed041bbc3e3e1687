"""Roll back deliveries that were loaded into the path-based score table by mistake.

A delivery is removed from the load history only after the table and its manifest are updated, so an interrupted
rollback can be completed by rerunning it.
"""

from __future__ import annotations

import logging

from lakeload.errors import NoInput
from lakeload.lake import Lake
from lakeload.operators.load_history import (
    is_from_deliveries,
    find_rollback_keys,
    drop_rolled_back_entries,
    apply_rollback,
)
from lakeload.session import checkpoint
from lakeload.sources.manifest import publish_manifest
from lakeload.sources.storage import Storage
from lakeload.sources.table import Partition

log = logging.getLogger(__name__)


def roll_back_deliveries(lake: Lake, *deliveries: str) -> set[Partition]:
    """Revert the changes made by the ``deliveries`` at the given paths and return the rewritten partitions.

    Each affected key takes its score from the latest remaining delivery that set it, or otherwise reverts to its
    original rows, if any. Requires load history but not the source files. Unknown paths are ignored.
    """
    table = lake.scores_by_path()
    history = lake.load_history()
    if not history.exists():
        raise NoInput(
            f"{table.path} was loaded without a history, so nothing can be rolled back"
        )
    table.recover()
    history.recover()
    rollback_filter = is_from_deliveries(
        [Storage(lake.spark, path).qualified(path) for path in deliveries]
    )
    affected_partitions = history.partitions_of(
        history.read_partitions(history.partitions()).where(rollback_filter)
    )
    if not affected_partitions:
        log.warning("%s holds no score from %s", table.path, ", ".join(deliveries))
        return set()

    history_df = history.read_partitions(affected_partitions)
    current_df = table.read_partitions(affected_partitions)
    keys_df = checkpoint(find_rollback_keys(history_df, current_df, rollback_filter))
    written_partitions = table.partitions_of(keys_df)
    table.replace_partitions(
        apply_rollback(table.read_partitions(written_partitions), history_df, keys_df),
        written_partitions,
    )
    publish_manifest(table, affected_partitions)
    history.replace_partitions(
        drop_rolled_back_entries(history_df, rollback_filter), affected_partitions
    )
    log.info("%s: rolled back %d partitions", table.path, len(written_partitions))
    return written_partitions
