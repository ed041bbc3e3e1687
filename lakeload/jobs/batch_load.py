"""Merge staged batches of score updates, tracking completed batches so that an interrupted run can resume.

A batch is marked complete only after its rejected rows, its merge and the manifest are written. All three steps are
idempotent, so the next run recovers from a failure at any earlier point.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.lake import SCORE_KEY, SCORES_BY_PATH, UPDATE_ORDER, Lake
from lakeload.operators.keys import has_complete_key, look_up
from lakeload.operators.merge import merge_into
from lakeload.session import run_concurrently
from lakeload.sources.manifest import is_published, publish_manifest
from lakeload.sources.quarantine import write_quarantine
from lakeload.sources.storage import Storage
from lakeload.sources.table import LakeTable

log = logging.getLogger(__name__)

REJECTED_UPDATES = "score_updates"

# Merging batches together rewrites a partition once instead of once per batch, but they are also retried together.
BATCHES_PER_MERGE = 8


class BatchJournal:
    """Durable log of completed batches, stored as one empty marker file per batch, named after its date."""

    def __init__(self, spark: SparkSession, path: str):
        self._storage = Storage(spark, path)
        self._path = path

    @classmethod
    def of(cls, lake: Lake) -> BatchJournal:
        """Return the path-based score table's journal. It is stored in the table directory and cleared with the table."""
        return cls(lake.spark, lake.path(SCORES_BY_PATH, "_batches"))

    def finished(self) -> set[date]:
        """Return the dates of the completed batches."""
        return set(map(date.fromisoformat, self._storage.names_in(self._path)))

    def record(self, batch_dates: Iterable[date]) -> None:
        """Mark ``batch_dates`` as complete so that they are not merged again."""
        for batch_date in batch_dates:
            self._storage.write_text(f"{self._path}/{batch_date}", "")


def load_batches(
    lake: Lake,
    updates_df: DataFrame,
    journal: BatchJournal | None = None,
    batches_per_merge: int = BATCHES_PER_MERGE,
) -> list[date]:
    """Merge the pending batches in ``updates_df`` into the path-based score table, oldest first, and return their dates.

    A late-arriving batch does not overwrite keys from newer completed batches.
    """
    table = lake.scores_by_path().create()
    journal = journal or BatchJournal.of(lake)
    completed_dates = journal.finished()
    pending_dates = sorted(
        {row.batch_date for row in updates_df.select("batch_date").distinct().collect()}
        - completed_dates
    )
    batch_date = F.col("batch_date")
    for start in range(0, len(pending_dates), batches_per_merge):
        batch_dates = pending_dates[start : start + batches_per_merge]
        batch_df = updates_df.where(batch_date.isin(batch_dates))
        if newer_dates := [day for day in completed_dates if day > batch_dates[0]]:
            last_merged_df = (
                updates_df.where(batch_date.isin(newer_dates))
                .groupBy(*SCORE_KEY)
                .agg(F.max(batch_date).alias("merged"))
            )
            batch_df = look_up(batch_df, last_merged_df, SCORE_KEY).where(
                F.col("merged").isNull() | (F.col("merged") < batch_date)
            )
        _merge_batches(lake, table, batch_df.select(*updates_df.columns))
        journal.record(batch_dates)
        log.info("merged the batches of %s", ", ".join(map(str, batch_dates)))
    if not is_published(table):
        publish_manifest(table)
    return pending_dates


def _merge_batches(lake: Lake, table: LakeTable, batch_df: DataFrame) -> None:
    has_key = has_complete_key(SCORE_KEY)
    run_concurrently(
        lake.spark,
        [
            lambda: write_quarantine(
                batch_df.where(~has_key),
                lake.quarantine_path(REJECTED_UPDATES),
                "batch_date",
            ),
            lambda: publish_manifest(
                table, merge_into(table, batch_df.where(has_key), order_by=UPDATE_ORDER)
            ),
        ],
    )
