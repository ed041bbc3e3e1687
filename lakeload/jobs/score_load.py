"""Load scores from bureau CSV files into a score table.

Each file is read once and each affected partition is rewritten once, regardless of the number of files: keeping the
latest file's record per key is equivalent to merging the files sequentially. Loads are idempotent.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.errors import NoInput
from lakeload.functions.names import quote_table
from lakeload.lake import HIGH_SCORE, LOAD_DDL, SCORE, SCORE_KEY, SCORE_SCHEMA, Lake
from lakeload.operators.load_history import build_history_entries
from lakeload.operators.merge import merge_by_table_name, merge_into
from lakeload.operators.score_lines import (
    FILE_ORDER,
    get_accepted_scores,
    validate_lines,
    get_rejected_lines,
)
from lakeload.session import checkpoint, run_concurrently
from lakeload.sources.deliveries import Delivery, find_deliveries, read_deliveries
from lakeload.sources.feed import BureauFeed, LookupTable
from lakeload.sources.manifest import publish_manifest
from lakeload.sources.quarantine import write_quarantine
from lakeload.sources.table import LakeTable, Partition

log = logging.getLogger(__name__)

REJECTED_LINES = "bureau_lines"


@dataclass(frozen=True)
class InputStats:
    """Column, record and malformed line counts for one delivery."""

    path: str
    column_count: int
    record_count: int
    malformed_count: int


@dataclass(frozen=True)
class LoadReport:
    """Summary of a load: input statistics, the partitions ``written`` and the table's final row count."""

    table: LakeTable
    inputs: list[InputStats]
    written: set[Partition]
    row_count: int


def load_by_path(
    lake: Lake, *sources: str, truncate: bool = False, keep_history: bool = False
) -> LoadReport:
    """Merge the deliveries at or under ``sources`` into the path-based score table and publish its manifest.

    ``truncate`` empties the table first, after checking that the sources contain files. ``keep_history`` records new
    and overwritten values so that a delivery can be rolled back; once enabled, later loads record them automatically.
    """
    deliveries = find_deliveries(lake.spark, *sources)
    if truncate and not deliveries:
        raise NoInput(
            f"there are no files in {', '.join(sources)} to reload the table from"
        )
    table, keep_history = (
        lake.scores_by_path().create(),
        keep_history or lake.load_history().exists(),
    )
    if truncate:
        table.truncate()

    def merge_scores(accepted_df: DataFrame) -> set[Partition]:
        if keep_history:
            _record_load_history(
                table, lake.load_history().create(), deliveries, accepted_df
            )
        written_partitions = merge_into(table, accepted_df, order_by=FILE_ORDER)
        publish_manifest(table, written_partitions)
        return written_partitions

    return _build_load_report(table, *ingest_deliveries(lake, deliveries, merge_scores))


def _record_load_history(
    table: LakeTable,
    history: LakeTable,
    deliveries: Sequence[Delivery],
    accepted_df: DataFrame,
) -> None:
    """Append this load to the history. Must run before the merge so that a failure cannot lose overwritten rows."""
    run_id = time.time_ns() // 1000
    load_metadata = (
        (file_id, (run_id, delivery.arrival, delivery.path))
        for file_id, delivery in enumerate(deliveries)
    )
    load_lookup = LookupTable.of(
        table.spark, load_metadata, f"file_id bigint, {LOAD_DDL}"
    )
    loaded_df = checkpoint(
        history.conform(load_lookup.joined_to(accepted_df, "file_id"))
    )
    partitions = history.partitions_of(loaded_df)
    history.append(
        build_history_entries(
            loaded_df,
            history.read_partitions(partitions),
            table.read_partitions(partitions),
        )
    )


def load_by_name(lake: Lake, *sources: str, monthly: bool = False) -> LoadReport:
    """Merge the deliveries at or under ``sources`` into the catalog's score table, updating only the score."""
    table = lake.scores_by_name(monthly=monthly).create()

    def merge_scores(accepted_df: DataFrame) -> set[Partition]:
        view_name = f"accepted_scores_{uuid.uuid4().hex}"
        accepted_df.createTempView(view_name)
        try:
            return merge_by_table_name(
                lake.spark,
                table.name,
                f"SELECT * FROM {view_name}",
                [SCORE],
                FILE_ORDER,
            )
        finally:
            lake.spark.catalog.dropTempView(view_name)

    return _build_load_report(
        table,
        *ingest_deliveries(lake, find_deliveries(lake.spark, *sources), merge_scores),
    )


def get_high_scores(
    spark: SparkSession, table_name: str, threshold: int = HIGH_SCORE
) -> DataFrame:
    """Return the rows of a catalog score table whose score is strictly above ``threshold``."""
    columns = ", ".join(SCORE_SCHEMA.names)
    return spark.sql(
        f"SELECT {columns} FROM {quote_table(table_name)} WHERE {SCORE} > {threshold:d}"
    )


def ingest_deliveries(
    lake: Lake,
    deliveries: Sequence[Delivery],
    merge_fn: Callable[[DataFrame], set[Partition]],
) -> tuple[list[InputStats], set[Partition]]:
    """Validate ``deliveries``, quarantine the rejected lines and pass the accepted scores to ``merge_fn``."""
    feed = read_deliveries(lake.spark, deliveries)
    validated_df = checkpoint(validate_lines(feed).drop("line_id"))
    input_stats, written_partitions, _ = run_concurrently(
        lake.spark,
        [
            lambda: _collect_input_stats(deliveries, validated_df),
            lambda: merge_fn(get_accepted_scores(feed, validated_df)),
            lambda: _quarantine_rejected_lines(lake, feed, validated_df),
        ],
    )
    return input_stats, written_partitions


def _collect_input_stats(
    deliveries: Sequence[Delivery], validated_df: DataFrame
) -> list[InputStats]:
    is_malformed = F.col("reason").eqNullSafe("malformed")
    count_rows = (
        validated_df.groupBy("file_id")
        .agg(F.count_if(~is_malformed), F.count_if(is_malformed))
        .collect()
    )
    counts_by_file = {file_id: counts for file_id, *counts in count_rows}
    input_stats = [
        InputStats(
            delivery.path,
            len(delivery.header.names),
            *counts_by_file.get(file_id, (0, 0)),
        )
        for file_id, delivery in enumerate(deliveries)
    ]
    for stats in input_stats:
        log.info("read %s", stats)
    return input_stats


def _quarantine_rejected_lines(
    lake: Lake, feed: BureauFeed, validated_df: DataFrame
) -> None:
    """Write rejected lines to quarantine, partitioned by a hash of the delivery path."""
    rejected_df = feed.with_files(get_rejected_lines(validated_df)).select(
        "file_path",
        "line_hash",
        *SCORE_KEY,
        SCORE,
        "reason",
        F.xxhash64("file_path").alias("delivery"),
    )
    write_quarantine(rejected_df, lake.quarantine_path(REJECTED_LINES), "delivery")


def _build_load_report(
    table: LakeTable, input_stats: list[InputStats], written_partitions: set[Partition]
) -> LoadReport:
    row_count = table.read().count()
    log.info("%s has the schema %s", table.path, table.schema.simpleString())
    log.info(
        "%s: %d partitions written, %d rows after the merge",
        table.path,
        len(written_partitions),
        row_count,
    )
    return LoadReport(table, input_stats, written_partitions, row_count)
