"""Flatten JSON screening responses into the catalog's response table."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeload.lake import Lake
from lakeload.operators.responses import (
    STATUS_LOADED,
    get_batch_status,
    flatten_responses,
    parse_lines,
    filter_valid_responses,
)
from lakeload.session import checkpoint
from lakeload.sources.response_files import read_by_prefix

log = logging.getLogger(__name__)

# File name prefixes of the response files to load by default.
PREFIXES = ("36", "37", "38", "39", "40")


def load_responses(
    lake: Lake, source_root: str, prefixes: Sequence[str] = PREFIXES
) -> list[Row]:
    """Overwrite the response table with all valid batches and return the status of each batch.

    A batch is logged and skipped if it has no files or no response has any of the six fields. If every batch is
    skipped, the table is left unchanged. Malformed lines are counted and dropped. The JSON is parsed only once.
    """
    table = lake.responses().create()
    batches, lines_df = read_by_prefix(lake.spark, source_root, prefixes)
    parsed_df = checkpoint(parse_lines(lines_df))
    statuses = sorted(get_batch_status(batches, parsed_df).collect())
    for status in statuses:
        log.log(
            logging.INFO if status.status == STATUS_LOADED else logging.WARNING,
            "response batch %s",
            status.asDict(),
        )
    valid_prefixes = [
        status.prefix for status in statuses if status.status == STATUS_LOADED
    ]
    if valid_prefixes:
        table.overwrite(
            flatten_responses(
                filter_valid_responses(
                    parsed_df.where(F.col("prefix").isin(valid_prefixes))
                )
            )
        )
    return statuses
