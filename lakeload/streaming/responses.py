"""Stream screening responses from incoming JSON Lines files. Late data is never dropped."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakeload.functions.times import utc_day
from lakeload.lake import Lake
from lakeload.operators.merge import append_new, merge_into
from lakeload.operators.responses import (
    flatten_responses,
    count_responses_by_hour,
    parse_lines,
    filter_valid_responses,
)
from lakeload.session import checkpoint, run_concurrently
from lakeload.sources.table import LakeTable
from lakeload.streaming.progress import (
    STATE_PARTITIONS,
    Progress,
    read_inbox_stream,
    count_malformed,
    with_state_partitions,
)

MALFORMED_RESPONSES = "response_counts"


def read_line_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Stream the lines of all files moved into ``inbox`` as a ``line_text`` column."""
    return read_inbox_stream(spark, inbox, "text", "line_text string")


def start_flatten_stream(
    lake: Lake, lines_df: DataFrame, config: Progress
) -> StreamingQuery:
    """Append flattened responses to the catalog's response table, deduplicating identical rows (retries).

    Each micro-batch is deduplicated against the table's existing rows for the same dates, which also makes replays
    idempotent. Malformed line counts are written to the lake's quarantine.
    """
    table = lake.responses().create()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(batch_df)
        append_task = partial(
            append_new, table, flatten_responses(filter_valid_responses(parsed_df))
        )
        count_task = partial(
            count_malformed,
            parsed_df,
            batch_id,
            lake.quarantine_path(MALFORMED_RESPONSES),
        )
        run_concurrently(lake.spark, [append_task, count_task])

    return config.start(parse_lines(lines_df), process_batch)


def get_hourly_table(lake: Lake) -> LakeTable:
    """Return the hourly counts table maintained by ``start_hourly_counts_stream``."""
    counts_ddl = "response_count bigint, alerted_count bigint, no_vendor_count bigint"
    schema = StructType.fromDDL(
        f"hour_start timestamp, {counts_ddl}, request_date date"
    )
    keys = ("request_date", "hour_start")
    return LakeTable(
        lake.spark,
        lake.path("response_hours"),
        schema,
        "request_date",
        keys,
        monthly=True,
    )


def start_hourly_counts_stream(
    lake: Lake,
    lines_df: DataFrame,
    config: Progress,
    state_partitions: int = STATE_PARTITIONS,
) -> StreamingQuery:
    """Maintain response counts per request hour in the table returned by ``get_hourly_table``.

    There is no watermark because arbitrarily late lines must be counted; the state is three counters per hour. Each
    micro-batch upserts the new totals for the hours it changed.
    """
    table = get_hourly_table(lake).create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_into(
            table, batch_df.withColumn("request_date", utc_day(F.col("hour_start")))
        )

    counts_df = with_state_partitions(
        count_responses_by_hour(filter_valid_responses(parse_lines(lines_df))),
        state_partitions,
    )
    return config.start(counts_df, process_batch, "update")
