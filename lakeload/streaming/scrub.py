"""Scrub PII from a stream of bureau lines, writing each record exactly once."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeload.functions.lines import RECORD
from lakeload.operators.privacy import PII_DENY_LIST, DenyList, scrub_lines
from lakeload.session import run_concurrently
from lakeload.sources.deliveries import FILES_SCHEMA, create_line_writer
from lakeload.sources.feed import BureauFeed, HeaderProperty
from lakeload.sources.header import Header
from lakeload.sources.partitioned import WriteMode, save
from lakeload.streaming.progress import Progress, count_malformed

MALFORMED_COUNTS_PATH = "_malformed/counts"


def start_scrub_stream(
    lines_df: DataFrame,
    files_path: str,
    output_root: str,
    config: Progress,
    deny_list: DenyList = PII_DENY_LIST,
    parse_header: Callable[[str], Header] = Header,
) -> StreamingQuery:
    """Scrub a stream of (``file_id``, ``line_text``) using the headers in the Parquet table at ``files_path``.

    That table is reloaded for each micro-batch and must list a file before its lines arrive. Records are written as
    CSV part files with headers to ``<output_root>/file_id=.../increment=...``, which a replayed batch overwrites.
    Malformed line counts per file go to ``MALFORMED_COUNTS_PATH`` under the same root. Headers are parsed as CSV
    records unless ``parse_header`` is ``Header.literal``.
    """
    spark = lines_df.sparkSession

    def write_records(scrubbed_df: DataFrame, header_id: int, header: Header) -> None:
        records_df = scrubbed_df.where(
            (F.col("kept") == header_id) & (F.col("kind") == RECORD)
        )
        save(
            spark,
            create_line_writer(records_df, header, "file_id", "increment"),
            output_root,
            WriteMode.WRITTEN_PARTITIONS,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed = BureauFeed.of(
            spark.read.schema(FILES_SCHEMA).parquet(files_path), batch_df, parse_header
        )
        header_ids = {
            output_header: header_id
            for header_id, output_header in enumerate(
                map(deny_list.kept_header, feed.headers.values())
            )
        }
        scrubbed_df = scrub_lines(
            feed,
            deny_list,
            kept=HeaderProperty(
                "int", lambda header: header_ids[deny_list.kept_header(header)]
            ),
        )
        scrubbed_df = scrubbed_df.withColumn("increment", F.lit(batch_id)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        try:
            batch_header_ids = {
                row.kept for row in scrubbed_df.select("kept").distinct().collect()
            }
            write_tasks = [
                partial(write_records, scrubbed_df, header_id, output_header)
                for output_header, header_id in header_ids.items()
                if header_id in batch_header_ids
            ]
            count_task = partial(
                count_malformed,
                scrubbed_df,
                batch_id,
                f"{output_root}/{MALFORMED_COUNTS_PATH}",
                "file_id",
            )
            run_concurrently(spark, [*write_tasks, count_task])
        finally:
            scrubbed_df.unpersist()

    return config.start(lines_df, process_batch)
