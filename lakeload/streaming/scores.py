"""Stream score updates into the lake and the serving database. Both store a version with each key to resolve
conflicts, so the streams accumulate no state."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from lakeload.jobs.score_load import ingest_deliveries
from lakeload.jobs.serving_export import get_serving_table
from lakeload.lake import ORIGIN_DDL, SCORE, SCORE_KEY, SCORE_SCHEMA, UPDATE_ORDER, Lake
from lakeload.operators.footprint import read_candidate_matches
from lakeload.operators.keys import deduplicate_by_key
from lakeload.operators.merge import merge_winners
from lakeload.operators.score_history import get_latest_updates
from lakeload.session import checkpoint, run_concurrently, create_small_df
from lakeload.sources.connections import Database
from lakeload.sources.deliveries import group_files_into_deliveries
from lakeload.sources.manifest import publish_manifest
from lakeload.sources.table import LakeTable, Partition
from lakeload.streaming.progress import Progress, read_file_listing_stream


def start_load_stream(lake: Lake, inbox: str, config: Progress) -> StreamingQuery:
    """Merge complete bureau deliveries into the path-based score table as they are moved into ``inbox``.

    The stream only lists files, and each delivery is read in full because its lines are validated against each
    other. An origins table tracks which delivery last wrote each key, so an older delivery that arrives out of order
    does not overwrite a newer score.
    """
    spark = lake.spark
    scores_table = lake.scores_by_path().create()
    origins_table = lake.score_origins().create()

    def process_batch(listing_df: DataFrame, _: int) -> None:
        deliveries = group_files_into_deliveries(listing_df)
        file_origins_df = create_small_df(
            spark,
            enumerate(delivery.arrival for delivery in deliveries),
            f"file_id bigint, {ORIGIN_DDL}",
        )
        ingest_deliveries(
            lake,
            deliveries,
            lambda valid_df: _merge_newer_scores(
                scores_table, origins_table, valid_df.join(file_origins_df, "file_id")
            ),
        )

    return config.start(read_file_listing_stream(spark, inbox), process_batch)


def _merge_newer_scores(
    scores_table: LakeTable, origins_table: LakeTable, scores_df: DataFrame
) -> set[Partition]:
    """Upsert scores unless the stored origin is newer. Equal origins pass so an interrupted micro-batch can finish."""
    latest_df = checkpoint(
        deduplicate_by_key(
            scores_df.select(*SCORE_KEY, "origin", SCORE), SCORE_KEY, ["origin"]
        )
    )
    _, existing_df = read_candidate_matches(origins_table, latest_df, SCORE_KEY)
    joined_df = latest_df.join(
        existing_df.withColumnRenamed("origin", "known"), list(SCORE_KEY), "left"
    )
    newer_df = checkpoint(
        joined_df.where(
            F.col("known").isNull() | (F.col("origin") >= F.col("known"))
        ).drop("known")
    )
    written_partitions, _ = run_concurrently(
        scores_table.spark,
        (
            partial(merge_winners, target, newer_df)
            for target in (scores_table, origins_table)
        ),
    )
    publish_manifest(scores_table, written_partitions)
    return written_partitions


def start_serving_stream(
    updates_df: DataFrame, database: Database, config: Progress
) -> StreamingQuery:
    """Upsert a stream of staged score updates into the serving table.

    Adds ``batch_date`` and ``update_id`` to the table as version columns, which the database uses to reject updates
    older than the stored row, however late they arrive.
    """
    versioned_schema = StructType(
        [
            *SCORE_SCHEMA,
            StructField("batch_date", DateType()),
            StructField("update_id", LongType()),
        ]
    )
    table = replace(
        get_serving_table(database), schema=versioned_schema, version=UPDATE_ORDER
    ).create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.upsert(get_latest_updates(batch_df))

    return config.start(updates_df, process_batch)
