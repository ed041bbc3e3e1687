"""Load scores and all credit attributes from bureau CSV files into one wide, typed table without PII columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from lakeload.lake import MEMBER, SCORE, SCORE_KEY, SCORE_SCHEMA, TRADE_DATE, Lake
from lakeload.operators.attributes import (
    attribute_columns,
    attribute_names,
    attribute_records,
    select_and_partition_by_date,
    latest_serials,
)
from lakeload.session import checkpoint, stored, tuned
from lakeload.sources.deliveries import find_deliveries, read_deliveries
from lakeload.sources.manifest import list_data_files
from lakeload.sources.table import LakeTable

WIDE_SCORES = "credit_attributes"

# A task writing up to this many dates keeps one file open per date, which avoids sorting 8 KB rows by date.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "6"}


def get_wide_table(lake: Lake, attributes: Sequence[str]) -> LakeTable:
    """Return the wide table with ``attributes`` in its schema. Columns missing from a partition are read as null."""
    attribute_fields = (StructField(name, DoubleType()) for name in attributes)
    schema = StructType(
        [
            SCORE_SCHEMA[MEMBER],
            SCORE_SCHEMA[SCORE],
            *attribute_fields,
            SCORE_SCHEMA[TRADE_DATE],
        ]
    )
    return lake.scores_by_path(WIDE_SCORES, schema)


def list_stored_attributes(lake: Lake) -> list[str]:
    """List the wide table's attribute columns. Partitions are written whole, so one file from each gives its schema."""
    table = get_wide_table(lake, []).create()
    if not table.partitions():
        return []
    sample_files = (
        list_data_files(table)
        .groupBy(table.partition_column)
        .agg(F.min("file_path"))
        .collect()
    )
    columns = lake.spark.read.parquet(
        *(path for _, path in sample_files), mergeSchema=True
    ).columns
    return sorted(set(columns) - set(SCORE_SCHEMA.names))


def load_wide(lake: Lake, *sources: str) -> LakeTable:
    """Upsert the deliveries at or under ``sources``. Each key takes all columns from its last line in the latest file.

    Existing attribute columns are retained and new ones are added to the schema. All other fields are dropped in the
    read task, so they never reach a shuffle or shared storage. Attributes are shuffled once as text, which is a third
    of their numeric size, and are parsed into columns only in the write tasks.
    """
    feed = read_deliveries(lake.spark, find_deliveries(lake.spark, *sources))
    attributes = sorted({*list_stored_attributes(lake), *attribute_names(feed)})
    table = get_wide_table(lake, attributes)

    records_df = stored(attribute_records(feed), "attribute-records")
    latest_df = checkpoint(latest_serials(records_df))
    affected_partitions = table.partitions_of(latest_df)
    output_df = attribute_columns(
        feed,
        select_and_partition_by_date(records_df, latest_df),
        attributes,
        SCORE_SCHEMA.names,
    )
    if partition_paths := table.folders(affected_partitions):
        unchanged_df = table.read_paths(partition_paths).join(
            latest_df, list(SCORE_KEY), "left_anti"
        )
        output_df = output_df.unionByName(unchanged_df.hint("rebalance", TRADE_DATE))
    with tuned(lake.spark, _CONCURRENT_WRITER_CONF):
        table.overwrite_partitions(output_df, affected_partitions, arrange=False)
    return table
