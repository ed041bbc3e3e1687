"""Estimate the size of incoming rows and find the partitions they affect before joining them to a table.

A few late corrections can affect partitions a million times their size. The size estimate determines whether they can
be broadcast, so those partitions are filtered during the scan instead of being shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeload.functions.names import column
from lakeload.sources.table import LakeTable, Partition

MAX_BROADCAST_BYTES = 32 << 20

# Size of a row containing a single hash.
_HASH_BYTES = 16

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)


def _estimate_row_bytes(schema: StructType) -> Column:
    variable_width_cols = (
        column(field.name).cast("string")
        for field in schema
        if not isinstance(field.dataType, _FIXED_WIDTH)
    )
    return sum(
        (F.zeroifnull(F.octet_length(col)) for col in variable_width_cols),
        F.lit(8 * (len(schema) + 1)),
    )


class Footprint(NamedTuple):
    """The ``partitions`` affected by a set of rows, and whether the whole set is small enough to broadcast."""

    partitions: set[Partition]
    is_small: bool

    @classmethod
    def of(cls, table: LakeTable, rows: DataFrame) -> Footprint:
        """Compute the footprint of ``rows`` in a single pass. The rows must not change afterwards."""
        partition_col = table.partition_of(column(table.date_column)).alias("first_day")
        sizes_df = rows.groupBy(partition_col).agg(
            F.sum(_estimate_row_bytes(rows.schema)).alias("bytes")
        )
        bytes_by_partition = dict(
            sizes_df.select(F.col("first_day").cast("string"), "bytes").collect()
        )
        return cls(
            set(bytes_by_partition),
            sum(bytes_by_partition.values()) <= MAX_BROADCAST_BYTES,
        )


def prefilter_matches(
    target_df: DataFrame, source_df: DataFrame, names: Sequence[str], is_small: bool
) -> DataFrame:
    """Return a superset of the target rows that match a source row on the columns ``names``, whose types must agree.

    If ``is_small`` is true, a broadcast semi join on the source hashes removes nearly all unmatched rows.
    """
    if not is_small:
        return target_df
    key_hash = F.xxhash64(*map(column, names))
    return target_df.join(
        F.broadcast(source_df.select(key_hash.alias("_hash"))),
        key_hash == F.col("_hash"),
        "left_semi",
    )


def read_candidate_matches(
    table: LakeTable, source_df: DataFrame, names: Sequence[str]
) -> tuple[set[Partition], DataFrame]:
    """Return the partitions affected by the checkpointed ``source_df`` and the candidate matches stored in them.

    ``prefilter_matches`` is applied to as many partitions as fit the broadcast limit, fewest source rows first.
    A few late rows therefore never cause a shuffle of their partitions, however large the rest of the batch is.
    """
    partition_col = table.partition_of(column(table.date_column)).cast("string")
    row_counts = sorted(
        source_df.groupBy(partition_col).count().collect(), key=itemgetter(1)
    )
    cumulative_bytes = accumulate(_HASH_BYTES * count for _, count in row_counts)
    broadcast_partitions = [
        partition
        for (partition, _), n_bytes in zip(row_counts, cumulative_bytes)
        if n_bytes <= MAX_BROADCAST_BYTES
    ]
    remaining_partitions = [
        partition for partition, _ in row_counts[len(broadcast_partitions) :]
    ]
    broadcast_df = source_df.where(
        F.coalesce(partition_col, F.lit("")).isin(
            [partition or "" for partition in broadcast_partitions]
        )
    )
    candidates_df = prefilter_matches(
        table.read_partitions(broadcast_partitions), broadcast_df, names, is_small=True
    )
    return {*broadcast_partitions, *remaining_partitions}, candidates_df.union(
        table.read_partitions(remaining_partitions)
    )
