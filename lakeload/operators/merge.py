"""Upserts with SQL ``MERGE`` semantics: matched rows are updated, unmatched source rows are inserted, and nothing is
deleted. Key comparison is not null-safe, so a key containing a null never matches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.errors import DuplicateKeys
from lakeload.functions.names import column, quote_name
from lakeload.operators.footprint import (
    Footprint,
    prefilter_matches,
    read_candidate_matches,
)
from lakeload.operators.keys import (
    deduplicate_by_key,
    has_complete_key,
    look_up,
    find_duplicate_keys,
)
from lakeload.session import checkpoint
from lakeload.sources.table import LakeTable, Partition


def deduplicate_source(
    source_df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate ``source_df``, keeping the latest row per key by ``order_by``.

    Rows with a null in their key are treated as duplicates only if their ``order_by`` values are also equal.
    """
    tagged_df = source_df.withColumn(
        "_apart", F.when(~has_complete_key(keys), F.struct(*map(column, order_by)))
    )
    return deduplicate_by_key(tagged_df, [*keys, "_apart"], order_by).drop("_apart")


def _join_source_updates(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
) -> DataFrame:
    """Left join the source values to ``target_df`` as the struct ``_new``. The struct is null only for unmatched rows,
    which allows a null source value to overwrite an existing value."""
    update_struct_sql = f"struct({', '.join(map(quote_name, update))}) AS _new"
    return look_up(
        target_df, source_df.selectExpr(*map(quote_name, keys), update_struct_sql), keys
    )


def _get_unmatched_source_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return source_df.join(
        target_df.select(*map(column, keys)).distinct(), list(keys), "left_anti"
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update: Sequence[str] | None = None,
    source_is_small: bool = False,
) -> DataFrame:
    """Return the result of upserting ``source_df``, whose keys must be unique, into ``target_df``.

    Matched rows take the ``update`` columns (default: all non-key columns). Duplicate target keys are preserved. With
    ``source_is_small``, the source must have the target's types and is broadcast to avoid shuffling the target.
    """
    value_cols = [name for name in target_df.columns if name not in keys]
    update = value_cols if update is None else update
    if invalid_cols := set(update) - set(value_cols):
        raise ValueError(
            f"only columns outside the key can be updated, not {sorted(invalid_cols)}"
        )
    update_cols = set(map(quote_name, update))
    target_cols = list(map(quote_name, target_df.columns))
    updated_df = _join_source_updates(
        target_df,
        F.broadcast(source_df) if source_is_small else source_df,
        keys,
        update,
    ).selectExpr(
        *(
            (
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in update_cols
                else name
            )
            for name in target_cols
        )
    )
    inserts_df = _get_unmatched_source_rows(
        prefilter_matches(target_df, source_df, keys, source_is_small), source_df, keys
    )
    return updated_df.union(inserts_df.selectExpr(*target_cols))


def preview_merge(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """What ``upsert`` would do: per resulting row its key, the ``action`` (update, insert or keep), and its other
    columns ``before`` and ``after`` as structs."""
    value_cols = [name for name in target_df.columns if name not in keys]
    value_struct = F.struct(*map(column, value_cols))
    existing_df = _join_source_updates(target_df, source_df, keys, value_cols).select(
        *map(column, keys),
        F.when(F.col("_new").isNull(), "keep").otherwise("update").alias("action"),
        value_struct.alias("before"),
        F.coalesce("_new", value_struct).alias("after"),
    )
    inserts_df = _get_unmatched_source_rows(target_df, source_df, keys).select(
        *map(column, keys), F.lit("insert"), F.lit(None), value_struct
    )
    return existing_df.union(inserts_df)


def merge_into(
    table: LakeTable,
    source_df: DataFrame,
    update: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
) -> set[Partition]:
    """Merge ``source_df`` into ``table`` and return the partitions written. No other partitions are read or modified.

    Duplicate source keys are resolved by keeping the latest row by ``order_by``. Without ``order_by`` they are
    ambiguous, so ``DuplicateKeys`` is raised and the table is left unchanged.
    """
    if not table.keys:
        raise ValueError(f"{table.path} has no keys to merge on")
    source_df = table.conform(source_df, *order_by)
    if order_by:
        source_df = table.conform(deduplicate_source(source_df, table.keys, order_by))
    # Checkpoint the source so it cannot change mid-merge: the partitions read must match the partitions written.
    source_df = checkpoint(source_df)
    if not order_by and (
        duplicate_count := find_duplicate_keys(source_df, table.keys).count()
    ):
        raise DuplicateKeys(
            f"{duplicate_count} keys occur more than once in the source for {table.path}"
        )
    return merge_winners(table, source_df, update)


def merge_winners(
    table: LakeTable, winners: DataFrame, update: Sequence[str] | None = None
) -> set[Partition]:
    """Run the write phase of ``merge_into`` for a source that is already checkpointed and deduplicated by key."""
    winners = table.conform(winners)
    affected_partitions, is_small = Footprint.of(table, winners)
    if affected_partitions:
        table.recover()
        merged_df = upsert(
            table.read_partitions(affected_partitions),
            winners,
            table.keys,
            update,
            is_small,
        )
        table.overwrite_partitions(merged_df, affected_partitions)
    return affected_partitions


def append_new(table: LakeTable, rows: DataFrame) -> None:
    """Append the distinct ``rows`` that are not already in ``table``. The input must be checkpointed. Rows are compared
    on all columns with null-safe equality, so existing data never needs rewriting."""
    rows = table.conform(rows)
    table.recover()
    affected_partitions, existing_df = read_candidate_matches(table, rows, rows.columns)
    table.append(rows.distinct().subtract(existing_df), affected_partitions)


def merge_by_table_name(
    spark: SparkSession,
    table_name: str,
    query: str,
    update: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
) -> set[Partition]:
    """Run ``merge_into`` with a catalog table as the target and a SQL query over any tables or views as the source."""
    return merge_into(
        LakeTable.from_catalog(spark, table_name), spark.sql(query), update, order_by
    )
