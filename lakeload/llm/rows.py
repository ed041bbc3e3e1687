"""Helpers that let operators work on narrow rows and access the full text only in their first and last steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeload.functions.names import column
from lakeload.session import checkpoint


def row_key(docs: DataFrame) -> Column:
    """Build a join key that matches only rows that are equal in all columns, even if ``doc_id`` is not unique.

    The key is never null and sorts by its ``doc_id`` field, with nulls last.
    """
    values = [column(name).cast("string") for name in docs.columns]
    content_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        "doc_id",
        content_hash.alias("content"),
    )


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(column, docs.columns)).alias("row")


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each row as a join ``key`` and a ``row`` struct of all its columns."""
    return docs.select(row_key(docs).alias("key"), row_struct(docs))


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add an inclusive cumulative sum for each named amount, ordered globally by ``order_by``.

    Rows are range-partitioned and summed in parallel; only one total per partition is broadcast. ``order_by`` must
    have no ties, and ``df`` should be cheap to read because computing the range boundaries takes an extra pass.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    totals = partitioned.groupBy("_range").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = F.struct(
        *(F.zeroifnull(F.sum(name).over(offset_window)).alias(name) for name in amounts)
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            F.broadcast(totals.select("_range", offsets.alias("_before"))), "_range"
        )
        .withColumns(
            {
                name: F.col("_before")[name] + F.sum(amount).over(window)
                for name, amount in amounts.items()
            }
        )
        .drop("_range", "_before")
    )
