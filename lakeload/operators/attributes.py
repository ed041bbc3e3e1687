"""Parse and profile the bureau's roughly one thousand credit attributes.

Attributes are processed as rows or matrices (``lakeload.sources.field_blocks``) and expanded to columns only on write,
so query plans and generated code stay small for wide files. An attribute's ``slot`` is its index in the list of names.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lakeload.functions.conversions import is_empty_field, plain_number
from lakeload.functions.csv_text import (
    FIELD_REMOVAL_TYPE,
    FieldRemoval,
    number_fields,
    drop_fields,
)
from lakeload.functions.names import quote_name
from lakeload.functions.times import month_start
from lakeload.lake import SCORE, SCORE_KEY, TRADE_DATE
from lakeload.operators.keys import deduplicate_by_key, has_complete_key
from lakeload.operators.score_lines import FILE_ORDER, parse_score_records
from lakeload.profiling.estimates import HLL_PRECISION, KLL_SKETCH_SIZE
from lakeload.session import checkpoint, create_small_df, tuned
from lakeload.sources.feed import BureauFeed, HeaderProperty, explode_fields
from lakeload.sources.field_blocks import FieldBlock, BlockAggregator, map_blocks
from lakeload.sources.header import Header

# By default, a sketch aggregation falls back to sorting a task's remaining rows once it exceeds 128 groups.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}


def attribute_names(feed: BureauFeed) -> list[str]:
    """Return the sorted, lowercase attribute names across all headers."""
    return sorted(
        {name for header in feed.headers.values() for name in header.attributes}
    )


def map_attributes(
    feed: BureauFeed,
    records_df: DataFrame,
    names: Sequence[str],
    aggregator: BlockAggregator,
    schema: StructType | str,
    group_by: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``map_blocks`` to records of ``feed``, which must have a ``layout`` column. Each block is projected to the
    attributes in ``names``, in that order, regardless of the file's header."""
    indexes_by_layout = {
        layout: np.array(header.indexes(names), np.int32)
        for layout, header in feed.headers.items()
    }

    def align_and_aggregate(blocks: Iterator[FieldBlock]) -> Iterator[dict]:
        return aggregator(
            block.select(indexes_by_layout[block.shared("layout").as_py()])
            for block in blocks
        )

    return map_blocks(
        records_df, align_and_aggregate, schema, ["layout", *group_by], keep
    )


def _join_attribute_names(
    feed: BureauFeed, stats_df: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Replace slots with names, returning one row per attribute. ``count_cols`` are 0 for attributes with no data."""
    slots_df = create_small_df(
        stats_df.sparkSession,
        enumerate(attribute_names(feed)),
        "slot int, column_name string",
    )
    return (
        slots_df.join(stats_df, "slot", "left").drop("slot").fillna(0, list(count_cols))
    )


def _attribute_positions(header: Header) -> list[int]:
    return [header.positions[name] for name in header.attributes]


def attribute_records(feed: BureauFeed) -> DataFrame:
    """Return records with a complete key, with their score, ordering columns, ``serial`` ID and a ``line_text`` pruned
    to the attributes. PII columns are dropped. The IDs are stable only after the rows are materialized.
    """

    def build_field_removal(header: Header) -> FieldRemoval:
        return FieldRemoval.of(
            set(range(1, len(header.names) + 1)) - set(_attribute_positions(header))
        )

    width = HeaderProperty("int", lambda header: max(1, len(header.attributes)))
    keyed_df = parse_score_records(
        feed, cut=HeaderProperty(FIELD_REMOVAL_TYPE, build_field_removal), width=width
    ).where(has_complete_key(SCORE_KEY))
    return keyed_df.select(
        *(*SCORE_KEY, SCORE, *FILE_ORDER, "line_id", "layout"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("width").alias("column_count"),
        drop_fields(
            F.col("line_text"), F.col("cut.pattern"), F.col("cut.replacement")
        ).alias("line_text"),
    )


def latest_serials(records_df: DataFrame) -> DataFrame:
    """Return each key's latest ``serial``, by file and line order, from materialized ``attribute_records``.
    Does not read ``line_text``."""
    order_by = (*FILE_ORDER, "line_id")
    return deduplicate_by_key(
        records_df.select(*SCORE_KEY, *order_by, "serial"), SCORE_KEY, order_by
    ).drop(*order_by)


def select_and_partition_by_date(
    records_df: DataFrame, selected_df: DataFrame
) -> DataFrame:
    """Keep records whose date and ``serial`` are in ``selected_df``, in evenly sized partitions of few dates each.

    A single range shuffle both partitions the data and co-locates each selection with its record. Hot keys cause no skew.
    """
    partition_cols = (TRADE_DATE, "serial")
    combined_df = records_df.unionByName(
        selected_df.select(*partition_cols), allowMissingColumns=True
    ).repartitionByRange(*partition_cols)
    flagged_df = combined_df.withColumn(
        "is_chosen", F.count("*").over(Window.partitionBy(*partition_cols)) > 1
    )
    return flagged_df.where(F.col("is_chosen") & F.col("line_text").isNotNull()).drop(
        "is_chosen"
    )


def attribute_columns(
    feed: BureauFeed, records_df: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Expand ``attribute_records`` rows into the ``keep`` columns plus one double column per attribute in ``names``.
    Empty, unparseable or missing fields become null."""

    def parse_blocks(blocks: Iterator[FieldBlock]) -> Iterator[dict]:
        for block in blocks:
            numbers = block.numbers().ravel()
            offsets = np.arange(len(block.rows) + 1) * len(names)
            row_arrays = pa.ListArray.from_arrays(
                offsets, pa.array(numbers, mask=np.isnan(numbers))
            )
            yield {name: block.rows[name] for name in keep} | {"numbers": row_arrays}

    schema = StructType(
        [
            *records_df.select(*keep).schema,
            StructField("numbers", ArrayType(DoubleType())),
        ]
    )
    headers = {
        layout: header.only(_attribute_positions(header))
        for layout, header in feed.headers.items()
    }
    parsed_df = map_attributes(
        replace(feed, headers=headers),
        records_df,
        names,
        parse_blocks,
        schema,
        keep=keep,
    )
    return parsed_df.selectExpr(
        *keep,
        *(f"get(numbers, {i}) AS {quote_name(name)}" for i, name in enumerate(names)),
    )


def profile_attributes(feed: BureauFeed) -> DataFrame:
    """Profile each attribute across the files that contain it: empty and unparseable field counts, plus the exact
    distinct count, min, max, mean and sample standard deviation of its numeric values.

    Fields are pre-aggregated as raw strings, so each distinct string is parsed once and repeats collapse to one row.
    """

    def count_raw_values(blocks: Iterator[FieldBlock]) -> Iterator[dict]:
        for block in blocks:
            slots, codes, row_counts = block.counts()
            yield {
                "slot": slots,
                "raw": block.spellings.take(codes),
                "lines": row_counts,
            }

    raw_counts_df = map_attributes(
        feed,
        feed.records(),
        attribute_names(feed),
        count_raw_values,
        "slot int, raw string, lines bigint",
    )
    raw = F.col("raw")
    line_count = F.col("lines")
    number = F.col("number")
    value_counts = raw_counts_df.groupBy(
        "slot", is_empty_field(raw).alias("empty"), plain_number(raw).alias("number")
    )
    value_counts = checkpoint(value_counts.agg(F.sum(line_count).alias("lines")))

    numeric_count = F.sum(F.when(number.isNotNull(), line_count))
    means_df = value_counts.groupBy("slot").agg(
        (F.sum(number * line_count) / numeric_count).alias("mean")
    )
    variance = F.try_divide(
        F.sum(line_count * F.pow(number - F.col("mean"), 2)), numeric_count - 1
    )
    count_exprs = {
        "row_count": F.sum(line_count),
        "null_count": F.sum(F.when(F.col("empty"), line_count)),
        "unreadable_count": F.sum(
            F.when(~F.col("empty") & number.isNull(), line_count)
        ),
        "distinct_count": F.count(number),
    }
    agg_exprs = {
        **count_exprs,
        "min_value": F.min(number),
        "max_value": F.max(number),
        "mean_value": F.first("mean"),
        "stddev_value": F.when(F.count(number) > 1, F.sqrt(variance)).when(
            numeric_count > 1, 0.0
        ),
    }
    # The means are safe to broadcast: one row per attribute, regardless of input size.
    by_slot = value_counts.join(F.broadcast(means_df), "slot").groupBy("slot")
    return _join_attribute_names(
        feed,
        by_slot.agg(*(expr.alias(name) for name, expr in agg_exprs.items())),
        count_exprs,
    )


def sketch_attributes(feed: BureauFeed) -> DataFrame:
    """Compute ``value_count`` and two mergeable sketches, ``distinct`` (HyperLogLog) and ``ranks`` (KLL), for each
    ``slot`` with numeric values. The input is scanned once, and each task shuffles only one row per attribute.
    """
    slot_by_name = {name: slot for slot, name in enumerate(attribute_names(feed))}

    def get_slots(header: Header) -> list[int | None]:
        slot_by_position = {
            position: slot_by_name.get(name)
            for name, position in header.positions.items()
        }
        return [
            slot_by_position.get(position)
            for position in range(1, len(header.names) + 1)
        ]

    fields_df = explode_fields(
        feed.records(slots=HeaderProperty("array<int>", get_slots)),
        number_fields,
        "slots",
    )
    numbers_df = fields_df.select(
        F.get("slots", "index").alias("slot"),
        plain_number(F.col("raw")).alias("number"),
    )
    sketches_df = (
        numbers_df.where(F.col("slot").isNotNull())
        .groupBy("slot")
        .agg(
            F.count("number").alias("value_count"),
            F.hll_sketch_agg(
                F.when(F.col("number").isNotNull(), F.xxhash64("number")), HLL_PRECISION
            ).alias("distinct"),
            F.kll_sketch_agg_double("number", KLL_SKETCH_SIZE).alias("ranks"),
        )
    )
    with tuned(feed.lines.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpoint(sketches_df.where(F.col("value_count") > 0))


def estimate_attributes(feed: BureauFeed) -> DataFrame:
    """Return each attribute's numeric value count and approximate distinct count, median and 95th percentile."""

    def estimate_quantile(rank: float) -> Column:
        return F.kll_sketch_get_quantile_double("ranks", F.lit(rank))

    estimates_df = sketch_attributes(feed).select(
        "slot",
        "value_count",
        F.least(F.hll_sketch_estimate("distinct"), "value_count").alias(
            "distinct_estimate"
        ),
        estimate_quantile(0.5).alias("median_estimate"),
        estimate_quantile(0.95).alias("p95_estimate"),
    )
    return _join_attribute_names(
        feed, estimates_df, ["value_count", "distinct_estimate"]
    )


def _monthly_sums(feed: BureauFeed) -> DataFrame:
    """Aggregate by month and ``layout`` into a line count (``lines``) and a map (``fields``) from field index to the
    count (``filled``) and sum (``total``) of numeric values. The map's size is bounded by the header width.
    """
    dated_df = parse_score_records(feed).where(F.col(TRADE_DATE).isNotNull())
    dated_df = dated_df.withColumn("trade_month", month_start(F.col(TRADE_DATE)))
    field_stats = F.struct(
        F.count("number").alias("filled"), F.sum("number").alias("total")
    )
    return (
        explode_fields(dated_df, number_fields, "trade_month", "layout")
        .withColumn("number", plain_number(F.col("raw")))
        .groupBy("trade_month", "layout", "index")
        .agg(F.count("*").alias("lines"), F.struct("index", field_stats).alias("field"))
        .groupBy("trade_month", "layout")
        .agg(
            F.max("lines").alias("lines"),
            F.map_from_entries(F.collect_list("field")).alias("fields"),
        )
    )


def attribute_drift(feed: BureauFeed) -> DataFrame:
    """Return each attribute's monthly numeric fill rate and mean, alongside those of the previous available month.
    A sudden shift indicates that the bureau has changed the attribute's definition."""
    names = attribute_names(feed)
    header_properties = {
        "column_name": HeaderProperty("array<string>", lambda _: names),
        "index": HeaderProperty("array<int>", lambda header: header.indexes(names)),
    }
    field_stats = F.try_element_at("fields", "index")
    filled_count = F.zeroifnull(F.sum(field_stats["filled"]))
    monthly_df = (
        feed.with_facts(_monthly_sums(feed), **header_properties)
        .select(
            "trade_month",
            "lines",
            "fields",
            F.inline(F.arrays_zip("column_name", "index")),
        )
        .groupBy("trade_month", "column_name")
        .agg(
            F.sum("lines").alias("line_count"),
            (filled_count / F.sum("lines")).alias("fill_rate"),
            F.try_divide(F.sum(field_stats["total"]), filled_count).alias("mean_value"),
        )
    )
    month_window = Window.partitionBy("column_name").orderBy("trade_month")
    return monthly_df.withColumns(
        {
            "previous_fill_rate": F.lag("fill_rate").over(month_window),
            "previous_mean": F.lag("mean_value").over(month_window),
        }
    )
