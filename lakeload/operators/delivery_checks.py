"""Pre-load checks on delivered files: line and column counts, type inference and header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.conversions import INFERRED_TYPES, type_rank
from lakeload.functions.csv_text import number_fields
from lakeload.functions.lines import BLANK, MALFORMED, RECORD
from lakeload.sources.feed import (
    COLUMN_COUNT,
    COLUMN_NAMES,
    BureauFeed,
    HeaderProperty,
    explode_fields,
)
from lakeload.sources.header import Header


def file_shapes(feed: BureauFeed) -> DataFrame:
    """Count the columns and the valid, malformed and blank lines in each file."""
    count_exprs = {
        f"{kind}_count": F.count_if(F.col("kind") == kind)
        for kind in (RECORD, MALFORMED, BLANK)
    }
    counts_df = (
        feed.classified_lines()
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    files_df = feed.describe_files(column_count=COLUMN_COUNT).select(
        "file_id", "column_count"
    )
    return files_df.join(counts_df, "file_id", "left").fillna(0, list(count_exprs))


def infer_types(feed: BureauFeed) -> DataFrame:
    """Return the value count and the narrowest type that fits all values, for each file and column.

    Values are not trimmed or sampled, and empty columns default to string. Each task shuffles one row per column.
    """
    type_ranks_df = (
        explode_fields(feed.records(), number_fields, "file_id")
        .select("file_id", "index", type_rank(F.col("raw")).alias("rank"))
        .groupBy("file_id", "index")
        .agg(F.max("rank").alias("rank"), F.count("rank").alias("value_count"))
    )
    columns_df = feed.describe_files(names=COLUMN_NAMES).select(
        "file_id", F.posexplode("names").alias("index", "name")
    )
    return columns_df.join(type_ranks_df, ["file_id", "index"], "left").select(
        "file_id",
        (F.col("index") + 1).alias("column_position"),
        F.col("name").alias("column_name"),
        F.coalesce(F.get(F.lit(list(INFERRED_TYPES)), "rank"), F.lit("string")).alias(
            "inferred_type"
        ),
        F.zeroifnull("value_count").alias("value_count"),
    )


def _diff_headers(baseline: Header, header: Header) -> list[tuple]:
    changes = []
    for name in baseline.positions | header.positions:
        old_pos = baseline.positions.get(name)
        new_pos = header.positions.get(name)
        if old_pos != new_pos:
            changes.append(
                (
                    name,
                    (
                        "added"
                        if old_pos is None
                        else "missing" if new_pos is None else "moved"
                    ),
                    old_pos,
                    new_pos,
                )
            )
    return changes


def header_drift(feed: BureauFeed) -> DataFrame:
    """Report each file's added, missing or moved columns relative to the first file received, along with the number
    of lines that a positional read would misinterpret."""
    first_file = feed.files.orderBy("received_at", "file_id").select("layout").first()
    baseline = feed.headers[first_file.layout] if first_file else Header("")
    changes = HeaderProperty(
        "array<struct<column_name: string, change_type: string, baseline_position: int, file_position: int>>",
        lambda header: _diff_headers(baseline, header),
    )
    files_df = feed.describe_files(changes=changes).join(
        feed.lines.groupBy("file_id").count(), "file_id", "left"
    )
    return files_df.select(
        "file_id", F.inline("changes"), F.zeroifnull("count").alias("line_count")
    )
