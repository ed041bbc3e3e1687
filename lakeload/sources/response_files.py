"""Read JSON Lines files of screening responses by filename prefix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.errors import NoInput
from lakeload.session import create_small_df
from lakeload.sources.storage import Storage, escape_glob


def read_by_prefix(
    spark: SparkSession, root: str, prefixes: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of batches (``prefix``, ``file_count``) and their lines (``prefix``, ``line_text``).

    A batch contains the files directly under ``root`` that match its prefix; a directory of part files counts as one
    file. An unmatched prefix produces an empty batch. A missing root raises ``NoInput``, and storage errors propagate.
    """
    storage = Storage(spark, root)
    if not storage.exists(root):
        raise NoInput(f"{root} does not exist")
    patterns = {prefix: escape_glob(f"{root}/{prefix}") + "*" for prefix in prefixes}
    file_counts = {
        prefix: storage.count_matches(pattern) for prefix, pattern in patterns.items()
    }
    lines = create_small_df(spark, [], "prefix string, line_text string")
    for prefix, pattern in patterns.items():
        if file_counts[prefix]:
            lines = lines.union(
                spark.read.text(pattern, recursiveFileLookup=True).select(
                    F.lit(prefix), "value"
                )
            )
    return (
        create_small_df(spark, file_counts.items(), "prefix string, file_count bigint"),
        lines,
    )
