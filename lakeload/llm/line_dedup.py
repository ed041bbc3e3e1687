"""Deduplicate passages across a corpus using sliding windows of consecutive lines.

Duplicate detection shuffles only hashes and positions. Texts are shuffled once, to join with the windows to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.evaluation import evaluate_once
from lakeload.llm.rows import to_keyed_rows, row_key
from lakeload.llm.text import WORD
from lakeload.operators.keys import look_up
from lakeload.session import checkpoint

WINDOW_LINES = 3


def _hash_line_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the position (``place``) and 128-bit hash (``upper``, ``lower``) of each window containing a word."""
    doc_lines = docs.select(
        row_key(docs).alias("key"), evaluate_once(lines=F.split("text", "\n"))
    )
    windows = doc_lines.where(F.size("lines") >= window_lines).withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.size("lines") - window_lines))
    )
    lines = [F.col("lines")[F.col("start") + offset] for offset in range(window_lines)]
    return windows.where(
        F.coalesce(*(F.when(line.rlike(WORD), True) for line in lines))
    ).select(
        F.xxhash64(F.lit(1), *lines).alias("upper"),
        F.xxhash64(F.lit(2), *lines).alias("lower"),
        F.struct("key", "start").alias("place"),
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the sorted ``starts`` of duplicate windows per affected document ``key``, excluding first occurrences."""
    windows = checkpoint(_hash_line_windows(docs, window_lines))
    hash_counts = windows.groupBy("upper", "lower").agg(
        F.min("place").alias("first"), F.count("*").alias("times")
    )
    occurrences = look_up(
        windows, hash_counts.where(F.col("times") > 1), ["upper", "lower"], "inner"
    )
    duplicates = occurrences.where(F.col("place") != F.col("first")).select("place.*")
    return duplicates.groupBy("key").agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def _lines_outside_windows(lines: Column, starts: Column, window_lines: int) -> Column:
    """Return the lines not covered by any window. Overlapping or adjacent windows act as a single range."""

    def slice_gap(start: Column, end: Column) -> Column:
        return F.slice(lines, start + 1, F.greatest(end - start, F.lit(0)))

    gap_starts = F.array_prepend(
        F.transform(starts, lambda start: start + window_lines), 0
    )
    return F.flatten(
        F.zip_with(gap_starts, F.array_append(starts, F.size(lines)), slice_gap)
    )


def _remove_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return each document as a ``row`` struct with deduplicated text, along with ``n_removed_lines``."""
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    text = F.col("row.text")
    has_duplicates = F.col("starts").isNotNull()
    joined = look_up(
        to_keyed_rows(docs), _find_duplicate_windows(docs, window_lines), ["key"]
    )
    doc_lines = joined.select(
        "row",
        "starts",
        evaluate_once(lines=F.when(has_duplicates, F.split(text, "\n"))),
    )
    deduped = doc_lines.select(
        "*",
        evaluate_once(
            kept=F.when(
                has_duplicates,
                _lines_outside_windows(F.col("lines"), F.col("starts"), window_lines),
            )
        ),
    )
    return deduped.select(
        F.col("row")
        .withField(
            "text", F.when(has_duplicates, F.array_join("kept", "\n")).otherwise(text)
        )
        .alias("row"),
        F.when(has_duplicates, F.size("lines") - F.size("kept"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_removed_lines"),
    )


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove lines covered by duplicate windows from ``text`` and add ``n_removed_lines``. No rows are dropped.

    Lines are split on line feeds and compared exactly. A window is a duplicate if the same lines occur earlier in the
    same text or in a document with a smaller ``doc_id``. Null ids sort last, and a row hash breaks ties between ids.
    Identical rows are treated as one document and get the same result. Windows without a word are ignored. Null texts
    and texts shorter than a window are unchanged. A text becomes empty if all its lines are removed.
    An existing ``n_removed_lines`` column is replaced, and all other columns pass through.
    """
    return _remove_duplicate_windows(docs.drop("n_removed_lines"), window_lines).select(
        "row.*", "n_removed_lines"
    )


def filter_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Like ``remove_repeated_lines``, but keep the input columns and drop documents that lose all their words."""
    deduped = _remove_duplicate_windows(docs, window_lines)
    return deduped.where(
        (F.col("n_removed_lines") == 0) | F.col("row.text").rlike(WORD)
    ).select("row.*")
