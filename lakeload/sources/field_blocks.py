"""Process wide CSV records as NumPy matrices.

One row per field (``lakeload.sources.feed.explode_fields``) works for counts and sums. Distributions, matrix products
and typed rows are cheaper to compute from a whole Arrow batch: each task pre-aggregates its own lines here, without a
shuffle, and Spark groups the partial results.

This module is pickled by value, so the library does not need to be installed on executors.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeload.functions.conversions import PLAIN_NUMBER

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target text size per block, to within one line. Each field takes at least one byte, so this limits a task's matrices
# to tens of megabytes regardless of line count, line length or column count.
BYTES_PER_BLOCK = 1 << 20

# Sentinel dictionary code for a field that is missing from the source file.
MISSING_FIELD_CODE = -1


class FieldBlock(NamedTuple):
    """A dictionary-encoded batch of records with the same column count.

    The raw text of field ``j`` in row ``i`` of ``rows`` is ``spellings[codes[i, j]]``.
    """

    rows: pa.RecordBatch
    codes: np.ndarray
    spellings: pa.Array

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> FieldBlock:
        """Build a block by splitting the well-formed ``line_text`` of ``batch`` on unquoted commas."""
        text = np.frombuffer(
            b",".join([*batch["line_text"].cast(pa.large_binary()).to_pylist(), b""]),
            np.uint8,
        )
        in_quotes = np.logical_xor.accumulate(text == ord('"'))
        offsets = np.concatenate(
            [[0], np.flatnonzero((text == ord(",")) & ~in_quotes) + 1]
        )
        fields = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text)
        )
        encoded = fields.dictionary_encode()
        without_comma = pc.utf8_slice_codeunits(encoded.dictionary, 0, -1)
        return cls(
            batch, encoded.indices.to_numpy().reshape(len(batch), -1), without_comma
        )

    def shared(self, name: str) -> pa.Scalar:
        """Return the value of the grouping column ``name``, which is constant within the block."""
        return self.rows[name][0]

    def select(self, indexes: np.ndarray) -> FieldBlock:
        """Select the fields at ``indexes``, each of which is a 0-based index or ``MISSING_FIELD_CODE``."""
        codes = self.codes.take(indexes, axis=1)
        codes[:, indexes == MISSING_FIELD_CODE] = MISSING_FIELD_CODE
        return self._replace(codes=codes)

    def number_by_code(self) -> np.ndarray:
        """Return the numeric value of each dictionary code, with NaN for empty, unparseable or missing fields."""
        parseable = pc.if_else(
            pc.match_substring_regex(self.spellings, PLAIN_NUMBER), self.spellings, None
        )
        numbers = (
            pc.utf8_trim(parseable, '"')
            .cast(pa.float64())
            .to_numpy(zero_copy_only=False)
        )
        return np.append(numbers + 0.0, np.nan)

    def numbers(self) -> np.ndarray:
        """Decode all fields into a numeric matrix."""
        return self.number_by_code()[self.codes]

    def counts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the field index, code and row count of each distinct (field, code) pair, excluding missing fields."""
        sorted_codes = np.sort(self.codes.T.copy(), axis=1)
        run_starts = np.flatnonzero(
            np.diff(sorted_codes, axis=1, prepend=np.int32(MISSING_FIELD_CODE - 1))
        )
        codes = sorted_codes.ravel()[run_starts]
        row_counts = np.diff(run_starts, append=sorted_codes.size)
        is_present = codes != MISSING_FIELD_CODE
        return (
            run_starts[is_present] // len(self.rows),
            codes[is_present],
            row_counts[is_present],
        )


# Takes one task's blocks and yields columns keyed by name: equal-length arrays, or Arrow scalars repeated for each row.
BlockAggregator = Callable[[Iterator[FieldBlock]], Iterable[Mapping[str, Any]]]


def _iter_blocks(
    batches: Iterable[pa.RecordBatch], group_cols: Sequence[str]
) -> Iterator[FieldBlock]:
    for batch in batches:
        indexed = pa.table(batch.select(group_cols)).append_column(
            "row", pa.array(np.arange(len(batch)))
        )
        line_sizes = pc.binary_length(batch["line_text"]).to_numpy() + 1
        for group in indexed.group_by(group_cols, use_threads=False).aggregate(
            [("row", "list")]
        )["row_list"]:
            row_indexes = group.values.to_numpy()
            block_starts = 1 + np.flatnonzero(
                np.diff(line_sizes[row_indexes].cumsum() // BYTES_PER_BLOCK)
            )
            yield from (
                FieldBlock.of(batch.take(chunk))
                for chunk in np.split(row_indexes, block_starts)
            )


def _to_record_batch(columns: Mapping[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    num_rows = next(
        len(values) for values in columns.values() if not isinstance(values, pa.Scalar)
    )
    arrays = {
        name: pa.repeat(col, num_rows) if isinstance(col, pa.Scalar) else col
        for name, col in columns.items()
    }
    return pa.record_batch(arrays).select(schema.names).cast(schema)


def map_blocks(
    records: DataFrame,
    aggregator: BlockAggregator,
    schema: StructType | str,
    group_cols: Sequence[str] = (),
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``aggregator`` to each task's blocks of ``records``, which must have ``line_text`` and ``column_count``.

    A block's ``rows`` also include ``extra_cols`` and ``group_cols``; the latter are constant within the block.
    """
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)
    block_keys = ["column_count", *group_cols]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in aggregator(_iter_blocks(batches, block_keys))
        )

    return records.select("line_text", *block_keys, *extra_cols).mapInArrow(
        process_partition, spark_schema
    )
