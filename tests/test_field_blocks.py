"""Check field blocks (records encoded as matrices) and the attribute statistics built on them against plain Python."""

import random
import statistics
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from lakeload.operators.attributes import (
    estimate_attributes,
    profile_attributes,
    sketch_attributes,
)
from lakeload.operators.score_model import _compute_cross_products
from lakeload.sources.field_blocks import MISSING_FIELD_CODE, FieldBlock, _iter_blocks
from tests.support import make_feed
from tests.test_estimates import is_within_rank_tolerance, is_within_tolerance
from tests.test_functions import SHORT_RECORDS, split_by_hand


def make_block(*lines):
    return FieldBlock.of(pa.record_batch({"line_text": lines}))


@pytest.mark.parametrize("width", [1, 2, 3, 4])
def test_block_fields_match_reference_for_all_short_records(width):
    lines = [line for line in SHORT_RECORDS if len(split_by_hand(line)) == width]
    block = make_block(*lines)
    assert [block.spellings.take(codes).to_pylist() for codes in block.codes] == list(
        map(split_by_hand, lines)
    )


def test_missing_fields_are_nan_and_excluded_from_counts():
    block = make_block('"1.5",N/A', '"1.5",-2').select(
        np.array([1, MISSING_FIELD_CODE, 0])
    )
    np.testing.assert_equal(block.numbers(), [[np.nan, np.nan, 1.5], [-2, np.nan, 1.5]])
    counts = {
        (index, block.spellings[code].as_py(), row_count)
        for index, code, row_count in zip(*block.counts())
    }
    assert counts == {(0, "N/A", 1), (0, "-2", 1), (2, '"1.5"', 2)}


@pytest.mark.parametrize(
    "fields", [["1"] * 500, ["1", "x" * 1000]], ids=["many fields", "long field"]
)
def test_cross_product_peak_memory_stays_bounded_as_input_grows(fields):
    def measure_peak_bytes(line_count):
        record = {
            "line_text": ",".join(fields),
            "column_count": len(fields),
            "actual_score": 600,
        }
        batch = pa.RecordBatch.from_pylist([record] * line_count)
        tracemalloc.start()
        try:
            first_batch, *_ = _compute_cross_products(
                _iter_blocks([batch], ["column_count"])
            )
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert first_batch["products"][1].as_py()[:2] == [600 * line_count, line_count]
        return peak

    # Discard the first call as a warm-up, since it also loads modules.
    _, small_input_peak, large_input_peak = map(measure_peak_bytes, (1, 2_500, 25_000))
    assert large_input_peak < 1.3 * small_input_peak


def test_each_line_is_in_exactly_one_block_even_if_it_exceeds_block_size():
    lines = [
        f"{n},{'x' * length}"
        for n, length in enumerate([3 << 20, 0, 5, 1 << 20, 1 << 19, 1 << 19, 0])
    ]
    blocks = _iter_blocks(
        [pa.record_batch({"line_text": lines, "column_count": [2] * len(lines)})],
        ["column_count"],
    )
    assert [
        ",".join(block.spellings.take(codes).to_pylist())
        for block in blocks
        for codes in block.codes
    ] == lines


@pytest.fixture(scope="module")
def numbers():
    """Generate far more distinct values than a sketch retains, ordered so that distributions differ between blocks."""
    rng, line_ids = random.Random(0), range(30_000)
    return {
        "tv_rising": list(line_ids),
        "tv_skewed": [round(rng.lognormvariate(5, 2), 2) for _ in line_ids],
        "tv_half_zero": [rng.choice([0, rng.randrange(10**6)]) for _ in line_ids],
        "tv_rare": [-n if rng.random() < 0.01 else None for n in line_ids],
    }


@pytest.fixture(scope="module")
def long_feed(spark, numbers):
    lines = (
        ",".join("" if value is None else str(value) for value in row)
        for row in zip(*numbers.values())
    )
    return make_feed(spark, [",".join(numbers), *lines])


def test_merged_sketches_stay_within_rank_tolerance(long_feed, numbers):
    actual = estimate_attributes(long_feed).collect()
    assert len(actual) == len(numbers)
    for name, count, distinct, median, p95 in actual:
        sorted_values = sorted(value for value in numbers[name] if value is not None)
        assert count == len(sorted_values) and is_within_tolerance(
            distinct, len(set(sorted_values))
        )
        assert is_within_rank_tolerance(
            median, sorted_values, 0.5
        ) and is_within_rank_tolerance(p95, sorted_values, 0.95)


def test_sketch_size_stays_bounded_as_input_grows(spark):
    def measure_sketch_bytes(line_count):
        lines_df = spark.range(0, line_count, 1, 4).selectExpr(
            "0L AS file_id", "id || ',' || -id AS line_text"
        )
        sketches = sketch_attributes(
            replace(make_feed(spark, ["TV_A,TV_B"]), lines=lines_df)
        ).collect()
        assert [row.value_count for row in sketches] == [line_count, line_count]
        return sum(len(row.distinct) + len(row.ranks) for row in sketches)

    assert measure_sketch_bytes(1_000_000) < 1.3 * measure_sketch_bytes(100_000)


def test_profile_aggregated_across_blocks_matches_exact_statistics(long_feed, numbers):
    profile_by_column = {
        row.column_name: row for row in profile_attributes(long_feed).collect()
    }
    for name, values in numbers.items():
        non_null_values, row = [
            value for value in values if value is not None
        ], profile_by_column[name]
        assert (row.null_count, row.distinct_count) == (
            len(values) - len(non_null_values),
            len(set(non_null_values)),
        )
        assert (row.mean_value, row.stddev_value) == pytest.approx(
            (statistics.fmean(non_null_values), statistics.stdev(non_null_values))
        )
