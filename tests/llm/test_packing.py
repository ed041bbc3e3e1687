import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from lakeload.llm import queries
from lakeload.llm.packing import (
    SEQUENCE_LENGTHS,
    assemble_sequences,
    best_fit,
    min_cost_fit,
    pack_sequences,
)
from lakeload.llm.text import token_ids
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset

COSTS = {8: 12.0, 16: 20.0, 32: 44.0}


def reference_best_fit(sizes, costs):
    bins, placements = [], []
    for size in sizes:
        free_slots = [
            (capacity - sum(items), i) for i, (capacity, items) in enumerate(bins)
        ]
        _, bin_index = min(
            (slot for slot in free_slots if slot[0] >= size), default=(0, len(bins))
        )
        if bin_index == len(bins):
            bins.append(
                (
                    min(
                        (c for c in sorted(costs, reverse=True) if c >= size),
                        key=lambda c: costs[c] / c,
                    ),
                    [],
                )
            )
        placements.append((bin_index, sum(bins[bin_index][1])))
        bins[bin_index][1].append(size)
    final_capacities = [
        min((c for c in sorted(costs) if c >= sum(items)), key=costs.get)
        for _, items in bins
    ]
    return [(i, final_capacities[i], offset) for i, offset in placements]


def assert_packed(packed_rows, doc_sizes, lengths):
    """Assert that each (doc_id, size) in ``doc_sizes`` has every token packed once. Return the capacity utilization."""
    items = defaultdict(list)
    sequences = defaultdict(list)
    for row in packed_rows:
        items[row.item_id, row.doc_id, row.doc_size].append(
            (row.doc_offset, row.n_tokens)
        )
        sequences[row.sequence_id].append(
            (row.sequence_offset, row.n_tokens, row.capacity)
        )
    assert to_multiset(item[1:] for item in items) == to_multiset(doc_sizes)
    max_length = max(lengths)
    for (*_, size), segments in items.items():
        assert sorted(segments) == [
            (start, min(max_length, size - start))
            for start in range(0, max(size, 1), max_length)
        ]
    for segments in sequences.values():
        offsets, sizes, capacities = zip(*sorted(segments))
        assert list(offsets) == list(accumulate(sizes[:-1], initial=0))
        assert set(capacities) == {
            min(length for length in lengths if length >= sum(sizes))
        }
    return sum(row.n_tokens for row in packed_rows) / max(
        1, sum(segments[0][2] for segments in sequences.values())
    )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 32)),
    st.fixed_dictionaries(dict.fromkeys(COSTS, st.integers(1, 50))),
)
def test_best_fit_matches_linear_scan_reference(sizes, costs):
    sizes.sort(reverse=True)
    assert best_fit(sizes, costs) == reference_best_fit(sizes, costs)


def test_best_fit_opens_lowest_unit_cost_bins_fills_across_lengths_and_shrinks():
    assert best_fit([20, 13, 12, 5, 3], COSTS) == [
        (0, 32, 0),
        (1, 16, 0),
        (0, 32, 20),
        (2, 8, 0),
        (1, 16, 13),
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(0, 32)),
    st.fixed_dictionaries(dict.fromkeys(COSTS, st.integers(1, 50))),
)
def test_min_cost_fit_respects_capacity_and_never_costs_more_than_best_fit(
    sizes, costs
):
    def total_cost(placements):
        return sum(
            costs[capacity]
            for _, capacity in {placement[:2] for placement in placements}
        )

    sizes.sort(reverse=True)
    placements = min_cost_fit(sizes, costs)
    loads = defaultdict(int)
    for size, (bin_index, capacity, offset) in zip(sizes, placements, strict=True):
        assert offset == loads[bin_index] <= capacity - size
        loads[bin_index] += size
    assert total_cost(placements) <= total_cost(reference_best_fit(sizes, costs))


@pytest.mark.parametrize(
    ("size", "least_used"), [(700, 0.9), (1100, 0.9), (2600, 0.9), (2100, 0.75)]
)
def test_uses_longer_sequences_when_cheapest_length_packs_poorly(
    spark, size, least_used
):
    packed_rows = pack_sequences(
        make_corpus_df(spark, [None] * 500), size=F.lit(size)
    ).collect()
    assert (
        assert_packed(
            packed_rows, [(doc_id, size) for doc_id in range(500)], SEQUENCE_LENGTHS
        )
        > least_used
    )


def test_packs_sample_with_little_padding(spark, sample):
    doc_sizes = [
        (row["doc_id"], len(split_on_whitespace(row["text"])))
        for row in read_parquet_rows(sample, "documents")
    ]
    assert (
        assert_packed(
            queries.packed_sequences(spark, sample).collect(),
            doc_sizes,
            SEQUENCE_LENGTHS,
        )
        > 0.99
    )


@pytest.mark.usefixtures("many_ranges")
def test_packs_edge_case_rows_into_bounded_shards_regardless_of_input_order(spark):
    rng = random.Random(0)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((i, "w " * rng.randrange(70)) for i in range(200)),
    ]
    rows += [*[(7, "a b c")] * 150, (None, "a b"), (8, "w " * 64), (9, "w " * 5000)]
    packed_rows = pack_sequences(
        with_conflicting_columns(make_corpus_df(spark, rows), "capacity"),
        COSTS,
        shard_pieces=50,
    ).collect()
    assert_packed(
        packed_rows,
        [(doc_id, len(split_on_whitespace(text))) for doc_id, text in rows],
        COSTS,
    )
    assert (
        max(to_multiset([row.sequence_id // 50] for row in packed_rows).values()) == 50
    )
    assert to_multiset(
        pack_sequences(
            make_corpus_df(spark, rows[::-1]).repartition(3), COSTS, shard_pieces=50
        )
    ) == to_multiset(packed_rows)


def test_packing_handles_custom_sizes_and_empty_inputs(spark):
    docs = make_corpus_df(spark, [(40, None), (None, None), (-3, None)])
    assert_packed(
        pack_sequences(docs, COSTS, F.col("doc_id")).collect(),
        [(40, 40), (None, 0), (-3, 0)],
        COSTS,
    )
    assert pack_sequences(docs.limit(0)).collect() == []
    with pytest.raises(ValueError, match="positive"):
        pack_sequences(docs, {})


def iter_packed_segments(sequences):
    for row in sequences.collect():
        assert sum(row.lengths) == len(row.tokens) <= row.capacity
        for doc_id, start, length in zip(
            row.doc_ids, accumulate(row.lengths, initial=0), row.lengths
        ):
            yield doc_id, *row.tokens[start : start + length]


def test_assembled_sequences_preserve_all_words_in_order(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (5, "a b c"),
        (5, "a b c"),
        (None, "d e"),
        (20, " ".join(map(str, range(70)))),
    ]
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "content", "which", "text_key"
    )
    tokenized = [(doc_id, split_on_whitespace(text)) for doc_id, text in rows]
    expected = [
        (doc_id, *words[start : start + 32])
        for doc_id, words in tokenized
        for start in range(0, len(words) or 1, 32)
    ]
    assert to_multiset(
        iter_packed_segments(assemble_sequences(docs, pack_sequences(docs, COSTS)))
    ) == to_multiset(expected)


def test_packs_token_ids_from_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"a": 0, "b": 1, "ab": 2}, [("a", "b")]))
    tokenizer.enable_truncation(2)
    tokenizer.save(f"{tmp_path}/tokenizer.json")
    docs = make_corpus_df(spark, ["abba" * 11, None])
    ids = token_ids(spark, F.col("text"), f"{tmp_path}/tokenizer.json")
    sequences = assemble_sequences(docs, pack_sequences(docs, COSTS, F.size(ids)), ids)
    assert to_multiset(iter_packed_segments(sequences)) == to_multiset(
        [(0, *[2, 1, 0] * 10, 2, 1), (0, 0), (1,)]
    )
