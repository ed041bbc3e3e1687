import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakeload.llm import queries
from lakeload.llm.mixing import Mix, assign_cyclic_weights
from lakeload.session import create_small_df
from tests.llm.support import (
    kept_clashes,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset

SOURCES = ["A", "a", "a ", "\uffee", "\U0001f600", None]


def make_docs_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, source string, text string")


def make_weights_df(spark, **weights):
    return create_small_df(spark, weights.items(), "source string, weight double")


def reference_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        remaining_budget = sum(source_sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 3 * source_sizes[source]
            for source in weights
            if shares[source] > 3 * source_sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, weights = targets | capped_targets, {
            source: weights[source] for source in weights.keys() - capped_targets
        }


def assert_fair_allocation(actual, input_rows):
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in actual
    ) == to_multiset((*row[:2], len(split_on_whitespace(row[2]))) for row in input_rows)
    rows_by_source = defaultdict(list)
    for row in actual:
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in reference_targets(source_sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        repeat_counts = {row.taken / row.size for row in source_rows if row.size}
        assert (
            repeat_counts <= {0, 1, 2, 3}
            and max(repeat_counts, default=0) - min(repeat_counts, default=0) <= 1
        )
    assert (
        0
        <= sum(source_sizes.values()) - sum(row.taken for row in actual)
        <= max((row.size for row in actual), default=0)
    )


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(SOURCES, [300, 40, 3, 60, 25, 10], k=900)
    rows = [
        (doc_id, source, "w " * rng.randrange(40))
        for doc_id, source in enumerate(sources)
    ]
    return [
        *rows,
        *[rows[0]] * 300,
        (None, "a", "x y"),
        (5, "b", None),
        (6, "A", "w " * 3000),
    ]


def test_sample_allocation_is_close_to_targets(spark, sample):
    rows = [
        (row["doc_id"], row["source"], row["text"])
        for row in read_parquet_rows(sample, "documents")
    ]
    assert_fair_allocation(queries.mixed_shares(spark, sample).collect(), rows)


@pytest.mark.usefixtures("many_ranges")
def test_redistributes_budget_of_exhausted_sources_deterministically(
    spark, skewed_rows, settings
):
    docs_df = make_docs_df(spark, skewed_rows)
    actual = (
        Mix.of(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3))).shares().collect()
    )
    assert_fair_allocation(actual, skewed_rows)
    assert len({row.source for row in actual if row.target == 3 * row.source_size}) >= 3

    settings({"spark.sql.shuffle.partitions": "3"})
    reordered_df = make_docs_df(spark, skewed_rows[::-1]).repartition(5)
    assert to_multiset(
        Mix.of(reordered_df, assign_cyclic_weights(reordered_df, (1, 2, 3))).shares()
    ) == to_multiset(actual)


def test_documents_repeat_as_allocated_and_preserve_all_columns(spark, skewed_rows):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, skewed_rows), "queue", "weight", "position"
    )
    mix = Mix.of(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    mixed_rows = mix.documents().collect()
    expected_counts = Counter()
    for row in mix.shares().where("size > 0").collect():
        expected_counts[row.doc_id, row.source] += row.taken // row.size
    assert to_multiset(row[:2] for row in mixed_rows) == expected_counts
    assert list(mixed_rows[0].asDict()) == docs_df.columns and all(
        map(kept_clashes, mixed_rows)
    )


def test_sources_follow_weighted_fair_queuing_and_seed_only_affects_document_selection(
    spark,
):
    docs_df = make_docs_df(
        spark, [(doc_id, "abcd"[doc_id % 4], None) for doc_id in range(400)]
    )
    weights_df = make_weights_df(spark, a=1.0, b=3.0, c=0.0, absent=5.0)

    def collect_ordered_mix(seed):
        mix = Mix.of(docs_df, weights_df, budget=800, size=F.lit(10), seed=seed)
        return mix.documents("place").orderBy("place").collect()

    first_run = collect_ordered_mix(0)
    second_run = collect_ordered_mix(1)
    assert [row.place for row in first_run] == list(range(1, 81))
    assert (
        "".join(row.source for row in first_run)
        == "".join(row.source for row in second_run)
        == "bbab" * 20
    )
    assert (
        len({row.doc_id for row in first_run} - {row.doc_id for row in second_run}) > 20
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "a", "")], [(1, "a", "w " * 300_000)]]
)
def test_handles_empty_and_single_document_corpora(spark, rows):
    docs_df = make_docs_df(spark, rows)
    mix = Mix.of(docs_df, assign_cyclic_weights(docs_df, (1, 2, 3)))
    assert_fair_allocation(mix.shares().collect(), rows)
    assert mix.documents().count() == (len(rows) == 1)


def test_plans_have_no_python_udfs_or_cross_joins(spark, sample, all_plans):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        all_plans(queries.mixed_shares(spark, sample)),
    )
