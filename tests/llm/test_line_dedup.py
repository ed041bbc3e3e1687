import random
import re

import pytest

from lakeload.llm import queries
from lakeload.llm.line_dedup import remove_repeated_lines, filter_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_matches_sql, to_multiset, get_physical_plan


def reference_dedup(texts, window_size):
    seen_windows = set()
    for doc_id, text in enumerate(texts):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - window_size + 1):
            window = "\n".join(lines[start : start + window_size])
            if window in seen_windows and split_on_whitespace(window):
                duplicate_indices.update(range(start, start + window_size))
            seen_windows.add(window)
        yield doc_id, text and "\n".join(
            line for index, line in enumerate(lines) if index not in duplicate_indices
        ), len(duplicate_indices)


def test_sample_matches_reference_sql_without_python_udfs(spark, sample, all_plans):
    result_df = queries.deduplicated_lines(spark, sample)
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop|Window", all_plans(result_df)
    )
    assert_matches_sql(result_df, queries.DEDUPLICATED_LINES_SQL, sample)


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("size", [1, 3, 4])
def test_random_texts_match_reference_implementation(spark, size):
    rng = random.Random(size)
    lines = ["", " ", "a", "a ", "A", "b\r", "ab", "é"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(300)),
    ]
    texts.append("\n".join(str(index % 40_000) for index in range(100_000)))
    docs_df = make_corpus_df(spark, list(enumerate(texts))[::-1])
    assert to_multiset(remove_repeated_lines(docs_df, size)) == to_multiset(
        reference_dedup(texts, size)
    )


@pytest.fixture
def low_skew_limits(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


@pytest.mark.usefixtures("low_skew_limits")
def test_heavily_duplicated_row_triggers_skew_join(spark):
    ids_df = spark.range(0, 60_000, 1, 8).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    # Long enough that the partition is still skewed after shuffle compression.
    hot_text = random.Random(0).randbytes(2000).hex()
    docs_df = ids_df.selectExpr(
        "doc_id", f"if(doc_id = 0, '{hot_text}', repeat(doc_id || '\n', 4)) AS text"
    )
    filtered_df = filter_repeated_lines(docs_df)
    assert len(
        filtered_df.collect()
    ) == 60_000 and "SortMergeJoin(skew=true) LeftOuter" in get_physical_plan(
        filtered_df
    )


@pytest.mark.usefixtures("low_skew_limits")
def test_heavily_duplicated_passage_triggers_skew_join(spark):
    docs_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "id AS doc_id", "'a\nb\n' || if(id % 3 = 0, 0, id) AS text"
    )
    filtered_df = filter_repeated_lines(docs_df)
    assert len(filtered_df.collect()) == 40_001 and "skew=true" in get_physical_plan(
        filtered_df
    )


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    rows = [
        (None, "a\nb\nc\nown"),
        (7, "a\nb\nc"),
        (7, "a\nb\nc"),
        (8, "x\ny\nz\n1"),
        (8, "x\ny\nz\n2"),
    ]
    actual = remove_repeated_lines(
        with_conflicting_columns(make_corpus_df(spark, rows), "n_removed_lines")
    ).collect()
    assert all(map(kept_clashes, actual))
    assert to_multiset(
        (row.doc_id, row.n_removed_lines) for row in actual
    ) == to_multiset([(None, 3), (7, 0), (7, 0), (8, 0), (8, 3)])
    assert remove_repeated_lines(make_corpus_df(spark, [])).collect() == []


def test_filter_drops_only_documents_emptied_by_deduplication(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, ["a\nb\nc", "a\nb\nc\n", "a\nb\nc\nd", "", None]),
        "n_removed_lines",
    )
    filtered_df = filter_repeated_lines(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [(0, "a\nb\nc"), (2, "d"), (3, ""), (4, None)]
    )
