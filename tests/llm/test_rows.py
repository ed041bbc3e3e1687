from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lakeload.llm.rows import row_key, with_running_totals
from lakeload.llm.text import word_count
from lakeload.session import create_small_df
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df, split_on_whitespace
from tests.support import to_multiset


@pytest.mark.usefixtures("many_ranges")
def test_running_totals_continue_across_range_partitions(spark):
    amounts = [i * 7 % 11 for i in reversed(range(500))]
    actual = with_running_totals(
        spark.range(500), [F.desc("id")], total=F.col("id") * 7 % 11, rank=F.lit(1)
    )
    assert to_multiset(actual) == to_multiset(
        zip(reversed(range(500)), accumulate(amounts), range(1, 501))
    )


def test_only_identical_rows_share_a_row_key(spark):
    rows = [
        (1, "a", None),
        (1, None, "a"),
        (1, "", "a"),
        (None, "a", None),
        (None, None, None),
    ]
    docs = create_small_df(spark, rows * 2, "doc_id bigint, text string, source string")
    keys = docs.select(row_key(docs).alias("key")).distinct()
    assert keys.join(keys, "key").count() == len(rows)
    assert [row.key.doc_id for row in keys.orderBy("key").collect()] == [
        1,
        1,
        1,
        None,
        None,
    ]


def test_spark_word_count_matches_python_split(spark):
    counts = [
        row[0]
        for row in make_corpus_df(spark, EDGE_CASE_TEXTS)
        .select(word_count(F.col("text")))
        .collect()
    ]
    assert counts == [len(split_on_whitespace(text)) for text in EDGE_CASE_TEXTS]
    assert counts == [len((text or "").encode().split()) for text in EDGE_CASE_TEXTS]
