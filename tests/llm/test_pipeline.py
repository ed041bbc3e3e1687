"""Tests for the corpus pipeline. The low-quality texts and the duplicates are synthetic."""

import subprocess
import sys

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from lakeload.llm import queries
from lakeload.llm.packing import SEQUENCE_LENGTHS
from lakeload.session import create_small_df, stored
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.llm.test_packing import assert_packed
from tests.support import to_multiset

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SINGLE_LINE_TEXT = generate_text(1, 3000, per_line=3000)
INJECTED_DOCS = {
    100: "too short",
    101: "buy now " * 200,
    102: generate_text(2),
    103: f"{generate_text(102, 100)}\n{generate_text(3, 60)}",
    104: SINGLE_LINE_TEXT,
    105: SINGLE_LINE_TEXT,
    106: f"{SINGLE_LINE_TEXT} more",
}


def documents(spark, texts):
    rows = [
        (doc_id, text, None, "abc"[i % 3], text and len(text) or None)
        for i, (doc_id, text) in enumerate(texts)
    ]
    return create_small_df(spark, rows, SCHEMA)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs = documents(
        spark, [*((i, generate_text(i)) for i in range(2, 62)), *INJECTED_DOCS.items()]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    results = []
    ids = [{row.doc_id for row in docs.collect()}]
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        results.append(docs.collect())
        ids.append({row.doc_id for row in results[-1]})
    _, trimmed, deduplicated, mixed, packed = results

    assert [before - after for before, after in zip(ids, ids[1:4])] == [
        {100, 101},
        {102},
        {105, 106},
    ]
    assert [(row.text, row.n_chars) for row in trimmed if row.doc_id == 103] == [
        (generate_text(102, 100), len(generate_text(102, 100)))
    ]
    assert set(mixed) <= set(deduplicated) and max(to_multiset(mixed).values()) in (
        2,
        3,
    )
    assert_packed(
        packed,
        [(row.doc_id, len(split_on_whitespace(row.text))) for row in mixed],
        SEQUENCE_LENGTHS,
    )
    assert to_multiset(corpus_pipeline.run(spark, str(tmp_path))) == to_multiset(packed)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    texts = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(0)),
        (20, generate_text(1)),
        (20, generate_text(2)),
        (21, generate_text(3, 50_000)),
    ]
    docs = documents(spark, texts).union(create_small_df(spark, [(None,) * 5], SCHEMA))
    docs = with_conflicting_columns(
        docs.union(docs),
        "kept",
        "fingerprint",
        "n_removed_lines",
        "position",
        "capacity",
    )
    result = stage(spark, docs, "unused")
    rows = result.collect()
    assert rows
    if name != corpus_pipeline.STAGES[-1][0]:
        assert result.dtypes == docs.dtypes and all(map(kept_clashes, rows))


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_executors_can_unpickle_udfs_without_importing_lakeload(
    spark, tables_root, tmp_path, monkeypatch
):
    payloads, original_dumps = [], cloudpickle.dumps
    monkeypatch.setattr(
        cloudpickle,
        "dumps",
        lambda *args: payloads.append(original_dumps(*args)) or payloads[-1],
    )
    udf_queries = [
        queries.secret_spans,
        queries.near_duplicates,
        queries.archived_pages,
        queries.packed_sequences,
    ]
    for query in [
        *udf_queries,
        queries.quality_scores,
        queries.languages,
        queries.quality_verdicts,
    ]:
        query(spark, f"{tables_root}/sf0.001")
    assert len(payloads) >= 7
    script = (
        "import pickle, sys; list(map(pickle.loads, pickle.load(sys.stdin.buffer)))"
    )
    script += "; assert 'lakeload' not in sys.modules"
    subprocess.run(
        [sys.executable, "-c", script],
        input=original_dumps(payloads),
        cwd=tmp_path,
        check=True,
        timeout=120,
    )
