"""Tests for loading and summarising screening responses. The malformed JSON is synthetic test data."""

import json
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakeload.errors import NoInput
from lakeload.jobs.response_load import load_responses
from lakeload.operators.documents import discover_schema
from lakeload.operators.responses import parse_lines
from lakeload.sources import catalog
from tests.awkward_data import make_response_json
from tests.support import OCT_12, to_multiset, make_lines_df, write_file

ALL_FIELDS = (
    "timestamp,external_entity_id,snapshot_id,alert_codes,all_reason_codes,score_codes"
)


def test_loads_valid_batches_and_reports_skipped_batches(spark, lake, tmp_path):
    write_file(tmp_path / "in/360.json", make_response_json(entity="a"), '{"cut', "")
    write_file(tmp_path / "in/361.json", make_response_json(entity="a"))
    write_file(
        tmp_path / "in/37/part-00000",
        make_response_json(entity="b"),
        make_response_json(None, "undated"),
    )
    write_file(tmp_path / "in/39.json", make_response_json(entity="c", alert_codes=[]))
    write_file(tmp_path / "in/136.json", make_response_json(entity="d"))
    for _ in range(2):
        assert list(map(tuple, load_responses(lake, str(tmp_path / "in")))) == [
            ("36", "loaded", 2, 2, 1, ""),
            ("37", "loaded", 1, 2, 0, ""),
            ("38", "no_files", 0, 0, 0, ALL_FIELDS),
            ("39", "missing_field", 1, 1, 0, "all_reason_codes,score_codes"),
            ("40", "no_files", 0, 0, 0, ALL_FIELDS),
        ]
        loaded_df = spark.sql(
            f"SELECT external_entity_id, all_reason_codes, request_date FROM {lake.database}.mla_status"
        )
        assert to_multiset(loaded_df) == to_multiset(
            [
                *((entity, "R1,R2", OCT_12) for entity in "aab"),
                ("undated", "R1,R2", None),
            ]
        )

    load_responses(lake, str(tmp_path / "in"), ["136"])
    assert to_multiset(
        lake.responses().read().select("external_entity_id")
    ) == to_multiset([("d",)])
    assert catalog.list_partitions(spark, lake.responses().name) == {str(OCT_12)}


def test_empty_or_failed_load_preserves_table(lake, tmp_path):
    write_file(tmp_path / "in/36.json", make_response_json())
    load_responses(lake, str(tmp_path / "in"))
    load_responses(lake, str(tmp_path / "in"), ["99"])
    with pytest.raises(NoInput):
        load_responses(lake, str(tmp_path / "mistyped"))
    write_file(tmp_path / "in/37.json.gz", "not compressed at all")
    with pytest.raises(Exception, match="37.json.gz"):
        load_responses(lake, str(tmp_path / "in"))
    assert lake.responses().read().count() == 1


def test_type_mismatch_nulls_only_affected_field(spark):
    line = make_response_json(
        "1665532800123", alert_codes="none", score_codes=["S", None]
    )
    assert tuple(parse_lines(make_lines_df(spark, line)).first()) == (
        0,
        "record",
        None,
        "a",
        "s",
        None,
        None,
        ["S", None],
    )


def test_line_with_duplicate_json_key_is_parsed(spark):
    lines_df = make_lines_df(
        spark, '{"note": 1, "note": 2, "timestamp": "soon", "external_entity_id": "a"}'
    )
    assert to_multiset(
        parse_lines(lines_df).select("kind", "external_entity_id")
    ) == to_multiset([("record", "a")])
    assert to_multiset(discover_schema(lines_df))["note", "number", 2, 1] == 1


def test_schema_discovery_time_is_comparable_for_one_large_line_and_many_small_lines(
    spark,
):
    def time_schema_discovery(*documents):
        start_time = time.perf_counter()
        schema_rows = to_multiset(
            discover_schema(make_lines_df(spark, *map(json.dumps, documents)))
        )
        assert schema_rows["[{[].a", "number", 32_000, len(documents)] == 1
        return time.perf_counter() - start_time

    baseline_seconds = time_schema_discovery(
        *({"[{": [{"a": 1}] * 100, str(n): 1} for n in range(320))
    )
    assert time_schema_discovery({"[{": [{"a": 1}] * 32_000}) < 10 * baseline_seconds


JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
}
JSON_STRINGS = st.text('a.1:"\\[] \nü', max_size=3)
JSON_SCALARS = (
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | JSON_STRINGS
)
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_STRINGS, children, max_size=3),
)


def reference_json_paths(value, path=None):
    if path is not None:
        yield path, JSON_TYPES.get(type(value), "null")
    if isinstance(value, dict):
        for key, child in value.items():
            yield from reference_json_paths(
                child, key if path is None else f"{path}.{key}"
            )
    elif isinstance(value, list):
        for child in value:
            yield from reference_json_paths(child, f"{path}[]")


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(
    documents=st.lists(
        st.dictionaries(JSON_STRINGS, JSON_VALUES, max_size=4), min_size=5, max_size=15
    )
)
def test_discovered_schema_matches_reference_implementation(spark, documents):
    paths_per_document = [
        list(reference_json_paths(document)) for document in documents
    ]
    value_counts = Counter(pair for pairs in paths_per_document for pair in pairs)
    line_counts = Counter(pair for pairs in paths_per_document for pair in set(pairs))
    schema_df = discover_schema(make_lines_df(spark, *map(json.dumps, documents)))
    assert to_multiset(schema_df) == to_multiset(
        (*pair, count, line_counts[pair]) for pair, count in value_counts.items()
    )
