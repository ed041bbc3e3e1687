"""Check column expressions against plain Python reference implementations. The malformed CSV and JSON inputs are synthetic."""

import json
from datetime import date
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions import conversions, csv_text, times
from lakeload.functions.names import quote_name, quote_text
from lakeload.operators.documents import parse_documents
from lakeload.session import create_small_df
from tests.support import make_lines_df

LINE_COLUMN = "line_text"


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_small_df(
        spark, enumerate(values), f"n int, value {data_type}"
    ).repartition(2)
    return [
        row[1] for row in sorted(df.select("n", column_fn(F.col("value"))).collect())
    ]


def split_by_hand(line):
    """Split a line into raw fields with a character-level state machine. Return None if it is not strict CSV."""
    fields, state = [""], "start"
    transitions = {
        "start": {'"': "quoted", ",": "start", "other": "plain"},
        "plain": {",": "start", "other": "plain"},
        "quoted": {'"': "closed", ",": "quoted", "other": "quoted"},
        "closed": {'"': "quoted", ",": "start"},
    }
    for char in line:
        state = transitions[state].get(char if char in '",\r\n' else "other")
        if state is None:
            return None
        if state == "start":
            fields.append("")
        else:
            fields[-1] += char
    return None if state == "quoted" else fields


def unquote_by_hand(raw):
    return (raw[1:-1].replace('""', '"') if raw.startswith('"') else raw) or None


def generate_strings(alphabet, max_length):
    return [
        "".join(tokens)
        for length in range(max_length + 1)
        for tokens in product(alphabet, repeat=length)
    ]


SHORT_LINES = generate_strings('a,"', 8) + generate_strings('ü,"\n\r', 4)
SHORT_RECORDS = [line for line in SHORT_LINES if split_by_hand(line)]


def test_is_record_matches_reference_for_all_short_lines(spark):
    widths = range(1, 11)
    actual = evaluate(
        spark,
        lambda line: F.array(*(csv_text.is_record(line, F.lit(n)) for n in widths)),
        SHORT_LINES,
    )
    assert actual == [
        [len(split_by_hand(line) or ()) == n for n in widths] for line in SHORT_LINES
    ]


def test_field_splitting_matches_reference_for_all_short_records(spark):
    raw_fields = [split_by_hand(line) for line in SHORT_RECORDS]
    unquoted_fields = [list(map(unquote_by_hand, fields)) for fields in raw_fields]
    assert evaluate(spark, csv_text.raw_fields, SHORT_RECORDS) == raw_fields
    joined = evaluate(
        spark, lambda line: csv_text.join_field_values(line, "|"), SHORT_RECORDS
    )
    assert [
        [value or None for value in line.split("|")] for line in joined
    ] == unquoted_fields
    expected_number_fields = [
        ['"' if {",", '"'} & set(value or "") else value or "" for value in fields]
        for fields in unquoted_fields
    ]
    assert (
        evaluate(spark, csv_text.number_fields, SHORT_RECORDS) == expected_number_fields
    )
    for position in (1, 2, 3):
        actual = evaluate(
            spark, lambda line: csv_text.field_at(line, F.lit(position)), SHORT_RECORDS
        )
        assert actual == [
            fields[position - 1] if position <= len(fields) else None
            for fields in unquoted_fields
        ]


@pytest.mark.parametrize("positions", [(), (1,), (4,), (2, 3), (1, 3), (1, 2, 4)])
def test_drop_fields_preserves_remaining_fields(spark, positions):
    lines = [line for line in SHORT_RECORDS if len(split_by_hand(line)) == 4]
    removal = csv_text.FieldRemoval.of(positions)
    actual = evaluate(
        spark, lambda line: csv_text.drop_fields(line, *map(F.lit, removal)), lines
    )
    remaining_fields = (
        [
            raw
            for position, raw in enumerate(split_by_hand(line), 1)
            if position not in positions
        ]
        for line in lines
    )
    assert actual == [",".join(fields) or '""' for fields in remaining_fields]


def test_drop_fields_removes_alternating_positions(spark):
    removal = csv_text.FieldRemoval.of(range(2, 41, 2))
    line = ",".join(map(str, range(1, 41)))
    actual = evaluate(
        spark, lambda text: csv_text.drop_fields(text, *map(F.lit, removal)), [line]
    )
    assert actual == [",".join(map(str, range(1, 41, 2)))]


def test_very_long_lines_are_fully_parsed(spark):
    line = ",".join(['"' + 'a"",' * 200_000 + '"', *["0"] * 20_000, "last"])

    def parse_line(text):
        return F.struct(
            csv_text.is_record(text, F.lit(20_002)),
            csv_text.field_at(text, F.lit(20_002)),
        )

    assert evaluate(spark, parse_line, [line])[0] == (True, "last")
    assert evaluate(spark, parse_line, [line + '"'])[0][0] is False


CONVERSIONS = [
    (
        conversions.whole_number,
        {"700": 700, " +07 ": 7, "-2147483648": -(2**31)},
        ["2147483648", "7.0", "\t7", "7\n", "٧"],
    ),
    (
        conversions.compact_date,
        {
            "20221012": date(2022, 10, 12),
            "20240229": date(2024, 2, 29),
            "15821010": date(1582, 10, 10),
        },
        ["20221340", "20220230", "2022101", "0", "2022-10-12", "20221012 ", "00000101"],
    ),
    (
        conversions.plain_number,
        {"0": 0.0, "0.00": 0.0, "-1": -1.0, '"007.50"': 7.5},
        ["", '""', "1.", ".5", "+1", "1e3", "N/A", "NaN"],
    ),
    (conversions.type_rank, {"-1": 0, "0.00": 2}, []),
    (
        conversions.type_rank,
        {
            "0": 0,
            '"+007"': 0,
            "2147483648": 1,
            "9" * 19: 2,
            "1.": 2,
            "-.5E+3": 2,
            ".": 3,
            " 1": 3,
            "1d": 3,
            "NaN": 3,
        },
        ["", '""'],
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("convert", "readable", "unreadable"), CONVERSIONS)
def test_conversions_are_strict_and_return_null_for_invalid_input(
    spark, settings, ansi, convert, readable, unreadable
):
    settings({"spark.sql.ansi.enabled": ansi})
    assert evaluate(spark, convert, [*readable, *unreadable]) == [
        *readable.values(),
        *[None] * len(unreadable),
    ]


def test_compact_date_accepts_integers(spark):
    assert evaluate(spark, conversions.compact_date, [20221012, 0], "int") == [
        date(2022, 10, 12),
        None,
    ]


def test_joined_codes_are_never_null(spark):
    code_lists = [["a", None, "b", "", "a"], [], None]
    assert evaluate(spark, conversions.join_codes, code_lists, "array<string>") == [
        "a,b,,a",
        "",
        "",
    ]


def test_day_and_hour_are_computed_in_utc(spark):
    def extract_time_parts(millis):
        timestamp = times.from_epoch_millis(millis)
        return F.struct(
            F.unix_millis(timestamp),
            times.utc_day(timestamp),
            F.unix_millis(times.utc_hour(timestamp)),
        )

    assert evaluate(
        spark,
        extract_time_parts,
        [1665532800123, 1665532799999, 253402300799999, -1, 2**63 - 1],
        "bigint",
    ) == [
        (1665532800123, date(2022, 10, 12), 1665532800000),
        (1665532799999, date(2022, 10, 11), 1665529200000),
        (253402300799999, date(9999, 12, 31), 253402297200000),
        (None, None, None),
        (None, None, None),
    ]


def test_quoting_escapes_special_characters_in_identifiers_and_literals(spark):
    special_text = "a.b `c` 'd' \\ \"e\"\n--"
    df = spark.sql(f"SELECT {quote_text(special_text)} AS {quote_name(special_text)}")
    assert (df.columns, df.first()[0]) == ([special_text], special_text)


def is_object_by_hand(line):
    try:
        return isinstance(json.loads(line), dict)
    except ValueError:
        return False


@pytest.mark.parametrize(
    "declared", ["other int", "k bigint", "k array<string>", "k struct<k: bigint>"]
)
def test_json_object_detection_matches_reference_for_all_short_token_sequences(
    spark, declared
):
    lines = [
        "{" + suffix
        for suffix in generate_strings(
            ["{", "}", "[", "]", ",", '"k":', "1", '"', " "], 5
        )
    ]
    lines += [
        '{}],"elements":[{}',
        '{}],"x":[{}',
        '{"k":{"k":"a" "b"}}',
        '{"k":[1,]}',
        '{"k":"\\x"}',
        '{"k":01}',
    ]
    parsed_df = parse_documents(
        make_lines_df(spark, *lines).repartition(8), StructType.fromDDL(declared)
    )
    valid_df = parsed_df.where("document IS NOT NULL").select(LINE_COLUMN)
    assert {row[LINE_COLUMN] for row in valid_df.collect()} == set(
        filter(is_object_by_hand, lines)
    )
