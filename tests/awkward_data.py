"""Generate small versions of the lake's seven datasets, covering as many edge cases as possible.

All names, personal identifiers and malformed lines are synthetic test data.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from lakeload.operators.responses import CODE_LISTS_PATH

MEMBERS = [
    "a",
    "A",
    " a",
    "a ",
    "",
    "o'x",
    'q,"r"',
    "ü",
    "u\u0308",
    "\U0001f600",
    "\uffee",
    "b\\",
    "%s?",
    "007",
    None,
]
SCORES = [
    None,
    None,
    0,
    -5,
    299,
    300,
    349,
    350,
    700,
    701,
    850,
    851,
    2**31 - 1,
    -(2**31),
]
DAYS = [
    date(2022, *month_day)
    for month_day in ((9, 14), (9, 15), (9, 30), (10, 12), (10, 12), (10, 13))
]
STORED_DAYS = [*DAYS, date(2021, 10, 1), date(1500, 3, 1), None]
UPDATED_DAYS = [*DAYS[2:], date(2023, 1, 4), date(9999, 12, 31), None]

_STANDARD_HEADER = "Generation,Member UUID,First Name,Middle Initial,Last Name,Address,City,State,Zip Code,"
_STANDARD_HEADER += "Social Security Number,Date of Birth,ENCRYPTED_PIN,VANTAGE_V3_SCORE,TRADE_DATE,TV_A,PV12_B,Remark"
_NOON = datetime(2022, 10, 1, 12)
FILES = [
    (7, "2022/a.csv", _NOON, _STANDARD_HEADER),
    (3, "2022/b.csv", _NOON, _STANDARD_HEADER),
    (1, "2022/c", _NOON + timedelta(microseconds=1), _STANDARD_HEADER.lower()),
    (
        2,
        "2022/d.csv.d/[e] 100%+ü.csv",
        datetime(2022, 3, 13, 2, 30),
        ",".join(reversed(_STANDARD_HEADER.split(","))),
    ),
    (
        4,
        "f.csv",
        _NOON,
        "ZipCode,zip_code,Member UUID,TRADE_DATE,tv_a,TV_A,TV_x.y `z,City,CITY,ENCRYPTED_PIN,,#",
    ),
    (
        5,
        "g.CSV",
        _NOON,
        "State,Member UUID,member uuid,VANTAGE_V3_SCORE,TRADE_DATE,Last Name ,Remark",
    ),
    (-6, "h.csv.csv", _NOON, "Member UUID,VANTAGE_V3_SCORE,TRADE_DATE,TV_NEVER_FILLED"),
    (8, "i.csv", _NOON, "City,Remark"),
]

_TEXTS = [
    "",
    "",
    " ",
    "#1",
    "007",
    'say "hi"',
    "x,y",
    '",',
    "\\",
    "\x00",
    "é\u2028",
    "|",
    "000-12-3456",
    "\tx",
]
_TEXTS += [
    "no 1000-12-3456",
    "000-12-34567",
    "id:000-65-4321, again 000-65-4321",
    "1e3",
    ".5",
    "9" * 19,
    "2147483648",
]
_NUMBERS = [
    "",
    "0",
    "0",
    "0.00",
    "-0",
    "-1",
    "007",
    "1.50",
    "1.5",
    "1.",
    "+1",
    " 1",
    "1e3",
    "N/A",
    "12345678901",
    "٣",
]
_FIELD_VALUES = {
    "member uuid": [member or "" for member in MEMBERS] + [f"m{n}" for n in range(25)],
    "encrypted_pin": [""] * 400 + [f"p{n}" for n in range(100)],
    "vantage_v3_score": [
        "",
        "700",
        "701",
        "701",
        " 702 ",
        "+703",
        "-4",
        "0704",
        "7.0",
        "7 0",
        "\t705",
        "2147483648",
    ],
    "trade_date": [
        *["20221012"] * 8,
        "20221201",
        "00010101",
        "00000101",
        "20220230",
        "2022-10-12",
        " 20221012",
        "",
    ],
    "generation": ["", "1", "-2", "+03", "#x"],
    "zip code": ["00123", "4294967296"],
    "state": ["1.", "-.5E-3", "7"],
}
_LINE_CORRUPTIONS = [
    "{},",
    "{}\r",
    "{}\n",
    '"{}',
    '{}"',
    'x"y{}',
    '"x"y{}',
    ' "x"{}',
    "TRAILER",
    "",
    "   ",
    "\t",
    "{0}\n{0}",
]


def _format_csv_field(text, choose):
    return (
        '"' + text.replace('"', '""') + '"'
        if '"' in text or "," in text or choose([True] + [False] * 5)
        else text
    )


def _generate_bureau_lines(choose):
    lines = [(99, "of,an,unknown,file"), (99, " ")]
    for file_id, _, _, header in FILES:
        if "NEVER" in header:
            continue
        column_names = header.lower().split(",")
        column_values = [
            _FIELD_VALUES.get(
                name, _NUMBERS if name.startswith(("tv_", "pv12_")) else _TEXTS
            )
            for name in column_names
        ]
        records = [
            ",".join(
                _format_csv_field(choose(values), choose) for values in column_values
            )
            for _ in range(70)
        ]
        corrupted_lines = [
            template.format(choose(records)) for template in _LINE_CORRUPTIONS
        ]
        lines += [
            (file_id, text)
            for text in [*records, header, *corrupted_lines, *records[:5]]
        ]
    return [(10 * n, *line) for n, line in enumerate(lines)]


def make_response_json(
    timestamp=1665532800123, entity="a", snapshot_id="s", **code_lists
):
    """Build one response as a JSON line. Includes all three code lists unless ``code_lists`` is given."""
    nested = code_lists or {
        "alert_codes": ["A"],
        "all_reason_codes": ["R1", "R2"],
        "score_codes": [],
    }
    for name in reversed(CODE_LISTS_PATH):
        nested = {name: nested}
    fields = {
        "timestamp": timestamp,
        "external_entity_id": entity,
        "formatted": {"snapshot_id": snapshot_id},
    }
    return json.dumps(fields | nested)


_EPOCH_MILLIS = [
    1665532800000,
    1665532799999,
    1665536400000,
    1663200000000,
    1667728800001,
    0,
    253402300799999,
]
_EPOCH_MILLIS += [
    253402300800000,
    -1,
    1665532800000.0,
    "1665532800000",
    True,
    None,
    10**30,
    [1],
]
_CODE_LIST_VALUES = [
    [],
    [None],
    ["A"],
    ["A", "A", None, ""],
    ["b,c", " a"],
    None,
    "none",
    '["A"]',
    {"A": 1},
    3,
]
_EDGE_CASE_RESPONSES = [
    "{}",
    ' \t{"Timestamp": 5, "formatted": "text", "formatted_responses": [1]}\t',
    '{"a.b": 1, "a": {"b": 2, "": {"": null}}, "k:1\\"": -1.5e3, "\\u00fc": [[], [[true, {"x": "y\\":"}]], null]}',
    '{"deep": ' + "[" * 40 + '{"end" : false}' + "]" * 40 + "}",
]
_INVALID_RESPONSES = [
    "",
    "  ",
    "\t",
    "42",
    "null",
    "[{}]",
    '"{}"',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    "{},1]",
    "{}\r",
    "{\n}",
]
_INVALID_RESPONSES += ["{'a': 1}", "{a: 1}", '{"a": 1,}', '{"a": NaN}', '{"a": 01}']
_INVALID_RESPONSES += ['{"a": "\t"}', '{"a": "\\x"}', '{"a": "']


def _generate_response_lines(choose):
    lines = []
    for file_name in ("360.json", "361.json", "37.json", "1360.json", "41.json"):
        for _ in range(40):
            code_lists = {
                key: choose(_CODE_LIST_VALUES)
                for key in ("alert_codes", "all_reason_codes", "score_codes")
            }
            lines.append(
                (
                    file_name,
                    make_response_json(
                        choose(_EPOCH_MILLIS),
                        choose(MEMBERS),
                        choose(["s", "t", "", None]),
                        **code_lists,
                    ),
                )
            )
        lines += [
            (file_name, text)
            for text in [
                make_response_json(),
                *_EDGE_CASE_RESPONSES,
                *_INVALID_RESPONSES,
            ]
        ]
    lines += [
        ("39.json", make_response_json(None, alert_codes=[], score_codes="none")),
        ("40.json", ""),
        ("401.json", "{"),
    ]
    return [(n, *line) for n, line in enumerate(lines)]


_TIMESTAMPS = [
    datetime(2020, 3, 8, 2, 30),
    datetime(2020, 11, 1, 1, 30, 0, 120),
    datetime(1500, 1, 1),
    None,
]
_TRIP_COLUMNS = {
    "pickup_at": (pa.timestamp("us"), _TIMESTAMPS),
    "dropoff_at": (pa.timestamp("us"), [None]),
    "billing_date": (
        pa.date32(),
        [date(2020, 4, 1), date(2020, 4, 30), date(2020, 5, 1), date(2021, 4, 2), None],
    ),
    "pickup_zone": (pa.int32(), [*range(-3, 200), None, 2**31 - 1]),
    "dropoff_zone": (pa.int32(), [None] * 300 + [1]),
    "trip_distance": (
        pa.float64(),
        [0.0, -0.0, 0.1, 0.7, 1e9, float("nan"), float("inf"), float("-inf"), None],
    ),
    "surcharge": (pa.float64(), [0.3]),
    "never_finite": (pa.float64(), [float("nan"), None]),
    "total_amount": (
        pa.decimal128(10, 2),
        [Decimal("-0.01"), Decimal("10.00"), Decimal("9.99"), None],
    ),
    "shared_ride": (pa.bool_(), [True, False, None]),
    "note": (
        pa.string(),
        [*_TEXTS, *MEMBERS, "x\n", "\vx", "x\f", "\rx", "\xa0x", "x y", "<b>"]
        + ["usual"] * 60,
    ),
    "ticket": (pa.string(), [f"t{n}" for n in range(5000)]),
    "fee_codes": (pa.list_(pa.string()), [[], ["x"], None]),
    "meter": (
        pa.struct([("firmware", pa.int32())]),
        [{"firmware": None}, {"firmware": 1}, None],
    ),
}


def _table(rows, **types):
    return pa.Table.from_pylist(
        [dict(zip(types, row)) for row in rows], pa.schema(types)
    )


def write(output_dir, empty=False, seed=1):
    """Write the datasets to ``output_dir`` as Parquet. If ``empty`` is true, write the schemas with no rows."""
    rng = random.Random(seed)
    choose = rng.choice
    string_type = pa.string()
    long_type = pa.int64()
    score_types = {
        "member_uuid": string_type,
        "vantage_v3_score": pa.int32(),
        "trade_date": pa.date32(),
    }

    def make_score_row(trade_dates):
        return (
            choose(MEMBERS),
            choose(SCORES),
            choose(trade_dates),
            choose(["01", "1", "", "é", None]),
        )

    score_rows = [make_score_row(STORED_DAYS) for _ in range(150)]
    update_rows = [(n, choose(DAYS), *make_score_row(UPDATED_DAYS)) for n in range(200)]
    serving_rows = [
        (member, choose(SCORES), day)
        for member in MEMBERS[:-3]
        for day in (*DAYS[2:4], date(2020, 1, 1))
    ]
    trip_rows = [
        [choose(values) for _, values in _TRIP_COLUMNS.values()] for _ in range(300)
    ]
    tables = {
        "bureau_files": _table(
            FILES,
            file_id=long_type,
            file_path=string_type,
            received_at=pa.timestamp("us"),
            header_text=string_type,
        ),
        "bureau_lines": _table(
            _generate_bureau_lines(choose),
            line_id=long_type,
            file_id=long_type,
            line_text=string_type,
        ),
        "credit_scores": _table(
            score_rows + score_rows[:20], **score_types, score_segment=string_type
        ),
        "score_updates": _table(
            update_rows + update_rows[:40],
            update_id=long_type,
            batch_date=pa.date32(),
            **score_types,
            score_segment=string_type,
        ),
        "serving_scores": _table(serving_rows, **score_types),
        "response_lines": _table(
            _generate_response_lines(choose),
            line_id=long_type,
            file_name=string_type,
            line_text=string_type,
        ),
        "taxi_trips": _table(
            trip_rows + trip_rows[:10],
            **{name: data_type for name, (data_type, _) in _TRIP_COLUMNS.items()},
        ),
    }
    for name, table in tables.items():
        shuffled_indices = rng.sample(
            range(table.num_rows), 0 if empty else table.num_rows
        )
        pq.write_table(
            table.take(pa.array(shuffled_indices, pa.int64())),
            output_dir / f"{name}.parquet",
        )
