"""Tests for secret scanning. All credentials in this module are fake."""

import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import re
import zlib
from functools import reduce
from itertools import product
from urllib.parse import quote

import pytest
import zstandard

from lakeload.llm import encoded_layers, queries
from lakeload.llm.secret_scan import UNOPENED, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
ASSIGNMENT = "password=made-up-value"

# (line width, line separator) pairs for wrapped base64 blocks.
LINE_WRAP_FORMATS = [
    (76, "\n    "),
    (64, "\r\n\t"),
    (76, "\n\n  "),
    (40, "\n"),
    (30, " \n"),
    (16, "\n  "),
    (5, "\n"),
]

ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "escapes": lambda text: "".join(f"\\u{ord(char):04x}" for char in text),
    "references": lambda text: "".join(f"&#{ord(char)};" for char in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "base64": lambda text: base64.b64encode(text.encode()).decode(),
    "gzip": lambda text: base64.urlsafe_b64encode(gzip.compress(text.encode()))
    .decode()
    .rstrip("="),
    "zlib": lambda text: quote(zlib.compress(text.encode())),
    "zstd": lambda text: base64.encodebytes(zstandard.compress(text.encode()))
    .decode()
    .strip(),
    "script escapes": lambda text: "".join(f"%u{ord(char):04X}" for char in text),
    "braces": lambda text: "".join(f"\\u{{{ord(char):x}}}" for char in text),
    "bzip2": lambda text: base64.b64encode(bz2.compress(text.encode())).decode(),
    "xz": lambda text: base64.b64encode(
        lzma.compress(text.encode(), preset=0)
    ).decode(),
    "deflate": lambda text: quote(
        base64.b64encode(zlib.compress(text.encode(), wbits=-15))
    ),
}


def reference_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(detectors)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def encode_wrapped_base64(data, width, line_break):
    encoded = base64.b64encode(data).decode()
    return line_break.join(
        encoded[start : start + width] for start in range(0, len(encoded), width)
    )


def collect_secrets(spark, texts, **options):
    return [
        row.secrets
        for row in scan_secrets(make_corpus_df(spark, texts), **options).collect()
    ]


def assert_plaintext_secrets_detected(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }
    actual = queries.secret_spans(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        expected_spans = reference_secret_spans(texts[row.doc_id])
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected_spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans


def test_detects_plaintext_secrets_in_sample(spark, sample):
    assert_plaintext_secrets_detected(spark, sample)


def test_detects_plaintext_secrets_in_random_fragments(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "\u017fecret",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\U0001f600",
        "%3D",
        "AKIA",
        "x",
    ]
    fragments += [ACCESS_KEY, "0123456789abcdef", "\n"]
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "token=token: abcdefghij",
        *("".join(rng.choices(fragments, k=40)) for _ in range(500)),
    ]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_plaintext_secrets_detected(spark, str(tmp_path))


def test_assignment_span_starts_at_key_and_detection_depends_on_value(spark, tmp_path):
    texts = [
        f"é {ASSIGNMENT}",
        f'Token = "{"0f" * 16}"',
        "password = made-up",
        "token%3Dmade-up-1",
    ]
    make_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in actual] == [
        "assign:2:24",
        "assign:0:41,hex:9:41",
        "",
        "assign:0:17",
    ]
    assert [row.n_assign for row in actual] == [1, 1, 0, 0]
    assert actual[0].base_sha256 == hashlib.sha256(b"assign:2:24").hexdigest()


def test_detects_secret_in_up_to_three_nested_encodings_with_original_offsets(spark):
    chains = [chain for depth in (1, 2, 3) for chain in product(ENCODERS, repeat=depth)]
    encoded = [
        reduce(lambda text, name: ENCODERS[name](text), chain, ACCESS_KEY)
        for chain in chains
    ]
    for chain, text, secrets in zip(
        chains,
        encoded,
        collect_secrets(spark, [f"\U0001f600 %20 {text} !" for text in encoded]),
    ):
        assert ("access", 6, 6 + len(text)) in [secret[:3] for secret in secrets], chain
        assert all(
            6 <= secret.start < secret.end <= 6 + len(text) for secret in secrets
        ), chain


def test_spans_are_exact_for_partially_escaped_text(spark):
    texts = ["%C3%A9 password%253Dmade\\u002dup-value&x", "token: made\u200b-up-value"]
    texts += ['{\\"token\\": \\"made-up-1\\"}']
    actual = [
        (text[secret.start : secret.end], secret.encodings)
        for text, [secret] in zip(texts, collect_secrets(spark, texts))
    ]
    assert actual == [
        ("made\\u002dup-value", ["url", "url", "unicode"]),
        ("made\u200b-up-value", ["unicode"]),
        ("made-up-1", ["unicode"]),
    ]


def test_detects_base64_path_suffix_and_reports_plaintext_secret_once(spark):
    encoded = ENCODERS["base64"](ASSIGNMENT)
    for secrets in collect_secrets(
        spark, [f"{ASSIGNMENT} %20 host.invalid/{'a' * n}/{encoded}" for n in range(4)]
    ):
        assert [secret.encodings for secret in secrets] == [[], ["base64"]]


@pytest.mark.parametrize("encode", [base64.b64encode, base64.encodebytes])
def test_each_secret_in_base64_run_gets_its_own_tight_span(spark, encode):
    plaintexts = [
        f"{'é' * n}\U0001f600 {generate_text(n, 30)} {ASSIGNMENT} {generate_text(0, 30)} {ACCESS_KEY} end"
        for n in range(60)
    ]
    texts = ["see " + encode(text.encode()).decode() for text in plaintexts]
    for text, secrets in zip(texts, collect_secrets(spark, texts)):
        for secret, value in zip(
            secrets, [b"made-up-value", ACCESS_KEY.encode()], strict=True
        ):
            decoded = base64.b64decode(text[secret.start : secret.end])
            assert value in decoded and len(decoded) <= len(value) + 4


@pytest.mark.parametrize("codec", ["utf-16-le", "utf-16-be"])
def test_detects_secrets_in_utf16(spark, codec):
    encoded = [
        base64.b64encode(ACCESS_KEY.encode(codec)).decode(),
        quote(ACCESS_KEY.encode(codec)),
    ]
    for text, [secret] in zip(
        encoded, collect_secrets(spark, [f"run {text} now" for text in encoded])
    ):
        assert secret[:3] == ("access", 4, 4 + len(text)) and secret.encodings[1:] == [
            "utf-16"
        ]


def test_wrapped_base64_is_joined_across_escapes(spark):
    wrapped = base64.encodebytes(
        gzip.compress(f"{generate_text(0)} {ACCESS_KEY}".encode())
    ).decode()
    for secrets in collect_secrets(
        spark,
        [json.dumps(wrapped), wrapped.replace("+", "&#43;").replace("\n", "\r\n")],
    ):
        assert [secret.encodings for secret in secrets] == [
            ["unicode", "base64", "compressed"]
        ]


@pytest.mark.parametrize(
    "compress", [gzip.compress, lambda data: zlib.compress(data, wbits=-15)]
)
def test_wrapped_block_is_fully_decompressed_at_any_width_and_indentation(
    spark, compress
):
    streams = [
        compress(f"{generate_text(seed)} {ACCESS_KEY}".encode()) for seed in range(6)
    ]
    blocks = [
        encode_wrapped_base64(stream, *wrap_format)
        for stream in streams
        for wrap_format in LINE_WRAP_FORMATS
    ]
    for block, secrets in zip(
        blocks,
        collect_secrets(spark, [f"payload\n  {block}\nnext: 1" for block in blocks]),
    ):
        assert list(map(tuple, secrets)) == [
            ("access", 10, 10 + len(block), ["base64", "compressed"])
        ]


def test_secret_split_across_wrapped_lines_gets_single_span(spark):
    plaintexts = [
        f"{'.' * n} {ASSIGNMENT} {ACCESS_KEY} end".encode() for n in range(60)
    ]
    texts = [
        f"data: {encode_wrapped_base64(data, *wrap_format)} and more"
        for data in plaintexts
        for wrap_format in LINE_WRAP_FORMATS
    ]
    for text, secrets in zip(texts, collect_secrets(spark, texts)):
        for secret, value in zip(
            secrets, [b"made-up-value", ACCESS_KEY.encode()], strict=True
        ):
            decoded = base64.b64decode(text[secret.start : secret.end])
            assert value in decoded and len(decoded) <= len(value) + 4


def test_narrow_and_indented_blocks_are_joined_across_escapes(spark):
    blocks = [
        encode_wrapped_base64(
            gzip.compress(f"{generate_text(0)} {ACCESS_KEY}".encode()), *wrap_format
        )
        for wrap_format in LINE_WRAP_FORMATS
    ]
    for secrets in collect_secrets(
        spark,
        [*map(json.dumps, blocks), *(block.replace("+", "&#43;") for block in blocks)],
    ):
        assert [secret.encodings for secret in secrets] == [
            ["unicode", "base64", "compressed"]
        ]


def test_spans_cover_separate_base64_values_on_consecutive_lines(spark):
    lines = [
        ENCODERS["base64"](value)
        for value in ("password=made-up-value-1", "token: made-up-value-2nd")
    ]
    [secrets] = collect_secrets(spark, ["\n".join(lines)])
    for start, end in ((12, 32), (41, 65)):
        assert any(secret.start <= start and end <= secret.end for secret in secrets)


def test_text_length_alone_does_not_exhaust_decode_budget(spark):
    nested = f"%{'25' * 12}41 &{'amp;' * 12}"
    texts = [
        f"{generate_text(0, 50_000)}\n{nested}",
        f"{generate_text(0, 50_000, per_line=50_000)} %20 &amp;",
    ]
    actual = collect_secrets(
        spark,
        [f"{text} {ENCODERS['url'](ACCESS_KEY)}" for text in texts],
        max_decoded_bytes=0,
    )
    assert [[secret.kind for secret in secrets] for secrets in actual] == [
        ["access"],
        ["access"],
    ]


def test_decoding_has_no_depth_limit(spark):
    [[secret]] = collect_secrets(
        spark, ["token&" + "amp;" * 1200 + "equals;made-up-value"]
    )
    assert len(secret.encodings) == 1201


def test_cyclic_decoding_terminates(monkeypatch):
    def reverse_decoder(layer, _):
        yield encoded_layers.Decoded(layer.text[::-1], "mirror", (0, 2))

    monkeypatch.setattr(encoded_layers, "_decodings", reverse_decoder)
    layers = list(encoded_layers.decode_layers("ab", 10**6))
    assert len(layers) <= 3 and all(is_decoded for _, is_decoded in layers)


@pytest.mark.parametrize(
    "compress", [gzip.compress, zstandard.compress, bz2.compress, lzma.compress]
)
def test_reports_decompression_bomb_and_still_detects_adjacent_secret(spark, compress):
    bomb = base64.b64encode(compress(b" " * 30_000_000)).decode()
    [secrets] = collect_secrets(
        spark, [f"{bomb} {ENCODERS['gzip'](ACCESS_KEY)}"], max_decoded_bytes=1 << 20
    )
    assert [secret.kind for secret in secrets] == [UNOPENED, "access"]
    assert secrets[0][1:3] == (0, len(bomb))


def test_no_false_positives_on_clean_or_malformed_texts(spark):
    noise = base64.b64encode(random.Random(0).randbytes(300_000)).decode()
    texts = [
        "%1F%8B%08%00",
        "%28%B5%2F%FD%FF%FF%FF",
        "\\ud800 &#xD800; &#9999999; %FF%",
        noise,
        generate_text(0, 200_000),
    ]
    assert not any(collect_secrets(spark, [*EDGE_CASE_TEXTS, *texts]))


def test_preserves_rows_and_extra_columns_without_shuffle(spark):
    long_text = f"{generate_text(0, 100_000)} {ACCESS_KEY}"
    scanned_df = scan_secrets(
        with_conflicting_columns(
            make_corpus_df(spark, [(None, long_text), (None, long_text)]), "secrets"
        )
    )
    rows = scanned_df.collect()
    assert all(map(kept_clashes, rows)) and "Exchange" not in get_physical_plan(
        scanned_df
    )
    assert to_multiset(row.secrets[0][:3] for row in rows) == {
        ("access", len(long_text) - 20, len(long_text)): 2
    }
    assert collect_secrets(spark, []) == []
