"""Tests for the rule-based quality filter. The low-quality texts are synthetic."""

import base64
import pydoc_data.topics
import random
from collections import Counter

import pytest
import zstandard

from lakeload.llm import queries
from lakeload.llm.compression_bands import Band, detect_script
from lakeload.llm.quality_rules import COUNTS, QualityRules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import get_physical_plan

# Starting code points for the Greek, Cyrillic, Armenian, Hebrew, Arabic, Devanagari and Georgian letters.
ALPHABETS = "\u03b1\u0430\u0561\u05d0\u0628\u0915\u10d0"


def counts_by_hand(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_duplicate_lines = sum(count - 1 for count in Counter(lines).values())
    base_failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


def generate_random_base64(n_bytes):
    return base64.encodebytes(random.Random(n_bytes).randbytes(n_bytes)).decode()


def generate_templated_text(n_words):
    """Generate low-entropy text with no repeated word 5-grams."""
    return " ".join(f"navigation-menu-entry-placeholder-{i}" for i in range(n_words))


def transliterate(text, first_letter):
    """Map a-z in ``text`` to the 26 code points starting at ``first_letter``."""
    return text.translate({ord("a") + i: ord(first_letter) + i for i in range(26)})


def get_rejection_reasons(spark, texts, rules=QualityRules()):
    return [row.reason for row in rules.assess(make_corpus_df(spark, texts)).collect()]


def test_sample_counts_match_reference_and_good_texts_are_within_bands(spark, sample):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(sample, "documents")
    }
    good_ids = {
        row["doc_id"] for row in read_parquet_rows(sample, "labels") if row["quality"]
    }
    actual = queries.quality_verdicts(spark, sample).collect()
    assert {row.doc_id: row[1:7] for row in actual} == {
        doc_id: counts_by_hand(text) for doc_id, text in texts.items()
    }
    assert not any(row.kept for row in actual if row.base_failed)
    assert any(row.reason == "repetitive" for row in actual)
    assert all(
        row.kept for row in actual if row.doc_id in good_ids and not row.base_failed
    )


def test_base_rules_match_reference_on_edge_cases_and_at_thresholds(spark):
    rng, fragments = random.Random(0), [
        "a ",
        "a ",
        "a ",
        "b ",
        "\n",
        "\r\n",
        "#|",
        "é\u00a0",
        "\v",
    ]
    boundary_texts = [
        "a b c d e a b c d e " + " ".join(map(str, range(n_unique)))
        for n_unique in (39, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(0, 9),
        generate_text(0, 10),
        generate_text(0, 200_000),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    actual = (
        QualityRules()
        .assess(make_corpus_df(spark, texts))
        .select(*COUNTS, "base_failed")
        .collect()
    )
    assert list(map(tuple, actual)) == list(map(counts_by_hand, texts))


@pytest.mark.parametrize("scale", [1, 10, 300])
def test_bands_separate_prose_from_low_quality_text_at_any_length(spark, scale):
    texts = [
        generate_text(1, 12 * scale),
        generate_text(2, 100 * scale),
        generate_templated_text(20 * scale),
        generate_random_base64(700 * scale),
    ]
    assert get_rejection_reasons(spark, texts) == [
        None,
        None,
        "repetitive",
        "incompressible",
    ]


def test_real_english_is_within_bands(spark):
    texts = [
        " ".join(pydoc_data.topics.topics[topic].split())
        for topic in ("objects", "naming", "exceptions")
    ]
    assert set(
        get_rejection_reasons(
            spark,
            [text[:length] for text in texts for length in (90, 300, 1000, 3000, None)],
        )
    ) == {None}


def test_chunk_check_detects_outliers_masked_by_document_ratio(spark):
    mixed = "\n".join(
        [
            generate_text(0, 600),
            generate_templated_text(150),
            generate_random_base64(4000),
        ]
    )
    assert get_rejection_reasons(
        spark, [mixed], QualityRules(max_odd_chunk_share=1.0)
    ) == [None]
    assert get_rejection_reasons(
        spark, [mixed, f"{generate_text(0, 5000)}\n{generate_random_base64(1500)}"]
    ) == ["repetitive", None]


@pytest.mark.parametrize(
    "n_repetitive, n_noisy, reason",
    [
        (5, 5, "repetitive"),
        (4, 2, "repetitive"),
        (2, 4, "incompressible"),
        (6, 7, "incompressible"),
        (2, 3, None),
    ],
)
def test_repetitive_and_incompressible_chunks_share_one_threshold(
    spark, n_repetitive, n_noisy, reason
):
    parts = [
        (generate_templated_text(300), n_repetitive),
        (generate_random_base64(8000), n_noisy),
        (generate_text(0, 5000), 20 - n_repetitive - n_noisy),
    ]
    assert get_rejection_reasons(
        spark, ["".join(text[: 1024 * n_chunks] for text, n_chunks in parts)]
    ) == [reason]


def test_limits_are_interpolated_by_length(spark):
    data = generate_text(0).encode()
    ratio = len(
        zstandard.ZstdCompressor(3, write_content_size=False).compress(data)
    ) / len(data)
    for shift, reason in ((-0.001, None), (0.001, "repetitive")):
        bands = (
            Band(len(data) / 4, ratio + shift + 0.2, 9),
            Band(len(data) * 4, ratio + shift - 0.2, 9),
        )
        assert get_rejection_reasons(
            spark,
            [generate_text(0)],
            QualityRules(bands=bands, max_odd_chunk_share=1.0),
        ) == [reason]


def test_calibration_narrows_bands_and_is_robust_to_near_duplicates(spark):
    clean_texts = [generate_text(seed, 900 + seed) for seed in range(200)]
    padded = generate_text(-1, 600).replace(" ", "$$$$ ")
    near_duplicates = [f"{generate_random_base64(4000)} {i}" for i in range(1000)]
    assert get_rejection_reasons(spark, [padded]) == [None]
    for texts in (clean_texts, [*clean_texts, *near_duplicates, *EDGE_CASE_TEXTS]):
        rules = QualityRules().calibrated(
            with_conflicting_columns(
                make_corpus_df(spark, texts), "of", "ratio", "n_bytes"
            )
        )
        assert get_rejection_reasons(spark, [padded, near_duplicates[0]], rules) == [
            "repetitive",
            "incompressible",
        ]
        assert set(
            get_rejection_reasons(
                spark,
                [*clean_texts, generate_text(0, 30), generate_text(0, 50_000)],
                rules,
            )
        ) == {None}


@pytest.mark.parametrize(
    "word_counts, noise_bytes",
    [
        ([750], 3000),
        ([50, 100, 150, 400, 750], 3000),
        ([12, 100], 3000),
        ([130, 200, 750], 520),
    ],
    ids=["a third of its length", "most of its length", "all of its length", "short"],
)
def test_calibration_is_robust_when_one_third_of_corpus_is_distinct_noise(
    spark, word_counts, noise_bytes
):
    clean_texts = [
        generate_text(seed, word_counts[seed % len(word_counts)]) for seed in range(400)
    ]
    noise_texts = [generate_random_base64(noise_bytes + i) for i in range(200)]
    rules = QualityRules().calibrated(
        make_corpus_df(spark, [*clean_texts, *noise_texts])
    )
    assert set(get_rejection_reasons(spark, noise_texts, rules)) == {"incompressible"}
    assert set(
        get_rejection_reasons(spark, [*clean_texts, generate_text(-1, 750)], rules)
    ) == {None}
    partly_noise = f"{generate_text(0, 3000)}\n{generate_random_base64(7000)}"
    assert get_rejection_reasons(
        spark, [generate_templated_text(110), partly_noise], rules
    ) == ["repetitive", "incompressible"]


def test_calibration_is_robust_to_padded_texts_dominating_a_length_bucket(spark):
    clean_texts = [
        generate_text(seed, (50, 100, 150, 900)[seed % 4]) for seed in range(800)
    ]
    padded_texts = [
        generate_text(-seed, 600).replace(" ", "$$$$ ") for seed in range(1, 401)
    ]
    rules = QualityRules().calibrated(
        make_corpus_df(spark, [*clean_texts, *padded_texts])
    )
    assert set(get_rejection_reasons(spark, padded_texts, rules)) == {"repetitive"}
    assert set(get_rejection_reasons(spark, clean_texts, rules)) == {None}


def test_band_width_is_bounded_for_high_variance_ratios(spark):
    ratio_counts = {ratio / 100: 1000 for ratio in range(30, 61)}
    limits = QualityRules().limits()["latin"].fitted({24: ratio_counts}, ratio_counts)
    for band in (limits.band_at(4096), limits.chunk_band):
        assert (
            0.2 < band.lowest < min(ratio_counts) and max(ratio_counts) < band.highest
        )
    rules = QualityRules(by_script={"latin": limits})
    low_quality_texts = [
        generate_templated_text(110),
        generate_random_base64(3000),
        f"{generate_text(0, 3000)}\n{generate_random_base64(7000)}",
    ]
    assert get_rejection_reasons(spark, low_quality_texts, rules) == [
        "repetitive",
        "incompressible",
        "incompressible",
    ]


def test_calibration_adapts_chunk_band_to_less_compressible_script(spark):
    rng = random.Random(0)
    han_chars = [chr(0x4E00 + 7 * i) for i in range(2900)]
    texts = [
        " ".join("".join(rng.choices(han_chars, k=8)) for _ in range(150 + i % 20))
        for i in range(300)
    ]
    rules = QualityRules().calibrated(make_corpus_df(spark, texts))
    assert set(get_rejection_reasons(spark, texts)) == {"incompressible"}
    assert set(get_rejection_reasons(spark, texts, rules)) == {None}
    assert get_rejection_reasons(spark, [generate_templated_text(110)], rules) == [
        "repetitive"
    ]


def test_detect_script_returns_dominant_script():
    expected = {
        "": "latin",
        "12 + 34 \U0001f600": "latin",
        "Tiếng Việt rất đẹp": "latin",
        "the word λόγος is Greek": "latin",
        "Скачать файл PDF": "cyrillic",
        "नमस्ते world": "indic",
        "これは日本語 text": "han",
        "한국어 text": "hangul",
    }
    assert {text: detect_script(text.encode()) for text in expected} == expected


def test_multibyte_prose_is_not_flagged_as_repetitive(spark):
    clean_texts = [
        transliterate(generate_text(0, n_words), letter)
        for letter in ALPHABETS
        for n_words in (12, 200, 3000, 30_000)
    ]
    templated_texts = [
        transliterate(generate_templated_text(n_words), letter)
        for letter in ALPHABETS
        for n_words in (40, 3000)
    ]
    assert set(get_rejection_reasons(spark, clean_texts)) == {None}
    assert set(get_rejection_reasons(spark, templated_texts)) == {"repetitive"}


def test_mixed_corpus_is_calibrated_per_script(spark):
    rng = random.Random(0)
    han_chars = [chr(0x4E00 + 7 * i) for i in range(2900)]
    han_texts = [
        " ".join("".join(rng.choices(han_chars, k=8)) for _ in range(200))
        for _ in range(80)
    ]
    transliterated_texts = [
        transliterate(generate_text(seed, n_words), letter)
        for letter, n_words in (("а", 500), ("क", 350))
        for seed in range(80)
    ]
    texts = [
        *(generate_text(seed, 900) for seed in range(900)),
        *han_texts,
        *transliterated_texts,
    ]
    rules = QualityRules().calibrated(make_corpus_df(spark, texts))
    assert set(get_rejection_reasons(spark, texts, rules)) == {None}
    assert get_rejection_reasons(
        spark, [transliterate(generate_text(0, 500), "α")], rules
    ) == [None]
    low_quality_texts = [
        generate_text(-1, 600).replace(" ", "$$$$ "),
        transliterate(generate_templated_text(60), "क"),
        generate_random_base64(4000),
    ]
    assert get_rejection_reasons(spark, low_quality_texts, rules) == [
        "repetitive",
        "repetitive",
        "incompressible",
    ]


def test_calibration_on_empty_corpus_keeps_default_limits(spark):
    rules = QualityRules().calibrated(make_corpus_df(spark, []))
    bands = {round(band.n_bytes): band[1:] for band in rules.bands}
    assert (
        rules.chunk_band == QualityRules().chunk_band
        and rules.limits() == QualityRules().limits()
    )
    assert all(
        bands[band.n_bytes] == pytest.approx(band[1:]) for band in QualityRules().bands
    )


def test_preserves_rows_and_extra_columns_in_single_pass(spark):
    docs = with_conflicting_columns(
        make_corpus_df(
            spark, [(None, generate_text(0)), (None, generate_text(0)), (1, None)]
        ),
        "kept",
        "n_words",
    )
    assessed_rows = QualityRules().assess(docs).collect()
    filtered_df = QualityRules().keep(docs)
    assert [row.kept for row in assessed_rows] == [True, True, False] and all(
        map(kept_clashes, assessed_rows)
    )
    assert filtered_df.collect() == docs.take(2)
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count(") ArrowEvalPython") == 1
    )
    assert QualityRules().keep(docs.limit(0)).collect() == []
