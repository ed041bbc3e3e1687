import re
import statistics
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from lakeload.llm.fingerprints import MinHash, fingerprint_to_hex
from lakeload.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import get_physical_plan


def reference_xxhash64(*parts):
    """Compute Spark's multi-column ``xxhash64``, using each value's hash as the seed for the next."""
    hash_value = 42
    for part in parts:
        hash_value = xxhash.xxh64_intdigest(part, hash_value)
    return hash_value - (hash_value >> 63 << 64)


def pack_int32(value):
    return struct.pack("<i", value)


def reference_shingles(text):
    words = split_on_whitespace(text and text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}


def reference_fingerprint(text, bins, bits):
    def get_bin_index(hash_value):
        return (hash_value + 2**63) * bins >> 64

    hashes = sorted(
        (
            reference_xxhash64(*map(str.encode, shingle))
            for shingle in reference_shingles(text)
        ),
        reverse=True,
    )
    min_hashes = {get_bin_index(hash_value): hash_value for hash_value in hashes}
    packed = 0
    for bin_index in range(bins):
        probes = [
            get_bin_index(
                reference_xxhash64(pack_int32(bin_index), pack_int32(attempt))
            )
            for attempt in range(12)
        ]
        probes += sorted(
            min_hashes,
            key=lambda other_bin: reference_xxhash64(
                pack_int32(bin_index), pack_int32(-1 - other_bin)
            ),
        )
        fallback_hash = min_hashes[
            next(probe for probe in probes if probe in min_hashes)
        ]
        packed |= (
            min_hashes.get(
                bin_index,
                reference_xxhash64(
                    struct.pack("<q", fallback_hash), pack_int32(bin_index)
                ),
            )
            % 2**bits
            << bin_index * bits
        )
    return list(
        struct.unpack(
            f"<{bins * bits // 64}q", packed.to_bytes(bins * bits // 8, "little")
        )
    )


def compute_similarities(spark, pairs, minhash=MinHash()):
    fingerprints_df = minhash.fingerprint(
        minhash.fingerprint(
            create_small_df(spark, pairs, "a string, b string"), "a", "a"
        ),
        "b",
        "b",
    )
    return [
        row[0]
        for row in fingerprints_df.select(
            minhash.similarity(F.col("a"), F.col("b"))
        ).collect()
    ]


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (64, 1), (8, 32)])
def test_fingerprints_match_reference_implementation(spark, bins, bits):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(num_words, num_words)
            for num_words in (5, 6, 20, 90, 400, 60_000)
        ),
    ]
    actual = (
        MinHash(bins, bits)
        .fingerprint(make_corpus_df(spark, texts))
        .select("fingerprint")
        .collect()
    )
    assert [row[0] for row in actual] == [
        reference_fingerprint(text, bins, bits) for text in texts
    ]


@pytest.mark.parametrize("count", [16, 120, 1500])
@pytest.mark.parametrize("bits", [1, 4])
def test_jaccard_estimate_is_unbiased_regardless_of_empty_bins(spark, count, bits):
    pairs = [
        (
            generate_text(seed, count),
            f"{generate_text(seed, count * 3 // 4)} {generate_text(-seed - 100, count // 4)}",
        )
        for seed in range(60)
    ]
    exact_similarities = [
        len(reference_shingles(a) & reference_shingles(b))
        / len(reference_shingles(a) | reference_shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            compute_similarities(spark, pairs, MinHash(bits=bits)), exact_similarities
        )
    ]
    assert abs(statistics.fmean(errors)) < 0.02
    assert statistics.pstdev(errors) < (0.08 if bits == 1 else 0.055)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    assert (
        max(
            compute_similarities(spark, [(f"left{n}", f"right{n}") for n in range(200)])
        )
        < 0.1
    )


def test_equivalent_and_blank_texts_have_similarity_one(spark):
    assert (
        compute_similarities(
            spark,
            [(generate_text(1), generate_text(1).upper()), (None, " \n"), ("", None)],
        )
        == [1.0] * 3
    )
    null_fingerprint = F.lit(None).cast("array<bigint>")
    assert (
        spark.range(1)
        .select(MinHash().similarity(null_fingerprint, null_fingerprint))
        .first()[0]
        is None
    )


def test_preserves_rows_and_other_columns(spark):
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, [(None, "a b"), (1, "a b"), (1, "a b")]), "fingerprint"
    )
    actual = (
        MinHash()
        .fingerprint(docs_df)
        .withColumn("fingerprint", fingerprint_to_hex(F.col("fingerprint")))
        .collect()
    )
    assert len(actual) == 3 and all(map(kept_clashes, actual))
    assert re.fullmatch("[0-9a-f]{256}", *{row.fingerprint for row in actual})
    assert MinHash().fingerprint(docs_df.limit(0)).collect() == []


def test_filtered_plan_has_no_python_udfs_shuffles_or_duplicate_expressions(spark):
    docs_df = spark.range(9).selectExpr("string(id) AS text")
    plan = get_physical_plan(MinHash().fingerprint(docs_df).where("fingerprint[0] > 0"))
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("regexp_extract_all(") == plan.count("sort_array(") == 1


@pytest.mark.parametrize(("bins", "bits"), [(100, 4), (256, 3), (8, 4)])
def test_rejects_sizes_that_cannot_be_bit_packed(bins, bits):
    with pytest.raises(ValueError, match="powers of two"):
        MinHash(bins, bits)
