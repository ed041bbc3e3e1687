import random
from itertools import product

import numpy as np
import pytest
import xxhash

from lakeload.llm import hamming, pigeonhole, queries
from lakeload.llm.simhash import drop_near_duplicates, near_duplicate_groups
from lakeload.session import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    kept_clashes,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset


def signed(value):
    return value - (value >> 63 << 64)


def reference_simhash(text):
    words = split_on_whitespace(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints, distance):
    """Map each unsigned fingerprint to its connected component using brute-force pairwise comparison."""
    group_by_fingerprint, unvisited = {}, set(fingerprints)
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbours = {
                candidate
                for candidate in unvisited
                if (member ^ candidate).bit_count() <= distance
            }
            unvisited -= neighbours
            group += neighbours
        group_by_fingerprint |= dict.fromkeys(group, group)
    return group_by_fingerprint


def make_fingerprint_df(spark, fingerprints):
    return create_small_df(
        spark, [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )


def assert_groups(spark, fingerprints, distance, partitions=None):
    roots = {
        signed(value): min(map(signed, group))
        for value, group in reference_groups(fingerprints, distance).items()
    }
    components_df = hamming.find_hamming_components(
        make_fingerprint_df(spark, fingerprints), distance, partitions
    )
    assert to_multiset(components_df) == to_multiset(
        (value, root) for value, root in roots.items() if value != root
    )


def flip_random_bits(rng, value, count, bits=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(bits, count))


def test_sample_groups_match_reference(spark, sample):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_parquet_rows(sample, "documents")
    }
    min_doc_ids = {
        value: doc_id for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    groups = reference_groups(min_doc_ids, 4)
    expected = [
        (doc_id, f"{value:016x}", min(map(min_doc_ids.get, groups[value])))
        for doc_id, value in fingerprints.items()
    ]
    assert to_multiset(queries.near_duplicates(spark, sample)) == to_multiset(expected)
    assert max(map(len, groups.values())) > 1


@pytest.mark.parametrize(
    ("distance", "partitions"),
    [(4, None), (4, 2), (4, 3), (4, 7), (0, None), (7, None)],
)
def test_finds_isolated_pairs_at_max_distance_with_skewed_bits(
    spark, distance, partitions
):
    rng, fingerprints = random.Random(distance), set()
    for mask in [2**64 - 1, 0xFFFFFFFF00000000, 0x5555555555555555] * 150:
        value = rng.getrandbits(64) & mask
        fingerprints |= {
            value,
            flip_random_bits(rng, value, distance + rng.randrange(2)),
        }
    assert_groups(spark, fingerprints, distance, partitions)


@pytest.mark.usefixtures("many_ranges")
def test_dense_clusters_and_chains_stay_connected_across_tiles_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "TILE_SIDE", 8)
    monkeypatch.setattr(hamming, "ROWS_PER_STEP", 50)
    rng, chain = random.Random(0), [0]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], 4))
    assert_groups(
        spark, {*chain, *(flip_random_bits(rng, 2**64 - 1, 4) for _ in range(300))}, 4
    )


def test_skewed_bucket_splits_into_bounded_tiles_covering_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "TILE_SIDE", 100)
    postings_df = spark.range(3000).selectExpr(
        "0 AS part", "0L AS bucket", "id AS fingerprint", "id >= 2000 AS is_probe"
    )
    tile_sizes = [
        (len(row.probes), len(row.entries))
        for row in hamming._build_bucket_tiles(postings_df).collect()
    ]
    assert (
        sum(probe_count * entry_count for probe_count, entry_count in tile_sizes)
        == 1000 * 2000
    )
    assert max(map(max, tile_sizes)) < 150


def test_chooses_lowest_cost_thresholds_with_full_recall():
    costs = list(np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1))
    valid_thresholds = [
        choice for choice in product(range(-1, 5), repeat=3) if sum(choice) == 4 - 3 + 1
    ]
    for index, chosen in enumerate(pigeonhole.choose_optimal_thresholds(costs).T):
        assert tuple(chosen) == min(
            valid_thresholds,
            key=lambda choice: sum(c[t + 1, index] for c, t in zip(costs, choice)),
        )


def test_correlated_bits_share_a_partition_that_is_not_probed(spark):
    rng = random.Random(0)
    correlated_bits = list(range(0, 64, 5))
    mask = sum(1 << bit for bit in correlated_bits)
    fingerprints = [
        rng.getrandbits(64) & ~mask | rng.choice([0, mask]) for _ in range(8000)
    ]
    plan = pigeonhole.plan_probes(make_fingerprint_df(spark, fingerprints), 4)
    assert sorted(plan.partitions[0].bits) == correlated_bits
    thresholds = plan.thresholds(np.array(list(map(signed, fingerprints))))
    assert (thresholds[0] == -1).all() and (thresholds.sum(axis=0) == 0).all()


def test_larger_corpora_get_wider_partitions():
    assert [
        pigeonhole.choose_partition_count(size, 4) for size in (10**4, 10**8, 10**11)
    ] == [5, 3, 2]


def test_near_duplicate_groups_handles_edge_cases(spark):
    long_text = generate_text(0, 70_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text),
        (20, long_text),
        (20, generate_text(1)),
        (None, generate_text(1)),
        (None, generate_text(2)),
    ]
    components = [0, 0, 0, 0, 4, 5, 6, 7, 8, 9, 20, 20, 20, 20, None]
    expected_fingerprints = {
        text: signed(reference_simhash(text)) for text in {text for _, text in rows}
    }
    expected = [
        (doc_id, expected_fingerprints[text], component)
        for (doc_id, text), component in zip(rows, components)
    ]
    assert to_multiset(
        near_duplicate_groups(
            with_conflicting_columns(make_corpus_df(spark, rows), "fingerprint")
        )
    ) == to_multiset(expected)
    assert near_duplicate_groups(make_corpus_df(spark, [])).collect() == []


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    original = generate_text(0, 3000)
    rows = [
        (5, original),
        (5, original),
        (None, original),
        (7, f"{original} more"),
        (5, generate_text(1)),
        (9, None),
        (8, ""),
    ]
    docs_df = with_conflicting_columns(make_corpus_df(spark, rows), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and all(map(kept_clashes, actual))
    assert to_multiset(row[:2] for row in actual) == to_multiset(
        [(5, original), (5, generate_text(1)), (8, "")]
    )
